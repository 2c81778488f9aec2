"""Shared pieces of the DuckDB reference SQL that tests compare the queries with.

Each query's reference SQL is a top-level constant beside its code; these
fragments state the common rules once: how packed text splits, which times
are valid, and how week keys are formed.
"""

from __future__ import annotations

# Comma-separated lists: spaces trimmed from both ends, split at commas with
# the whitespace around them.
SPLIT = r"string_split_regex(trim({x}, ' '), '\s*,\s*')"

# A valid event time is exactly yyyy-MM-dd HH:mm:ss and a real date and time.
PARSE = r"CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:[0-5]\d') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END"

CALENDAR_WEEK = "CAST(year({t}) * 100 + weekofyear({t}) AS INTEGER)"
ISO_WEEK = "CAST(isoyear({t}) * 100 + weekofyear({t}) AS INTEGER)"


def split(x: str) -> str:
    return SPLIT.format(x=x)


def pieces(x: str) -> str:
    """The pieces of a list without any whitespace around them, tabs at the ends included."""
    return rf"string_split_regex(regexp_replace({x}, '^\s+|\s+$', '', 'g'), '\s*,\s*')"


def parse(x: str) -> str:
    return PARSE.format(x=x)


def week(t: str, basis: str = "calendar") -> str:
    return (CALENDAR_WEEK if basis == "calendar" else ISO_WEEK).format(t=t)


def event_ctes(basis: str = "calendar") -> str:
    """CTEs ``checkins(business_id, checkin_time, week)`` and ``reviews(business_id, stars, review_time, week)``."""
    return f"""
pieces AS (
    SELECT business_id, unnest({split('date')}) AS piece FROM checkin WHERE date IS NOT NULL
),
parsed_pieces AS (SELECT business_id, piece, {parse('piece')} AS t FROM pieces),
checkins AS (
    SELECT business_id, t AS checkin_time, {week('t', basis)} AS week FROM parsed_pieces WHERE t IS NOT NULL
),
parsed_reviews AS (SELECT *, {parse('date')} AS t FROM review),
reviews AS (
    SELECT business_id, stars, t AS review_time, {week('t', basis)} AS week FROM parsed_reviews WHERE t IS NOT NULL
)"""


def series_ctes(basis: str = "calendar") -> str:
    """Adds ``counts``, ``ratings`` and the merged, forward-filled ``series``."""
    return event_ctes(basis) + """,
counts AS (SELECT business_id, week, count(*) AS checkin_count FROM checkins GROUP BY business_id, week),
ratings AS (SELECT business_id, week, round(avg(stars), 1) AS average_stars FROM reviews GROUP BY business_id, week),
merged AS (
    SELECT coalesce(c.business_id, r.business_id) AS business_id, coalesce(c.week, r.week) AS week,
           coalesce(c.checkin_count, 0) AS checkin_count, r.average_stars
    FROM counts c FULL OUTER JOIN ratings r ON c.business_id = r.business_id AND c.week = r.week
),
series AS (
    SELECT business_id, week, CAST(checkin_count AS BIGINT) AS checkin_count,
           coalesce(last_value(average_stars IGNORE NULLS) OVER (
               PARTITION BY business_id ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS average_stars
    FROM merged
)"""


def fact_ctes(basis: str = "calendar") -> str:
    """Adds ``fact``: the series with name, state and the categories list."""
    return series_ctes(basis) + f""",
fact AS (
    SELECT s.business_id, s.week, s.checkin_count, s.average_stars, b.name, b.state,
           {split('b.categories')} AS categories
    FROM series s LEFT JOIN business b ON s.business_id = b.business_id
)"""


def bridge_ctes(basis: str = "calendar") -> str:
    """Adds ``bridge(business_id, name, category)`` of active businesses."""
    return fact_ctes(basis) + f""",
bridge AS (
    SELECT DISTINCT business_id, name, unnest({split('categories')}) AS category
    FROM business WHERE business_id IN (SELECT business_id FROM fact)
)"""
