"""Drill-down queries: names in a category, one name's weekly series and its charts.

The default pair is the one the dashboard example opens with; every query
takes its own ``name`` and ``category``.

Lookups are answered from stored tables.  With an ``out_root`` that holds them
already, no raw event is read; otherwise the first lookup stores them there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.functions.time import CALENDAR, ISO
from weekpulse.operators import lookups as L
from weekpulse.operators.events import checkin_events, review_events
from weekpulse.plans import sql_parts as Q
from weekpulse.plans.activity import build_bridge, build_fact, materialized
from weekpulse.sources.serving import LookupTables
from weekpulse.sources.tables import Tables
from weekpulse.sources.zones import work_root

NAME = "Copper Kettle Coffee"
CATEGORY = "Coffee & Tea"


def stored_fact(spark: SparkSession, folder: str, out_root: str | None = None, basis: str = CALENDAR) -> DataFrame:
    """The fact as last stored for lookups under ``out_root``, stored first if it isn't there."""
    lookups = LookupTables(out_root or work_root(spark))
    if not lookups.holds(spark, f"fact_{basis}"):
        lookups.store(spark, fact=build_fact(Tables(spark, folder), basis), basis=basis)
    return lookups.fact(spark, basis)


def names_in_category(spark: SparkSession, folder: str, category: str = CATEGORY, out_root: str | None = None) -> DataFrame:
    """The distinct business names in one category."""
    lookups = LookupTables(out_root or work_root(spark))
    if not lookups.holds(spark, "names"):
        lookups.store(spark, bridge=build_bridge(Tables(spark, folder)))
    return lookups.names(spark, category)


NAMES_IN_CATEGORY_SQL = f"WITH {Q.bridge_ctes()} SELECT DISTINCT name FROM bridge WHERE category = '{CATEGORY}'"


def business_series(
    spark: SparkSession, folder: str, name: str = NAME, category: str = CATEGORY, out_root: str | None = None
) -> DataFrame:
    """The weekly rows of one name and category with the running total of check-ins."""
    return L.business_series(stored_fact(spark, folder, out_root), name, category)


def _series_sql(basis: str = "calendar") -> str:
    return f"""WITH {Q.fact_ctes(basis)},
selected AS (SELECT * FROM fact WHERE name = '{NAME}' AND list_contains(categories, '{CATEGORY}')),
series_rows AS (
    SELECT *, CAST(sum(checkin_count) OVER (ORDER BY week, business_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS checkin_count_trend
    FROM selected
)"""


BUSINESS_SERIES_SQL = _series_sql() + " SELECT * FROM series_rows"


def chart_series(
    spark: SparkSession, folder: str, name: str = NAME, category: str = CATEGORY, out_root: str | None = None
) -> DataFrame:
    """The three plotted values of one name and category by chart date."""
    return L.chart_series(business_series(spark, folder, name, category, out_root))


# Chart date of a calendar key: the Sunday of week w counted from the year's first Monday.
_FIRST_MONDAY = "(make_date(CAST(week // 100 AS INTEGER), 1, 1) + CAST((8 - isodow(make_date(CAST(week // 100 AS INTEGER), 1, 1))) % 7 AS INTEGER))"
_WEEK_END = f"CAST({_FIRST_MONDAY} + CAST(7 * (week % 100) - 1 AS INTEGER) AS DATE)"

CHART_SERIES_SQL = _series_sql() + f"""
SELECT business_id, week, {_WEEK_END} AS week_end, strftime({_WEEK_END}, '%Y-%U') AS week_label,
       checkin_count, checkin_count_trend, average_stars
FROM series_rows"""


def chart_series_iso(
    spark: SparkSession, folder: str, name: str = NAME, category: str = CATEGORY, out_root: str | None = None
) -> DataFrame:
    """As :func:`chart_series`, on ISO week keys."""
    return L.chart_series(L.business_series(stored_fact(spark, folder, out_root, ISO), name, category), iso=True)


_JAN4 = "make_date(CAST(week // 100 AS INTEGER), 1, 4)"
_ISO_WEEK_END = f"CAST({_JAN4} + CAST(7 - isodow({_JAN4}) + 7 * (week % 100 - 1) AS INTEGER) AS DATE)"

CHART_SERIES_ISO_SQL = _series_sql("iso") + f"""
SELECT business_id, week, {_ISO_WEEK_END} AS week_end,
       printf('%04d-%02d', CAST(week // 100 AS INTEGER), CAST(week % 100 AS INTEGER)) AS week_label,
       checkin_count, checkin_count_trend, average_stars
FROM series_rows"""


def fact_preview(spark: SparkSession, folder: str) -> DataFrame:
    return L.fact_preview(build_fact(Tables(spark, folder)))


FACT_PREVIEW_SQL = f"WITH {Q.fact_ctes()} SELECT * FROM fact ORDER BY business_id, week LIMIT 20"


def running_totals_all(spark: SparkSession, folder: str) -> DataFrame:
    # Only these columns are stored, so no rating is worked out.
    fact = build_fact(Tables(spark, folder)).select("business_id", "week", "checkin_count", "name", "categories")
    return L.running_totals_all(materialized(fact))


RUNNING_TOTALS_ALL_SQL = f"""WITH {Q.bridge_ctes()},
pairs AS (SELECT DISTINCT name, category FROM bridge WHERE name IS NOT NULL)
SELECT p.name, p.category, f.business_id, f.week, f.checkin_count,
       CAST(sum(f.checkin_count) OVER (PARTITION BY p.name, p.category ORDER BY f.week, f.business_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS checkin_count_trend
FROM pairs p JOIN fact f ON f.name = p.name AND list_contains(f.categories, p.category)"""


def week_key_map(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    days = (
        checkin_events(t.checkin).select(F.to_date("checkin_time").alias("day"))
        .unionByName(review_events(t.review).select(F.to_date("review_time").alias("day")))
    )
    return L.week_key_map(days)


WEEK_KEY_MAP_SQL = f"""WITH {Q.event_ctes()},
days AS (
    SELECT DISTINCT CAST(checkin_time AS DATE) AS day FROM checkins
    UNION SELECT DISTINCT CAST(review_time AS DATE) AS day FROM reviews
),
keyed AS (SELECT day, {Q.week('day')} AS week, {Q.week('day', 'iso')} AS iso_week FROM days)
SELECT day, week, iso_week, {_WEEK_END} AS week_end, strftime({_WEEK_END}, '%Y-%U') AS week_label FROM keyed"""
