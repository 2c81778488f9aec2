"""Property tests of the weekly fact against a plain-Python statement of its rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weekpulse.operators import dimensions as D
from weekpulse.operators import events as E
from weekpulse.operators import series as S
from weekpulse.operators.lookups import business_series, running_totals_all

IDS = ["b1", "b2", "b3", "B1"]
# Made-up times near New Year and leap days, plus text that is not a time.
TIMES = [
    "2018-12-31 09:00:00", "2019-01-01 00:00:00", "2019-01-06 23:59:59", "2019-01-07 00:00:00",
    "2020-02-29 12:00:00", "2020-12-31 20:00:00", "2021-01-01 20:00:00", "2021-01-04 08:00:00",
    "2021-01-10 10:00:00", "2022-01-01 00:00:00", "2019-02-30 10:00:00", "junk", "", "2019-1-5 10:00:00",
]
PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d$")


def py_time(text):
    if text is None or not PATTERN.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def py_week(t):
    return t.year * 100 + t.isocalendar()[1]


def py_split(text):
    return None if text is None else re.split(r"\s*,\s*", text.strip(" "))


def py_fact(checkins, reviews, businesses):
    """The weekly fact computed row by row, as the rules state it."""
    counts, stars, keys = defaultdict(int), defaultdict(list), set()
    for bid, packed in checkins:
        for piece in py_split(packed) or []:
            t = py_time(piece)
            if t:
                counts[(bid, py_week(t))] += 1
                keys.add((bid, py_week(t)))
    for bid, s, date in reviews:
        t = py_time(date)
        if t:
            keys.add((bid, py_week(t)))
            if s is not None:
                stars[(bid, py_week(t))].append(s)
    out = {}
    for bid in {k[0] for k in keys}:
        carried = None
        for week in sorted(w for b, w in keys if b == bid):
            values = stars.get((bid, week))
            if values:
                mean = Decimal(repr(sum(values) / len(values)))
                carried = float(mean.quantize(Decimal("0.1"), ROUND_HALF_UP))
            dim = businesses.get(bid)
            out[(bid, week)] = (
                counts.get((bid, week), 0),
                carried if carried is not None else 0.0,
                dim[0] if dim else None,
                dim[1] if dim else None,
            )
    return out


packed = st.lists(st.sampled_from(TIMES), min_size=0, max_size=6).map(", ".join)
checkin_rows = st.lists(st.tuples(st.sampled_from(IDS), st.one_of(st.none(), packed)), max_size=6)
review_rows = st.lists(
    st.tuples(
        st.sampled_from(IDS),
        st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0, 4.0, 5.0])),
        st.one_of(st.none(), st.sampled_from(TIMES)),
    ),
    max_size=10,
)
business_rows = st.lists(
    st.tuples(
        st.sampled_from(IDS),
        st.sampled_from(["Cafe", "Cafe ", "Bar"]),
        st.one_of(st.none(), st.sampled_from(["Food, Bars", " Food ,Food", "", "Bars"])),
    ),
    max_size=4,
    unique_by=lambda r: r[0],
)


def _business(spark, rows):
    return spark.createDataFrame(rows, "business_id string, name string, categories string").withColumn("state", F.lit("PA"))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(checkin_rows, review_rows, business_rows, st.integers(min_value=1, max_value=5))
def test_fact_matches_rules(spark, checkins, reviews, businesses, partitions):
    c = spark.createDataFrame(checkins, "business_id string, date string").repartition(partitions)
    r = spark.createDataFrame(reviews, "business_id string, stars double, date string").repartition(partitions)
    b = _business(spark, businesses)
    fact = D.enrich(S.weekly_series(E.checkin_events(c), E.review_events(r)), b).cache()
    rows = fact.collect()
    got = {(x.business_id, x.week): (x.checkin_count, x.average_stars, x.name, x.categories) for x in rows}
    dims = {bid: (name, py_split(cats)) for bid, name, cats in businesses}
    assert got == py_fact(checkins, reviews, dims)
    # Keys are unique, and the counts add up to the valid pieces.
    assert len(rows) == len(got)
    valid = sum(1 for _, p in checkins for piece in (py_split(p) or []) if py_time(piece))
    assert sum(x.checkin_count for x in rows) == valid
    # Filling twice changes nothing.
    again = S.forward_fill(fact, "average_stars", "business_id", "week").collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, rows), key=str)
    # The catalog is exactly the bridge's tags, and every series ends at its total.
    bridge = D.category_bridge(fact, b)
    assert {x.category for x in D.category_catalog(bridge).collect()} == {x.category for x in bridge.collect()}
    ends = running_totals_all(fact).groupBy("name", "category").agg(
        F.max("checkin_count_trend").alias("last"), F.sum("checkin_count").alias("total")
    )
    assert all(x.last == x.total for x in ends.collect())
    fact.unpersist()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(checkin_rows, business_rows)
def test_series_trend_never_falls(spark, checkins, businesses):
    c = spark.createDataFrame(checkins, "business_id string, date string")
    no_reviews = spark.createDataFrame([], "business_id string, stars double, date string")
    fact = D.enrich(S.weekly_series(E.checkin_events(c), E.review_events(no_reviews)), _business(spark, businesses))
    rows = business_series(fact, "Cafe", "Food").orderBy("week", "business_id").collect()
    trend = [x.checkin_count_trend for x in rows]
    assert trend == sorted(trend)
    if rows:
        assert trend[-1] == sum(x.checkin_count for x in rows)
