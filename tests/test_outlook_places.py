"""Nearest competitors, forecasts and restated ratings.  All rows built here are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from weekpulse.operators import nearest
from weekpulse.operators.forecast import weekly_forecast
from weekpulse.operators.reviews import rating_restatements
from weekpulse.plans import outlook, places, reviews

CASES = [(places.nearest_competitors, places.NEAREST_COMPETITORS_SQL), (reviews.rating_restatements, reviews.RATING_RESTATEMENTS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    folder = os.path.join(data_root, folder)
    assert_same_rows(query(spark, folder), folder, sql)


def _km(a, b) -> float:
    (p, l), (q, m) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * nearest.EARTH_KM * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_equal_brute_force_everywhere(spark, monkeypatch):
    """Across the date line, at the poles, in a crowd at one spot, beside a dense town, and with tags of all sizes."""
    monkeypatch.setattr(nearest, "CUBE_PLACES", 4)
    rng = random.Random(6)
    spots = [(rng.uniform(-3, 3), rng.choice([-1, 1]) * rng.uniform(178, 180)) for _ in range(60)]
    spots += [(90.0, 0.0), (90.0, 120.0), (-90.0, 7.0), (0.0, 180.0), (0.0, -180.0), (89.9, 50.0), (89.9, -130.0)]
    spots += [(48.0, 11.0)] * 40 + [(48 + rng.gauss(0, 0.01), 11 + rng.gauss(0, 0.01)) for _ in range(150)]
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    names = [f"b{i:04d}" for i in rng.sample(range(10_000), len(spots))]
    tags = [["all"][: rng.random() < 0.9] + [t for t in ("some", "few") if rng.random() < (0.3 if t == "some" else 0.02)] for _ in spots]
    rows = [(n, *s, t) for n, s, t in zip(names, spots, tags)]
    found = nearest.nearest_sharing_tag(spark.createDataFrame(rows, "id string, latitude double, longitude double, tags array<string>"))
    got: dict[str, list] = {}
    for r in sorted(found.collect(), key=lambda r: (r.id, r.rank)):
        got.setdefault(r.id, []).append((r.other_id, round(r.distance_km, 6), r.shared_tags))
    for name, spot, own in zip(names, spots, tags):
        others = [(round(_km(spot, s), 6), n, len(set(own) & set(t))) for n, s, t in zip(names, spots, tags) if n != name and set(own) & set(t)]
        want = [(n, km, shared) for km, n, shared in sorted(others)[:5]]
        assert [g[1] for g in got.get(name, [])] == pytest.approx([w[1] for w in want], abs=1e-5)
        if len({km for km, _, _ in sorted(others)[:6]}) == len(sorted(others)[:6]) or spot == (48.0, 11.0):
            assert got.get(name, []) == want


def test_no_places(spark):
    assert nearest.nearest_sharing_tag(spark.createDataFrame([], "id string, latitude double, longitude double, tags array<string>")).count() == 0


def test_forecast_beats_last_year(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    events = outlook.checkin_events(spark.read.parquet(f"{folder}/checkin.parquet"))
    counts = events.groupBy("business_id", outlook.week_start("checkin_time").alias("week_start")).agg(F.count(F.lit(1)).alias("n"))
    counts = {(r.business_id, r.week_start): r.n for r in counts.collect()}
    rows = outlook.checkin_forecast(spark, folder).collect()
    assert len({(r.business_id, r.week_start) for r in rows}) == len(rows) and min(r.predicted_checkins for r in rows) >= 0
    error = last_year = 0.0
    for r in rows:
        true = counts.get((r.business_id, r.week_start), 0)
        error += (r.predicted_checkins - true) ** 2
        last_year += (counts.get((r.business_id, r.week_start - timedelta(days=364)), 0) - true) ** 2
    assert math.sqrt(error / last_year) < 0.8


START = date(2022, 10, 3)


def _weekly(spark, series: dict[str, list[float]]):
    rows = [(b, START - timedelta(weeks=len(s) - i), int(n)) for b, s in series.items() for i, n in enumerate(s) if n]
    return spark.createDataFrame(rows, "business_id string, week_start date, events long")


def test_sparse_business_borrows_the_season(spark):
    """All others double their events in the forecast's first weeks of every year."""
    year = [20 if week < 4 else 10 for week in range(52)]
    series = {f"big{i}": year * 4 for i in range(5)} | {"small": [0] * 200 + [1, 0, 1, 0, 1, 0, 1, 1]}
    got = {(r.business_id, (r.week_start - START).days // 7): r.predicted for r in weekly_forecast(_weekly(spark, series), START).collect()}
    assert got["small", 1] > 1.4 * got["small", 8] > 0
    assert got["big0", 1] == pytest.approx(20, rel=0.15) and got["big0", 8] == pytest.approx(10, rel=0.15)


def test_later_events_do_not_matter(spark):
    weekly = _weekly(spark, {"a": [3, 1, 2, 0, 5], "b": [1]})
    later = spark.createDataFrame([("a", START, 99), ("c", START, 5)], weekly.schema)
    rows = sorted(weekly_forecast(weekly, START).collect())
    assert rows == sorted(weekly_forecast(weekly.unionByName(later), START).collect())
    assert {r.business_id for r in rows} == {"a", "b"} and len(rows) == 26
    assert weekly_forecast(weekly.limit(0), START).count() == 0


def test_a_review_at_the_closing_moment_is_late(spark):
    """The week of Tuesday 2019-01-08 is reported on 2019-02-13 at midnight."""
    at = datetime.fromisoformat
    written = at("2019-01-08 12:00:00")
    rows = [("a", 5.0, written, at("2019-02-12 23:59:59")), ("a", 2.0, written, at("2019-02-13 00:00:00"))]
    rows += [("b", 4.0, written, at("2019-02-12 23:59:59")), ("c", None, written, at("2020-01-01 00:00:00"))]
    feed = spark.createDataFrame(rows, "business_id string, stars double, written timestamp_ntz, arrived timestamp_ntz")
    assert sorted(tuple(r) for r in rating_restatements(feed).collect()) == [("a", 201902, 1, 5.0, 3.5), ("c", 201902, 1, None, None)]


def test_a_search_travels_once_a_level(spark, monkeypatch):
    """Places in a row, made up for the test."""
    plans, real = [], nearest.stored

    def stored(df, name):
        if name == "search":
            plans.append(df._jdf.queryExecution().toString().split("== Physical Plan ==")[1])
        return real(df, name)

    monkeypatch.setattr(nearest, "stored", stored)
    rows = [(f"p{i:02d}", i / 10, 0.0, ["a"]) for i in range(40)]
    found = nearest.nearest_sharing_tag(spark.createDataFrame(rows, "id string, latitude double, longitude double, tags array<string>"), 1)
    assert {r.id: r.other_id for r in found.collect()}["p00"] == "p01"
    assert len(plans) > 1 and all(p.count("Exchange hashpartitioning(id#") == 1 for p in plans)
