"""Edges of the raw formats: lines, times, archives and empty deliveries.  All inputs are made up for the tests."""

from __future__ import annotations

import io
import tarfile

import pytest

from weekpulse.functions.time import parse_time
from weekpulse.operators.components import connected_components
from weekpulse.plans.drilldown import running_totals_all
from weekpulse.streaming import jobs
from weekpulse.streaming.store import Changelog


def test_times(spark):
    rows = [("2019-01-08 10:00:00",), ("2019-01-08 10:00:00\n",), ("0000-01-08 10:00:00",), ("2019-02-30 10:00:00",)]
    got = spark.createDataFrame(rows, "t string").select(parse_time("t").isNotNull()).collect()
    assert [r[0] for r in got] == [True, False, False, False]


def test_streams_accept_batches_without_rows(spark, tmp_path):
    table = Changelog(str(tmp_path / "t"), ("k",))
    empty = spark.createDataFrame([], "k long, v string")
    table.write(empty, 0)
    assert table.read(spark).collect() == []
    table.write(spark.createDataFrame([(1, "a")], "k long, v string"), 1)
    assert [tuple(r) for r in table.read(spark).collect()] == [(1, "a")]


def test_open_weeks_are_written(spark, medium, tmp_path):
    got = jobs.streaming_late_reviews(spark, medium, str(tmp_path))
    from weekpulse.operators.events import review_events

    events = review_events(spark.read.parquet(f"{medium}/review.parquet")).count()
    assert got.agg({"reviews": "sum"}).first()[0] == events


def test_a_giant_star_is_one_component(spark):
    links = spark.range(1, 20000).selectExpr("0L AS x", "id AS y").union(spark.range(30000, 30010).selectExpr("id AS x", "id + 1 AS y"))
    vertices = spark.range(0, 30012).toDF("vertex")
    sizes = {r[0]: r[1] for r in connected_components(vertices, links).groupBy("component").count().where("count > 1").collect()}
    assert sizes == {0: 20000, 30000: 11}


def test_running_totals_need_no_ratings(spark, small, monkeypatch):
    from weekpulse.plans import drilldown

    plans = []
    monkeypatch.setattr(drilldown, "materialized", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    running_totals_all(spark, small)
    assert len(plans) == 1 and "last(" not in plans[0].lower() and "last_value" not in plans[0].lower()
