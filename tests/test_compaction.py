"""Merging the batches of keyed tables into snapshots.  All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from weekpulse.operators.events import checkin_events, review_events
from weekpulse.sources.commits import Commits
from weekpulse.streaming import store as St
from weekpulse.streaming.store import Changelog, FactStore

SCHEMA = "k string, v int"


@pytest.fixture()
def table(spark, tmp_path):
    table = Changelog(str(tmp_path / "t"), ("k",))
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2), ("a", 3)], [], [("c", 4)]]):
        table.write(spark.createDataFrame(rows, SCHEMA), batch)
    return table


def rows(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()))


NOW = [("a", 2), ("a", 3), ("b", 1), ("c", 4)]


def test_only_the_snapshot_and_later_batches_are_read(spark, table):
    before = table.read(spark)
    table.compact(spark)
    assert rows(table.read(spark)) == NOW and table.batches(spark) == []
    assert all("_snapshots/" in f for f in table.read(spark).inputFiles())
    # Whoever reads since before the snapshot goes on doing so.
    assert rows(before) == NOW
    table.write(spark.createDataFrame([("b", 9)], SCHEMA), 4)
    table.write(spark.createDataFrame([("b", 5)], SCHEMA), 4)
    assert rows(table.read(spark)) == [("a", 2), ("a", 3), ("b", 5), ("c", 4)] and table.batches(spark) == [4]
    record = table.snapshots.current(spark)
    table.compact(spark)
    table.compact(spark)
    assert rows(table.read(spark)) == [("a", 2), ("a", 3), ("b", 5), ("c", 4)]
    assert table.snapshots.current(spark) != record


def test_a_stop_leaves_the_table_as_it_was(spark, table, monkeypatch):
    real = Commits.replace
    stop = F.raise_error(F.lit("made up for the test")).cast("int")
    monkeypatch.setattr(Commits, "replace", lambda self, s, d: real(self, s, d | {"upto": d["upto"].select(stop.alias("upto"))}))
    with pytest.raises(Exception, match="made up for the test"):
        table.compact(spark)
    assert rows(table.read(spark)) == NOW and len(table.batches(spark)) == 3
    monkeypatch.undo()
    table.compact(spark)
    assert rows(table.read(spark)) == NOW


def test_many_batches_merge_by_themselves(spark, tmp_path):
    table = Changelog(str(tmp_path / "t"), ("k",))
    for batch in range(8):
        for _ in range(2):  # Each is delivered again.
            table.write(spark.createDataFrame([(str(batch % 3), batch)], SCHEMA), batch, merge_after=3)
        assert len(table.batches(spark)) <= 4
    assert rows(table.read(spark)) == [("0", 6), ("1", 7), ("2", 5)]


def _event_batches(spark):
    deliveries = [
        ([("b1", "2019-01-02 10:00:00, 2019-01-02 10:00:00")], [("b1", 4.0, "2019-01-02 12:00:00"), ("b2", 1.0, "2019-01-02 12:00:00")]),
        ([("b1", "2019-01-09 10:00:00")], []),
        ([], [("b1", 2.0, "2019-01-03 12:00:00")]),
    ]
    for checkins, reviews in deliveries:
        yield (
            checkin_events(spark.createDataFrame(checkins, "business_id string, date string")),
            review_events(spark.createDataFrame(reviews, "business_id string, stars double, date string")),
        )


@pytest.mark.parametrize("merge_batches", [1, 50])
def test_fact_store_knows_merged_batches(spark, tmp_path, monkeypatch, merge_batches):
    monkeypatch.setattr(St, "MERGE_BATCHES", merge_batches)
    business = spark.createDataFrame([("b1", "Cafe", "PA", "Food")], "business_id string, name string, state string, categories string")
    store = FactStore(str(tmp_path / "store"))
    batches = list(_event_batches(spark))
    for n, (checkins, reviews) in enumerate(batches):
        store.merge_events(spark, checkins, reviews, business, n)
        store.merge_events(spark, checkins, reviews, business, n)
    want = [("b1", 201901, 2, 3.0), ("b1", 201902, 1, 3.0), ("b2", 201901, 0, 1.0)]
    read = lambda: rows(store.read_fact(spark).select("business_id", "week", "checkin_count", "average_stars"))
    assert read() == want
    store.compact(spark)
    assert read() == want
    for n in (2, 0):  # Delivered once more, though merged.
        store.merge_events(spark, *batches[n], business, n)
    assert read() == want
    # The next batch builds on the merged totals.
    store.merge_events(spark, *batches[1], business, 3)
    assert read() == [("b1", 201901, 2, 3.0), ("b1", 201902, 2, 3.0), ("b2", 201901, 0, 1.0)]


def test_a_batch_writes_only_the_weeks_from_its_first_on(spark, tmp_path):
    store = FactStore(str(tmp_path / "store"))
    schema = "business_id string, week int, checkin_count long, reviews long, stars_sum double, stars_n long"
    batches = [
        [("b1", 201901, 1, 1, 4.0, 1), ("b1", 201902, 1, 0, None, 0), ("b2", 201901, 2, 0, None, 0)],
        [("b1", 202001, 1, 0, None, 0), ("b2", 202001, 0, 1, 3.0, 1)],
        [("b1", 202101, 1, 0, None, 0)],
        [("b1", 201902, 0, 1, 2.0, 1)],  # Late: the ratings carried on from it change.
    ]
    for n, totals in enumerate(batches):
        names = spark.createDataFrame([("b1", f"Cafe {n}", "PA", "Food"), ("b2", f"Bar {n}", "PA", None)], "business_id string, name string, state string, categories string")
        store.merge_totals(spark, spark.createDataFrame(totals, schema), names, n)
    for table in (store.totals, store.fact):
        assert rows(table.history(spark).groupBy("_batch").count()) == [(0, 3), (1, 2), (2, 1), (3, 3)]
    want = [
        ("b1", 201901, 1, 4.0, "Cafe 3"), ("b1", 201902, 1, 2.0, "Cafe 3"), ("b1", 202001, 1, 2.0, "Cafe 3"), ("b1", 202101, 1, 2.0, "Cafe 3"),
        ("b2", 201901, 2, 0.0, "Bar 1"), ("b2", 202001, 0, 3.0, "Bar 1"),
    ]
    read = lambda: rows(store.read_fact(spark).select("business_id", "week", "checkin_count", "average_stars", "name"))
    assert read() == want
    store.compact(spark)
    assert read() == want
