"""Streaming jobs end equal to their batch counterparts, across batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from weekpulse.operators.events import checkin_events, review_events
from weekpulse.plans import activity as A
from weekpulse.plans import reviews as Rv
from weekpulse.streaming import jobs as J
from weekpulse.streaming.store import Changelog, FactStore
from tests.oracle import as_multiset


def _rows(df):
    return as_multiset(tuple(r) for r in df.collect())


def _same(a, b):
    assert a.columns == b.columns, (a.columns, b.columns)
    assert _rows(a) == _rows(b)


def test_checkin_events_stream(spark, medium, tmp_path):
    _same(J.streaming_checkin_events(spark, medium, str(tmp_path)), A.checkin_events(spark, medium))


def test_weekly_checkins_stream(spark, medium, tmp_path):
    _same(J.streaming_weekly_checkins(spark, medium, str(tmp_path)), A.weekly_event_count(spark, medium))


def test_weekly_ratings_stream(spark, medium, tmp_path):
    _same(J.streaming_weekly_ratings(spark, medium, str(tmp_path)), A.weekly_mean_rating(spark, medium))


def test_review_dedup_stream(spark, medium, tmp_path):
    _same(J.streaming_review_dedup(spark, medium, str(tmp_path)), Rv.review_dedup(spark, medium))


def test_weekly_activity_stream(spark, medium, tmp_path):
    _same(J.streaming_weekly_activity(spark, medium, str(tmp_path)), A.weekly_activity(spark, medium, str(tmp_path / "batch")))


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in row order, as separate deliveries."""
    ordered = df.withColumn("_n", F.monotonically_increasing_id())
    bounds = ordered.agg(F.min("_n"), F.max("_n")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}")
        ordered.where((F.col("_n") >= lo + i * step) & (F.col("_n") < lo + (i + 1) * step)).drop("_n").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, inbox, upto):
    """Move the first ``upto`` delivery files into the stream's folder."""
    os.makedirs(inbox, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            target = os.path.join(inbox, os.path.basename(p) + ".parquet")
            if f.endswith(".parquet") and not os.path.exists(target):
                os.link(os.path.join(p, f), target)
                # Deliveries are streamed oldest first.
                os.utime(target, (1_600_000_000 + 60 * i, 1_600_000_000 + 60 * i))


def test_restart_neither_loses_nor_repeats(spark, medium, tmp_path):
    review = spark.read.parquet(f"{medium}/review.parquet")
    paths = _split_into_files(spark, review, str(tmp_path / "deliveries"), 4)
    inbox = str(tmp_path / "inbox")
    out, cp = str(tmp_path / "ratings"), str(tmp_path / "cp")
    dedup_out, dedup_cp = str(tmp_path / "once"), str(tmp_path / "cp_once")
    for upto in (2, 3, 4, 4):
        _arrive(paths, inbox, upto)
        J.stream_weekly_ratings(J.folder_stream(spark, inbox, review.schema, max_files=1), out, cp)
        J.stream_review_dedup(J.folder_stream(spark, inbox, review.schema, max_files=1), dedup_out, dedup_cp)
    got = Changelog(out, ("business_id", "week")).read(spark)
    assert spark.read.parquet(out).select("_batch").distinct().count() >= 4
    _same(got, A.weekly_mean_rating(spark, medium))
    _same(spark.read.parquet(dedup_out), Rv.review_dedup(spark, medium))


def test_weekly_activity_stream_in_batches(spark, medium, tmp_path):
    checkin = spark.read.parquet(f"{medium}/checkin.parquet")
    review = spark.read.parquet(f"{medium}/review.parquet")
    c_paths = _split_into_files(spark, checkin, str(tmp_path / "c_deliveries"), 3)
    r_paths = _split_into_files(spark, review, str(tmp_path / "r_deliveries"), 3)
    business = spark.read.parquet(f"{medium}/business.parquet")
    root, cp = str(tmp_path / "fact"), str(tmp_path / "cp")
    for upto in (1, 2, 3):
        _arrive(c_paths, str(tmp_path / "c_in"), upto)
        _arrive(r_paths, str(tmp_path / "r_in"), upto)
        J.stream_weekly_activity(
            J.folder_stream(spark, str(tmp_path / "c_in"), checkin.schema, max_files=1),
            J.folder_stream(spark, str(tmp_path / "r_in"), review.schema, max_files=1),
            business,
            root,
            cp,
        )
    _same(FactStore(root).read_fact(spark), A.weekly_activity(spark, medium, str(tmp_path / "batch")))


def test_late_reviews_drop_only_closed_weeks(spark, tmp_path):
    # Made-up reviews: r3 belongs to the first week but arrives after the
    # watermark has passed that week and the week has been emitted.
    schema = "review_id string, user_id string, business_id string, stars double, useful long, funny long, cool long, text string, date string"
    batches = [
        [("r1", "u", "b", 4.0, 0, 0, 0, "", "2020-01-06 10:00:00")],
        [("r2", "u", "b", 2.0, 0, 0, 0, "", "2020-03-02 10:00:00")],
        [("r4", "u", "b", 3.0, 0, 0, 0, "", "2020-03-03 10:00:00")],
        [("r3", "u", "b", 5.0, 0, 0, 0, "", "2020-01-07 10:00:00")],
        [("r5", "u", "b", 1.0, 0, 0, 0, "", "2020-06-01 10:00:00")],
    ]
    inbox = tmp_path / "inbox"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"d{i}"))
        for f in os.listdir(tmp_path / f"d{i}"):
            if f.endswith(".parquet"):
                inbox.mkdir(exist_ok=True)
                os.link(tmp_path / f"d{i}" / f, inbox / f"b{i}.parquet")
                # Deliveries are streamed oldest first.
                os.utime(inbox / f"b{i}.parquet", (1_600_000_000 + 60 * i, 1_600_000_000 + 60 * i))
    stream = J.folder_stream(spark, str(inbox), spark.createDataFrame([], schema).schema, max_files=1)
    J.stream_late_reviews(stream, str(tmp_path / "out"), str(tmp_path / "cp"), delay="7 days")
    got = {r.iso_week: (r.reviews, r.average_stars) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got[202002] == (1, 4.0)
    assert got[202010] == (2, 2.5)


def test_replayed_batches_rewrite_instead_of_repeating(spark, tmp_path):
    # Made-up weekly counts and events.
    table = Changelog(str(tmp_path / "counts"), ("business_id", "week"))
    first = spark.createDataFrame([("b1", 201901, 2), ("b2", 201901, 1)], "business_id string, week int, checkin_count long")
    table.write(first, 0)
    update = spark.createDataFrame([("b1", 201901, 5)], "business_id string, week int, checkin_count long")
    table.write(update, 1)
    table.write(update, 1)
    assert sorted(map(tuple, table.read(spark).collect())) == [("b1", 201901, 5), ("b2", 201901, 1)]

    business = spark.createDataFrame([("b1", "Cafe", "PA", "Food")], "business_id string, name string, state string, categories string")
    checkins = spark.createDataFrame([("b1", "2019-01-02 10:00:00, 2019-01-03 10:00:00")], "business_id string, date string")
    reviews = spark.createDataFrame([("b1", 4.0, "2019-01-02 12:00:00")], "business_id string, stars double, date string")
    store = FactStore(str(tmp_path / "store"))
    store.merge_events(spark, checkin_events(checkins), review_events(reviews), business, 0)
    more = spark.createDataFrame([("b1", 2.0, "2019-01-04 12:00:00")], "business_id string, stars double, date string")
    empty = spark.createDataFrame([], "business_id string, date string")
    store.merge_events(spark, checkin_events(empty), review_events(more), business, 1)
    # A stop after batch 1 was written, and the batch is merged again.
    store.merge_events(spark, checkin_events(empty), review_events(more), business, 1)
    rows = store.read_fact(spark).collect()
    assert [(r.business_id, r.week, r.checkin_count, r.average_stars) for r in rows] == [("b1", 201901, 2, 3.0)]


def test_tables_stored_as_folders_stream_too(spark, medium, tmp_path):
    folder = tmp_path / "tables"
    spark.read.parquet(f"{medium}/checkin.parquet").repartition(3).write.parquet(str(folder / "checkin.parquet"))
    _same(J.streaming_checkin_events(spark, str(folder), str(tmp_path / "out")), A.checkin_events(spark, medium))
