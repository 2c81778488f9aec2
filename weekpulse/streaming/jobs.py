"""Structured Streaming versions of the ingest and weekly jobs.

Sources are file streams over a folder of Parquet files; each query runs
with a checkpoint folder, so a stop and restart resumes from the last
committed batch without losing or repeating rows.  Append-only outputs use
the file sink (exactly once through its commit log); outputs that change
use ``foreachBatch`` into a :class:`~weekpulse.streaming.store.Changelog`,
whose per-batch partitions make a replayed batch rewrite, not repeat.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.functions.time import ISO, week_key
from weekpulse.operators import events as E
from weekpulse.operators import series as S
from weekpulse.sources import raw as Rw
from weekpulse.sources.tables import read_table, table_path
from weekpulse.streaming.store import BATCH, Changelog, FactStore
from weekpulse.sources.zones import is_directory, work_root

log = logging.getLogger(__name__)


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: the part files of a ``name.parquet`` directory, or that one file."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.load(path)
    # A single file: stream its folder, keeping only that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").load(folder)


def folder_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in ``folder``."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) or []:
            dropped = op.get("numRowsDroppedByWatermark", 0)
            if dropped:
                log.info("batch %s dropped %d late rows", progress.get("batchId"), dropped)


# ---------------------------------------------------------------------------
# Streaming transforms and their runs into an output folder.
# ---------------------------------------------------------------------------


def stream_checkin_events(checkins: DataFrame, out: str, checkpoint: str) -> None:
    """Append one row per valid check-in to the file table at ``out``."""
    run_available(E.checkin_events(checkins).writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def stream_weekly_counts(checkins: DataFrame, out: str, checkpoint: str) -> None:
    """Keep weekly check-in counts in a changelog table; no row is dropped for lateness."""
    counts = S.weekly_event_count(E.checkin_events(checkins))
    table = Changelog(out, ("business_id", "week"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(lambda df, n: table.write(df, n)), checkpoint)


def stream_weekly_ratings(reviews: DataFrame, out: str, checkpoint: str) -> None:
    """Keep weekly mean ratings in a changelog table; late reviews count in their own week."""
    ratings = S.weekly_mean_rating(E.review_events(reviews))
    table = Changelog(out, ("business_id", "week"))
    run_available(ratings.writeStream.outputMode("update").foreachBatch(lambda df, n: table.write(df, n)), checkpoint)


def stream_review_dedup(reviews: DataFrame, out: str, checkpoint: str) -> None:
    """Append the first copy of each review id; seen ids are kept in the query's state."""
    firsts = reviews.dropDuplicates(["review_id"])
    run_available(firsts.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def stream_json_ingest(lines: DataFrame, out: str, quarantine: str, checkpoint: str) -> None:
    """Parse landing review lines per batch; append them, and corrupt lines to a quarantine."""
    parsed = Rw.json_scan(lines)
    cleaned = Changelog(out, ())
    bad = Changelog(quarantine, ())

    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned.write(batch, batch_id)
        stored = cleaned.history(batch.sparkSession).where(F.col(BATCH) == batch_id).drop(BATCH)
        bad.write(stored.where(F.col(Rw.CORRUPT).isNotNull()).select(Rw.CORRUPT), batch_id)

    run_available(parsed.writeStream.foreachBatch(write), checkpoint)


def late_review_ratings(reviews: DataFrame, delay: str = "30 days") -> DataFrame:
    """Weekly ratings per business over Monday-to-Sunday event-time windows.

    A review whose week has already been closed by the watermark (the latest
    review time seen, less ``delay``) is dropped instead of reopening it.
    Review times carry no zone; they are placed on the time line as UTC, and
    the window's first day is taken back by day arithmetic, so the result
    does not depend on the session time zone.  The windows are true ISO
    weeks, so they are keyed by ISO year and week.
    """
    events = E.review_events(reviews).withColumn("event_time", F.timestamp_seconds(F.unix_timestamp("review_time")))
    week = F.window("event_time", "7 days", startTime="4 days")
    return (
        events.withWatermark("event_time", delay)
        .groupBy("business_id", week.alias("w"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.round(F.avg("stars"), 1).alias("average_stars"))
        .withColumn("week_start", F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")))
        .select("business_id", week_key("week_start", ISO).alias("iso_week"), "week_start", "reviews", "average_stars")
    )


def stream_late_reviews(reviews: DataFrame, out: str, checkpoint: str, delay: str = "30 days") -> None:
    ratings = late_review_ratings(reviews, delay)
    table = Changelog(out, ("business_id", "iso_week"))
    # Changed weeks are written at once, so weeks still open at the end are there as well.
    run_available(ratings.writeStream.outputMode("update").foreachBatch(lambda df, n: table.write(df, n)), checkpoint)


def stream_weekly_activity(checkins: DataFrame, reviews: DataFrame, business: DataFrame, root: str, checkpoint: str) -> None:
    """Keep the weekly fact current from two event streams.

    A streaming aggregation keeps the cumulative weekly totals of both
    streams in its state; each batch's changed totals replace the stored
    ones and the touched businesses' series are rebuilt, so a late review
    also corrects the ratings carried into later weeks.
    """
    totals = S.weekly_totals(E.checkin_events(checkins), E.review_events(reviews))
    store = FactStore(root)
    run_available(
        totals.writeStream.outputMode("update").foreachBatch(
            lambda df, n: store.merge_totals(df.sparkSession, df, business, n, additive=False)
        ),
        checkpoint,
    )


# ---------------------------------------------------------------------------
# Queries over a folder of source tables.
# ---------------------------------------------------------------------------


def _paths(spark: SparkSession, out_root: str | None, name: str) -> tuple[str, str]:
    root = (out_root or work_root(spark)).rstrip("/")
    return f"{root}/{name}", f"{root}/_checkpoints/{name}"


def streaming_checkin_events(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    out, cp = _paths(spark, out_root, "checkin_events")
    stream_checkin_events(table_stream(spark, folder, "checkin"), out, cp)
    return spark.read.parquet(out)


def streaming_weekly_checkins(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    out, cp = _paths(spark, out_root, "weekly_checkins")
    stream_weekly_counts(table_stream(spark, folder, "checkin"), out, cp)
    return Changelog(out, ("business_id", "week")).read(spark)


def streaming_weekly_ratings(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    out, cp = _paths(spark, out_root, "weekly_ratings")
    stream_weekly_ratings(table_stream(spark, folder, "review"), out, cp)
    return Changelog(out, ("business_id", "week")).read(spark)


def streaming_review_dedup(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    out, cp = _paths(spark, out_root, "reviews_once")
    stream_review_dedup(table_stream(spark, folder, "review"), out, cp)
    return spark.read.parquet(out)


def streaming_json_ingest(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    out, cp = _paths(spark, out_root, "review_lines")
    quarantine, _ = _paths(spark, out_root, "review_lines_quarantine")
    stream_json_ingest(table_stream(spark, folder, "landing_lines"), out, quarantine, cp)
    return Changelog(out, ()).history(spark).drop(BATCH)


def streaming_late_reviews(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    out, cp = _paths(spark, out_root, "late_review_ratings")
    stream_late_reviews(table_stream(spark, folder, "review"), out, cp)
    return Changelog(out, ("business_id", "iso_week")).read(spark)


def streaming_weekly_activity(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    root, cp = _paths(spark, out_root, "weekly_fact")
    business = read_table(spark, folder, "business")
    stream_weekly_activity(table_stream(spark, folder, "checkin"), table_stream(spark, folder, "review"), business, root, cp)
    return FactStore(root).read_fact(spark)
