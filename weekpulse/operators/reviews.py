"""Review deliveries: repeated copies, and sketches over reviews and check-ins."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions.time import week_key
from weekpulse.sources.zones import checkpoint_root

# The heavy-hitter summary runs in Python workers; sending this module's
# functions by value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]


def review_dedup(review: DataFrame) -> DataFrame:
    """One row per ``review_id``; copies are identical, so any copy is the row.

    ``dropDuplicates`` is an aggregation on the id, combined map-side, so a
    repeated id costs one row per input partition in the shuffle.
    """
    return review.dropDuplicates(["review_id"])


def duplicate_reviews_report(review: DataFrame) -> DataFrame:
    """Review ids delivered more than once, with the number of copies."""
    return (
        review.groupBy("review_id")
        .agg(F.first("business_id").alias("business_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def rating_restatements(deliveries: DataFrame, open_days: int = 30) -> DataFrame:
    """Weekly ratings as first reported and as they stand now, where reviews came too late for the first report.

    ``deliveries`` has two times for every review: ``written`` and ``arrived``.
    A week (Monday to Sunday) is reported ``open_days`` days after it ends; a
    review that arrives at that moment or later is late.  Rows
    ``business_id, week, late_reviews, first_stars, final_stars`` for every
    week with a late review; a rating is null while no review has stars.

    Both ratings come from one aggregation that combines map-side, so a
    business with many reviews costs one row per week and task.
    """
    reported = F.date_add(F.next_day("written", "Mon"), open_days).cast("timestamp_ntz")
    late = F.col("arrived") >= reported
    return (
        deliveries.withColumn("late", late)
        .groupBy("business_id", week_key("written").alias("week"))
        .agg(
            F.count_if("late").alias("late_reviews"),
            F.round(F.avg(F.when(~F.col("late"), F.col("stars"))), 1).alias("first_stars"),
            F.round(F.avg("stars"), 1).alias("final_stars"),
        )
        .where("late_reviews > 0")
    )


# Sketch size of the distinct-reviewer estimate: 2^12 buckets, about 1.6%
# relative error; small sets are kept as exact lists inside the sketch.
HLL_LG_K = 12


def approx_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Per business and week: exact review rows and an HLL estimate of distinct reviewers."""
    return reviews.groupBy("business_id", "week").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("reviewers"),
    )


def rating_median_by_tag(reviews: DataFrame, tags: DataFrame) -> DataFrame:
    """Median stars of each tag's reviews, from a histogram instead of sorted reviews.

    Reviews are first counted per ``(business_id, stars)``: ratings take few
    values, so this histogram is small, a hot business adds only a handful of
    rows, and the join to the tags moves histogram rows, not reviews.  The
    median is the value at rank ``ceil(n / 2)`` of the tag's ``n`` reviews,
    found by a cumulative count over the tag's distinct values.
    """
    histogram = reviews.groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("n"))
    per_tag = histogram.join(tags, "business_id").groupBy("category", "stars").agg(F.sum("n").alias("n"))
    by_value = Window.partitionBy("category").orderBy("stars").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("category")
    ranked = (
        per_tag.withColumn("upto", F.sum("n").over(by_value))
        .withColumn("reviews", F.sum("n").over(whole))
        .where(F.col("upto") >= F.ceil(F.col("reviews") / 2))
    )
    return ranked.groupBy("category").agg(
        F.first("reviews").cast("long").alias("reviews"), F.min("stars").alias("median_stars")
    )


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Keep the ``k`` largest counters after subtracting the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    top = counts.nlargest(k + 1)
    floor = top.iloc[-1]
    kept = top.iloc[:k] - floor
    return kept[kept > 0]


def heavy_hitter_summaries(keys: DataFrame, key: str, k: int) -> DataFrame:
    """A Misra-Gries summary of ``key`` per input partition, in one pass.

    Each task keeps at most ``k`` counters whatever the number of distinct
    keys, and also reports the number of items it saw (under a null key).
    Each counter undercounts by at most the task's items divided by ``k + 1``.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            counts = batch[key].value_counts()
            summary = _misra_gries(summary.add(counts, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({key: summary.index.astype(object), "count": summary.values.astype("int64")})
        total = pd.DataFrame({key: [None], "count": [seen]})
        yield pd.concat([out, total], ignore_index=True)

    return keys.where(F.col(key).isNotNull()).select(key).mapInPandas(summarise, f"{key} string, count long")


def heavy_hitters(
    keys: DataFrame, key: str, share: float = 0.01, error: float = 0.0025, out: str = "approx_count"
) -> DataFrame:
    """Keys holding at least ``share`` of all items, with counts within ``error`` of the total.

    Per-partition summaries with ``k = ceil(1 / error)`` counters are summed;
    the sum undercounts each key by at most ``error * N``.  A key is reported
    when its estimate reaches ``(share - error) * N``, so every key with a
    true share of ``share`` is listed and none below ``share - 2 * error``.
    The merged summaries (at most ``k`` rows per input partition) are
    checkpointed after the one pass over the input; the total ``N`` is then
    read from them as a scalar subquery.
    """
    k = math.ceil(1 / error)
    checkpoint_root(keys.sparkSession)
    merged = heavy_hitter_summaries(keys, key, k).groupBy(key).agg(F.sum("count").alias("count")).checkpoint()
    total = merged.where(F.col(key).isNull()).select(F.col("count").cast("double"))
    return merged.where(
        F.col(key).isNotNull() & (F.col("count") >= F.lit(share - error) * total.scalar())
    ).select(key, F.col("count").alias(out))
