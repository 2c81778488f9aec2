"""Weekly time series per business: counts, mean ratings, merge and forward fill.

The series is sparse: a (business, week) row exists only when that week has a
check-in or a review.  Ratings are the week's own mean, rounded to one decimal
(halves away from zero) before they are carried forward.

Plan shape.  Check-ins and reviews are projected to one common row shape,
unioned and aggregated once on ``(business_id, week)``; Spark's partial
aggregation combines them map-side, so only one row per key and input
partition crosses the shuffle, however hot a business is.  The forward fill
then shuffles the weekly rows (at most ~53 per business and year) by
``business_id``.  This is two exchanges, against three for the outer join of
two separate aggregates, and neither exchange carries raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["business_id", "week"]


def weekly_event_count(events: DataFrame) -> DataFrame:
    """Check-ins per business and week: ``business_id, week, checkin_count``."""
    return events.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("checkin_count"))


def weekly_mean_rating(reviews: DataFrame) -> DataFrame:
    """Mean stars per business and week, rounded to one decimal; null if all stars are null."""
    return reviews.groupBy(*KEYS).agg(F.round(F.avg("stars"), 1).alias("average_stars"))


def weekly_totals(checkins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Additive weekly totals of both event kinds in one aggregation.

    Columns ``business_id, week, checkin_count, reviews, stars_sum, stars_n``.
    The totals add up across batches, which is what incremental upkeep needs.
    """
    c = checkins.select(
        *KEYS,
        F.lit(1).cast("long").alias("is_checkin"),
        F.lit(0).cast("long").alias("is_review"),
        F.lit(None).cast("double").alias("stars"),
    )
    r = reviews.select(
        *KEYS,
        F.lit(0).cast("long").alias("is_checkin"),
        F.lit(1).cast("long").alias("is_review"),
        F.col("stars").cast("double").alias("stars"),
    )
    return (
        c.unionByName(r)
        .groupBy(*KEYS)
        .agg(
            F.sum("is_checkin").alias("checkin_count"),
            F.sum("is_review").alias("reviews"),
            F.sum("stars").alias("stars_sum"),
            F.count("stars").alias("stars_n"),
        )
    )


def add_totals(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sum two sets of weekly totals key by key."""
    cols = ["checkin_count", "reviews", "stars_sum", "stars_n"]
    return (
        a.select(*KEYS, *cols)
        .unionByName(b.select(*KEYS, *cols))
        .groupBy(*KEYS)
        .agg(*[F.sum(c).alias(c) for c in cols])
    )


def rounded_mean(totals: DataFrame) -> Column:
    """The week's own mean rating from its totals, rounded to one decimal."""
    return F.round(F.try_divide(F.col("stars_sum"), F.col("stars_n")), 1)


def forward_fill(df: DataFrame, value: str, partition: str | list[str], order: str) -> DataFrame:
    """Replace nulls in ``value`` with the last non-null value earlier in ``order``.

    The fill never crosses ``partition`` and has no age limit.
    """
    window = (
        Window.partitionBy(partition)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(value, F.last(value, ignorenulls=True).over(window))


def carry_ratings(weekly: DataFrame, default_rating: float = 0.0, earlier: DataFrame | None = None) -> DataFrame:
    """Forward-fill ``average_stars`` per business by week key, then default the rest.

    The default is applied after the fill, so ``0.0`` means "no review yet".
    ``earlier`` has the ``average_stars`` of businesses before their first week here.
    """
    filled = forward_fill(weekly, "average_stars", "business_id", "week")
    if earlier is not None:
        carried = earlier.select("business_id", F.col("average_stars").alias("_carried"))
        filled = filled.join(carried, "business_id", "left").withColumn("average_stars", F.coalesce("average_stars", "_carried")).drop("_carried")
    return filled.fillna({"checkin_count": 0, "average_stars": default_rating})


def weekly_series(checkins: DataFrame, reviews: DataFrame, default_rating: float = 0.0) -> DataFrame:
    """The merged weekly series: ``business_id, week, checkin_count, average_stars``."""
    totals = weekly_totals(checkins, reviews)
    return series_from_totals(totals, default_rating)


def series_from_totals(totals: DataFrame, default_rating: float = 0.0, earlier: DataFrame | None = None) -> DataFrame:
    weekly = totals.select(*KEYS, "checkin_count", rounded_mean(totals).alias("average_stars"))
    return carry_ratings(weekly, default_rating, earlier)


def merge_weekly_series(counts: DataFrame, ratings: DataFrame, default_rating: float = 0.0) -> DataFrame:
    """Merge separately computed weekly counts and ratings with a full outer join.

    For callers that already hold both aggregates; building from events,
    :func:`weekly_series` plans one exchange fewer.
    """
    merged = counts.select(*KEYS, "checkin_count").join(ratings.select(*KEYS, "average_stars"), KEYS, "full")
    return carry_ratings(merged, default_rating).select(*KEYS, "checkin_count", "average_stars")


def running_total(df: DataFrame, value: str, partition: list[str], order: list[str], name: str) -> DataFrame:
    """Cumulative sum of ``value`` within ``partition`` in ``order`` (a row frame)."""
    window = (
        Window.partitionBy(*partition)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(name, F.sum(value).over(window))


def rating_staleness(totals: DataFrame, default_rating: float = 0.0) -> DataFrame:
    """Where each carried rating came from and for how many rows it has been carried.

    ``rating_week`` is the latest key at or before the row's week with its own
    mean; ``rows_carried`` counts the business's rows after ``rating_week`` up
    to this one.  Both are null when the rating is the default.
    """
    weekly = totals.select(*KEYS, "checkin_count", rounded_mean(totals).alias("own"))
    upto = Window.partitionBy("business_id").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    by_week = Window.partitionBy("business_id").orderBy("week")
    rated = (
        weekly.withColumn("position", F.row_number().over(by_week))
        .withColumn("rated_position", F.last(F.when(F.col("own").isNotNull(), F.col("position")), True).over(upto))
        .withColumn("rating_week", F.last(F.when(F.col("own").isNotNull(), F.col("week")), True).over(upto))
        .withColumn("average_stars", F.last("own", True).over(upto))
    )
    return rated.select(
        *KEYS,
        "checkin_count",
        F.coalesce("average_stars", F.lit(default_rating)).alias("average_stars"),
        "rating_week",
        (F.col("position") - F.col("rated_position")).cast("long").alias("rows_carried"),
    )
