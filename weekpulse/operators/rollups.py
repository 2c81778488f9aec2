"""Roll-ups of the weekly fact by category, state, name and business.

Every roll-up is a grouping whose partial aggregation runs map-side, so a hot
category or chain sends one row per group and input partition across the
shuffle.  Windows run only over already aggregated rows (one per group and
week) and top-k lists are cut per salted sub-group before the final cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups per group for the first cut of a top-k list.
TOP_K_SALT = 64


def fact_orphans(fact: DataFrame, business: DataFrame) -> DataFrame:
    """Fact rows whose business_id has no business row."""
    return fact.join(business.select("business_id"), "business_id", "left_anti").select(
        "business_id", "week", "checkin_count", "average_stars"
    )


def inactive_businesses(business: DataFrame, fact: DataFrame) -> DataFrame:
    """Business rows without any fact row."""
    return business.join(fact.select("business_id"), "business_id", "left_anti").select(
        "business_id", "name", "state"
    )


def _weekly_by(fact: DataFrame, group: Column | str) -> DataFrame:
    return fact.groupBy(group, "week").agg(
        F.count(F.lit(1)).alias("businesses"), F.sum("checkin_count").cast("long").alias("checkin_count")
    )


def category_weekly_activity(fact: DataFrame) -> DataFrame:
    """Per tag and week: member businesses, check-ins, and the tag's running total."""
    tagged = fact.select(F.explode(F.array_distinct("categories")).alias("category"), "week", "checkin_count")
    weekly = _weekly_by(tagged, "category")
    upto = Window.partitionBy("category").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("checkin_count_trend", F.sum("checkin_count").over(upto).cast("long"))


def state_weekly_activity(fact: DataFrame) -> DataFrame:
    """Per state and week (null state is one group): businesses and check-ins."""
    return _weekly_by(fact, "state")


def name_weekly_activity(fact: DataFrame) -> DataFrame:
    """Per exact name and week, adding up the branches of a chain."""
    return _weekly_by(fact.where(F.col("name").isNotNull()), "name")


def category_name_counts(bridge: DataFrame) -> DataFrame:
    """Per tag: distinct non-null names and businesses (bridge rows are distinct per business)."""
    return bridge.groupBy("category").agg(
        F.countDistinct("name").alias("names"), F.count(F.lit(1)).alias("businesses")
    )


def business_activity_summary(totals: DataFrame) -> DataFrame:
    """Lifetime figures per business from the weekly totals (one row per fact row)."""
    return totals.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("checkin_count").cast("long").alias("total_checkins"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.sum("reviews").cast("long").alias("reviews"),
        F.try_divide(F.sum("stars_sum"), F.sum("stars_n")).alias("mean_stars"),
    )


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, salt_column: str) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, exactly, with a ``rank`` column.

    A first cut keeps ``k`` rows per (group, salt) sub-group, so a group that
    holds a large share of all rows is ranked in many tasks; the final cut
    ranks at most ``k * TOP_K_SALT`` rows per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_column), F.lit(TOP_K_SALT)))
    first = Window.partitionBy(group, "_salt").orderBy(*order)
    cut = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(group).orderBy(*order)
    return cut.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def top_businesses_per_category(bridge: DataFrame, fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses of each tag with the most check-ins; ties to the smaller id."""
    totals = fact.groupBy("business_id").agg(F.sum("checkin_count").cast("long").alias("total_checkins"))
    ranked = top_k_per_group(
        bridge.join(totals, "business_id"),
        "category",
        [F.col("total_checkins").desc(), F.col("business_id").asc()],
        k,
        "business_id",
    )
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "business_id", "name", "total_checkins")


def peak_week_per_business(weekly_counts: DataFrame) -> DataFrame:
    """Each business's week with the most check-ins; ties go to the smallest key.

    A single aggregation of ``max(struct(count, -week))``: no window, so a
    business with many weeks needs no sort of its rows.
    """
    best = weekly_counts.groupBy("business_id").agg(
        F.max(F.struct(F.col("checkin_count"), (-F.col("week")).alias("neg_week"))).alias("best")
    )
    return best.select(
        "business_id", (-F.col("best.neg_week")).cast("int").alias("week"), F.col("best.checkin_count").alias("checkin_count")
    )
