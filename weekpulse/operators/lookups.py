"""Drill-down from category to business name to weekly series.

A dashboard lists categories, then the names in one category, then the
weekly series of one name with a running total of check-ins.  Selection is by
name, so all branches of a chain form one series.  The running total is
ordered by ``(week, business_id)``, which makes it repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions.time import ISO, iso_week_end, iso_week_label, week_end, week_key, week_label

TREND = "checkin_count_trend"
# Rows that a task sorts at a time when all series are worked out at once.
TASK_ROWS = 1_000_000


def select_name_category(fact: DataFrame, name: str, category: str) -> DataFrame:
    """Fact rows of one exact name whose categories list holds ``category`` as an element.

    Rows with null name or null categories are not selected.  The name
    equality reaches the Parquet scan as a pushed filter.
    """
    return fact.where((F.col("name") == F.lit(name)) & F.array_contains("categories", F.lit(category)))


def prefix_total(df: DataFrame, group: list[str], value: str = "checkin_count", name: str = TREND, tasks: int | None = None) -> DataFrame:
    """Running total of ``value`` within ``group`` in ``(week, business_id)`` order.

    Computed in three levels so that no task holds a whole group: rows are
    shuffled once, by group, week and first character of ``business_id``
    (ordered ranges of ids), and accumulated by ``business_id`` within each
    range.  The range totals taken from the same partitions are accumulated
    over the ranges of a week, and week totals over the group's weeks; those
    small tables give each range its offset.  The rows are dealt to ``tasks``
    tasks, or as the session is set.
    """
    deal = lambda rows, keys: rows.repartition(tasks, *keys) if tasks else rows
    week_key = [*group, "week"]
    range_key = [*week_key, "_range"]
    within = Window.partitionBy(*range_key).orderBy("business_id").rowsBetween(Window.unboundedPreceding, 0)
    whole_range = Window.partitionBy(*range_key)
    rows = (
        deal(df.withColumn("_range", F.substring("business_id", 1, 1)), range_key)
        .withColumn("_within", F.sum(value).over(within))
        .withColumn("_range_total", F.sum(value).over(whole_range))
    )
    per_range = rows.groupBy(*range_key).agg(F.first("_range_total").alias("_range_total"))
    # Where most groups have one business, there are about as many ranges as rows.
    per_range = deal(per_range, week_key)
    per_week = deal(per_range.groupBy(*week_key).agg(F.sum("_range_total").alias("_week_total")), group)
    earlier_weeks = Window.partitionBy(*group).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    earlier_ranges = Window.partitionBy(*week_key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        per_range.withColumn("_before_range", F.coalesce(F.sum("_range_total").over(earlier_ranges), F.lit(0)))
        .join(per_week.withColumn("_before_week", F.coalesce(F.sum("_week_total").over(earlier_weeks), F.lit(0))), week_key)
        .select(*range_key, (F.col("_before_week") + F.col("_before_range")).alias("_offset"))
    )
    return (
        rows.join(offsets, range_key)
        .withColumn(name, (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_range", "_offset", "_within", "_range_total")
    )


def business_series(fact: DataFrame, name: str, category: str) -> DataFrame:
    """All fact columns of one name and category plus the running check-in total."""
    selected = select_name_category(fact, name, category)
    return prefix_total(selected, ["name"]).select(*fact.columns, TREND)


def chart_series(series: DataFrame, iso: bool = False) -> DataFrame:
    """Chart data: each week's chart date and label with the three plotted values.

    On calendar keys the date is the Sunday of week ``w`` counted from the
    first Monday of the year, labelled by Sunday-based week number.  On ISO
    keys it is the Sunday ending the ISO week, labelled with the ISO key.
    """
    end = iso_week_end("week") if iso else week_end("week")
    series = series.withColumn("week_end", end)
    label = iso_week_label("week") if iso else week_label("week_end")
    return series.select(
        "business_id", "week", "week_end", label.alias("week_label"), "checkin_count", TREND, "average_stars"
    )


def names_in_category(bridge: DataFrame, category: str) -> DataFrame:
    """Distinct names in one exact category tag; a chain appears once."""
    return bridge.where(F.col("category") == F.lit(category)).select("name").distinct()


def running_totals_all(fact: DataFrame) -> DataFrame:
    """The drill-down series of every (name, category) pair at once.

    Each fact row with a name joins the series of each distinct tag in its
    list; those are exactly the bridge's pairs, so no join with the bridge is
    needed.
    """
    tagged = fact.where(F.col("name").isNotNull()).select(
        "name", F.explode(F.array_distinct("categories")).alias("category"), "business_id", "week", "checkin_count"
    )
    tasks = -(-tagged.count() // TASK_ROWS)
    usual = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return prefix_total(tagged, ["name", "category"], tasks=tasks if tasks > usual else None).select(
        "name", "category", "business_id", "week", "checkin_count", TREND
    )


def fact_preview(fact: DataFrame, rows: int = 20) -> DataFrame:
    """The first rows of the fact in ``(business_id, week)`` order (a distributed top-k)."""
    return fact.orderBy("business_id", "week").limit(rows)


def week_key_map(days: DataFrame) -> DataFrame:
    """For each distinct ``day``: both week keys, the chart date and its label."""
    keyed = days.select("day").distinct().select(
        "day", week_key("day").alias("week"), week_key("day", ISO).alias("iso_week")
    )
    keyed = keyed.withColumn("week_end", week_end("week"))
    return keyed.withColumn("week_label", week_label("week_end"))
