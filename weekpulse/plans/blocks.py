"""The single steps of the weekly jobs, each as a query over the whole tables.

Each function runs one building block of the fact on its real input, so the
block can be checked on its own: scans and sinks, the list split, week keys,
rounding, the outer join of the two weekly aggregates, default filling,
forward fill, the dimension join, filters, sorting and running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpulse.functions.text import split_list
from weekpulse.functions.time import ISO, week_end, week_key, week_label
from weekpulse.operators import dimensions as D
from weekpulse.operators import events as E
from weekpulse.operators import lookups as L
from weekpulse.operators import series as S
from weekpulse.plans import sql_parts as Q
from weekpulse.plans.activity import FACT_COLUMNS, build_bridge, build_fact, build_series, materialized, run_categories, run_weekly_activity
from weekpulse.plans.drilldown import CATEGORY
from weekpulse.sources.serving import read_fact
from weekpulse.sources.tables import BUSINESS, CHECKIN, REVIEW, REVIEWER, TIP, Tables, read_table
from weekpulse.sources.zones import FACT, Zones, checkpoint_root, has_committed_data, work_root

# ---------------------------------------------------------------------------
# Scans and sinks
# ---------------------------------------------------------------------------


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The review table as the Parquet reader returns it."""
    return read_table(spark, folder, REVIEW)


PARQUET_SCAN_SQL = "SELECT * FROM review"


def parquet_sink(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Write the review table to the cleaned zone, replacing it, and read it back."""
    path = Zones(out_root or work_root(spark)).cleaned("review_copy")
    read_table(spark, folder, REVIEW).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


PARQUET_SINK_SQL = PARQUET_SCAN_SQL

ZONE_DATASETS = [BUSINESS, CHECKIN, REVIEW, REVIEWER, TIP]


def zone_io(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Round-trip every source table through the raw zone by name; rows per dataset."""
    zones = Zones(out_root or work_root(spark))
    counts = None
    for name in ZONE_DATASETS:
        read_table(spark, folder, name).write.mode("overwrite").parquet(zones.raw(name))
        c = spark.read.parquet(zones.raw(name)).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


ZONE_IO_SQL = " UNION ALL ".join(f"SELECT '{n}' AS dataset, count(*) AS rows FROM {n}" for n in ZONE_DATASETS)


def stats_scan(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The weekly fact under ``out_root`` as last stored; it is built only if there is none yet."""
    root = out_root or work_root(spark)
    path = Zones(root).aggregated(FACT)
    if not has_committed_data(spark, path):
        run_weekly_activity(spark, Tables(spark, folder), root)
    return read_fact(spark, path)


STATS_SCAN_SQL = f"WITH {Q.fact_ctes()} SELECT * FROM fact"


# ---------------------------------------------------------------------------
# Column functions over their real inputs
# ---------------------------------------------------------------------------


def split_list_query(spark: SparkSession, folder: str) -> DataFrame:
    """The three packed list columns split: categories, check-in times and friends."""
    t = Tables(spark, folder)
    return (
        t.business.select(F.lit("business").alias("dataset"), F.col("business_id").alias("id"), split_list("categories").alias("items"))
        .unionByName(t.checkin.select(F.lit("checkin").alias("dataset"), F.col("business_id").alias("id"), split_list("date").alias("items")))
        .unionByName(t.reviewer.select(F.lit("user").alias("dataset"), F.col("user_id").alias("id"), split_list("friends").alias("items")))
    )


SPLIT_LIST_SQL = f"""SELECT 'business' AS dataset, business_id AS id, {Q.split('categories')} AS items FROM business
UNION ALL SELECT 'checkin', business_id, {Q.split('date')} FROM checkin
UNION ALL SELECT 'user', user_id, {Q.split('friends')} FROM reviewer"""


def explode_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every packed check-in text, valid or not."""
    return E.checkin_pieces(read_table(spark, folder, CHECKIN))


EXPLODE_LIST_SQL = f"SELECT business_id, unnest({Q.split('date')}) AS piece FROM checkin WHERE date IS NOT NULL"


def distinct_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Each business's category list without repeats, in first-seen order."""
    business = read_table(spark, folder, BUSINESS)
    return business.select("business_id", F.array_distinct(split_list("categories")).alias("categories"))


DISTINCT_ELEMENTS_SQL = f"""SELECT business_id,
       list_filter({Q.split('categories')}, lambda x, i: list_position({Q.split('categories')}, x) = i) AS categories
FROM business"""


def week_key_query(spark: SparkSession, folder: str) -> DataFrame:
    """Both week keys of every valid check-in and review time."""
    t = Tables(spark, folder)
    times = (
        E.checkin_events(t.checkin).select(F.lit("checkin").alias("source"), "business_id", F.col("checkin_time").alias("event_time"))
        .unionByName(E.review_events(t.review).select(F.lit("review").alias("source"), "business_id", F.col("review_time").alias("event_time")))
    )
    return times.select("source", "business_id", "event_time", week_key("event_time").alias("week"), week_key("event_time", ISO).alias("iso_week"))


WEEK_KEY_SQL = f"""WITH {Q.event_ctes()}
SELECT 'checkin' AS source, business_id, checkin_time AS event_time, {Q.week('checkin_time')} AS week,
       {Q.week('checkin_time', 'iso')} AS iso_week FROM checkins
UNION ALL
SELECT 'review', business_id, review_time, {Q.week('review_time')}, {Q.week('review_time', 'iso')} FROM reviews"""


def round_half_up(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's unrounded mean rating beside its one-decimal rounding."""
    reviews = E.review_events(read_table(spark, folder, REVIEW))
    means = reviews.groupBy("business_id", "week").agg(F.avg("stars").alias("mean_stars"))
    return means.withColumn("rounded_stars", F.round("mean_stars", 1))


ROUND_HALF_UP_SQL = f"""WITH {Q.event_ctes()}
SELECT business_id, week, avg(stars) AS mean_stars, round(avg(stars), 1) AS rounded_stars
FROM reviews GROUP BY business_id, week"""


def week_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each week key of the series with its chart date."""
    keys = build_series(Tables(spark, folder)).select("week").distinct()
    return keys.select("week", week_end("week").alias("week_end"))


_WEEK_END_SQL = (
    "CAST(make_date(CAST(week // 100 AS INTEGER), 1, 1)"
    " + CAST((8 - isodow(make_date(CAST(week // 100 AS INTEGER), 1, 1))) % 7 AS INTEGER)"
    " + CAST(7 * (week % 100) - 1 AS INTEGER) AS DATE)"
)

WEEK_TO_DATE_SQL = f"WITH {Q.series_ctes()} SELECT DISTINCT week, {_WEEK_END_SQL} AS week_end FROM series"


def week_label_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each chart date of the series with its Sunday-based week label."""
    dates = week_to_date(spark, folder).select("week_end").distinct()
    return dates.select("week_end", week_label("week_end").alias("week_label"))


WEEK_LABEL_SQL = f"""WITH {Q.series_ctes()}, d AS (SELECT DISTINCT {_WEEK_END_SQL} AS week_end FROM series)
SELECT week_end, strftime(week_end, '%Y-%U') AS week_label FROM d"""


# ---------------------------------------------------------------------------
# The steps of the merge
# ---------------------------------------------------------------------------


def _aggregates(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, folder)
    return S.weekly_event_count(E.checkin_events(t.checkin)), S.weekly_mean_rating(E.review_events(t.review))


def weekly_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly counts and ratings joined on (business_id, week), nulls where a side is missing."""
    counts, ratings = _aggregates(spark, folder)
    return counts.join(ratings, S.KEYS, "full").select(*S.KEYS, "checkin_count", "average_stars")


# The two weekly aggregates joined on (business_id, week), before any default or fill.
_JOINED = f"""WITH {Q.series_ctes()},
joined AS (
    SELECT coalesce(c.business_id, r.business_id) AS business_id, coalesce(c.week, r.week) AS week,
           c.checkin_count, r.average_stars
    FROM counts c FULL OUTER JOIN ratings r ON c.business_id = r.business_id AND c.week = r.week
)"""

WEEKLY_OUTER_JOIN_SQL = f"{_JOINED} SELECT business_id, week, checkin_count, average_stars FROM joined"


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """The joined weeks with missing counts as 0 and missing ratings as 0.0, without carrying."""
    return weekly_outer_join(spark, folder).fillna({"checkin_count": 0, "average_stars": 0.0})


FILL_DEFAULTS_SQL = f"""{_JOINED}
SELECT business_id, week, coalesce(checkin_count, 0) AS checkin_count, coalesce(average_stars, 0.0) AS average_stars
FROM joined"""


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The joined weeks with each missing rating replaced by the business's last earlier one."""
    joined = weekly_outer_join(spark, folder)
    return S.forward_fill(joined, "average_stars", "business_id", "week")


FORWARD_FILL_SQL = f"""{_JOINED}
SELECT business_id, week, checkin_count,
       last_value(average_stars IGNORE NULLS) OVER (PARTITION BY business_id ORDER BY week
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS average_stars
FROM joined"""


def dimension_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """The merged series with name, state and categories; rows without a business keep nulls."""
    t = Tables(spark, folder)
    return D.enrich(build_series(t), t.business).select(*FACT_COLUMNS)


DIMENSION_LEFT_JOIN_SQL = f"WITH {Q.fact_ctes()} SELECT * FROM fact"


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The fact's key and measures under new names, with a derived column."""
    fact = build_fact(Tables(spark, folder))
    return fact.select(
        "business_id",
        "week",
        F.col("checkin_count").alias("checkins"),
        F.col("average_stars").alias("rating"),
        (F.col("week") / 100).cast("int").alias("year"),
    )


PROJECT_COLUMNS_SQL = f"""WITH {Q.fact_ctes()}
SELECT business_id, week, checkin_count AS checkins, average_stars AS rating, CAST(week // 100 AS INTEGER) AS year FROM fact"""


def filter_equals(spark: SparkSession, folder: str, category: str = CATEGORY) -> DataFrame:
    """Bridge rows whose category equals the value exactly."""
    return build_bridge(Tables(spark, folder)).where(F.col("category") == F.lit(category))


FILTER_EQUALS_SQL = f"WITH {Q.bridge_ctes()} SELECT business_id, name, category FROM bridge WHERE category = '{CATEGORY}'"


def filter_has_tag(spark: SparkSession, folder: str, category: str = CATEGORY) -> DataFrame:
    """Fact rows whose categories list holds the value as a whole element."""
    return build_fact(Tables(spark, folder)).where(F.array_contains("categories", F.lit(category)))


FILTER_HAS_TAG_SQL = f"WITH {Q.fact_ctes()} SELECT * FROM fact WHERE list_contains(categories, '{CATEGORY}')"


def list_categories(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The stored category catalog, as the drill-down lists it."""
    _, catalog = run_categories(spark, Tables(spark, folder), out_root or work_root(spark))
    return spark.read.parquet(catalog).select("category").distinct()


LIST_CATEGORIES_SQL = f"WITH {Q.bridge_ctes()} SELECT DISTINCT category FROM bridge"


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative check-ins of every business name over its fact rows in (week, business_id) order."""
    fact = build_fact(Tables(spark, folder)).where(F.col("name").isNotNull())
    totals = L.prefix_total(materialized(fact.select("name", "business_id", "week", "checkin_count")), ["name"])
    return totals.select("name", "business_id", "week", "checkin_count", L.TREND)


RUNNING_TOTAL_SQL = f"""WITH {Q.fact_ctes()}
SELECT name, business_id, week, checkin_count,
       CAST(sum(checkin_count) OVER (PARTITION BY name ORDER BY week, business_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS checkin_count_trend
FROM fact WHERE name IS NOT NULL"""


def multi_key_sort(spark: SparkSession, folder: str) -> DataFrame:
    """The fact in its stated order with each row's 1-based ``position``."""
    fact = build_fact(Tables(spark, folder))
    order = [F.col("business_id").asc(), F.col("week").asc(), F.col("average_stars").desc(), F.col("checkin_count").desc()]
    return with_position(fact, order)


MULTI_KEY_SORT_SQL = f"""WITH {Q.fact_ctes()}
SELECT *, row_number() OVER (ORDER BY business_id, week, average_stars DESC, checkin_count DESC) AS position FROM fact"""


def with_position(df: DataFrame, order: list) -> DataFrame:
    """Sort ``df`` and number its rows 1, 2, ... in that order, without a single-task window.

    The sort range-partitions the rows; the sorted rows are checkpointed so
    both uses below see the same partitions.  Each partition numbers its own
    rows, and its offset is the number of rows in earlier partitions, taken
    from a table with one row per partition.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the partition count bounds this window.
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = sorted_rows.withColumn("_rn", F.row_number().over(within))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_part", "_offset", "_rn")
    )
