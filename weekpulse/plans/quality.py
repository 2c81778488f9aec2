"""Reports on the state of the raw datasets, before anything is aggregated from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.functions.text import split_list, split_pieces
from weekpulse.functions.time import parse_time
from weekpulse.operators import quality as Ql
from weekpulse.operators.spelling import spelling_variants as variants
from weekpulse.plans import sql_parts as Q
from weekpulse.sources.tables import Tables
from weekpulse.sources.zones import stored


def dataset_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows of each dataset break each rule; a rule that nothing breaks has a row too."""
    t = Tables(spark, folder)
    no_time = parse_time("date").isNull()
    no_times = ~F.coalesce(F.exists(split_pieces("date"), lambda p: parse_time(p).isNotNull()), F.lit(False))
    own = [
        Ql.broken_rules("business", t.business, {c: F.col(c).isNull() for c in Ql.RULES["business"]}),
        Ql.broken_rules("checkin", t.checkin, {"date": no_times}),
        Ql.broken_rules("review", t.review, {"date": no_time, "stars": F.col("stars").isNull()}),
        Ql.broken_rules("tip", t.tip, {"date": no_time}),
        Ql.broken_rules("reviewer", t.reviewer, {}),
    ]
    members = t.reviewer.select("user_id").distinct()
    # Rows are numbered before their lists are unpacked, not after.
    friends = t.reviewer.withColumn("row", F.monotonically_increasing_id()).select("row", F.explode(split_pieces("friends")).alias("friend"))
    unknown = stored(friends.where("friend NOT IN ('', 'None')").join(members.toDF("friend"), "friend", "left_anti").select("row").distinct(), "unknown-friends")
    businesses = Ql.references("business", {"checkin": t.checkin, "review": t.review, "tip": t.tip}, "business_id")
    related = [
        Ql.unresolved(businesses, t.business.select("business_id").distinct()),
        Ql.unresolved(Ql.references("member", {"review": t.review, "tip": t.tip}, "user_id"), members),
        unknown.agg(F.count(F.lit(1)).alias("failed")).select(F.lit("reviewer").alias("dataset"), F.lit("friends").alias("rule"), "failed"),
        Ql.repeats("checkin", t.checkin, "business_id"),
        Ql.repeats("review", t.review, "review_id"),
        Ql.repeats("tip", t.tip, *t.tip.columns),
    ]
    # Stored as a whole, so that asking for totals and failures does not count twice.
    counted = own[0]
    for part in [*own[1:], *related]:
        counted = counted.unionByName(part)
    return Ql.quality_report([stored(counted, "quality-counts")])


_NO_TIME = f"count(*) FILTER (WHERE {Q.parse('date')} IS NULL)"
_TIMES = f"list_filter({Q.pieces('date')}, lambda p: {Q.parse('p')} IS NOT NULL)"
_LISTED = f"SELECT user_id, unnest({Q.pieces('friends')}) AS friend FROM reviewer"


def _reference_sql(dataset: str, rule: str) -> str:
    table, key = {"business": ("business", "business_id"), "member": ("reviewer", "user_id")}[rule]
    return f"SELECT '{dataset}', '{rule}', count(*), count(*) FILTER (WHERE {key} IS NULL OR {key} NOT IN (SELECT {key} FROM {table})) FROM {dataset}"


DATASET_QUALITY_REPORT_SQL = " UNION ALL ".join([
    "SELECT 'business' AS dataset, 'name' AS rule, count(*) AS rows, count(*) - count(name) AS failed FROM business",
    "SELECT 'business', 'state', count(*), count(*) - count(state) FROM business",
    "SELECT 'business', 'categories', count(*), count(*) - count(categories) FROM business",
    f"SELECT 'checkin', 'date', count(*), count(*) FILTER (WHERE date IS NULL OR len({_TIMES}) = 0) FROM checkin",
    f"SELECT 'review', 'date', count(*), {_NO_TIME} FROM review",
    "SELECT 'review', 'stars', count(*), count(*) - count(stars) FROM review",
    f"SELECT 'tip', 'date', count(*), {_NO_TIME} FROM tip",
    f"""SELECT 'reviewer', 'friends', (SELECT count(*) FROM reviewer), count(DISTINCT user_id) FROM ({_LISTED})
    WHERE friend NOT IN ('', 'None') AND friend NOT IN (SELECT user_id FROM reviewer)""",
    *[_reference_sql(d, "business") for d in ("checkin", "review", "tip")],
    *[_reference_sql(d, "member") for d in ("review", "tip")],
    "SELECT 'checkin', 'repeat', count(*), count(*) - count(DISTINCT business_id) FROM checkin",
    "SELECT 'review', 'repeat', count(*), count(*) - count(DISTINCT review_id) FROM review",
    "SELECT 'tip', 'repeat', (SELECT count(*) FROM tip), (SELECT count(*) FROM tip) - count(*) FROM (SELECT DISTINCT * FROM tip)",
])


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Business names and category tags that are written in several ways, with one proposed spelling."""
    business = Tables(spark, folder).business
    names = business.where("name IS NOT NULL").select(F.lit("name").alias("kind"), F.col("name").alias("spelling"))
    tags = business.select(F.lit("category").alias("kind"), F.explode(F.array_distinct(split_list("categories"))).alias("spelling"))
    return variants(names.unionByName(tags))


SPELLING_VARIANTS_SQL = f"""WITH used AS (
    SELECT 'name' AS kind, name AS spelling, business_id FROM business WHERE name IS NOT NULL
    UNION SELECT 'category', unnest({Q.split('categories')}), business_id FROM business
),
counted AS (
    SELECT kind, spelling, lower(trim(regexp_replace(spelling, '[ \t]+', ' ', 'g'), ' ')) AS key, count(*) AS businesses
    FROM used GROUP BY kind, spelling
)
SELECT kind, spelling,
       first_value(spelling) OVER (PARTITION BY kind, key ORDER BY businesses DESC, spelling) AS standard, businesses
FROM counted WHERE key <> '' QUALIFY count(*) OVER (PARTITION BY kind, key) > 1"""
