"""Roll-up queries over the weekly fact (orphans, inactive businesses, group totals) and tips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.functions.time import parse_time, week_key
from weekpulse.operators import rollups as R
from weekpulse.operators import series as S
from weekpulse.operators.events import checkin_events
from weekpulse.plans import sql_parts as Q
from weekpulse.operators import dimensions as D
from weekpulse.plans.activity import build_bridge, build_fact, build_series, build_totals, materialized
from weekpulse.sources.tables import Tables


def fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.fact_orphans(build_series(t), t.business)


FACT_ORPHANS_SQL = f"""WITH {Q.fact_ctes()}
SELECT business_id, week, checkin_count, average_stars FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM business b WHERE b.business_id = f.business_id)"""


def inactive_businesses(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.inactive_businesses(t.business, build_totals(t))


INACTIVE_BUSINESSES_SQL = f"""WITH {Q.fact_ctes()}
SELECT business_id, name, state FROM business b
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.business_id = b.business_id)"""


def category_weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_weekly_activity(build_fact(Tables(spark, folder)))


CATEGORY_WEEKLY_ACTIVITY_SQL = f"""WITH {Q.fact_ctes()},
tagged AS (SELECT DISTINCT business_id, week, checkin_count, category
           FROM (SELECT business_id, week, checkin_count, unnest(categories) AS category FROM fact)),
weekly AS (SELECT category, week, count(*) AS businesses, CAST(sum(checkin_count) AS BIGINT) AS checkin_count
           FROM tagged GROUP BY category, week)
SELECT category, week, businesses, checkin_count,
       CAST(sum(checkin_count) OVER (PARTITION BY category ORDER BY week
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS checkin_count_trend
FROM weekly"""


def state_weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return R.state_weekly_activity(build_fact(Tables(spark, folder)))


STATE_WEEKLY_ACTIVITY_SQL = f"""WITH {Q.fact_ctes()}
SELECT state, week, count(*) AS businesses, CAST(sum(checkin_count) AS BIGINT) AS checkin_count
FROM fact GROUP BY state, week"""


def name_weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return R.name_weekly_activity(build_fact(Tables(spark, folder)))


NAME_WEEKLY_ACTIVITY_SQL = f"""WITH {Q.fact_ctes()}
SELECT name, week, count(*) AS businesses, CAST(sum(checkin_count) AS BIGINT) AS checkin_count
FROM fact WHERE name IS NOT NULL GROUP BY name, week"""


def category_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_name_counts(build_bridge(Tables(spark, folder)))


CATEGORY_NAME_COUNTS_SQL = f"""WITH {Q.bridge_ctes()}
SELECT category, count(DISTINCT name) AS names, count(DISTINCT business_id) AS businesses
FROM bridge GROUP BY category"""


def business_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.business_activity_summary(build_totals(Tables(spark, folder)))


BUSINESS_ACTIVITY_SUMMARY_SQL = f"""WITH {Q.fact_ctes()},
f AS (SELECT business_id, count(*) AS weeks, CAST(sum(checkin_count) AS BIGINT) AS total_checkins,
             min(week) AS first_week, max(week) AS last_week FROM fact GROUP BY business_id),
r AS (SELECT business_id, count(*) AS reviews, avg(stars) AS mean_stars FROM reviews GROUP BY business_id)
SELECT f.business_id, f.weeks, f.total_checkins, f.first_week, f.last_week,
       coalesce(r.reviews, 0) AS reviews, r.mean_stars
FROM f LEFT JOIN r ON f.business_id = r.business_id"""


def top_businesses_per_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    # One row per active business; the bridge and the ranking both start from it.
    totals = materialized(build_series(t).groupBy("business_id").agg(F.sum("checkin_count").alias("checkin_count")))
    return R.top_businesses_per_category(D.category_bridge(totals, t.business), totals)


TOP_BUSINESSES_PER_CATEGORY_SQL = f"""WITH {Q.bridge_ctes()},
totals AS (SELECT business_id, CAST(sum(checkin_count) AS BIGINT) AS total_checkins FROM fact GROUP BY business_id),
ranked AS (
    SELECT b.category, CAST(row_number() OVER (PARTITION BY b.category
               ORDER BY t.total_checkins DESC, b.business_id) AS INTEGER) AS rank,
           b.business_id, b.name, t.total_checkins
    FROM bridge b JOIN totals t ON b.business_id = t.business_id
)
SELECT * FROM ranked WHERE rank <= 10"""


def peak_week_per_business(spark: SparkSession, folder: str) -> DataFrame:
    counts = S.weekly_event_count(checkin_events(Tables(spark, folder).checkin))
    return R.peak_week_per_business(counts)


PEAK_WEEK_PER_BUSINESS_SQL = f"""WITH {Q.event_ctes()},
counts AS (SELECT business_id, week, count(*) AS checkin_count FROM checkins GROUP BY business_id, week),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY checkin_count DESC, week) AS r FROM counts)
SELECT business_id, week, checkin_count FROM ranked WHERE r = 1"""


def tip_weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Tips and their compliments per business and week, by the same time and week rules.

    Every delivered tip row counts, repeats included, as check-ins and reviews do;
    tips without a valid time are left out.
    """
    tips = Tables(spark, folder).tip.select("business_id", "compliment_count", parse_time("date").alias("tip_time"))
    return (
        tips.where(F.col("tip_time").isNotNull())
        .groupBy("business_id", week_key("tip_time").alias("week"))
        .agg(F.count(F.lit(1)).alias("tips"), F.coalesce(F.sum("compliment_count"), F.lit(0)).cast("long").alias("compliments"))
    )


TIP_WEEKLY_ACTIVITY_SQL = f"""WITH t AS (SELECT business_id, compliment_count, {Q.parse('date')} AS t FROM tip)
SELECT business_id, {Q.week('t')} AS week, count(*) AS tips, CAST(coalesce(sum(compliment_count), 0) AS BIGINT) AS compliments
FROM t WHERE t IS NOT NULL GROUP BY business_id, week"""
