"""Queries over reviews: repeated deliveries, sketches and the stars model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.functions.text import split_list
from weekpulse.functions.time import parse_time
from weekpulse.operators import model as M
from weekpulse.operators import reviews as Rv
from weekpulse.operators.events import checkin_events, review_events
from weekpulse.plans import sql_parts as Q
from weekpulse.sources.tables import Tables
from weekpulse.sources.zones import stored


def review_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return Rv.review_dedup(Tables(spark, folder).review).select(*Rv.REVIEW_COLUMNS)


REVIEW_DEDUP_SQL = "SELECT DISTINCT * FROM review"


def duplicate_reviews_report(spark: SparkSession, folder: str) -> DataFrame:
    return Rv.duplicate_reviews_report(Tables(spark, folder).review)


DUPLICATE_REVIEWS_REPORT_SQL = """SELECT review_id, any_value(business_id) AS business_id, count(*) AS copies
FROM review GROUP BY review_id HAVING count(*) >= 2"""


def rating_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How reviews that arrived after their week was reported changed its rating."""
    feed = Tables(spark, folder).review_delivery
    timed = feed.select("business_id", "stars", parse_time("date").alias("written"), parse_time("arrived_at").alias("arrived"))
    return Rv.rating_restatements(timed.where("written IS NOT NULL AND arrived IS NOT NULL"))


RATING_RESTATEMENTS_SQL = f"""WITH timed AS (
    SELECT business_id, stars, {Q.parse('date')} AS written, {Q.parse('arrived_at')} AS arrived FROM review_delivery
),
judged AS (
    SELECT business_id, stars, {Q.week('written')} AS week,
           arrived >= CAST(date_trunc('week', written) AS TIMESTAMP) + INTERVAL 37 DAY AS late
    FROM timed WHERE written IS NOT NULL AND arrived IS NOT NULL
)
SELECT business_id, week, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_reviews,
       round(avg(stars) FILTER (WHERE NOT late), 1) AS first_stars, round(avg(stars), 1) AS final_stars
FROM judged GROUP BY business_id, week HAVING count(*) FILTER (WHERE late) > 0"""


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    reviews = review_events(Tables(spark, folder).review, keep=("user_id",))
    return Rv.approx_distinct_reviewers(reviews)


def approx_rating_median(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    reviews = review_events(t.review).where(F.col("stars").isNotNull())
    tags = t.business.select("business_id", F.explode(F.array_distinct(split_list("categories"))).alias("category"))
    return Rv.rating_median_by_tag(reviews, tags)


def approx_checkin_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses with at least 1% of all valid check-ins, counts within 0.25% of the total."""
    pieces = checkin_events(Tables(spark, folder).checkin)
    return Rv.heavy_hitters(pieces, "business_id", share=0.01, error=0.0025, out="approx_checkins")


# Reviews whose id starts with one of these letters are held out for scoring.
HELD_OUT_PREFIXES = "ABCDEF"


def _is_held_out(review_id: str = "review_id"):
    return F.substring(F.col(review_id), 1, 1).isin(*HELD_OUT_PREFIXES)


def review_stars_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on reviews outside the held-out id range; predict the held-out ones."""
    once = Rv.review_dedup(Tables(spark, folder).review).where(F.col("stars").isNotNull())
    # Fitting and scoring both read the deduplicated reviews.
    reviews = stored(once.select("review_id", "text", "stars"), "reviews")
    train = reviews.where(~_is_held_out())
    test = reviews.where(_is_held_out())
    model = M.fit_stars_model(train)
    return M.predict_stars(model, test)


# Exact per-week distinct reviewers, as a check of the estimate.
EXACT_DISTINCT_REVIEWERS_SQL = f"""WITH parsed_reviews AS (SELECT *, {Q.parse('date')} AS t FROM review)
SELECT business_id, {Q.week('t')} AS week, count(*) AS reviews, count(DISTINCT user_id) AS reviewers
FROM parsed_reviews WHERE t IS NOT NULL GROUP BY business_id, week"""

# Per tag, the review count and each stars value's rank range, to check a median against.
RATING_RANKS_SQL = f"""WITH {Q.event_ctes()},
tags AS (SELECT DISTINCT business_id, unnest({Q.split('categories')}) AS category FROM business),
tagged AS (SELECT g.category, r.stars FROM reviews r JOIN tags g ON r.business_id = g.business_id
           WHERE r.stars IS NOT NULL),
per_value AS (SELECT category, stars, count(*) AS n FROM tagged GROUP BY category, stars)
SELECT category, stars,
       sum(n) OVER (PARTITION BY category ORDER BY stars) - n + 1 AS first_rank,
       sum(n) OVER (PARTITION BY category ORDER BY stars) AS last_rank,
       sum(n) OVER (PARTITION BY category) AS reviews
FROM per_value"""
