"""Queries about where businesses are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.functions.text import split_pieces
from weekpulse.operators.nearest import nearest_sharing_tag
from weekpulse.plans import sql_parts as Q
from weekpulse.sources.tables import Tables


def nearest_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """For each open business the five nearest open businesses that share a category with it."""
    business = Tables(spark, folder).business
    located = business.where("is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    tags = F.array_distinct(F.filter(split_pieces("categories"), lambda t: t != ""))
    places = located.select(F.col("business_id").alias("id"), "latitude", "longitude", tags.alias("tags"))
    found = nearest_sharing_tag(places)
    return found.select(F.col("id").alias("business_id"), "rank", F.col("other_id").alias("competitor_id"), "distance_km", "shared_tags")


NEAREST_COMPETITORS_SQL = f"""WITH places AS (
    SELECT business_id, radians(latitude) AS lat, radians(longitude) AS lon,
           list_distinct(list_filter({Q.pieces('categories')}, lambda t: t <> '')) AS tags
    FROM business
    WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND categories IS NOT NULL
),
pairs AS (
    SELECT a.business_id, b.business_id AS competitor_id, len(list_intersect(a.tags, b.tags)) AS shared_tags,
           2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((b.lat - a.lat) / 2), 2)
               + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km
    FROM places a JOIN places b ON a.business_id <> b.business_id AND list_has_any(a.tags, b.tags)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, competitor_id) AS place FROM pairs
)
SELECT business_id, CAST(place AS INTEGER) AS rank, competitor_id, distance_km, CAST(shared_tags AS BIGINT) AS shared_tags
FROM ranked WHERE place <= 5"""
