"""Queries over the members' friendship lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekpulse.operators import friends as Fr
from weekpulse.plans import sql_parts as Q
from weekpulse.sources.tables import Tables


def friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    return Fr.friend_edges(Tables(spark, folder).reviewer)


_EDGES = f"""edges AS (
    SELECT DISTINCT user_id, friend_id FROM (
        SELECT user_id, unnest({Q.split('friends')}) AS friend_id FROM reviewer)
    WHERE friend_id <> '' AND friend_id <> 'None' AND friend_id <> user_id
),
flagged AS (
    SELECT e.user_id, e.friend_id,
           EXISTS (SELECT 1 FROM reviewer r WHERE r.user_id = e.friend_id) AS known,
           EXISTS (SELECT 1 FROM edges x WHERE x.user_id = e.friend_id AND x.friend_id = e.user_id) AS mutual
    FROM edges e
)"""

FRIEND_EDGES_SQL = f"WITH {_EDGES} SELECT user_id, friend_id, known, mutual FROM flagged"


def friend_degree(spark: SparkSession, folder: str) -> DataFrame:
    reviewer = Tables(spark, folder).reviewer
    return Fr.friend_degree(reviewer, Fr.friend_edges(reviewer))


FRIEND_DEGREE_SQL = f"""WITH {_EDGES}
SELECT r.user_id, count(f.friend_id) AS listed,
       CAST(coalesce(sum(CASE WHEN f.known THEN 1 ELSE 0 END), 0) AS BIGINT) AS known,
       CAST(coalesce(sum(CASE WHEN f.mutual THEN 1 ELSE 0 END), 0) AS BIGINT) AS mutual
FROM reviewer r LEFT JOIN flagged f ON r.user_id = f.user_id GROUP BY r.user_id"""


def friend_components(spark: SparkSession, folder: str) -> DataFrame:
    reviewer = Tables(spark, folder).reviewer
    return Fr.friend_components(reviewer, Fr.friend_edges(reviewer))
