"""The friendship graph of site members.

Members list their friends as comma-separated ids.  Edges are the distinct
(member, listed friend) pairs without self-links; ``known`` marks a friend who
is a member, ``mutual`` a friendship listed on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions.text import friend_ids
from weekpulse.operators.components import connected_components
from weekpulse.sources.zones import stored


def friend_edges(reviewer: DataFrame) -> DataFrame:
    """Distinct ``(user_id, friend_id)`` pairs with ``known`` and ``mutual`` flags.

    The lists are exploded once.  Edges are grouped by their unordered pair,
    which tells for each pair which directions were listed (a pair has at
    most two rows, so no group is hot); the listed directions are emitted
    again with ``mutual`` set when both were.  ``known`` comes from a join
    with the member ids.
    """
    edges = reviewer.select(
        "user_id", F.explode(F.array_distinct(friend_ids("friends"))).alias("friend_id")
    ).where(F.col("friend_id") != F.col("user_id"))
    pairs = edges.groupBy(
        F.least("user_id", "friend_id").alias("a"), F.greatest("user_id", "friend_id").alias("b")
    ).agg(
        F.max((F.col("user_id") < F.col("friend_id")).cast("int")).alias("forward"),
        F.max((F.col("user_id") > F.col("friend_id")).cast("int")).alias("backward"),
    )
    listed = F.filter(
        F.array(
            F.when(F.col("forward") == 1, F.struct(F.col("a").alias("user_id"), F.col("b").alias("friend_id"))),
            F.when(F.col("backward") == 1, F.struct(F.col("b").alias("user_id"), F.col("a").alias("friend_id"))),
        ),
        lambda e: e.isNotNull(),
    )
    directed = pairs.select(
        F.explode(listed).alias("e"), ((F.col("forward") + F.col("backward")) == 2).alias("mutual")
    ).select("e.user_id", "e.friend_id", "mutual")
    members = reviewer.select(F.col("user_id").alias("friend_id"), F.lit(True).alias("known"))
    return directed.join(members, "friend_id", "left").select(
        "user_id", "friend_id", F.coalesce("known", F.lit(False)).alias("known"), "mutual"
    )


def friend_degree(reviewer: DataFrame, edges: DataFrame) -> DataFrame:
    """Listed, known and mutual friends per member; zeros for members without edges."""
    counts = edges.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.sum(F.col("known").cast("long")).alias("known"),
        F.sum(F.col("mutual").cast("long")).alias("mutual"),
    )
    return (
        reviewer.select("user_id")
        .join(counts, "user_id", "left")
        .fillna({"listed": 0, "known": 0, "mutual": 0})
        .select("user_id", "listed", "known", "mutual")
    )


def friend_components(reviewer: DataFrame, edges: DataFrame) -> DataFrame:
    """Friend circles: ``user_id, component_id, component_size`` for every member."""
    links = edges.where("known").select(F.col("user_id").alias("x"), F.col("friend_id").alias("y"))
    vertices = reviewer.select(F.col("user_id").alias("vertex"))
    components = stored(connected_components(vertices, links), "circles")
    sizes = stored(components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "circle-sizes")
    return components.join(sizes, "component").select(
        F.col("vertex").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )
