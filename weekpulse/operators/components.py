"""Connected components of a graph given as pairs of linked vertices.

This is the large-star / small-star algorithm of Kiveris et al. (2014), which
converges in O(log^2 n) rounds of joins and aggregations.  Every step is
stored, so lineage stays short and a lost executor costs one step at most.

The centre of a giant component has an edge to most of its members.  Its
smallest neighbour is found with map-side aggregation and stored; the join
that hands it to all neighbours then has two plain exchanges, of which
adaptive execution splits the hot partition over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.sources.zones import stored


def _normalise(pairs: DataFrame) -> DataFrame:
    """Undirected edges stored once as ``(a, b)`` with ``a < b``."""
    return (
        pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "large-star")
    return _normalise(
        both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("x"), F.col("m").alias("y"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    least = stored(oriented.groupBy("u").agg(F.min("v").alias("m")), "small-star")
    moved = oriented.join(least, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    return _normalise(moved.unionByName(least.select(F.col("u").alias("x"), F.col("m").alias("y"))))


def _digest(edges: DataFrame) -> tuple:
    """The number of edges and two sums of their hashes: equal for equal edge sets."""
    low, high = F.xxhash64("a", "b"), F.xxhash64("b", "a")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(low), F.bit_xor(high)).first())


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``vertex, component`` (the smallest vertex id of its component) for every vertex.

    ``links`` holds undirected pairs in columns ``x`` and ``y``; links to
    ids outside ``vertices`` must already be removed.
    """
    edges = stored(_normalise(links), "edges")
    before, now = None, _digest(edges)
    while now != before and now[0]:
        edges = stored(_small_star(stored(_large_star(edges), "edges")), "edges")
        before, now = now, _digest(edges)
    # Every component is now a star around its smallest vertex.
    centre = edges.groupBy(F.col("b").alias("vertex")).agg(F.min("a").alias("component"))
    return vertices.select("vertex").join(centre, "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component")
    )
