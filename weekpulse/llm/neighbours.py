"""Groups of similar items, found by recursive splitting, and their exact links.

Every item has a signature: an array whose places agree for two items the
more often, the more alike they are.  A path starts at some places of the
signature, and the values found there choose where it goes next.  Items on
one path share a bucket.  In each bucket one item, the pivot, is compared
with the others.  Those like it join its group and leave; the rest go one
place further along their paths, which splits them, until nobody shares a
bucket.  Several runs with other places make it unlikely to miss anyone.

A bucket of any size costs one comparison per item and level, and its items
are spread over tasks, so large groups of near copies do no harm.

The groups are wider than the links asked for.  Within each group all pairs
are then compared exactly, in blocks, and only counts leave a task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.operators.components import connected_components
from weekpulse.sources.zones import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ITEMS = 512
# Two blocks meet in a task, where their contents take about ten times their size; a longer content makes a block of its own size.
BLOCK_BYTES = 16 << 20


def step(path: Column, signature: Column) -> Column:
    """The path one place further: the path so far picks the place, its value the branch."""
    place = F.pmod(F.xxhash64(path, F.lit("place")), F.size(signature).cast("long")).cast("int")
    return F.xxhash64(path, place, F.get(signature, place))


def similar_pairs(items: DataFrame, paths: DataFrame, alike: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs ``x, y`` of similar items that connect each group of them.

    ``items`` has ``id``, ``signature`` and ``item``, what ``alike`` compares;
    ``paths`` has ``path`` and ``id``, the buckets to begin with.
    """
    shared = stored(paths.groupBy("path").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("path"), "buckets")
    level = stored(stored(paths.join(shared, "path").distinct(), "members").join(items, "id"), "level")
    pairs = []
    while not level.isEmpty():
        pick = F.struct(F.xxhash64("path", "id").alias("order"), "id", "item")
        pivots = stored(level.groupBy("path").agg(F.min(pick).alias("pivot")), "pivots")
        met = level.join(pivots, "path").where(F.col("id") != F.col("pivot.id"))
        met = stored(met.select("path", "id", "signature", "item", F.col("pivot.id").alias("pivot"), alike(F.col("item"), F.col("pivot.item")).alias("near")), "met")
        pairs.append(met.where("near").select(F.col("id").alias("x"), F.col("pivot").alias("y")))
        rest = met.where("NOT near").select(step(F.col("path"), F.col("signature")).alias("path"), "id", "signature", "item")
        shared = stored(rest.groupBy("path").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("path"), "buckets")
        level = stored(rest.join(shared, "path"), "level")
    found = items.select(F.col("id").alias("x"), F.col("id").alias("y")).limit(0)
    for p in pairs:
        found = found.unionByName(p)
    return found.distinct()


def exact_links(
    items: DataFrame, pairs: DataFrame, content: DataFrame, links_of: Callable[[pd.Series, pd.Series], np.ndarray]
) -> DataFrame:
    """``id, n_links, component`` of every item that has a link; copies count.

    ``items`` has ``id``, ``copies`` and ``bytes``, the size of its content,
    ``pairs`` connects the groups and ``content`` gives the ``content`` of an
    ``id``.  ``links_of`` takes the
    contents of two blocks and returns which pairs are linked.
    """
    ends = stored(pairs.select(F.explode(F.array("x", "y")).alias("vertex")).distinct(), "ends")
    groups = stored(connected_components(ends, pairs).toDF("id", "group").join(items, "id"), "groups")
    needed = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_ITEMS), F.ceil(F.sum("bytes") / BLOCK_BYTES))
    blocks = groups.groupBy("group").agg(needed.cast("int").alias("blocks"))
    placed = groups.join(stored(blocks, "blocks"), "group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks").cast("long")).cast("int"))
    members = stored(placed.drop("bytes"), "members")
    # A block meets every block of its group, itself included, in a cell of its own.
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("a"), F.greatest("block", other).alias("b")))
    # Contents may be large, and members too many to broadcast: both sides are dealt out at every size.
    spread = content.join(members.hint("merge"), "id").withColumn("cell", F.explode(cells))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows["cell_a"].iloc[0], rows["cell_b"].iloc[0]
        rows = rows.sort_values("id")
        left, right = rows[rows["block"] == a], rows[rows["block"] == b]
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "n_links": [], "x": [], "y": [], "link": []}).astype({"link": bool})
        linked = links_of(left["content"], right["content"])
        if a == b:
            np.fill_diagonal(linked, False)
        left_id, right_id = left["id"].to_numpy(), right["id"].to_numpy()
        sides = [(left, right, linked)] if a == b else [(left, right, linked), (right, left, linked.T)]
        found = [
            pd.DataFrame({"id": own["id"].to_numpy(), "n_links": hit @ other["copies"].to_numpy(), "x": 0, "y": 0, "link": False}) for own, other, hit in sides
        ]
        # A forest over the linked items of the cell is enough to connect them.
        root = {i: i for i in (*left_id.tolist(), *right_id.tolist())}

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i, row in zip(left_id.tolist(), linked):
            for j in right_id[row].tolist():
                low, high = sorted((top(i), top(j)))
                root[high] = low
        joined = [(i, top(i)) for i in root if top(i) != i]
        if joined:
            x, y = zip(*joined)
            found.append(pd.DataFrame({"id": 0, "n_links": 0, "x": x, "y": y, "link": True}))
        return pd.concat(found, ignore_index=True)

    flat = spread.select("group", F.col("cell.a").alias("cell_a"), F.col("cell.b").alias("cell_b"), "block", "id", "copies", "content")
    counted = stored(flat.groupBy("group", "cell_a", "cell_b").applyInPandas(count, "id long, n_links long, x long, y long, link boolean"), "links")
    totals = stored(counted.where("NOT link AND n_links > 0").groupBy("id").agg(F.sum("n_links").alias("n_links")), "totals")
    classes = connected_components(totals.select(F.col("id").alias("vertex")), counted.where("link").select("x", "y"))
    return totals.join(classes.toDF("id", "component"), "id")
