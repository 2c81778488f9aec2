"""A Merkle manifest of a dataset: one hash over all rows, and a proof for every row.

Rows are leaves of one binary hash tree per group, in the order of their
identifiers, and the groups' roots are leaves of one more tree.  A tree is
worked off in aligned blocks of 256 nodes.  A block keeps each of its levels as
one string of hexadecimal hashes, 64 digits each, so the parents of a level
are the hashes of its substrings of two nodes.  The roots of the blocks are the
nodes of the next round, until one node is left.

A node's proof is read from the same strings: at each level, what flanks the
node in its pair.  Hashing a row's leaf together with these flanks, level by
level, must lead to the root; if the row was changed, it doesn't.

Rows travel as hashes only, whatever the length of their texts, and are numbered
by counts per range of identifiers, so no task sees a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpulse.sources.tables import read_table
from weekpulse.sources.zones import stored

DIGITS = 64
BLOCK_LEVELS = 8
BLOCK_NODES = 1 << BLOCK_LEVELS
BLOCKS_PER_TASK = 1024
PATH = "array<struct<before: string, after: string>>"


def field_hash(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its UTF-8 length, a colon and its text, or ``-`` when null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parents(level: Column) -> Column:
    """The next level: the hash of every two nodes; a last node without a partner is hashed alone."""
    pairs = F.sequence(F.lit(0), F.ceil(F.length(level) / (2 * DIGITS)).cast("int") - 1)
    return F.array_join(F.transform(pairs, lambda i: F.sha2(F.substring(level, i * (2 * DIGITS) + 1, F.lit(2 * DIGITS)), 256)), "")


def flanks(level: Column, node: Column) -> Column:
    """What stands before and after ``node`` (counted from 0) in its pair."""
    pair = F.substring(level, F.shiftright(node, 1) * (2 * DIGITS) + 1, F.lit(2 * DIGITS))
    own = (node % 2) * DIGITS
    return F.struct(F.substring(pair, F.lit(1), own).alias("before"), F.substring(pair, own + DIGITS + 1, F.lit(DIGITS)).alias("after"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along its flanks."""
    return F.aggregate(path, leaf, lambda node, flank: F.sha2(F.concat(flank["before"], node, flank["after"]), 256))


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree``, from 0, in the order of ``id`` (then of ``leaf``).

    Rows are sorted in ranges of (tree, id).  A row's place is its place in
    its range plus the number of the tree's rows in the ranges before.
    """
    at = F.monotonically_increasing_id()
    ranges = leaves.repartitionByRange("tree", "id", "leaf").sortWithinPartitions("tree", "id", "leaf")
    rows = stored(ranges.withColumns({"at": at, "range": F.shiftright(at, 33)}), "leaves")
    counts = rows.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select("tree", "range", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift")), "ranges")
    return rows.join(starts, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _blocks(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """``tree, block, members, levels, root`` of the aligned blocks of ``tree, place, leaf``, stored.

    Where a tree has several blocks each is hashed up by eight levels, so that
    their roots lie on one level; a single block is hashed up to one node.
    """
    member = F.struct("place", "leaf", *carried)
    # Blocks are small but take long to hash, so tasks are counted by nodes and not by bytes.
    tasks = max(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), nodes.count() // (BLOCK_NODES * BLOCKS_PER_TASK))
    trees = stored(nodes.groupBy("tree").agg((F.max("place") < BLOCK_NODES).alias("alone")), "trees")
    dealt = nodes.join(trees, "tree").withColumn("block", F.floor(F.col("place") / BLOCK_NODES)).repartition(tasks, "tree", "block")
    grouped = dealt.groupBy("tree", "block").agg(F.first("alone").alias("alone"), F.array_sort(F.collect_list(member)).alias("members"))
    size = F.size("members")
    # The number of binary digits of size - 1 is how often the nodes can be halved.
    steps = F.when(~F.col("alone"), BLOCK_LEVELS).when(size == 1, 0).otherwise(F.length(F.bin(size - 1)))
    first = F.array(F.array_join(F.transform("members", lambda m: m["leaf"]), ""))
    up = lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1))))
    levels = F.aggregate(F.slice(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.lit(1), F.col("steps")), first, up)
    hashed = grouped.withColumn("steps", steps).withColumn("levels", levels)
    return stored(hashed.select("tree", "block", "members", F.slice("levels", F.lit(1), F.col("steps")).alias("levels"), F.element_at("levels", -1).alias("root")), "blocks")


def _rounds(nodes: DataFrame, carried: list[str]) -> list[DataFrame]:
    """The blocks of ``nodes``, of their roots, and so on until every tree has one block."""
    rounds = [_blocks(nodes, carried)]
    while not rounds[-1].where("block > 0").isEmpty():
        rounds.append(_blocks(rounds[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("leaf")), []))
    return rounds


def _members(blocks: DataFrame, above: DataFrame, carried: list[str]) -> DataFrame:
    """The nodes of ``blocks`` with their path to the root; ``above`` has the paths of the blocks themselves."""
    opened = blocks.join(above, ["tree", "block"]).select("tree", "levels", "path", F.explode("members").alias("m"))
    inside = F.transform("levels", lambda level, i: flanks(level, F.call_function("shiftright", (F.col("m.place") % BLOCK_NODES).cast("int"), i)))
    return opened.select("tree", F.col("m.place").alias("place"), F.col("m.leaf").alias("leaf"), *[F.col(f"m.{c}") for c in carried], F.concat(inside, "path").alias("path"))


def _paths(rounds: list[DataFrame], above: DataFrame, carried: list[str]) -> DataFrame:
    """The paths of all leaves of ``rounds``, given the path of every ``tree`` in ``above``."""
    above = above.select("tree", F.lit(0).cast("long").alias("block"), "path")
    for blocks in reversed(rounds[1:]):
        above = stored(_members(blocks, above, []).select("tree", F.col("place").alias("block"), "path"), "paths")
    return _members(rounds[0], above, carried)


def merkle_manifest(leaves: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """``id, tree, leaf, subroot, root, path`` for every leaf, with the ``carried`` columns.

    ``leaves`` has ``tree`` (text, or null for the first tree), ``id`` and
    ``leaf``, a hash in hexadecimal digits.  Trees follow one another in the
    order of their UTF-8 bytes.  Leaves repeated with their identifier are
    ordered by their hash.  A single leaf is its tree's root, and a single
    tree's root is the root.  No leaves give no rows.
    """
    carried = carried or []
    # A mark before the name keeps the tree without one apart from the one named "", and first.
    keyed = leaves.select(F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit("")).alias("tree"), "id", "leaf", *carried)
    rounds = _rounds(numbered(keyed), ["id", *carried])
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("leaf"))
    top = _rounds(numbered(subroots), ["id"])
    root = top[-1].select("root")
    nothing = root.select(F.lit("").alias("tree"), F.array().cast(PATH).alias("path"))
    tops = stored(_paths(top, nothing, ["id"]).select(F.col("id").alias("tree"), "path", F.col("leaf").alias("subroot"), fold(F.col("leaf"), F.col("path")).alias("root")), "roots")
    rows = _paths(rounds, tops, ["id", *carried]).join(tops.drop("path"), "tree")
    return rows.select("id", F.expr("IF(tree = '', NULL, SUBSTRING(tree, 2))").alias("tree"), "leaf", "subroot", "root", "path", *carried)


def proof_text(path: Column) -> Column:
    """All flanks of a path, level by level, as one string of hashes."""
    return F.array_join(F.transform(path, lambda flank: F.concat(flank["before"], flank["after"])), "")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its proof, checked after one document in seven had its length changed."""
    docs = read_table(spark, folder, "documents")
    leaf = lambda n_chars: field_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("id"), leaf(F.col("n_chars")).alias("leaf"), F.when(changed, leaf(F.col("n_chars") + 1)).alias("found"))
    rows = merkle_manifest(leaves, ["found"])
    checked = rows.withColumn("folded_root", fold(F.coalesce("found", "leaf"), F.col("path")))
    return checked.select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(proof_text(F.col("path")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
