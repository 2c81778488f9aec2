"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by fast Hadamard transforms with random signs; its hash is
the axis it then lies closest to, and in which direction.  Vectors at a small
angle mostly agree.  A table combines two or three such hashes into a bucket.
Each vector also visits the buckets of its second-best axes, which finds more
neighbours than more tables would.

Only ids and sketches, one byte per component, go into the buckets, where all
pairs are compared.  A bucket too large for one task first loses the vectors that
lie so close to one of them that whatever is linked to them is found through it;
what is left is compared in blocks.  The sketches that are alike connect groups
of candidates, and within those all links are verified with the whole vectors;
see :mod:`weekpulse.llm.neighbours`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from weekpulse.llm.neighbours import exact_links
from weekpulse.llm.textcodes import mix
from weekpulse.sources.tables import read_table
from weekpulse.sources.zones import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

THRESHOLD = 0.9
# Sketches at least this close belong to one group of candidates; they are off by less than 0.01.
CANDIDATE_COSINE = 0.88
# What is linked to a vector within the second cosine of a third one lies within the first cosine of that one.
REACH_COSINE, CLOSE_COSINE = 0.79, 0.985
BUCKET_VECTORS = 1024
# Tables by the number of hashes that each combines; both miss about one link in ten thousand of 64 components.
TABLES = {2: 10, 3: 18}
# With more vectors than this, buckets of two hashes would mostly hold strangers.
TWO_HASHES = 1_000_000
ROTATIONS = 3
SEED = 5


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, width = x.shape
    h = 1
    while h < width:
        pairs = x.reshape(n, width // (2 * h), 2, h)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        h *= 2
    return x / np.sqrt(width)


def polytope_hashes(x: np.ndarray, functions: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and the second-nearest axis of each row under each rotation, negative directions after positive ones."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng = np.random.default_rng(seed)
    best, second = np.empty((len(x), functions), np.int32), np.empty((len(x), functions), np.int32)
    rows = np.arange(len(x))
    for f in range(functions):
        turned = x
        for _ in range(ROTATIONS):
            turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
        size = np.abs(turned)
        for out in (best, second):
            axis = size.argmax(1)
            out[:, f] = np.where(turned[rows, axis] < 0, axis + width, axis)
            size[rows, axis] = -1
    return best, second


def _hashed(vectors: DataFrame, hashes: int) -> DataFrame:
    """``id, item`` with a ``sketch`` and the ``buckets`` that a vector visits."""
    tables = TABLES[hashes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, items = batch.column(0), batch.column(1)
            sizes = items.value_lengths().to_numpy()
            for width in np.unique(sizes):
                rows = pa.array(np.flatnonzero(sizes == width))
                own = items.take(rows)
                x = own.flatten().to_numpy().reshape(-1, width)
                best, second = (h.reshape(-1, tables, hashes).astype(np.uint64) for h in polytope_hashes(x, tables * hashes))
                visited = []
                for other in (None, *range(hashes)):
                    axes = best.copy()
                    if other is not None:
                        axes[:, :, other] = second[:, :, other]
                    code = np.broadcast_to(np.arange(tables, dtype=np.uint64) + np.uint64(tables * int(width)), axes.shape[:2]).copy()
                    for h in range(hashes):
                        code = mix(code * np.uint64(1 << 32) + axes[:, :, h])
                    visited.append(code.view(np.int64))
                visited = np.concatenate(visited, 1)
                buckets = pa.ListArray.from_arrays(np.arange(0, visited.size + 1, visited.shape[1], dtype=np.int32), visited.ravel())
                sketch = np.rint(x * (127 / np.abs(x).max(1, keepdims=True))).astype(np.int8)
                yield pa.RecordBatch.from_arrays([ids.take(rows), own, pa.array([r.tobytes() for r in sketch], pa.binary()), buckets], names=["id", "item", "sketch", "buckets"])

    return vectors.select("id", "item").mapInArrow(run, "id long, item array<double>, sketch binary, buckets array<long>")


def _directions(sketches: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(sketches), np.int8).reshape(len(sketches), -1).astype(np.float32)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _near_pivots(met: DataFrame) -> DataFrame:
    """``met`` with the ``cosine`` of its columns ``sketch`` and ``pivot_sketch``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = batch.column("sketch").to_pylist(), batch.column("pivot_sketch").to_pylist()
            cosine = [float(a @ b) if len(a) == len(b) else 0.0 for a, b in ((_directions([x])[0], _directions([y])[0]) for x, y in zip(own, other))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cosine, pa.float64())], names=[*batch.schema.names, "cosine"])

    return met.mapInArrow(run, StructType([*met.schema.fields, StructField("cosine", DoubleType())]))


def _groups(ids: np.ndarray, sketches: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that connect the vectors of one bucket whose sketches are alike, one for each vector but the first of a group."""
    sizes = np.array([len(s) for s in sketches])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        x = _directions([sketches[r] for r in rows])
        near = x @ x.T >= CANDIDATE_COSINE
        if near.sum() <= len(rows):
            continue
        np.fill_diagonal(near, True)
        first = np.arange(len(rows))
        while True:
            lower = np.where(near, first, len(rows)).min(1)
            if (lower == first).all():
                break
            first = lower
        joined = first != np.arange(len(rows))
        yield ids[rows[joined]], ids[rows[first[joined]]]


def _compared(cells: DataFrame) -> DataFrame:
    """``x, y``: pairs that connect the candidates of every cell (``bucket, a, b``) of ``id, sketch``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def pairs(rows: pa.Table) -> pa.RecordBatch:
            keys = np.stack([rows[c].to_numpy() for c in ("bucket", "a", "b")])
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(keys) != 0).any(0)]))
            ids, sketches = rows["id"].to_numpy(), rows["sketch"].to_pylist()
            found = [p for s, e in zip(starts, np.append(starts[1:], len(ids))) if e - s > 1 for p in _groups(ids[s:e], sketches[s:e])]
            both = [np.concatenate([np.zeros(0, np.int64), *side]) for side in ([p[0] for p in found], [p[1] for p in found])]
            return pa.RecordBatch.from_arrays([pa.array(side) for side in both], names=["x", "y"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            # The last cell may go on in the next batch.
            same = np.logical_and.reduce([rows[c].to_numpy() == rows[c][-1].as_py() for c in ("bucket", "a", "b")])
            whole = len(same) - int(same.sum())
            if whole:
                yield pairs(rows.slice(0, whole))
            held = rows.slice(whole)
        if held is not None:
            yield pairs(held)

    return cells.repartition("bucket", "a", "b").sortWithinPartitions("bucket", "a", "b").select("bucket", "a", "b", "id", "sketch").mapInArrow(run, "x long, y long")


def candidate_pairs(hashed: DataFrame) -> DataFrame:
    """``x, y``: pairs that connect all vectors that may be linked."""
    entries = hashed.select(F.explode("buckets").alias("bucket"), "id", "sketch")
    shared = stored(entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    large = stored(entries.join(shared.where(F.col("n") > BUCKET_VECTORS), "bucket"), "large-buckets")
    settled, pairs = [entries.join(shared.where(F.col("n") <= BUCKET_VECTORS), "bucket")], []
    while not large.isEmpty():
        pick = F.min(F.struct(F.xxhash64("bucket", "id").alias("order"), F.col("id").alias("pivot"), F.col("sketch").alias("pivot_sketch"))).alias("pick")
        pivots = stored(large.groupBy("bucket").agg(pick).select("bucket", "pick.pivot", "pick.pivot_sketch"), "pivots")
        met = stored(_near_pivots(large.join(pivots, "bucket")).drop("pivot_sketch"), "met")
        pairs.append(met.where((F.col("cosine") >= REACH_COSINE) & (F.col("id") != F.col("pivot"))).select(F.col("id").alias("x"), F.col("pivot").alias("y")))
        rest = met.where(F.col("cosine") < CLOSE_COSINE).select("bucket", "id", "sketch", F.col("n").alias("before"))
        sizes = stored(rest.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")), "sizes")
        left = stored(rest.join(sizes, "bucket"), "large-buckets")
        # Buckets that hardly shrink are no crowd around a few vectors.
        again = (F.col("n") > BUCKET_VECTORS) & (2 * F.col("n") < F.col("before"))
        settled.append(left.where(~again).drop("before"))
        large = left.where(again).drop("before")
    members = reduce(DataFrame.unionByName, settled).withColumn("blocks", F.ceil(F.col("n") / BUCKET_VECTORS).cast("int"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks").cast("long")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("a"), F.greatest("block", other).alias("b")))
    dealt = members.withColumn("block", block).select("bucket", "id", "sketch", F.inline(cells))
    return reduce(DataFrame.unionByName, [_compared(dealt), *pairs]).distinct()


def linked_vectors(left: pd.Series, right: pd.Series) -> np.ndarray:
    return np.stack(left.to_list()) @ np.stack(right.to_list()).T >= THRESHOLD


def near_duplicate_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, n_links, component_id, kept`` for every row.

    A vector is linked to all others with a cosine of at least 0.9, in double
    precision.  ``component_id`` is the smallest key that can be reached by
    links, and the row with that key is kept.  Vectors that are null, empty
    or zero, or hold a null or a non-finite component, have no links.
    Vectors of different lengths are not compared.
    """
    plain = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    usable = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    largest = F.when(usable, F.array_max(F.transform("v", lambda x: F.abs(x))))
    # The largest component goes out first, so that squares neither overflow nor vanish.
    scaled = F.when(F.col("largest") > 0, F.transform("v", lambda x: x / F.col("largest")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    plain = plain.withColumn("largest", largest).withColumn("v", scaled).drop("largest")
    measured = stored(plain.withColumns({"length": length, "low": F.xxhash64("v"), "high": F.xxhash64(F.lit(1), "v")}), "vectors")
    sound = measured.where("v IS NOT NULL")
    size = F.max(8 * F.size("v")).alias("bytes")
    sets = stored(sound.groupBy("low", "high").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), size), "sets")
    items = sound.join(sets.select("id"), "id", "left_semi").select("id", F.expr("transform(v, x -> x / length)").alias("item"))
    hashed = stored(_hashed(items, 2 if sets.count() <= TWO_HASHES else 3), "hashed")
    pairs = stored(candidate_pairs(hashed), "pairs")
    links = exact_links(sets.select("id", "copies", "bytes"), pairs, hashed.select("id", F.col("item").alias("content")), linked_vectors)
    classes = stored(sets.join(links, "id", "left").where("copies > 1 OR n_links > 0"), "classes").withColumnRenamed("id", "first")
    found = measured.select("id", "low", "high", F.col("v").isNotNull().alias("sound")).join(classes, ["low", "high"], "left")
    component = F.when(F.col("sound"), F.coalesce("component", "first", "id")).otherwise(F.col("id"))
    count = F.when(F.col("sound"), F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).otherwise(0)
    return found.select(F.col("id").alias(key), count.cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates and their group."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
