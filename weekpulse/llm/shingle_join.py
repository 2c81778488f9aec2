"""Near-duplicate documents: a Jaccard join on word shingles along chosen paths.

Two documents are linked if their sets of five-word runs have a Jaccard
similarity of at least 0.8.  Documents with equal sets are handled as one.
The sets are reduced to MinHash signatures, whose places hold tokens that two
sets share as often as they are similar.  Paths of such sampled tokens split
the documents recursively into small buckets, in several runs; see
:mod:`weekpulse.llm.neighbours`.  Candidates are compared by their whole sets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.llm.frames import with_arrow_columns
from weekpulse.llm.neighbours import exact_links, similar_pairs, step
from weekpulse.llm.textcodes import WordCoder, mix, text_slices
from weekpulse.sources.tables import read_table
from weekpulse.sources.zones import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SIGNATURE = 64
# Items whose signatures agree in this share of places belong to one group of candidates.
GROUP_SHARE = 0.4
# Two linked sets start a run in the same bucket with a chance of at least 0.8 ** 2; ten runs miss 4 pairs in 100,000.
RUNS = 10
START_PLACES = 2


def shingle_sets(coder: WordCoder, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle codes of each text; a text without words has its own bytes as its one shingle."""
    codes, bounds = coder.shingles(data, offsets, SHINGLE_WORDS)
    sets = [np.unique(codes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    bare = np.flatnonzero((np.diff(bounds) == 0) & (np.diff(offsets) > 0))
    for row, code in zip(bare.tolist(), coder.bytes.ranges(data.astype(np.uint64), offsets[bare], offsets[bare + 1])):
        sets[row] = np.array([code])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash signature of each set, which must not be empty."""
    values, first = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    seeds = mix(np.arange(1, 2 * SIGNATURE + 1, dtype=np.uint64))
    out = np.empty((len(sets), SIGNATURE), np.int32)
    for i in range(SIGNATURE):
        hashed = values * (seeds[2 * i] | np.uint64(1))
        hashed += seeds[2 * i + 1]
        out[:, i] = np.minimum.reduceat((hashed >> np.uint64(32)).astype(np.uint32), first).view(np.int32)
    return out


def _sketches(docs: DataFrame) -> DataFrame:
    """``id, bytes, low, high, signature``: a document's id and size, its set's hashes, and its signature; texts without a character have none."""
    coder = WordCoder()

    def compute(column: pa.Array) -> Iterator[list[pa.Array]]:
        for _, _, data, offsets in text_slices(column):
            sets = shingle_sets(coder, data, offsets)
            filled = np.array([len(s) > 0 for s in sets])
            low, high = np.zeros(len(sets), np.int64), np.zeros(len(sets), np.int64)
            signed = np.zeros((0, SIGNATURE), np.int32)
            if filled.any():
                kept = [s for s in sets if len(s)]
                values, first = np.concatenate(kept), np.cumsum([0, *map(len, kept[:-1])])
                low[filled] = np.add.reduceat(values, first).view(np.int64)
                high[filled] = np.add.reduceat(mix(values), first).view(np.int64)
                signed = signatures(kept)
            ends = np.concatenate([[0], np.cumsum(np.where(filled, SIGNATURE, 0))]).astype(np.int32)
            yield [pa.array(np.diff(offsets)), pa.array(low), pa.array(high), pa.ListArray.from_arrays(ends, signed.ravel())]

    return with_arrow_columns(docs, "text", "bytes long, low long, high long, signature array<int>", compute, ["id"])


def linked_sets(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Which texts of the two blocks have a Jaccard similarity of at least the threshold."""
    coder = WordCoder()

    def sets(texts: pd.Series) -> list[np.ndarray]:
        column = pa.array(texts, pa.large_string())
        return [s for _, _, data, offsets in text_slices(column) for s in shingle_sets(coder, data, offsets)]

    a, b = sets(left), sets(right)
    sizes_a, sizes_b = np.array([len(s) for s in a]), np.array([len(s) for s in b])
    values = np.concatenate(b)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(b)), sizes_b)[order]
    out = np.zeros((len(a), len(b)), bool)
    for i, own in enumerate(a):
        start, end = np.searchsorted(values, own), np.searchsorted(values, own, "right")
        counts = end - start
        at = np.arange(counts.sum()) + np.repeat(start - np.cumsum(counts) + counts, counts)
        common = np.bincount(owner[at], minlength=len(b))
        out[i] = common >= THRESHOLD * (sizes_a[i] + sizes_b - common) - 1e-9
    return out


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, class_id, n_links`` for every row of ``docs``.

    ``n_links`` counts the other documents linked to this one, copies
    included; ``class_id`` is the smallest key that can be reached by links.
    Null and empty texts have no links.  Keys must be integers and differ.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(_sketches(texts), "sketches")
    filled = sketches.where(F.size("signature") > 0)
    sets = stored(filled.groupBy("low", "high").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.max("bytes").alias("bytes")), "sets")
    items = filled.join(sets, ["id", "low", "high"]).select("id", "signature", F.col("signature").alias("item"))

    def start(run: int) -> Column:
        path = F.lit(run).cast("long")
        for _ in range(START_PLACES):
            path = step(path, F.col("signature"))
        return path

    paths = items.select("id", F.explode(F.array(*[start(r) for r in range(RUNS)])).alias("path"))
    alike = lambda a, b: F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) >= GROUP_SHARE * SIGNATURE
    pairs = stored(similar_pairs(items, paths, alike), "pairs")
    links = exact_links(sets.select("id", "copies", "bytes"), pairs, texts.withColumnRenamed("text", "content"), linked_sets)
    classes = stored(sets.join(links, "id", "left").select("low", "high", "id", "copies", "n_links", "component"), "classes")
    found = filled.select(F.col("id").alias("own"), "low", "high").join(classes.where("copies > 1 OR n_links > 0"), ["low", "high"], "left")
    empty = sketches.where(F.size("signature") == 0).select(F.col("id").alias("own"), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.select(
        "own",
        F.coalesce("component", "id", "own").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
    ).unionByName(empty).withColumnRenamed("own", key)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return near_duplicates(read_table(spark, folder, "documents"))
