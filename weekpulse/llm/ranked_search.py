"""Ranked search over posting lists, with bounds from range-maximum tables.

A document's score is the sum of what each of the query's words gives it: the
word's weight times its impact in the document.  Spark counts words and
documents, works out the impacts and deals the postings of the words asked for
into shards of documents.  Within a shard every posting list gets a sparse
table that answers, in two look-ups, where its highest impact in any range of
documents lies.

A query starts with one interval, all documents of the shard.  The highest
impacts of its words in an interval, summed, bound every score in it.  The
interval with the highest bound is always next.  It is split at the document
with its greatest single contribution, which is scored; short intervals are
scored as a whole.  The search ends when no interval left can reach the
documents found, so most documents are never looked at, and the result is exact.

All sums are whole numbers.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpulse.llm.textcodes import WordCoder, text_slices
from weekpulse.sources.tables import read_table
from weekpulse.sources.zones import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_POSTINGS = 1 << 19
BLOCK_QUERIES = 1000
SHORT_INTERVAL = 512
# Stands for a missing identifier between Spark and pandas, which would turn whole numbers beside nulls into fractions.
NO_ID = -(1 << 63)
# The code under which every text with words is listed once, so that such texts can be counted.
ANY_WORD = 0


def word_counts(texts: DataFrame) -> DataFrame:
    """``row, id, length, word, times``: how often each text holds each of its words.

    ``texts`` has ``id`` and ``text``.  Words are runs of ASCII letters, ASCII
    digits and other characters beyond ASCII, with A-Z in lower case, and stand
    as 64-bit codes; ``length`` counts all of a text's words.  ``row`` tells
    rows with the same ``id`` apart.
    """
    schema = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("length", pa.int64()), ("word", pa.int64()), ("times", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder()
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                codes, first = coder.codes(data, offsets)
                lengths = np.diff(first)
                with_words = np.flatnonzero(lengths)
                text = np.concatenate([np.repeat(np.arange(len(lengths)), lengths), with_words])
                codes = np.concatenate([codes.view(np.int64), np.full(len(with_words), ANY_WORD)])
                order = np.lexsort((codes, text))
                text, codes = text[order], codes[order]
                new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (codes[1:] != codes[:-1])])[: len(text)])
                times, text = np.diff(np.append(new, len(codes))), text[new]
                ids = batch.select(["row", "id"]).slice(row, end - row).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(lengths[text]), pa.array(codes[new]), pa.array(times)], schema=schema)

    rows = texts.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("id").cast("long"), F.lit(NO_ID)).alias("id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "row long, id long, length long, word long, times long")


class PostingLists:
    """Posting lists of one shard, one after another, each in the order of its documents."""

    def __init__(self, words: np.ndarray, places: np.ndarray, impacts: np.ndarray, documents: int):
        self.words, lists = np.unique(words, return_inverse=True)
        keys = lists * documents + places
        order = np.argsort(keys)
        self.documents, self.keys, self.places, self.impacts = documents, keys[order], places[order], impacts[order]
        self.bounds = np.searchsorted(self.keys, np.arange(len(self.words) + 1) * documents)
        # table[k][i]: where the highest impact of the 2**k postings from i on lies, the first of equal ones.
        self.table = [np.arange(len(keys), dtype=np.int32)]
        for k in range(1, int(np.diff(self.bounds).max()).bit_length()):
            low, half = self.table[-1], 1 << (k - 1)
            left, right = low[:-half], low[half:]
            self.table.append(np.concatenate([np.where(self.impacts[right] > self.impacts[left], right, left), low[-half:]]))
        self.table = np.stack(self.table)

    def highest(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the highest impact of each range of postings lies; no range may be empty."""
        level = np.frexp((ends - starts).astype(float))[1] - 1
        left, right = self.table[level, starts], self.table[level, ends - (1 << level)]
        return np.where(self.impacts[right] > self.impacts[left], right, left)

    def best(self, words: np.ndarray, weights: np.ndarray, most: int) -> list[tuple[int, int]]:
        """``(score, place)`` of the ``most`` documents with the highest scores above 0; of equal ones the first."""
        found: list[tuple[int, int]] = []
        waiting: list = []

        def offer(score: int, place: int) -> None:
            if score > 0 and len(found) < most:
                heapq.heappush(found, (score, -place))
            elif score > 0 and (score, -place) > found[0]:
                heapq.heapreplace(found, (score, -place))

        def wait(low: int, high: int, lists: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> None:
            held = ends > starts
            if not held.any():
                return
            lists, starts, ends, weights = lists[held], starts[held], ends[held], weights[held]
            top = self.highest(starts, ends)
            gains = self.impacts[top] * weights
            if len(found) < most or (int(gains.sum()), -low) > found[0]:
                heapq.heappush(waiting, (-int(gains.sum()), low, high, int(self.places[top[gains.argmax()]]), lists, starts, ends, weights))

        lists = np.searchsorted(self.words, words)
        listed = self.words[np.minimum(lists, len(self.words) - 1)] == words
        lists, weights = lists[listed], weights[listed]
        wait(0, self.documents, lists, self.bounds[lists], self.bounds[lists + 1], weights)
        while waiting:
            bound, low, high, middle, lists, starts, ends, weights = heapq.heappop(waiting)
            if len(found) == most and (-bound, -low) < found[0]:
                if -bound < found[0][0]:
                    break
                continue
            if high - low <= SHORT_INTERVAL:
                sizes = ends - starts
                at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
                scores = np.zeros(high - low, np.int64)
                np.add.at(scores, self.places[at] - low, self.impacts[at] * np.repeat(weights, sizes))
                for place in np.lexsort((np.arange(high - low), -scores))[:most].tolist():
                    offer(int(scores[place]), low + place)
                continue
            cuts = np.searchsorted(self.keys, lists * self.documents + middle)
            holds = (cuts < ends) & (self.places[np.minimum(cuts, len(self.places) - 1)] == middle)
            offer(int((self.impacts[cuts[holds]] * weights[holds]).sum()), middle)
            wait(low, middle, lists, starts, cuts, weights)
            wait(middle + 1, high, lists, cuts + holds, ends, weights)
        return sorted(((score, -place) for score, place in found), key=lambda f: (-f[0], f[1]))


def ranked_search(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``most`` documents with the highest scores.

    Both tables have ``id`` (a whole number) and ``text``.  A word's weight is
    1000 * ln((2 N + 2) / (2 d + 1)), rounded down, for N documents with words of
    which d hold it; its impact grows with its number in the document, to a
    limit, and falls with the document's length.  Only scores above 0 count;
    equal ones are ranked by ``id``.  Null and empty texts match nothing.  Rows
    repeated with their ``id`` are ranked each on their own, as documents and as
    queries.  Other columns do not matter.
    """
    asked = stored(word_counts(queries.select("id", "text")).where(F.col("word") != ANY_WORD), "queries")
    any_word = asked.sparkSession.range(1).select(F.lit(ANY_WORD).cast("long").alias("word"))
    words = stored(asked.select("word").distinct().unionByName(any_word), "words")
    postings = stored(word_counts(docs.select("id", "text")).join(words, "word"), "postings")

    texts, length = postings.where(F.col("word") == ANY_WORD).agg(F.count(F.lit(1)), F.sum("length")).first()
    postings = postings.where(F.col("word") != ANY_WORD)
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * texts + 2) / (2 * F.col("holding") + 1)))
    weights = stored(holding.select("word", weight.cast("long").alias("weight"), "holding"), "weights")
    shards = max(1, -(-(weights.agg(F.sum("holding")).first()[0] or 0) // SHARD_POSTINGS))
    blocks = max(1, -(-asked.select("row").distinct().count() // BLOCK_QUERIES))

    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")
    gained = asked.join(weights, "word").select(block, F.col("row").alias("query"), F.col("id").alias("query_id"), "word", (F.col("weight") * F.col("times")).alias("weight"))
    gained = stored(gained, "query-words")
    damping = F.expr(f"8 * (100 - 75 + (75 * length * {texts}) div {length or 1})")
    impact = postings.withColumn("damping", damping).select("word", "row", "id", F.expr("(1000000000 * times) div (1000 * times + damping)").alias("impact"))
    dealt = impact.join(stored(gained.select("block", "word").distinct(), "block-words"), "word").withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    everywhere = gained.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def search(listed: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        columns: list[tuple] = []
        if len(listed) and len(asking):
            ids, rows = listed["id"].to_numpy(), listed["row"].to_numpy()
            order = np.lexsort((rows, ids))
            first = np.concatenate([[True], np.diff(rows[order]) != 0])
            places = np.empty(len(ids), np.int64)
            places[order] = np.cumsum(first) - 1
            ids, rows = ids[order][first], rows[order][first]
            lists = PostingLists(listed["word"].to_numpy(), places, listed["impact"].to_numpy(), len(ids))
            for (query, query_id), words in asking.groupby(["query", "query_id"]):
                for score, place in lists.best(words["word"].to_numpy(), words["weight"].to_numpy(), most):
                    columns.append((query, query_id, int(ids[place]), int(rows[place]), score))
        return pd.DataFrame(columns, columns=["query", "query_id", "id", "row", "score"])

    found = dealt.groupBy("shard", "block").cogroup(everywhere.groupBy("shard", "block")).applyInPandas(search, "query long, query_id long, id long, row long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        F.nullif("query_id", F.lit(NO_ID)).alias("query_id"), "rank", F.nullif("id", F.lit(NO_ID)).alias("id"), "score"
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = ranked_search(docs.withColumnRenamed("doc_id", "id"), items.withColumnRenamed("item_id", "id"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
