"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and the first bytes of its words, hashed
into a fixed number of slots.  The machine adds a weight per term and, for
each pair of terms, the product of their factor vectors.  So it learns that
two terms are toxic together which are harmless apart.

Only terms that tell the two classes apart in the training rows carry weights,
be it alone or together with another term; the others would add noise to long
texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.llm.frames import with_arrow_columns
from weekpulse.llm.samples import fold, per_class
from weekpulse.llm.textcodes import WordCoder, text_slices
from weekpulse.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLOT_BITS = 18
PREFIXES = (4, 6, 8)
TERMS = 2048
FACTORS = 8
# Terms in so many documents of the sample, the commonest first, are looked at in pairs; rarer ones meet too seldom to tell.
PAIRED_TERMS = 4096
# How many standard errors apart the classes must be for a term, and how many more for one of millions of pairs.
TELLING, TELLING_PAIR = 4, 6
SAMPLE_PER_CLASS = 4000
EPOCHS = 30
FOLDS = 5


def document_terms(coder: WordCoder, data: np.ndarray, offsets: np.ndarray, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term slots of every text, as ``(row, slot)``; with ``chosen``, the numbers it gives to slots, none below 0."""
    starts, ends, first = coder.ranges(data, offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    values, found = coder.lowered(data), []
    for length in (*PREFIXES, None):
        stops = ends if length is None else np.minimum(ends, starts + length)
        slots = (coder.bytes.ranges(values, starts, stops) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        if chosen is None:
            found.append(rows << SLOT_BITS | slots)
        else:
            slots = chosen[slots]
            kept = slots >= 0
            found.append(rows[kept] << SLOT_BITS | slots[kept])
    pairs = np.unique(np.concatenate(found))
    return pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)


class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of the products of factors`` for sets of terms."""

    def __init__(self, chosen: np.ndarray, terms: int, seed: int = 11):
        self.chosen = chosen
        self.weights = np.zeros(terms)
        self.factors = np.random.default_rng(seed).normal(0, 0.02, (terms, FACTORS))
        self.bias = 0.0

    def margins(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        v = self.factors[terms]
        sums = np.stack([np.bincount(rows, v[:, f], n) for f in range(FACTORS)], 1)
        return self.bias + np.bincount(rows, self.weights[terms], n) + 0.5 * ((sums**2).sum(1) - np.bincount(rows, (v**2).sum(1), n))

    def fit(self, rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, decay: float = 1e-4, seed: int = 11) -> None:
        """Adam on the log loss; ``rows`` ascend."""
        rng, n = np.random.default_rng(seed), len(labels)
        first = np.searchsorted(rows, np.arange(n + 1))
        params = [self.weights, self.factors]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        step = 0
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(n), max(1, n // 128)):
                sizes = first[batch + 1] - first[batch]
                at = np.arange(sizes.sum()) + np.repeat(first[batch] - np.cumsum(sizes) + sizes, sizes)
                r, t = np.repeat(np.arange(len(batch)), sizes), terms[at]
                error = (1 / (1 + np.exp(-np.clip(self.margins(r, t, len(batch)), -30, 30))) - labels[batch]) / len(batch)
                v = self.factors[t]
                sums = np.stack([np.bincount(r, v[:, f], len(batch)) for f in range(FACTORS)], 1)
                pull = error[r, None] * (sums[r] - v)
                gradients = [np.bincount(t, error[r], len(self.weights)), np.zeros_like(self.factors)]
                for f in range(FACTORS):
                    gradients[1][:, f] = np.bincount(t, pull[:, f], len(self.weights))
                step += 1
                self.bias -= 0.1 * error.sum()
                for p, g, (m, s) in zip(params, gradients, moments):
                    g = g + decay * p
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def apart(toxic: np.ndarray, clean: np.ndarray, sizes: tuple[int, int]) -> np.ndarray:
    """How many standard errors the shares of documents with a thing differ between the classes, from its counts in both."""
    a, b = (max(1, size) for size in sizes)
    share = (toxic + clean + 1) / (a + b + 2)
    return np.abs(toxic / a - clean / b) / np.sqrt(share * (1 - share) * (1 / a + 1 / b))


def telling_terms(rows: np.ndarray, slots: np.ndarray, labels: np.ndarray, most: int = TERMS) -> np.ndarray:
    """Numbers for the slots that tell the classes apart, -1 for the rest.

    These are the ``most`` slots whose share of documents differs most
    between the classes, and those of :func:`telling_pairs`.
    """
    size = 1 << SLOT_BITS
    toxic, clean = (np.bincount(slots[labels[rows] == label], minlength=size) for label in (1, 0))
    alone = apart(toxic, clean, (int(labels.sum()), int(len(labels) - labels.sum())))
    best = np.argsort(-alone, kind="stable")[:most]
    best = np.union1d(best[alone[best] > TELLING], telling_pairs(rows, slots, labels, alone))
    chosen = np.full(size, -1, np.int64)
    chosen[best] = np.arange(len(best))
    return chosen


def telling_pairs(rows: np.ndarray, slots: np.ndarray, labels: np.ndarray, alone: np.ndarray, most: int = PAIRED_TERMS, block: int = 1024) -> np.ndarray:
    """The slots that tell the classes apart far better together with another slot than either of the two alone.

    ``alone`` has the standard errors between the classes for each slot.
    """
    counts = np.bincount(slots, minlength=len(alone))
    common = np.argsort(-counts, kind="stable")[:most]
    common = common[counts[common] > 0]
    number = np.full(len(counts), -1)
    number[common] = np.arange(len(common))
    terms, toxic = number[slots], labels[rows] == 1
    place = np.where(labels == 1, np.cumsum(labels == 1), np.cumsum(labels != 1)) - 1
    sizes = int((labels == 1).sum()), int((labels != 1).sum())

    def held(start: int) -> list[np.ndarray]:
        """Which documents of each class hold each term of a block."""
        out = []
        for size, own in zip(sizes, (toxic, ~toxic)):
            here = own & (terms >= start) & (terms < start + block)
            out.append(np.zeros((size, min(block, len(common) - start)), np.float32))
            out[-1][place[rows[here]], terms[here] - start] = 1
        return out

    telling = np.zeros(len(common), bool)
    for i in range(0, len(common), block):
        left = held(i)
        for j in range(i, len(common), block):
            both = [a.T @ b for a, b in zip(left, left if i == j else held(j))]
            single = np.maximum.outer(alone[common[i : i + block]], alone[common[j : j + block]])
            far = apart(*both, sizes) > single + TELLING_PAIR
            telling[i : i + block] |= far.any(1)
            telling[j : j + block] |= far.any(0)
    return common[telling]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most: int = SAMPLE_PER_CLASS
) -> FactorizationMachine:
    """Train on about ``most`` labelled documents of each class.

    The margin is corrected for the share that each class has among all
    labels.  Without labels of both classes, every text scores the share of
    toxic labels, or 0.
    """
    marked = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    counts = {r[0]: r[1] for r in marked.groupBy("label").count().collect()}
    # The sample has at most about twice ``most`` ids, so it is small enough to broadcast.
    sample = F.broadcast(per_class(marked, "id", "label", most))
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(sample, "id").select("id", "label", "text")
    coder = WordCoder()

    def compute(column: pa.Array) -> Iterator[list[pa.Array]]:
        for _, _, data, offsets in text_slices(column):
            rows, slots = document_terms(coder, data, offsets)
            yield [pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(len(offsets))).astype(np.int32), slots.astype(np.int32))]

    table = with_arrow_columns(texts, "text", "slots array<int>", compute, ["id", "label"]).toArrow().combine_chunks().sort_by("id")
    y = table["label"].to_numpy().astype(np.int64)
    lists = table["slots"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int32()))
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    slots = lists.flatten().to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(y)), lists.value_lengths().to_numpy())
    chosen = telling_terms(rows, slots, y)
    machine = FactorizationMachine(chosen, max(1, int(chosen.max()) + 1))
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if 0 < y.sum() < len(y):
        terms = chosen[slots]
        machine.fit(rows[terms >= 0], terms[terms >= 0], y)
        machine.bias += np.log(toxic / clean) - np.log(y.sum() / (len(y) - y.sum()))
    else:
        machine.bias = 30.0 if toxic and not clean else -30.0
    return machine


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic; a null text scores as an empty one."""
    coder = WordCoder()

    def compute(column: pa.Array) -> Iterator[list[pa.Array]]:
        for _, _, data, offsets in text_slices(column):
            margins = machine.margins(*document_terms(coder, data, offsets, machine.chosen), len(offsets) - 1)
            yield [pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))]

    return with_arrow_columns(docs, text, "score double", compute, keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    machine = fit_toxicity_model(docs, labels.where(fold("doc_id", FOLDS) != 0))
    scored = score_toxicity(docs.select("doc_id", "text"), machine, keep=["doc_id"])
    return scored.select(
        "doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
