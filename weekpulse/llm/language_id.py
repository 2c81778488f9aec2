"""Language identification with a convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths run
over the bytes of a window, each keeps its highest response, and a softmax
layer turns the responses into language probabilities.  A filter's first
layer is a table of weights per byte and offset, so a response is a sum of
table rows; for prediction, tables of neighbouring bytes are joined into one.

One more output stands for text in no known language.  It learns from letters
in random order and from scripts that the labelled texts do not use; without
it, the network would be sure of a language for any bytes at all.

The network is trained with numpy on the driver, on windows drawn from a
bounded sample of labelled documents.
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
from weekpulse.llm.textcodes import text_slices
from weekpulse.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
SAMPLE_PER_LANGUAGE = 1000
WINDOWS_PER_DOCUMENT = 4
EPOCHS = 5
FOLDS = 5
# Windows without a language, as a share of the others: few, so that a language which is hard to tell from its shuffled letters keeps its score.
NOISE_SHARE = 0.1
# A text with a lower score is in no known language.  Among 1,960 held-out documents in four languages the lowest score was 0.46,
# for a text of two characters; texts of random letters, digits or foreign scripts stayed below 0.01.
LEAST_SCORE = 0.3


class ByteNetwork:
    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        # The last output is for text in none of the languages.
        n, outputs = FILTERS * len(WIDTHS), len(languages) + 1
        self.weights += [np.zeros(n, np.float32), rng.normal(0, 0.3, (n, outputs)).astype(np.float32), np.zeros(outputs, np.float32)]

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> None:
        """Adam on the cross-entropy; ``windows`` holds one row of bytes per example."""
        rng = np.random.default_rng(seed)
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), 64):
                rows = order[i : i + 64]
                step += 1
                for w, g, m, v in zip(self.weights, self._gradients(windows[rows], labels[rows]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, x: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        rows, peaks, values = np.arange(len(x))[:, None], [], []
        for table in self.weights[: len(WIDTHS)]:
            span = x.shape[1] - len(table) + 1
            response = sum(table[j][x[:, j : j + span]] for j in range(len(table)))
            peaks.append(response.argmax(1))
            values.append(response.max(1))
        bias, dense, offset = self.weights[len(WIDTHS) :]
        hidden = np.concatenate(values, 1) + bias
        active = np.maximum(hidden, 0)
        error = _softmax(active @ dense + offset)
        error[np.arange(len(x)), labels] -= 1
        error /= len(x)
        back = (error @ dense.T) * (hidden > 0)
        gradients = []
        for k, table in enumerate(self.weights[: len(WIDTHS)]):
            g, part = np.zeros_like(table), back[:, k * FILTERS : (k + 1) * FILTERS]
            for j in range(len(table)):
                np.add.at(g[j], (x[rows, peaks[k] + j], np.arange(FILTERS)[None, :]), part)
            gradients.append(g)
        return [*gradients, back.sum(0), active.T @ error, error.sum(0)]

    def compiled(self) -> list[list[tuple[int, np.ndarray]]]:
        """For each width, the tables to add up: offset, and weights per pair of bytes (first byte low)."""
        joined = []
        for table in self.weights[: len(WIDTHS)]:
            parts = []
            for j in range(0, len(table), 2):
                following = table[j + 1] if j + 1 < len(table) else np.zeros_like(table[0])
                parts.append((j, (following[:, None, :] + table[j][None, :, :]).reshape(-1, FILTERS)))
            joined.append(parts)
        return joined

    def probabilities(self, x: np.ndarray, tables: list[list[tuple[int, np.ndarray]]]) -> np.ndarray:
        """Language probabilities of each window, and last that of no language."""
        padded = np.pad(x, ((0, 0), (0, 1))).astype(np.uint16)
        pairs = (padded[:, :-1] | padded[:, 1:] << 8).astype(np.int32)
        values = []
        for width, parts in zip(WIDTHS, tables):
            span = x.shape[1] - width + 1
            response = parts[0][1].take(pairs[:, :span], 0)
            for j, table in parts[1:]:
                response += table.take(pairs[:, j : j + span], 0)
            values.append(response.max(1))
        bias, dense, offset = self.weights[len(WIDTHS) :]
        return _softmax(np.maximum(np.concatenate(values, 1) + bias, 0) @ dense + offset)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def windows_of(data: np.ndarray, offsets: np.ndarray, length: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of every text in rows of ``length``, the last one filled up with zeros, and each text's first row."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // length))
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(first[-1] * length, np.uint8)
    out[np.arange(len(data)) + np.repeat(first[:-1] * length - offsets[:-1], sizes)] = data
    return out.reshape(-1, length), first


def noise_texts(texts: list[str], share: float = NOISE_SHARE, seed: int = 7) -> list[str]:
    """Texts in no language: for ``share`` of ``texts`` their characters in random order, and as many of random characters.

    Those come from ASCII or from a stretch of Unicode that no text uses.
    """
    rng = np.random.default_rng(seed)
    used = {ord(c) >> 7 for c in set().union(*texts)}
    # From 0xD800 on, there are surrogates and private characters.
    free = [b for b in range(1, 0x1B0) if b not in used]
    out = []
    for i in rng.permutation(len(texts))[: int(np.ceil(share * len(texts)))]:
        out.append("".join(rng.permutation(list(texts[i]))))
        block = int(rng.choice(free)) if free and rng.random() < 0.5 else 0
        out.append("".join(map(chr, (block << 7) + rng.integers(0 if block else 33, 128 if block else 127, len(texts[i])))))
    return out


def fit_language_model(
    docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", most: int = SAMPLE_PER_LANGUAGE
) -> ByteNetwork:
    """Train on windows of about ``most`` labelled documents per language.

    Rows without a text or a language teach nothing; without any, the
    network knows no language and every text is undetermined.  Unreadable
    texts that carry a language's label are learned as part of it.
    """
    labelled = docs.where(F.col(text).isNotNull() & (F.length(text) > 0)).select(
        F.col(key).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")
    )
    start = lambda i: F.pmod(F.xxhash64("id", F.lit(i)), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))) + 1
    # A third of the windows are short, as short texts are.
    size = lambda i: WINDOW if i % 3 else WINDOW // 6
    sample = per_class(labelled, "id", "lang", most).select(
        "lang", F.array(*[F.substring(F.col("text"), start(i).cast("int"), F.lit(size(i))) for i in range(WINDOWS_PER_DOCUMENT)]).alias("parts")
    )
    rows = sorted((r.lang, p) for r in sample.collect() for p in r.parts)
    languages = sorted({lang for lang, _ in rows})
    network = ByteNetwork(languages)
    if languages:
        texts, number = [part for _, part in rows], {lang: i for i, lang in enumerate(languages)}
        noise = noise_texts(texts)
        windows = np.zeros((len(texts) + len(noise), WINDOW), np.uint8)
        for row, part in zip(windows, texts + noise):
            data = part.encode()[:WINDOW]
            row[: len(data)] = np.frombuffer(data, np.uint8)
        network.fit(windows, np.array([number[lang] for lang, _ in rows] + [len(languages)] * len(noise)))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language over all windows.

    Text in no known language has a low score, see ``LEAST_SCORE``.  A null
    text, one without a letter, and any text when no language was
    learned are undetermined with score 0.
    """
    names = network.languages

    def compute(column: pa.Array) -> Iterator[list[pa.Array]]:
        tables = network.compiled()
        for _, _, data, offsets in text_slices(column):
            windows, first = windows_of(data, offsets)
            chance = np.concatenate([network.probabilities(windows[i : i + 64], tables) for i in range(0, len(windows), 64)])
            mean = np.add.reduceat(chance.astype(np.float64), first[:-1]) / np.diff(first)[:, None]
            mean = mean[:, :-1]
            yield [pa.array([names[b] for b in mean.argmax(1)], pa.string()), pa.array(np.minimum(mean.max(1), 1.0))]

    known = F.coalesce(F.col("__letters"), F.lit(False)) & F.lit(bool(names))
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    marked = docs.select(*keep, *([] if text in keep else [text]), F.col(text).rlike(r"\p{L}").alias("__letters"))
    if names:
        found = with_arrow_columns(marked, text, "lang_pred string, score double", compute, [*keep, "__letters"])
    else:
        found = marked.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(0.0)})
    return found.select(
        *keep, F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"), F.when(known, F.col("score")).otherwise(0.0).alias("score")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    network = fit_language_model(docs.where(fold("doc_id", FOLDS) != 0))
    found = identify_languages(docs.select("doc_id", "text"), network, keep=["doc_id"])
    return found.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "lang_pred", "score")
