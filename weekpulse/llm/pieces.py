"""Unigram subword encoding and decoding with the vocabulary of a SentencePiece model.

A text becomes the sequence of pieces with the highest sum of log scores.
Pieces lie in a double-array trie over bytes in which the white-space marker
is stored as a plain space, so texts are matched as they are.  No piece holds
a space after another character, so words are encoded on their own: each
distinct word once, all new ones of a slice in step.

Characters without a piece become byte pieces.  The marker character itself
counts as such, which makes decoding exact for every text.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from weekpulse.llm.frames import with_arrow_columns
from weekpulse.llm.textcodes import Hasher, text_slices
from weekpulse.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Added to the lowest score for a character that only byte pieces can spell.
UNKNOWN_PENALTY = -10.0
SLICE_BYTES = 1 << 20
SLICE_IDS = 1 << 20
# A task remembers the encoding of about so many distinct words (40 bytes each).
MOST_WORDS = 400_000


def double_array(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base, check, value`` of a trie: byte ``b`` leads from ``s`` to ``base[s] + b`` if ``check`` there is ``s``.

    ``value`` is the index of the key that ends in a state, or -1.
    """
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for k, key in enumerate(keys):
        node = 0
        for b in key:
            node = children[node].setdefault(b, len(children))
            if node == len(children):
                children.append({})
                ends.append(-1)
        ends[node] = k
    room = 512
    base, check, value = [0] * room, [-1] * room, [-1] * room
    check[0], value[0] = 0, ends[0]
    # Single children fill the gaps from ``free`` on; for several, the search goes on from the last place.
    queue, free, last = [(0, 0)], 256, 1
    for node, state in queue:
        if not children[node]:
            continue
        codes = sorted(children[node])
        while free < len(check) and check[free] >= 0:
            free += 1
        at = free - codes[0] if len(codes) == 1 else last
        while True:
            if max(at, free) + 257 > len(check):
                more = len(check)
                base += [0] * more
                check += [-1] * more
                value += [-1] * more
            if all(check[at + c] < 0 for c in codes):
                break
            at += 1
        last = last if len(codes) == 1 else at
        base[state] = at
        for c in codes:
            check[at + c] = state
            value[at + c] = ends[children[node][c]]
            queue.append((children[node][c], at + c))
    return np.array(base, np.int32), np.array(check, np.int32), np.array(value, np.int32)


class PieceModel:
    """Pieces with log scores, ready to encode and decode slices of text."""

    def __init__(self, pieces: list[bytes], scores: list[float], ids: list[int], byte_ids: list[int], vocabulary: list[bytes]):
        """``ids`` numbers the matchable ``pieces``; ``vocabulary`` spells every id, byte pieces included."""
        self.base, self.check, self.value = double_array(pieces)
        self.scores = np.array(scores, np.float64)
        self.unknown = float(self.scores.min()) + UNKNOWN_PENALTY if scores else UNKNOWN_PENALTY
        self.ids = np.array(ids, np.int32)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.spelling = np.frombuffer(b"".join(vocabulary), np.uint8)
        self.spelled = np.concatenate([[0], np.cumsum([len(v) for v in vocabulary])]).astype(np.int64)
        self.size = len(vocabulary)
        self.hasher = Hasher(0x9E3779B97F4A7C15)
        self._forget()

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """The vocabulary of a SentencePiece model file with byte pieces.

        A unigram model's scores are log probabilities.  A BPE model holds its
        pieces in the order of their merges instead; by Zipf's law the log
        probability of rank r is taken as -log(r) up to a constant.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        scores = [model.get_score(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(n)]
        plain = [i for i in range(n) if not special[i] and not model.is_byte(i)]
        if all(scores[i] == int(scores[i]) for i in plain):
            scores = dict(zip(plain, -np.log(np.arange(1, len(plain) + 1))))
        vocabulary, byte_ids = [b""] * n, [0] * 256
        for i in range(n):
            if model.is_byte(i):
                byte = int(model.id_to_piece(i)[3:5], 16)
                vocabulary[i], byte_ids[byte] = bytes([byte]), i
            elif not special[i]:
                vocabulary[i] = model.id_to_piece(i).replace(MARKER, " ").encode()
        return cls(
            [vocabulary[i] for i in plain], [scores[i] for i in plain], plain, byte_ids, vocabulary
        )

    def encode_words(self, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word ``text[bounds[w]:bounds[w + 1]]`` and where each word's ids begin.

        The words stand side by side, longest first, and are worked off byte
        by byte: column r holds byte r of every word that is long enough.
        """
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        size = sizes[order]
        longest = int(size[0])
        tall = np.searchsorted(-size, -np.arange(longest + 1), "right")  # words of at least so many bytes
        column = np.concatenate([[0], np.cumsum(tall[1:])])
        place = np.repeat(np.arange(longest), tall[1:])
        word = np.arange(len(place)) - column[place]
        text = text[bounds[:-1][order][word] + place]
        edges = self._edges(text, word, place, size, column)

        node = np.concatenate([[0], np.cumsum(tall)])
        best = np.full(node[-1], -np.inf)
        best[: len(size)] = 0.0
        taken, step = np.zeros(len(best), np.int32), np.zeros(len(best), np.int32)
        cuts = [np.searchsorted(e[1], np.arange(longest + 1)).tolist() for e in edges]
        for r in range(longest):
            for (length, _, words, pieces, scores), cut in zip(edges, cuts):
                a, b = cut[r], cut[r + 1]
                if a == b:
                    continue
                value = best[node[r] + words[a:b]] + scores[a:b]
                target = node[r + length] + words[a:b]
                better = value > best[target]
                target = target[better]
                best[target], taken[target], step[target] = value[better], pieces[a:b][better], length

        # Back from every word's end, all words in step.
        word, at, path = np.arange(len(size)), size.copy(), []
        while len(word):
            end = node[at] + word
            at = at - step[end]
            path.append((word, at, step[end], taken[end]))
            live = at > 0
            word, at = word[live], at[live]
        word, at, length, piece = (np.concatenate(x) for x in zip(*path))
        forward = np.lexsort((at, order[word]))
        word, at, length, piece = word[forward], at[forward], length[forward], piece[forward]
        spelled = piece < 0
        counts = np.where(spelled, length, 1)
        ids = np.repeat(self.ids[piece], counts)
        first = np.cumsum(counts) - counts
        for i in range(4):  # characters without a piece, byte by byte
            more = spelled & (length > i)
            ids[first[more] + i] = self.byte_ids[text[column[at[more] + i] + word[more]]]
        return ids, np.concatenate([[0], np.cumsum(np.bincount(order[word], counts, len(size)).astype(np.int64))])

    def _edges(self, text: np.ndarray, word: np.ndarray, place: np.ndarray, size: np.ndarray, column: np.ndarray) -> list[tuple]:
        """``(length, places, words, pieces, scores)`` of all matches, by length, in the order of places."""
        width = np.select([text < 0x80, text >= 0xF0, text >= 0xE0, text >= 0xC0], [1, 4, 3, 2], 0).astype(np.int8)
        alone = np.zeros(len(text), bool)
        edges, at, state, length = [], np.arange(len(text)), np.zeros(len(text), np.int32), 0
        w, r = word, place
        while len(at):
            following = self.base[state] + text[column[r + length] + w]
            ok = self.check[following] == state
            at, w, r, state, length = at[ok], w[ok], r[ok], following[ok], length + 1
            piece = self.value[state]
            ends = piece >= 0
            edges.append((length, r[ends], w[ends], piece[ends], self.scores[piece[ends]]))
            if length <= 4:
                whole = at[ends]
                alone[whole[width[whole] == length]] = True
            more = (size[w] > r + length) & (self.base[state] > 0)
            at, w, r, state = at[more], w[more], r[more], state[more]
        # Characters without a piece of their own are spelled in bytes.
        for length in range(1, 5):
            lone = np.flatnonzero(~alone & (width == length))
            edges.append((length, place[lone], word[lone], np.full(len(lone), -1), np.full(len(lone), self.unknown)))
        return edges

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every text of a slice and where each text's ids begin; an empty text has none."""
        filled = np.diff(offsets) > 0
        # A space before each text marks its first word like any other.
        text = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        if not len(text):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        space = text == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offsets[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(text))
        codes, sample, word = np.unique(self.hasher.ranges(text.astype(np.uint64), starts, ends), return_index=True, return_inverse=True)
        place = self._known_words(codes, text, starts[sample], ends[sample] - starts[sample])[word]
        ids, at = gather(self.known_ids, self.known_first[place], self.known_size[place])
        return ids, at[np.searchsorted(starts, offsets)]

    def _known_words(self, codes: np.ndarray, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The places of the words among those encoded so far; new ones are encoded and remembered for the next slices."""
        if len(self.known) > MOST_WORDS:
            self._forget()
        place = np.searchsorted(self.known, codes)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[place] != codes) if len(self.known) else np.arange(len(codes))
        if len(new):
            ids, first = self.encode_words(*gather(text, starts[new], sizes[new]))
            self.known_first = np.insert(self.known_first, place[new], first[:-1] + len(self.known_ids))
            self.known_size = np.insert(self.known_size, place[new], np.diff(first))
            self.known_ids = np.concatenate([self.known_ids, ids])
            self.known = np.insert(self.known, place[new], codes[new])
            place = np.searchsorted(self.known, codes)
        return place

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.known_ids, self.known_first, self.known_size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts spelled by runs of ids; bytes that are not UTF-8 are replaced."""
        text, at = gather(self.spelling, self.spelled[ids], self.spelled[ids + 1] - self.spelled[ids])
        data, bounds = text.tobytes(), at[offsets]
        return [
            data[a + (data[a : a + 1] == b" ") : b].decode("utf-8", "replace") if b > a else "" for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())
        ]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[start:start + size]`` one after another, and their bounds."""
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return values[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)], bounds


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_pieces(docs: DataFrame, model: PieceModel, text: str = "text", keep: list[str] | None = None, packed: bool = False) -> DataFrame:
    """``docs`` with ``piece_ids``, the subword ids of each whole text.

    Null and empty texts have no ids.  Equal texts have equal ids.  ``keep``
    names the columns of ``docs`` that stay (all by default).

    ``packed`` ids are one binary value a text, two bytes an id, for tables that
    only :func:`id_slices` reads: Spark then handles each text as a whole, in a
    fraction of the memory.  A vocabulary too large for two bytes keeps its arrays.
    """
    packed = packed and model.size <= 1 << 16

    def compute(column: pa.Array) -> Iterator[list[pa.Array]]:
        for _, _, data, offsets in text_slices(column, SLICE_BYTES):
            ids, first = model.encode(data, offsets)
            if packed:
                buffers = [None, pa.py_buffer((2 * first).astype(np.int32)), pa.py_buffer(ids.astype(np.uint16))]
                yield [pa.Array.from_buffers(pa.binary(), len(first) - 1, buffers)]
            else:
                yield [pa.ListArray.from_arrays(first.astype(np.int32), ids)]

    return with_arrow_columns(docs, text, f"piece_ids {'binary' if packed else 'array<int>'}", compute, keep)


def id_slices(column: pa.Array, most: int = SLICE_IDS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, subword ids, row offsets)`` of consecutive rows, with at most ``most`` ids or one longer row.

    The rows are arrays of ids or packed ones.
    """
    if not pa.types.is_list(column.type):
        for row, end, data, offsets in text_slices(column, 2 * most):
            yield row, end, data.view(np.uint16).astype(np.int64), offsets // 2
        return
    offsets, values = column.offsets.to_numpy().astype(np.int64), column.values.to_numpy(zero_copy_only=False)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end, values[offsets[row] : offsets[end]].astype(np.int64), offsets[row : end + 1] - offsets[row]
        row = end


def decode_pieces(docs: DataFrame, model: PieceModel, ids: str = "piece_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text that the ids of each row spell; null ids read as none."""
    kept = [c for c in docs.columns if c != "decoded"]
    schema = docs.select(*kept).schema.add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(kept.index(ids))
            column = column.fill_null([]) if column.null_count else column
            for row, end, values, offsets in id_slices(column):
                texts = pa.array(model.decode(values, offsets), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(row, end - row).columns, texts], names=schema.names)

    return docs.select(*kept).mapInArrow(run, schema)


def subword_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as subword ids and as the text decoded from them."""
    model = PieceModel.load(model_path(tokenizer_dir))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, model).drop("text"), model)
    return decoded.selectExpr("doc_id", "size(piece_ids) AS n_pieces", "piece_ids", "decoded")
