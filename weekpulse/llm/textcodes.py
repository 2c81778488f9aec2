"""Vectorised word and shingle codes for batches of UTF-8 text.

A word's code is a 64-bit polynomial hash of its bytes.  Prefix sums of the
polynomial give the codes of all words of a batch in a few array passes, with
no Python object per word.  Different words share a code with a chance of
about 2**-64 per pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Task code travels by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD1342543DE82EF95
_WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_SPACES = frozenset(b"\x20\x09\x0a\x0b\x0c\x0d")
_NON_SPACE_BYTES = np.array([b not in _SPACES for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit code (in place)."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Hasher:
    """Codes of arbitrary ranges of a sequence, from prefix sums of one polynomial.

    Odd bases have inverses modulo 2**64, so a range's code does not depend
    on where the range starts.
    """

    def __init__(self, base: int):
        self.base, self.inverse = base | 1, pow(base | 1, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def ranges(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(values) + 1
        if len(self.up) < n:
            self.up, self.down = self._powers(self.base, n), self._powers(self.inverse, n)
        total = np.zeros(n, np.uint64)
        np.cumsum(values * self.up[: n - 1], out=total[1:])
        codes = (total[ends] - total[starts]) * self.down[starts]
        codes += (ends - starts).astype(np.uint64) * np.uint64(_STEP)
        return mix(codes)


def text_slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, row offsets)`` of consecutive rows; null reads as empty.

    A slice ends once it holds ``most_bytes``, so memory is bounded by that
    size or by the longest single text.
    """
    column = column.fill_null("") if column.null_count else column
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _word_ranges(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``inside`` bytes, and each row's first run."""
    flags = np.zeros(len(data) + 1, bool)
    flags[:-1] = inside[data]
    starts_here = flags[:-1].copy()
    starts_here[1:] &= ~flags[:-2]
    ends_here = flags[:-1] & ~flags[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts_here[borders] = flags[borders]
    ends_here[borders - 1] = flags[borders - 1]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class WordCoder:
    """Word codes of slices; keeps the powers between calls."""

    def __init__(self, whole_tokens: bool = False):
        """``whole_tokens``: words are runs of anything but ASCII white space.

        Otherwise they are runs of ASCII letters, ASCII digits and non-ASCII
        characters.  The codes take A-Z in lower case.
        """
        self.inside = _NON_SPACE_BYTES if whole_tokens else _WORD_BYTES
        self.bytes, self.words = Hasher(_BASE), Hasher(_STEP)

    def ranges(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _word_ranges(data, offsets, self.inside)

    def lowered(self, data: np.ndarray) -> np.ndarray:
        return _LOWER[data].astype(np.uint64)

    def codes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all words and each row's first word (with a closing bound)."""
        starts, ends, first = self.ranges(data, offsets)
        return self.bytes.ranges(self.lowered(data), starts, ends), first

    def shingles(self, data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all runs of ``size`` words; a shorter text with words is one shingle."""
        words, first = self.codes(data, offsets)
        counts = np.diff(first)
        kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(kept)])
        starts = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], kept)
        ends = np.minimum(starts + size, np.repeat(first[1:], kept))
        return self.words.ranges(words, starts, ends), bounds
