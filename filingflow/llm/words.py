"""Words, lines and shingles of Arrow text columns, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Everything works on the UTF-8 bytes of many texts at
once; a column is cut into slices of whole texts so that the arrays stay small
however long the column is. Words, lines and shingles are known by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 500_000
#: Bytes of rows that Spark hands to a Python worker at once, about.
BATCH_BYTES = 16_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LINE = np.ones(256, bool)
_LINE[0x0A] = False
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)


def bound_batches(spark: SparkSession) -> None:
    """Have the session send rows to Python in batches of a bounded size, not only a bounded number of rows.

    A worker holds a few copies of a batch, so this bounds its memory where texts are long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse (modulo 2**64), at least ``n`` of each."""
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        made = []
        for base in (_BASE, inverse):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _POWERS, _INVERSES = made
    return _POWERS, _INVERSES


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (each value has its own result)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _finished(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return mix(values + lengths.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Slice:
    """Some whole texts: ``data`` holds their bytes, text i being ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Slice:
        """The same texts with A-Z in lower case."""
        return Slice(self.first, _LOWER[self.data], self.bounds)

    def long_runs(self, inside: np.ndarray, solid: np.ndarray) -> Iterator[np.ndarray]:
        """Hashes of one long text's runs of ``inside`` bytes that hold a ``solid`` one, as :meth:`Spans.hashes` has them.

        The text is read in parts of ``SLICE_BYTES``. A run that goes on in the next part is carried over.
        """
        value, length, full = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
        for at in range(0, len(self.data), SLICE_BYTES):
            data = self.data[at : at + SLICE_BYTES]
            spans = Slice(self.first, data, np.array([0, len(data)]))._spans(inside[data])
            count = np.concatenate(([0], np.cumsum(solid[data])))
            values, lengths, holds = spans.values(), spans.ends - spans.starts, count[spans.ends] > count[spans.starts]
            if len(value) and inside[data[0]]:
                values[:1] = value + values[:1] * np.uint64(pow(_BASE, int(length[0]), 1 << 64))
                lengths[:1] += length
                holds[:1] |= full
            else:
                values, lengths, holds = (np.concatenate(x) for x in ((value, values), (length, lengths), (full, holds)))
            done = len(values) - int(inside[data[-1]] and at + SLICE_BYTES < len(self.data))
            value, length, full = values[done:], lengths[done:], holds[done:]
            yield _finished(values[:done], lengths[:done])[holds[:done]]

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate(([0], np.cumsum(per_byte, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def words(self) -> Spans:
        return self._spans(~_SPACE[self.data])

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and bounds of the texts in them; a long text is read in parts."""
        if self.long():
            found = np.concatenate(list(self.long_runs(~_SPACE, ~_SPACE)))
            return found, np.array([0, len(found)])
        words = self.words()
        return words.hashes(), words.bounds()

    def long(self) -> bool:
        """Whether this is a single text too long for arrays with several numbers a byte."""
        return len(self) == 1 and len(self.data) > 2 * SLICE_BYTES

    def long_line_hashes(self) -> np.ndarray:
        """Hashes of one long text's lines that hold a word."""
        return np.concatenate(list(self.long_runs(_LINE, ~_SPACE)))

    def lines(self) -> Spans:
        """The lines (split at line feeds) that hold a word."""
        found = self._spans(_LINE[self.data])
        solid = np.concatenate(([0], np.cumsum(~_SPACE[self.data])))
        return found.where(solid[found.ends] > solid[found.starts])

    def _spans(self, inside: np.ndarray) -> Spans:
        if not len(self.data):
            none = np.zeros(0, np.int64)
            return Spans(self, none, none)
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
        after = np.concatenate((inside[1:], [False])) & ~edge[1:]
        return Spans(self, np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1)


@dataclass
class Spans:
    """Byte ranges in the texts of a slice, in order, none across two texts."""

    of: Slice
    starts: np.ndarray
    ends: np.ndarray

    def where(self, keep: np.ndarray) -> Spans:
        return Spans(self.of, self.starts[keep], self.ends[keep])

    def bounds(self) -> np.ndarray:
        """Text i has the ranges ``bounds[i]`` to ``bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.of.bounds)

    def values(self) -> np.ndarray:
        """Each range's bytes as the digits of a number, the first one lowest."""
        data = self.of.data
        powers, inverses = _tables(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=total[1:])
        return (total[self.ends] - total[self.starts]) * inverses[self.starts]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each range's bytes."""
        return _finished(self.values(), self.ends - self.starts)


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of a column in slices of about ``size`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        hi = min(hi, len(column))
        yield Slice(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside a text, and the place of each run's first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = (total ^ hashes[k : k + n]) * np.uint64(0x9FB21C651E98DF25)
        total ^= total >> np.uint64(29)
    # a run must not reach into the next text
    ends = np.repeat(bounds[1:], np.diff(bounds))[:n]
    at = np.flatnonzero(np.arange(n) + width <= ends)
    return total[at], at


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each range, the text that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingle_sets(texts: Slice, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words, and bounds of the texts in them.

    A text with fewer words has one shingle, its whole sequence of words; one
    without words has none. Within a text the hashes ascend.
    """
    hashes, bounds = texts.word_hashes()
    found, at = windows(hashes, bounds, width)
    if len(texts) == 1 and len(found):
        found = np.unique(found)
        return found, np.array([0, len(found)])
    text = owners(bounds)[at]
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.full(len(short), 0x5851F42D4C957F2D, np.uint64)
        for k in range(width - 1):
            more = counts[short] > k
            whole[more] = mix(whole[more] * np.uint64(31) + hashes[bounds[:-1][short[more]] + k])
        found, text = np.concatenate((found, whole)), np.concatenate((text, short))
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    if len(found):
        new = np.concatenate(([True], (found[1:] != found[:-1]) | (text[1:] != text[:-1])))
        found, text = found[new], text[new]
    return found, np.searchsorted(text, np.arange(len(texts) + 1))


def letter_runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of ASCII letters, digits and non-ASCII characters: for each its text's place in the column, and its hash.

    A-Z and a-z are alike. A text's runs may come in several parts.
    """
    for texts in slices(column):
        texts = texts.lower()
        if texts.long():
            for hashes in texts.long_runs(_LETTER, _LETTER):
                yield np.full(len(hashes), texts.first), hashes
        else:
            runs = texts._spans(_LETTER[texts.data])
            yield texts.first + owners(runs.bounds()), runs.hashes()
