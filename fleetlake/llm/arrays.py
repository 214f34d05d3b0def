"""Numpy views of Arrow text columns: word boundaries and 64-bit fingerprints.

All functions work on the concatenated UTF-8 bytes of many texts at once.
Fingerprints are polynomials over a fixed table of random values, modulo
2**64, so the fingerprint of any stretch follows from running sums. Such a
polynomial can't tell some regular strings of a thousand bytes apart, so long
words get a hash of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: The ASCII characters that end a word: space, and tab to carriage return.
SPACES = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
PIECE = 1 << 18
#: Words of more bytes than this are hashed one by one; they are rare.
LONG_WORD = 64
#: Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20

_RANDOM = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(BASE, PIECE), powers(INVERSE, PIECE)


def scale(positions: np.ndarray) -> np.ndarray:
    """``INVERSE ** position`` for each position."""
    far = positions // PIECE
    out = _DOWN[positions % PIECE]
    if len(far) and far.max() > 0:
        out = out * powers(pow(INVERSE, PIECE, 1 << 64), int(far.max()) + 1)[far]
    return out


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and where each text begins (one more entry than texts)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    begins = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or begins[0] == begins[-1]:
        return np.zeros(0, np.uint8), begins - begins[0]
    return np.frombuffer(data, np.uint8)[begins[0] : begins[-1]], begins - begins[0]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice has about SLICE_BYTES of text, or one longer text."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        _, begins = utf8(batch.column(at))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(begins, begins[first] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def byte_values(lower: bool, separators: bytes) -> np.ndarray:
    """The random value of each byte; 0 for separators, equal for both cases of a letter if ``lower``."""
    values = _RANDOM.copy()
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


class Words:
    """The words of many texts: where each starts and ends, its text and its fingerprint."""

    def __init__(self, data: np.ndarray, begins: np.ndarray, lower: bool = False, separators: bytes = SPACES):
        values = byte_values(lower, separators)
        inside = values[data] != 0
        edges = begins[:-1][np.diff(begins) > 0]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[edges[1:] - 1] = inside[edges[1:] - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: Index of each text's first word (one more entry than texts).
        self.firsts = np.searchsorted(self.starts, begins)
        self.hashes = self._fingerprints(data, values)
        for i in np.flatnonzero(self.ends - self.starts > LONG_WORD).tolist():
            word = data[self.starts[i] : self.ends[i]].tobytes()
            self.hashes[i] = xxhash.xxh3_64_intdigest(word.lower() if lower else word)

    def _fingerprints(self, data: np.ndarray, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.starts), np.uint64)
        for a in range(0, len(data), PIECE):
            piece = values[data[a : a + PIECE]] * _UP[: len(data[a : a + PIECE])]
            i, j = np.searchsorted(self.starts, [a, a + PIECE])
            cuts = self.starts[i:j] - a
            if i and self.ends[i - 1] > a:  # a word that began in an earlier piece goes on
                cuts, i = np.concatenate([[0], cuts]), i - 1
            if len(cuts):
                sums[i:j] += np.add.reduceat(piece, cuts) * np.uint64(pow(BASE, a, 1 << 64))
        return mix(sums * scale(self.starts))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of every ``length`` consecutive words (none if there are fewer)."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for i in range(1, length):
        out *= np.uint64(BASE)
        out += hashes[i : i + count]
    return mix(out)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``firsts[i], firsts[i] + 1, ...`` for ``counts[i]`` numbers each, all joined."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) - np.repeat(before - firsts, counts)


def covered(size: int, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie inside any of the stretches [first, last)."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, firsts, 1)
    np.add.at(steps, lasts, -1)
    return np.cumsum(steps[:-1]) > 0
