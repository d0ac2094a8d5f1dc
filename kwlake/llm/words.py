"""Splitting a column of texts into hashed words, many texts at a time.

Tasks get texts as Arrow arrays, whose characters lie in one buffer. Words
are found and hashed with numpy over that buffer, in pieces of half a MB, so
the cost per text is small and memory stays bounded by the longest text.
Word hashes are 64-bit; runs of words are hashed from the word hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Words between white space (space, tab, line ends and the like).
SPACED = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
# Words of letters and digits: every other ASCII character separates them.
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(step: np.uint64, size: int) -> tuple[np.ndarray, np.ndarray]:
    """step**i and its inverse modulo 2**64 for i below size; kept for later calls."""
    known = _powers.get(int(step))
    if known is None or len(known[0]) < size:
        inverse = np.uint64(pow(int(step), -1, 1 << 64))
        ups = np.full(max(size, PIECE_BYTES + 1), step, dtype=np.uint64)
        downs = np.full(len(ups), inverse, dtype=np.uint64)
        ups[0] = downs[0] = 1
        known = np.cumprod(ups), np.cumprod(downs)
        if size <= 4 * PIECE_BYTES:
            _powers[int(step)] = known
    return known


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _range_hashes(values: np.ndarray, step: np.uint64, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for every pair of bounds, from one running sum."""
    ups, downs = _power_tables(step, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * ups[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * downs[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of a piece of consecutive texts.

    data: the texts' bytes; offsets: where each text starts (one more than texts).
    start, end, hash: each word's bytes and hash; first: each text's first word (one more than texts).
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), self.counts())

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words inside one text."""
        n = len(self.hash) - length + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        text = self.text_of_word()
        start = np.flatnonzero(text[:n] == text[length - 1 :])
        return start, self.hash_words(start, start + length)

    def hash_words(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _range_hashes(self.hash, _WORD_STEP, start, end)

    def hash_bytes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _range_hashes(self.data.astype(np.uint64) + np.uint64(1), _BYTE_STEP, start, end)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Words are the longest runs of ``word_bytes``; ``lower`` folds A-Z before hashing."""
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    bounds = offsets[offsets < len(data)]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds] = inside[bounds]
    ends[:-1] &= ~inside[1:]
    last = offsets[offsets > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = _range_hashes(data.astype(np.uint64) + np.uint64(1), _BYTE_STEP, start, end)
    return Words(data, offsets, start, end, hashes, np.searchsorted(start, offsets))


def pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes and offsets of consecutive texts, half a MB at a time; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def map_pieces(texts: pa.Array, fn: Callable[[Words], pa.Array], empty: pa.DataType, **options) -> pa.Array:
    """Apply ``fn`` to the words of each piece and join its results, one value per text."""
    found = [fn(split_words(data, offsets, **options)) for data, offsets in pieces(texts)]
    return pa.concat_arrays(found) if found else pa.array([], empty)
