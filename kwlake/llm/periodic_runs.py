"""Finding word sequences that repeat themselves back to back, and collapsing them.

A run is a stretch of words that repeats with a period (words so far apart are
equal), is at least two periods and ``MIN_LENGTH`` words long, and can't be
extended to either side. Every run holds a Lyndon word as long as its period:
one that is smaller than all its own endings, either by the order of words or
by the reversed order. So each word's longest Lyndon word gives a candidate,
and extending it as far as the text repeats, to the right with the suffix tree
and to the left with that of the reversed text, gives all runs.

Only words that can be in a run get into the trees. Each word of a run belongs
to ``MIN_LENGTH / 2`` words in a row that stand in the same run twice, so words
without such a repeat around them are left out first; no run loses a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kwlake.llm.suffix_tree import SuffixTree
from kwlake.llm.words import Words, mix, pieces, split_words

MIN_LENGTH = 12

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])
_FOUND_SPARK = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _in_repeats(hashes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether each word belongs to a row of words that its group has twice or more."""
    length = MIN_LENGTH // 2
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(len(hashes), dtype=bool)
    row = group[:count].astype(np.uint64)
    for offset in range(length):
        row = mix(row + hashes[offset : count + offset])
    inside = np.flatnonzero(group[:count] == group[length - 1 :])
    _, which, times = np.unique(row[inside], return_inverse=True, return_counts=True)
    repeated = inside[times[which] > 1]
    edges = np.bincount(repeated, minlength=len(hashes) + 1) - np.bincount(repeated + length, minlength=len(hashes) + 1)
    return np.cumsum(edges[:-1]) > 0


def _stretches(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that can be in a run, and the stretch of neighbours that each belongs to.

    Leaving words out parts stretches, and a repeat counts only within its own
    stretch, so the search is repeated while it still leaves many out.
    """
    words, group = np.arange(len(hashes)), text
    while True:
        before = len(words)
        kept = _in_repeats(hashes[words], group)
        words, group = words[kept], group[kept]
        if not len(words):
            return words, group
        starts = np.ones(len(words), dtype=bool)
        starts[1:] = (np.diff(words) != 1) | (np.diff(group) != 0)
        group = np.cumsum(starts) - 1
        long = np.bincount(group)[group] >= MIN_LENGTH
        words, group = words[long], group[long]
        if len(words) > 0.9 * before or not len(words):
            return words, np.unique(group, return_inverse=True)[1]


def _next_smaller(values: list[int]) -> np.ndarray:
    """Where the next smaller value stands; -1 if none follows."""
    found = [-1] * len(values)
    waiting: list[int] = []
    for place, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = place
        waiting.append(place)
    return np.array(found)


def _runs(symbols: np.ndarray) -> np.ndarray:
    """Start, length and period of all runs; the last symbol must stand nowhere else."""
    size = len(symbols) - 1
    forward = SuffixTree(symbols.tolist())
    backward = SuffixTree(np.append(symbols[:-1][::-1], symbols[-1]).tolist())
    ranks = forward.ranks()
    after = np.concatenate([_next_smaller(ranks.tolist()), _next_smaller((-ranks).tolist())])
    start = np.tile(np.arange(size + 1), 2)
    valid = (after >= 0) & (after < size)
    start, after = start[valid], after[valid]
    period = after - start
    right = forward.common(start, after)
    left = np.zeros(len(start), dtype=np.int64)
    inner = np.flatnonzero(start > 0)
    left[inner] = backward.common(size - start[inner], size - after[inner])
    length = left + right + period
    found = (length >= 2 * period) & (length >= MIN_LENGTH)
    return np.unique(np.stack([start - left, length, period], axis=1)[found], axis=0)


def find_runs(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Start, length and period of the runs among hashed words, none across two texts; in order of start and period."""
    words, stretch = _stretches(hashes, text)
    if not len(words):
        return np.zeros((0, 3), dtype=np.int64)
    # One sequence of all stretches; after each comes a symbol that stands nowhere else.
    count = int(stretch[-1]) + 1
    place = np.arange(len(words)) + stretch
    symbols = np.full(len(words) + count, -1)
    symbols[place] = np.unique(hashes[words], return_inverse=True)[1] + count
    symbols[symbols < 0] = np.arange(count)
    runs = _runs(symbols)
    runs[:, 0] = words[np.searchsorted(place, runs[:, 0])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts' words with one space between them, without what repeats a run's first period."""
    edges = np.zeros(len(words.hash) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    start, end, text = words.start[kept], words.end[kept], words.text_of_word()[kept]
    # A word that another one follows keeps the byte behind it, as a space.
    spaced = np.zeros(len(kept), dtype=bool)
    spaced[:-1] = text[1:] == text[:-1]
    data = words.data.copy()
    data[end[spaced]] = 0x20
    marks = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(marks, start, 1)
    np.add.at(marks, end + spaced, -1)
    inside = np.cumsum(marks[:-1], dtype=np.int8) > 0
    sizes = np.bincount(text, weights=end - start + spaced, minlength=words.texts).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(words.texts, pa.py_buffer(offsets), pa.py_buffer(data[inside])).cast(pa.string())


def _found(texts: pa.Array) -> pa.Array:
    parts = []
    for data, offsets in pieces(texts):
        words = split_words(data, offsets)
        runs = find_runs(words.hash, words.text_of_word())
        bounds = np.searchsorted(runs[:, 0], words.first)
        start = runs[:, 0] - np.repeat(words.first[:-1], np.diff(bounds))
        rows = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(_RUN))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)
        parts.append(pa.StructArray.from_arrays([lists, _collapsed(words, runs)], fields=list(_FOUND)))
    return pa.concat_arrays(parts) if parts else pa.array([], _FOUND)


def periodic_runs(text: Column | str) -> Column:
    """A struct of a text's ``runs`` (start, length and period in words, by start and
    period) and of ``collapsed``: its words joined by one space, without those that
    a run has after its first period.

    Words are what stands between white space. A null or empty text has no runs
    and an empty ``collapsed``. A task needs some 400 bytes for each word that
    can be in a run of the half MB of texts, or the one longer text, at hand.
    """
    return F.arrow_udf(_found, _FOUND_SPARK).asNondeterministic()(text)
