"""Finding benchmark passages in documents by a prefix-filtered set join.

Every run of ``WINDOW_WORDS`` benchmark words is a set of three-word shingles.
A document can only hold the run if it holds the run's rarest shingle, so that
shingle alone is joined on, its place tells where the run must start, and the
words there are compared one by one. Rarity is counted over all documents.

The benchmark is read in blocks of a fixed size; each block is sent to the
tasks, and documents never leave theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwlake.llm.storage import stored
from kwlake.llm.words import ALPHANUMERIC, Words, pieces, split_words

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Benchmark text sent to tasks at a time.
BLOCK_BYTES = 16 << 20

_FOUND = pa.struct([("n_words", pa.int64()), ("start", pa.list_(pa.int64())), ("end", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])
_FOUND_SPARK = "n_words long, start array<long>, end array<long>, items array<string>"
_HITS = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()), ("items_sha256", pa.string())])
_HITS_SPARK = "n_words long, n_hit long, n_items long, items_sha256 string"


def _split(data: np.ndarray, offsets: np.ndarray) -> Words:
    return split_words(data, offsets, ALPHANUMERIC, lower=True)


@dataclass
class WindowGroup:
    """Distinct windows of one length: their words, the items that have them, and the shingle joined on."""

    length: int
    shingle: int
    words: np.ndarray
    item_lists: list[np.ndarray]
    shingles: np.ndarray
    key: np.ndarray = field(default=None)
    place: np.ndarray = field(default=None)

    def choose(self, rarity: dict[int, np.ndarray], known: dict[int, np.ndarray]) -> None:
        """Join on each window's rarest shingle (the first of equals), sorted for searching."""
        counts = rarity[self.shingle][np.searchsorted(known[self.shingle], self.shingles)]
        place = counts.argmin(axis=1)
        key = self.shingles[np.arange(len(place)), place]
        order = np.argsort(key, kind="stable")
        self.key, self.place = key[order], place[order]
        self.words, self.item_lists = self.words[order], [self.item_lists[i] for i in order]
        self.shingles = None


def benchmark_windows(items: list[tuple[str, str]], window_words: int = WINDOW_WORDS) -> list[WindowGroup]:
    """The windows of (item id, text) pairs. An item shorter than a window is one window; one without words is none."""
    texts = pa.array([text or "" for _, text in items], pa.string())
    runs: dict[int, list[tuple[np.ndarray, int]]] = {}
    row = 0
    for data, offsets in pieces(texts):
        words = _split(data, offsets)
        for first, stop in zip(words.first[:-1], words.first[1:]):
            own = words.hash[first:stop]
            if len(own):
                length = min(window_words, len(own))
                runs.setdefault(length, []).append((np.lib.stride_tricks.sliding_window_view(own, length), row))
            row += 1
    groups = []
    for length, parts in sorted(runs.items()):
        rows = np.vstack([part for part, _ in parts])
        owner = np.repeat([item for _, item in parts], [len(part) for part, _ in parts])
        distinct, which = np.unique(rows, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), owner], axis=1), axis=0)
        item_lists = np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(1, len(distinct))))
        shingle = min(SHINGLE_WORDS, length)
        flat = Words(np.zeros(0, np.uint8), np.zeros(len(distinct) + 1, np.int64), None, None, distinct.ravel(), np.arange(len(distinct) + 1) * length)
        start, hashes = flat.runs(shingle)
        groups.append(WindowGroup(length, shingle, distinct, item_lists, hashes.reshape(len(distinct), -1)))
    return groups


def _matching(sorted_keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = np.searchsorted(sorted_keys, hashes)
    return np.flatnonzero(sorted_keys[np.minimum(at, len(sorted_keys) - 1)] == hashes)


def shingle_counts(documents: DataFrame, known: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each known shingle (by its length, sorted) stands in all the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {length: np.zeros(len(keys), dtype=np.int64) for length, keys in known.items()}
        for batch in batches:
            for data, offsets in pieces(batch.column(0)):
                words = _split(data, offsets)
                for length, keys in known.items():
                    hashes = words.runs(length)[1]
                    at = np.searchsorted(keys, hashes[_matching(keys, hashes)])
                    sums[length] += np.bincount(at, minlength=len(keys))
        for length, values in sums.items():
            seen = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(seen), length), pa.int32()), pa.array(seen, pa.int64()), pa.array(values[seen])], names=["length", "at", "times"]
            )

    totals = {length: np.zeros(len(keys), dtype=np.int64) for length, keys in known.items()}
    counted = documents.select("text").mapInArrow(count, "length int, at long, times long").groupBy("length", "at").agg(F.sum("times"))
    for length, at, times in counted.collect():
        totals[length][at] = times
    return totals


def _occurrences(words: Words, groups: list[WindowGroup]) -> tuple[np.ndarray, np.ndarray, list[tuple[WindowGroup, np.ndarray]]]:
    """First word, length and window of every benchmark window in the texts."""
    text = words.text_of_word()
    none = np.zeros(0, dtype=np.int64)
    starts, lengths, windows = [none], [none], []
    runs = {length: words.runs(length) for length in {group.shingle for group in groups}}
    for group in groups:
        run_start, hashes = runs[group.shingle]
        seen = _matching(group.key, hashes)
        low, high = np.searchsorted(group.key, hashes[seen]), np.searchsorted(group.key, hashes[seen], side="right")
        size = high - low
        at = np.repeat(run_start[seen], size)
        window = np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)
        start = at - group.place[window]
        stop = start + group.length
        # The whole window must lie inside the text that has the shingle.
        fits = (start >= words.first[text[at]]) & (stop <= words.first[text[at] + 1])
        start, window = start[fits], window[fits]
        for offset in range(group.length):
            same = words.hash[start + offset] == group.words[window, offset]
            start, window = start[same], window[same]
        starts.append(start)
        lengths.append(np.full(len(start), group.length))
        windows.append((group, window))
    return np.concatenate(starts), np.concatenate(lengths), windows


def _find(groups: list[WindowGroup], names: list[str]):
    """A column function that adds one benchmark block's hits to those found before."""

    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        result, row, old = [], 0, before.to_pylist()
        for data, offsets in pieces(texts):
            words = _split(data, offsets)
            text = words.text_of_word()
            start, length, windows = _occurrences(words, groups)
            owner = text[start]
            found_items: dict[int, set[str]] = {}
            at = 0
            for group, window in windows:
                for who, which in np.unique(np.stack([owner[at : at + len(window)], window], axis=1), axis=0):
                    found_items.setdefault(int(who), set()).update(names[i] for i in group.item_lists[which])
                at += len(window)
            counts = words.counts()
            order = np.argsort(start, kind="stable")
            bounds = np.searchsorted(start[order], words.first)
            for i in range(words.texts):
                own, past = order[bounds[i] : bounds[i + 1]], old[row + i]
                begin = start[own] - words.first[i]
                result.append({
                    "n_words": int(counts[i]),
                    "start": (past["start"] if past else []) + begin.tolist(),
                    "end": (past["end"] if past else []) + (begin + length[own]).tolist(),
                    "items": sorted(found_items.get(i, set()).union(past["items"] if past else [])),
                })
            row += words.texts
        return pa.array(result, _FOUND)

    return F.arrow_udf(find, _FOUND_SPARK).asNondeterministic()


def _summary(found: pa.Array) -> pa.Array:
    """Words hit, each once, and the items by name."""
    result = []
    for value in found.to_pylist():
        hit = last = 0
        for start, end in sorted(zip(value["start"], value["end"])):
            hit += max(0, end - max(start, last))
            last = max(last, end)
        names = ",".join(value["items"])
        result.append({"n_words": value["n_words"], "n_hit": hit, "n_items": len(value["items"]), "items_sha256": hashlib.sha256(names.encode()).hexdigest()})
    return pa.array(result, _HITS)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The distinct benchmark items, a bounded amount of text at a time."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))).distinct()
    block, size = [], 0
    for name, text in items.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += len(text)
    yield block


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, hits: str = "benchmark_hits", window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All rows and columns of ``documents``, with a struct of what each text holds of the benchmark.

    ``documents`` has text, ``benchmark`` item_id and text. The struct ``hits``
    (replacing a column of that name) has n_words, n_hit (words inside any
    benchmark window), n_items and items_sha256 (of the items' ids, sorted as
    text and comma-joined). Null texts have no words; an item without an id
    counts under an empty name. A benchmark larger than one block is worked
    off block by block, with the rows so far stored in between.
    """
    found = F.lit(None).cast(f"struct<{_FOUND_SPARK.replace(' ', ':').replace(',:', ',')}>")
    rows = documents.withColumn(hits, found)
    for number, block in enumerate(_blocks(benchmark, block_bytes)):
        if number:
            rows = stored(rows, "benchmark-hits")
        groups = benchmark_windows(block, window_words)
        if groups:
            lengths = {group.shingle for group in groups}
            known = {n: np.unique(np.concatenate([g.shingles.ravel() for g in groups if g.shingle == n])) for n in lengths}
            rarity = shingle_counts(documents, known)
            for group in groups:
                group.choose(rarity, known)
        rows = rows.withColumn(hits, _find(groups, [name for name, _ in block])("text", hits))
    return rows.withColumn(hits, F.arrow_udf(_summary, _HITS_SPARK)(hits))
