"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most ``RADIUS`` bits agree on a quarter of
their bits, and on a quarter of the rest. Fingerprints are dealt out by all
such pairs of quarters, so every link falls into some shard, and shards stay
small because they agree on 28 bits. In each shard a BK-tree (children keyed
by their distance to the parent) finds the links. Only distinct fingerprints
are dealt out, and a shard returns one link per fingerprint at most, so large
groups of copies cost no more than others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwlake.llm.storage import stored
from kwlake.operators.graph import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
# Pairs of (fingerprint, tree node) that a search follows at a time.
FRONTIER = 1 << 20

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_PIECE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half of the shingles' hashes; no words give 0."""
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    spaced = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(spaced[a:b], HASH_SEED) for a, b in zip(starts, last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _PIECE):
        bits = np.unpackbits(hashes[at : at + _PIECE].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    def of_texts(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64), pa.int64())

    return F.arrow_udf(of_texts, "long").asNondeterministic()(text)


def _expand(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every integer in each range, with the number of its range."""
    size = stop - start
    which = np.repeat(np.arange(len(size)), size)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + start[which]


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of a and b, each named by its first member."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group[:] = group[group]


def group_by_trees(shard: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """The first member of each value's group, linking values of a shard within ``radius`` bits.

    Equal shards stand together. All shards' BK-trees grow level by level: a
    value goes down to the child at its distance, or becomes that child.
    """
    n = len(values)
    heads = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    sizes = np.diff(np.r_[heads, n])
    root = np.repeat(heads, sizes)
    group = np.arange(n)

    edges, children = [], []
    waiting = np.flatnonzero(root != group)
    at = root[waiting]
    while len(waiting):
        edge = at * 65 + np.bitwise_count(values[waiting] ^ values[at])
        new, first, which = np.unique(edge, return_index=True, return_inverse=True)
        edges.append(new)
        children.append(waiting[first])
        at = waiting[first][which]
        below = at != waiting
        waiting, at = waiting[below], at[below]
    if not edges:
        return group
    edge, child = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edge)
    edge, child = edge[order], child[order]

    searching = np.flatnonzero(np.repeat(sizes, sizes) > 1)
    cost = np.cumsum(np.repeat(sizes, sizes)[searching])
    for part in np.split(searching, np.flatnonzero(np.diff(cost // FRONTIER)) + 1):
        value, node = part, root[part]
        while len(value):
            distance = np.bitwise_count(values[value] ^ values[node]).astype(np.int64)
            near = (distance <= radius) & (node != value)
            _join_groups(group, value[near], node[near])
            low = np.searchsorted(edge, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(edge, node * 65 + np.minimum(distance + radius, 64), side="right")
            which, found = _expand(low, high)
            value, node = value[which], child[found]
    return group


def _shard_links(radius: int):
    def links(shard: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        group = group_by_trees(shard, values.view(np.uint64), radius)
        linked = group != np.arange(len(group))
        return pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[group[linked]])], names=["src", "dst"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = values = np.zeros(0, dtype=np.int64)
        for batch in batches:
            shard = np.r_[shard, batch.column("shard").to_numpy()]
            values = np.r_[values, batch.column("value").to_numpy()]
            # The last shard may go on in the next batch.
            whole = np.searchsorted(shard, shard[-1]) if len(shard) else 0
            if whole:
                yield links(shard[:whole], values[:whole])
                shard, values = shard[whole:], values[whole:]
        if len(shard):
            yield links(shard, values)

    return search


def _shards(value: Column) -> Column:
    """The 16 shards of a fingerprint: a quarter of its bits, a quarter of the other bits, and which these are."""
    quarters = [F.shiftrightunsigned(value, 16 * i).bitwiseAND(0xFFFF) for i in range(4)]
    found = []
    for i, quarter in enumerate(quarters):
        a, b, c = (q for j, q in enumerate(quarters) if j != i)
        rest = F.shiftleft(a, 32).bitwiseOR(F.shiftleft(b, 16)).bitwiseOR(c)
        for j in range(4):
            part = F.shiftrightunsigned(rest, 12 * j).bitwiseAND(0xFFF)
            found.append(F.shiftleft(quarter, 12).bitwiseOR(part).bitwiseOR(F.lit((i * 4 + j) << 28)))
    return F.array(*found)


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Each document's fingerprint and group: doc_id, fingerprint (hex) and component_id.

    ``documents`` has doc_id and text. Documents whose fingerprints differ in
    at most ``radius`` (up to 3) bits are linked, and component_id is the
    smallest doc_id that links reach. Texts without words share fingerprint
    zero and are linked like others. Rows without an id take part, but never
    name a group; a group without any id has a null component_id.
    """
    if radius > RADIUS:
        raise ValueError(f"links are only complete up to {RADIUS} bits")
    marked = stored(documents.select("doc_id", fingerprints("text", shingle_words).alias("value")), "fingerprints")
    values = marked.groupBy("value").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    dealt = values.select(F.explode(_shards(F.col("value"))).alias("shard"), "value")
    links = stored(
        dealt.repartition("shard").sortWithinPartitions("shard", "value").mapInArrow(_shard_links(radius), "src long, dst long").distinct(), "links"
    )
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    linked = connected_components(nodes, links, with_sizes=False).select(F.col("keyword").alias("value"), "component")
    members = values.join(linked, "value")
    groups = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(groups, "component").select("value", "component_id")
    # Only fingerprints in groups are looked up: these are few, or else stored, so that a value that very many share can be split.
    grouped = values.join(named, "value", "left").filter("n > 1 OR component_id IS NOT NULL")
    by_value = stored(grouped.select("value", F.coalesce("component_id", "first_id").alias("component_id"), F.lit(True).alias("in_group")), "groups")
    component = F.when(F.col("in_group"), F.col("component_id")).otherwise(F.col("doc_id"))
    return marked.join(by_value, "value", "left").select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), component.alias("component_id"))
