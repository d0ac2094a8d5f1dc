"""Fingerprints and groups against a brute-force comparison of all pairs."""

import re

import numpy as np
import xxhash

from kwlake.llm.simhash import fingerprint, group_by_trees, near_duplicates


def plain_fingerprint(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """The first index that links of at most three bits reach."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 3:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints_match_plain_python(odd_texts):
    for text in odd_texts[:-1]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_trees_find_every_link():
    random = np.random.default_rng(3)
    shard = np.sort(random.integers(0, 40, 1500))
    seeds = random.integers(0, 2**63, 60, dtype=np.uint64)
    values = seeds[random.integers(0, 60, 1500)]
    for _ in range(2):
        values = values ^ (np.uint64(1) << random.integers(0, 64, 1500, dtype=np.uint64))
    order = np.lexsort((values, shard))
    distinct = np.r_[True, (np.diff(values[order]) != 0) | (np.diff(shard[order]) != 0)]
    shard, values = shard[order][distinct], values[order][distinct]
    found = group_by_trees(shard, values, 3)
    for s in np.unique(shard):
        at = np.flatnonzero(shard == s)
        assert (found[at] - at[0]).tolist() == plain_groups([int(v) for v in values[at]])


def test_groups_match_brute_force(spark, documents):
    # Made-up near copies: one long text with a few words changed, forming chains.
    words = [f"w{i}" for i in range(300)]
    chain = []
    for i in range(25):
        words[(i * 11) % 300] = f"new{i}"
        chain.append((1000 - i, " ".join(words)))
    table = documents.select("doc_id", "text").union(spark.createDataFrame(chain, "doc_id long, text string"))
    rows = table.collect()
    values = [fingerprint(row.text) for row in rows]
    group = plain_groups(values)
    smallest = {}
    for row, g in zip(rows, group):
        if row.doc_id is not None:
            smallest[g] = min(row.doc_id, smallest.get(g, row.doc_id))
    expected = sorted((str(row.doc_id), f"{value:016x}", str(smallest.get(g))) for row, value, g in zip(rows, values, group))
    found = near_duplicates(table).collect()
    assert sorted((str(row.doc_id), row.fingerprint, str(row.component_id)) for row in found) == expected
    assert len({e[2] for e in expected}) < len(rows) - 20


def test_empty_table(documents):
    assert near_duplicates(documents.limit(0)).count() == 0
