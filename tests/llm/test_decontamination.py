"""Benchmark passages in documents against a search of every window."""

import hashlib
import re

import pytest

from kwlake.llm.decontamination import find_benchmark_text


def words_of(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def plain_hits(text, items):
    words = words_of(text)
    hit, found = set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            for start in range(len(words) - size + 1):
                if words[start : start + size] == own[at : at + size]:
                    hit.update(range(start, start + size))
                    found.add("" if name is None else str(name))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_hits_match_brute_force(spark, documents, odd_texts, block_bytes):
    items = [(i, " ".join(words_of(odd_texts[i])[4:40]).upper()) for i in range(0, 24, 2)]
    items += [(100, "ar bo"), (101, "Ju."), (102, None), (103, "..."), (4, "not there at all"), (None, odd_texts[7]), (105, odd_texts[9]), (105, odd_texts[9])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    short = documents.filter("text is null or length(text) < 5000")
    found = find_benchmark_text(short, benchmark, block_bytes=block_bytes)
    assert found.columns == [*documents.columns, "benchmark_hits"]
    rows = found.select("text", "benchmark_hits.*").collect()
    assert len(rows) == short.count()
    for row in rows:
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == plain_hits(row.text, items)


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(documents.limit(0), benchmark).count() == 0
    assert {row[0] for row in find_benchmark_text(documents, benchmark).select("benchmark_hits.n_hit").collect()} == {0}
