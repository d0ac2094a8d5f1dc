import random
import re

import numpy as np
import pytest

from kwlake.llm.periodic_runs import find_runs, periodic_runs
from kwlake.llm.suffix_tree import SuffixTree


def plain_runs(words):
    """All runs by trying every period at every place."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inner = words[start : start + length]
            smallest = next(q for q in range(1, period + 1) if inner[q:] == inner[:-q])
            if length >= max(12, 2 * period) and smallest == period:
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def plain_collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def repetitive_words(dice):
    """Made-up words, some of them repeated back to back, also inside repeats."""
    words = []
    while len(words) < dice.randint(1, 90):
        part = [dice.choice("abcde") for _ in range(dice.randint(1, 7))]
        if words and dice.random() < 0.3:
            part = words[-dice.randint(1, 20) :]
        words += part * dice.choice([1, 1, 2, 3, 9]) + part[: dice.randint(0, len(part))]
    return words


def test_common_beginnings_and_order_of_suffixes():
    dice = random.Random(2)
    for _ in range(200):
        symbols = [dice.randint(1, 3) for _ in range(dice.randint(1, 25))] + [0]
        tree = SuffixTree(symbols)
        suffixes = sorted(range(len(symbols)), key=lambda i: symbols[i:])
        assert np.argsort(tree.ranks()).tolist() == suffixes
        pairs = np.array([(i, j) for i in suffixes for j in suffixes if i != j])
        same = [next(k for k in range(99) if symbols[i + k : i + k + 1] != symbols[j + k : j + k + 1]) for i, j in pairs]
        assert tree.common(pairs[:, 0], pairs[:, 1]).tolist() == same


def test_runs_equal_those_found_by_trying_all_periods():
    dice = random.Random(4)
    for _ in range(150):
        texts = [repetitive_words(dice) for _ in range(4)]
        hashes = np.array([ord(word) for words in texts for word in words], dtype=np.uint64)
        expected, first = [], 0
        for words in texts:
            expected += [(start + first, length, period) for start, length, period in plain_runs(words)]
            first += len(words)
        assert list(map(tuple, find_runs(hashes, np.repeat(range(4), [len(words) for words in texts])).tolist())) == expected


@pytest.mark.parametrize("repeated", [False, True])
def test_runs_and_collapsed_texts(spark, odd_texts, repeated):
    dice = random.Random(6)
    texts = odd_texts if not repeated else [dice.choice(["\n", " "]).join(repetitive_words(dice)) + dice.choice(["", " \t"]) for _ in range(60)]
    texts = texts + ["é é " * 8, "x", "la " * 30000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", periodic_runs("text").alias("found")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall("[^\x20\x09-\x0D]+", texts[row.id] or "")
        runs = plain_runs(words) if len(words) < 2000 else [tuple(run) for run in row.found.runs]
        assert [tuple(run) for run in row.found.runs] == runs
        assert row.found.collapsed == plain_collapsed(words, runs)
    assert [tuple(run) for run in rows[-1].found.runs] == [(0, 30000, 1)]


def test_an_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(periodic_runs("text")).count() == 0
