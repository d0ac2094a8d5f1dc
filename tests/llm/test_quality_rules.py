"""Text counts against plain Python, learned rules, and verdicts on odd rows."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kwlake.llm.quality_rules import judge_texts, labelled_features, learn_rules
from kwlake.llm.sampling import sample_rows
from kwlake.llm.text_stats import text_counts


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_python(documents):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = documents.select("text", text_counts("text").alias("c")).collect()
    assert [tuple(row.c[n] for n in names) for row in rows] == [plain_counts(row.text) for row in rows]


def test_rules_find_a_planted_conjunction():
    random = np.random.default_rng(1)
    values = {name: random.random(6000) for name in ("a", "b", "c")}
    low = (values["a"] > 0.7) & (values["b"] <= 0.4)
    rules = learn_rules(values, low)
    rejected = np.zeros(6000, dtype=bool)
    for rule in rules:
        rejected |= np.logical_and.reduce([test.holds(values) for test in rule])
    assert (rejected & low).sum() > 0.9 * low.sum()
    assert (rejected & ~low).sum() < 0.05 * low.sum()


@pytest.mark.parametrize("low", [np.zeros(100, bool), np.ones(0, bool)])
def test_no_low_quality_labels_give_no_rules(low):
    assert learn_rules({"a": np.arange(len(low), dtype=float)}, low) == []


def test_verdicts_keep_every_row_and_column(documents):
    judged = judge_texts(documents, [])
    assert judged.columns == [*documents.columns, "text_counts", "judged"]
    rows = judged.select("text", "judged.*").collect()
    assert len(rows) == documents.count()
    for row in rows:
        words, *_, repeated = plain_counts(row.text)
        assert row.base_failed == (words < 10 or 100 * repeated > 20 * words)
        assert row.kept == (not row.base_failed)


def test_learned_rules_separate_labelled_texts(spark, sf):
    documents, labels = (spark.read.parquet(f"{sf}/{name}.parquet") for name in ("documents", "labels"))
    rules = learn_rules(*labelled_features(documents, labels))
    judged = judge_texts(documents.join(labels, "doc_id"), rules)
    wrong, good = judged.agg(F.sum((F.expr("quality = 1 and not judged.kept")).cast("int")), F.sum("quality")).first()
    caught, low = judged.agg(F.sum((F.expr("quality = 0 and not judged.kept")).cast("int")), F.sum(1 - F.col("quality"))).first()
    assert wrong <= 0.03 * good
    assert caught >= 0.7 * low


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_texts(none, learn_rules(*labelled_features(none, labels))).count() == 0


def test_samples_are_bounded_and_repeatable(spark):
    table = spark.range(20_000).withColumn("even", F.col("id") % 2)
    chosen = [{row.id for row in sample_rows(table.repartition(n), 300).collect()} for n in (2, 5)]
    assert chosen[0] == chosen[1] and len(chosen[0]) == 300
    assert sample_rows(table.limit(40), 300).count() == 40
