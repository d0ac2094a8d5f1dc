"""Hosts, paths and rules on odd URLs, and held-out accuracy of the character models."""

import random

import pytest
from pyspark.sql import functions as F

from kwlake.llm.jobs import URL_RULES
from kwlake.llm.url_filter import host_and_path, judge_urls, learn_judge

CASES = [
    ("http://WWW.Example.NET/en/1?x#y", "www.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net", "example.net", "", None, None),
    ("http://example.net/", "example.net", "/", "net/", "block"),
    ("https://a.example.com/de/", "a.example.com", "/de/", "example.com/de/", "block"),
    ("https://notexample.com/de/", "notexample.com", "/de/", None, None),
    ("x://É.org/fr/a/b#c?d", "É.org", "/fr/a/b", "org/fr/", "allow"),
    ("http://a?b://c/d", "a", "", None, None),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(url, "x") for url, *_ in CASES + CASES[:2]], "url string, host string")
    judged = judge_urls(pages, URL_RULES)
    assert judged.columns == ["url", "host", "judged"]
    for row, (_, host, path, rule, verdict) in zip(judged.collect(), CASES + CASES[:2]):
        assert (row.judged.host, row.judged.path, row.judged.rule) == (host, path, rule)
        assert row.judged.verdict == (verdict or "allow")
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_models_tell_unseen_urls_apart(spark, seed):
    dice = random.Random(seed)
    word = lambda parts: "".join(dice.choices(parts, k=3))
    good = lambda: f"{word(['ba', 'lo', 'mi', 'nu', 'se'])}.example.com/{word(['ab', 'cd'])}"
    bad = lambda: f"{word(['xx', 'qo', 'zi', 'vy', 'ku'])}.example.com/{word(['ab', 'cd'])}"
    labelled = spark.createDataFrame([(good(), True) for _ in range(600)] + [(bad(), False) for _ in range(80)], "spelling string, accepted boolean")
    tests = [(f"http://{good()}", "allow") for _ in range(200)] + [(f"http://{bad()}", "block") for _ in range(200)]
    judged = judge_urls(spark.createDataFrame(tests, "url string, expected string"), [], labelled=labelled)
    right = judged.filter(F.col("judged.verdict") == F.col("expected")).count()
    assert right >= 0.97 * len(tests)


def test_host_ends_at_the_first_of_its_ends(spark):
    host, path = host_and_path(F.lit("a://b#c/d?e"))
    assert tuple(spark.range(1).select(host, path).first()) == ("b", "")


def test_models_count_every_url_that_does_not_set_the_limit(spark):
    spelling = F.format_string("h%05d.example.com/", F.col("id"))
    labelled = spark.range(40_000).select(spelling.alias("spelling"), (F.col("id") % 2 == 0).alias("accepted"))
    labelled = labelled.union(spark.range(40_000, 80_000).select(spelling, F.lit(True)))
    judge = learn_judge(labelled.union(labelled))
    learned = labelled.filter("pmod(xxhash64(spelling), 4) != 1").groupBy("accepted").count().collect()
    characters = len("h00000.example.com/") + 1
    seen = {kind: int(model.contexts.columns[0].max()) for kind, model in ((True, judge.accepted), (False, judge.rejected))}
    assert seen == {row.accepted: row["count"] * characters for row in learned}
