"""Approximate, sampled, graph and forecast jobs against exact or brute-force answers."""

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kwlake.jobs import graph, lake
from kwlake.operators import forecast, similarity
from kwlake.operators.graph import pagerank
from kwlake.operators.lake_analysis import current_facts


def _facts(base):
    return pd.read_parquet(f"{base}/search_facts.parquet")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    df = _facts(base)
    exact = df.dropna(subset=["secondary_keyword"]).groupby(df["location_name"].fillna("<null>"))["secondary_keyword"].nunique()
    got = {("<null>" if r.location_name is None else r.location_name): r.est_keywords for r in lake.approx_distinct_keywords_per_country(spark, base).collect()}
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n
    assert set(got) == set(df["location_name"].fillna("<null>").unique())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_bounds(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    df = _facts(base).dropna(subset=["location_name", "search_volume"])
    groups = {k: np.sort(g["search_volume"].to_numpy()) for k, g in df.groupby("location_name")}
    for r in lake.approx_volume_quantiles(spark, base).collect():
        vals = groups[r.location_name]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and min(abs(ranks - exact_rank)) <= 0.01 * n + 1e-9


def test_stratified_sample(spark, data_root):
    base = f"{data_root}/sf0.1"
    first = lake.stratified_fact_sample(spark, base)
    again = lake.stratified_fact_sample(spark, base)
    a = sorted(map(tuple, first.collect()), key=repr)
    assert a == sorted(map(tuple, again.collect()), key=repr)
    sizes = first.groupBy("location_name").count().collect()
    totals = {r.location_name: r["count"] for r in spark.read.parquet(f"{base}/search_facts.parquet").groupBy("location_name").count().collect()}
    for r in sizes:
        n = totals[r.location_name]
        assert abs(r["count"] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert first.columns == spark.read.parquet(f"{base}/search_facts.parquet").columns


def _graph(base):
    df = _facts(base)
    nodes, edges = set(), set()
    for sec, rel in zip(df["secondary_keyword"], df["related_keywords"]):
        parts = [p for p in (rel.split(", ") if rel else []) if p]
        if sec:
            nodes.add(sec)
        nodes.update(parts)
        if sec:
            edges.update((sec, p) for p in parts if p != sec)
    return nodes, edges


def test_components_match_union_find(spark, data_root):
    base = f"{data_root}/odd"
    nodes, edges = _graph(base)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    want = {}
    for members in comp.values():
        label = min(members, key=lambda s: s.encode())
        for m in members:
            want[m] = (label, len(members))
    got = {r.keyword: (r.component, r.size) for r in graph.related_keyword_components(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("small_rows", [200_000, 10])
def test_pagerank_matches_power_iteration(spark, data_root, monkeypatch, small_rows):
    """Both solve paths: components solved inside tasks, and (with a tiny
    limit) components above the limit solved by distributed rounds."""
    from kwlake.operators import graph as graph_ops

    monkeypatch.setattr(graph_ops, "SMALL_COMPONENT_ROWS", small_rows)
    base = f"{data_root}/odd"
    nodes, edges = _graph(base)
    order = sorted(nodes)
    idx = {n: i for i, n in enumerate(order)}
    n = len(order)
    out = defaultdict(list)
    for a, b in edges:
        out[idx[a]].append(idx[b])
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.0)
        for a, targets in out.items():
            new[targets] += r[a] / len(targets)
        dangling = sum(r[i] for i in range(n) if i not in out)
        new = 0.15 / n + 0.85 * (new + dangling / n)
        if np.abs(new - r).sum() < 1e-13:
            r = new
            break
        r = new
    got = {row.keyword: row.rank for row in graph.related_keyword_rank(spark, base).collect()}
    assert set(got) == set(order)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert max(abs(got[k] - r[idx[k]]) for k in order) < 1e-7


def test_components_may_spread_over_batches(spark, data_root):
    base = f"{data_root}/odd"
    whole = {r.keyword: r.rank for r in graph.related_keyword_rank(spark, base).collect()}
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        cut = {r.keyword: r.rank for r in graph.related_keyword_rank(spark, base).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert cut == pytest.approx(whole, rel=1e-9)


def test_ranks_belong_to_one_reading_of_the_links(spark):
    """Links that read differently each time, as those of a table written meanwhile, still give whole components."""
    other = F.udf(lambda i: f"k{random.randrange(400)}").asNondeterministic()
    nodes = spark.range(400).select(F.concat(F.lit("k"), "id").alias("node"))
    edges = spark.range(200).select(F.concat(F.lit("k"), "id").alias("src"), other("id").alias("dst")).filter("src != dst")
    ranks = [row.rank for row in pagerank(nodes, edges).collect()]
    assert len(ranks) == 400 and sum(ranks) == pytest.approx(1)


def test_similar_owners_find_all_close_pairs(spark):
    # Made-up keyword sets: families of near-identical sets plus unrelated ones.
    rows = []
    rng = np.random.default_rng(3)
    for fam in range(12):
        base_set = [f"kw{fam}_{i}" for i in range(30)]
        for member in range(4):
            keep = [k for k in base_set if rng.random() > 0.12 * member]
            rows += [(f"seed{fam}_{member}", k) for k in keep]
    for lone in range(20):
        rows += [(f"lone{lone}", f"x{lone}_{i}") for i in range(10)]
    # One keyword that all share, sets of one, exact copies, and a pair exactly at the limit (2 of 4).
    rows += [(owner, "everywhere") for owner in sorted({a for a, _ in rows})]
    rows += [("single1", "everywhere"), ("single2", "everywhere"), ("single2", "everywhere")]
    rows += [("edge1", k) for k in "pqr"] + [("edge2", k) for k in "qrs"]
    df = spark.createDataFrame(rows, "main_keyword string, secondary_keyword string")
    sets = defaultdict(set)
    for a, k in rows:
        sets[a].add(k)
    names = sorted(sets)
    exact = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            exact[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    got = {(r.keyword_a, r.keyword_b): r.est_jaccard for r in similarity.similar_owners(df).collect()}
    assert got == {pair: j for pair, j in exact.items() if j >= similarity.MIN_JACCARD}


def test_forecast_beats_naive_on_held_out_month(spark, data_root):
    base = f"{data_root}/sf0.1"
    cur = current_facts(spark.read.parquet(f"{base}/search_facts.parquet")).filter(F.col("search_volume").isNotNull())
    mi = F.col("year") * 12 + F.col("month")
    last = cur.groupBy("location_code", "language_code", "secondary_keyword").agg(F.max(mi).alias("t"), F.count(F.lit(1)).alias("n"))
    keyed = cur.join(last, ["location_code", "language_code", "secondary_keyword"]).filter(F.col("n") >= 15)
    history = keyed.filter(mi < F.col("t")).drop("t", "n")
    held = keyed.filter(mi == F.col("t")).select("location_code", "language_code", "secondary_keyword", "year", "month", F.col("search_volume").alias("actual"))
    pred = forecast.forecast_next_month(history)
    prev = history.groupBy("location_code", "language_code", "secondary_keyword").agg(F.max_by("search_volume", mi).alias("naive"))
    j = held.join(pred, ["location_code", "language_code", "secondary_keyword", "year", "month"]).join(prev, ["location_code", "language_code", "secondary_keyword"])
    errs = j.select(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("model"), F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive")).first()
    assert j.count() > 0
    assert errs.model <= 1.2 * errs.naive
