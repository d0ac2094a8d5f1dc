"""The related-keyword link graph: connected components and PageRank.

Components are an iterative DataFrame job: each round is a join of the edge
table with the current labels plus a grouped min, so work per round is
linear in edges and spread over all tasks. PageRank is solved per component
(small components inside one task each, large ones by the same kind of
distributed rounds). All rounds go on until nothing changes. Their results are
written with ``checkpoint()`` into the session's checkpoint folder, component
labels every round and ranks every few, so a lost executor costs few rounds
and plans stay small.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwlake.functions.text import split_related_keywords
from kwlake.session import fresh_folder

DAMPING = 0.85
# Rounds between lineage cuts; rounds in between are persisted. Each round's
# plan refers to the previous round twice, so plans double per uncut round:
# cutting often keeps planning cheap.
CHECKPOINT_EVERY = 4


def _materialize(df: DataFrame, round_no: int) -> DataFrame:
    """Persist a round's result (computed by the round's own check); every few
    rounds write it to the checkpoint folder instead."""
    if round_no % CHECKPOINT_EVERY == 0:
        return df.checkpoint()
    return df.persist()


def keyword_edges(facts: DataFrame) -> DataFrame:
    """Directed links (src, dst): a row's related keyword -> each element of its list.

    Repeated pairs count once and self-links never; empty texts are not nodes.
    """
    pairs = facts.select(
        F.col("secondary_keyword").alias("src"),
        F.explode(split_related_keywords("related_keywords")).alias("dst"),
    )
    return pairs.filter(
        F.col("src").isNotNull() & (F.col("src") != "") & F.col("dst").isNotNull() & (F.col("dst") != "") & (F.col("src") != F.col("dst"))
    ).distinct()


def keyword_nodes(facts: DataFrame) -> DataFrame:
    """Every distinct non-empty text among related keywords and their list elements."""
    own = facts.select(F.col("secondary_keyword").alias("node"))
    listed = facts.select(F.explode(split_related_keywords("related_keywords")).alias("node"))
    return own.unionByName(listed).filter(F.col("node").isNotNull() & (F.col("node") != "")).distinct()


def _moved_labels(merged: DataFrame) -> DataFrame:
    """The labels whose own node has a smaller label by now, and that label.

    Each label is looked up once, however many nodes have it. The result is
    written, so that its size is known: a small one is sent to the nodes, whose
    rows then stay where they are.
    """
    used = merged.select("label").distinct()
    own = merged.select(F.col("node").alias("label"), F.col("label").alias("label2"))
    moved = used.join(own, on="label").filter(F.col("label2") < F.col("label"))
    path = fresh_folder(merged.sparkSession, "moved-labels")
    moved.write.parquet(path)
    return merged.sparkSession.read.schema(moved.schema).parquet(path)


def connected_components(nodes: DataFrame, edges: DataFrame, with_sizes: bool = True) -> DataFrame:
    """Each node's component, named by its smallest node text (byte order).

    Min-label propagation over undirected edges, with a pointer-jumping step
    (a node adopts its label's label) that shortens long chains; it stops
    when a round changes no label.
    """
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    und = und.checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    while True:
        offered = und.join(labels.withColumnRenamed("node", "src"), on="src").select(
            F.col("dst").alias("node"), "label", F.lit(False).alias("own")
        )
        own = labels.select("node", "label", F.lit(True).alias("own"))
        merged = own.unionByName(offered).groupBy("node").agg(
            F.min("label").alias("label"), F.min(F.when(F.col("own"), F.col("label"))).alias("old")
        )
        # Stored every round: a plan over several rounds would double with each.
        merged = merged.checkpoint()
        jumped = merged.join(_moved_labels(merged), on="label", how="left").select(
            "node", F.coalesce("label2", "label").alias("label"), "old"
        )
        changed = jumped.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    if not with_sizes:
        return labels.select(F.col("node").alias("keyword"), F.col("label").alias("component"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, on="label").select(F.col("node").alias("keyword"), F.col("label").alias("component"), "size")


# A component with at most this many nodes plus links is solved inside one
# task; larger ones are solved by distributed rounds.
SMALL_COMPONENT_ROWS = 200_000


def _component_solver(damping: float, tol: float):
    """x = 1 + damping * P x over whole components, by sparse numpy rounds to
    full precision. Rows come in order of component, and those of a batch are
    solved together, as components do not interact; only the last one, which
    may go on in the next batch, waits. So a task holds a batch and one small
    component at a time.

    Built as a closure so it travels to the Python workers by value.
    """

    def solve_partition(batches):
        waiting = []
        for batch in batches:
            if batch.empty:
                continue
            if waiting and batch["component"].iloc[-1] == waiting[0]["component"].iloc[0]:
                waiting.append(batch)
                continue
            rows = pd.concat([*waiting, batch], ignore_index=True)
            last = rows["component"] == rows["component"].iloc[-1]
            if not last.all():
                yield solve(rows[~last])
            waiting = [rows[last]]
        if waiting:
            yield solve(pd.concat(waiting, ignore_index=True))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        is_node = pdf["dst"].isna()
        nodes = pdf.loc[is_node, "src"].to_numpy()
        index = {name: i for i, name in enumerate(nodes)}
        links = pdf.loc[~is_node]
        src = np.fromiter((index[v] for v in links["src"]), dtype=np.int64, count=len(links))
        dst = np.fromiter((index[v] for v in links["dst"]), dtype=np.int64, count=len(links))
        w = links["w"].to_numpy(dtype=np.float64)
        x = np.ones(len(nodes))
        while True:
            new = 1.0 + damping * np.bincount(dst, weights=w * x[src], minlength=len(nodes))
            done = np.abs(new - x).sum() <= tol * new.sum()
            x = new
            if done:
                break
        return pd.DataFrame({"node": nodes, "x": x})

    return solve_partition


def pagerank(nodes: DataFrame, edges: DataFrame, tol: float = 1e-13) -> DataFrame:
    """PageRank with damping 0.85; rank mass of nodes without out-links is spread evenly.

    rank(v) = 0.15/N + 0.85 * (sum of rank(u)/outdeg(u) over links u->v + D/N).

    Writing c = 0.15/N + 0.85 D/N, the ranks are r = c x with
    x = 1 + 0.85 P x (P: link weights 1/outdeg), and c = 1 / sum(x) because
    the ranks sum to one. x splits over connected components, so each
    component is solved on its own: small ones inside the task that holds
    them (components hash-partitioned, ``mapInPandas``), large ones by
    distributed rounds. A final sum
    normalises. Nothing couples components except that one scalar.
    Nodes and links are stored first, as every step reads them again.
    """
    nodes, edges = nodes.checkpoint(), edges.checkpoint()
    comps = connected_components(nodes, edges, with_sizes=False).select(F.col("keyword").alias("node"), "component")
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    links = (
        edges.join(out_deg, on="src")
        .join(comps.withColumnRenamed("node", "src"), on="src")
        .select("component", "src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"))
    )
    rows = comps.select("component", F.col("node").alias("src"), F.lit(None).cast("string").alias("dst"), F.lit(None).cast("double").alias("w"))
    work = rows.unionByName(links).checkpoint()
    sizes = work.groupBy("component").agg(F.count(F.lit(1)).alias("rows"))
    work = work.join(sizes, on="component")
    small = work.filter(F.col("rows") <= SMALL_COMPONENT_ROWS).drop("rows")
    # Whole components per task: each task solves its components in turn, a batch
    # of them at a time. Spark leaves out a repartition by the column just joined
    # on; dealt by its hash, components stay whole however that join is run.
    x_small = small.repartition(F.xxhash64("component")).sortWithinPartitions("component").mapInPandas(_component_solver(DAMPING, tol), "node string, x double")
    big = work.filter(F.col("rows") > SMALL_COMPONENT_ROWS).drop("rows").checkpoint()
    x_big = _distributed_solve(big, tol)
    x = x_small.unionByName(x_big).checkpoint()
    total = x.agg(F.sum("x")).first()[0] or 1.0
    return x.select(F.col("node").alias("keyword"), (F.col("x") / F.lit(total)).alias("rank"))


def _distributed_solve(work: DataFrame, tol: float) -> DataFrame:
    """x = 1 + 0.85 P x over the given (large) components, by distributed rounds.

    Links are hash-partitioned by source once; each round shuffles only the
    node values. Stops when the L1 change falls below ``tol`` times sum(x).
    """
    is_node = F.col("dst").isNull()
    xs = work.filter(is_node).select(F.col("src").alias("node"), F.lit(1.0).alias("x"))
    links = work.filter(~is_node).select("src", "dst", "w").repartition("src").checkpoint()
    previous = None
    for round_no in count(1):
        contrib = links.join(xs.select(F.col("node").alias("src"), "x"), on="src").groupBy("dst").agg(
            F.sum(F.col("x") * F.col("w")).alias("c")
        )
        new = xs.join(contrib.withColumnRenamed("dst", "node"), on="node", how="left").select(
            "node", F.col("x").alias("old"), (F.lit(1.0) + F.lit(DAMPING) * F.coalesce("c", F.lit(0.0))).alias("x")
        )
        new = _materialize(new, round_no)
        stats = new.agg(F.sum(F.abs(F.col("x") - F.col("old"))).alias("delta"), F.sum("x").alias("total")).first()
        if previous is not None:
            previous.unpersist()
        previous = new
        xs = new.select("node", "x")
        if (stats["delta"] or 0.0) <= tol * (stats["total"] or 0.0):
            break
    return xs
