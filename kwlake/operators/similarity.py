"""Set overlap between countries and between requested keywords.

Country overlap: the number of countries is bounded (a locale dimension), so
the exact co-occurrence counts are a small countries x countries matrix.
Each task multiplies its share of the keyword x country incidence matrix
(numpy, in chunks) and emits its partial matrix; partial matrices are summed
by a grouped aggregation. No per-keyword pair list is ever produced.

Similar requested keywords: an exact join on the rarest members of each set.
Two sets can only be similar if they share one of their rarest keywords, so
common keywords never bring pairs together. Each candidate's Jaccard
similarity is then computed from the whole sets: no pair is missed and none
is estimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MIN_JACCARD = 0.5
CHUNK = 4096


def keyword_sets(facts: DataFrame, owner: str) -> DataFrame:
    """Distinct (owner, related keyword) pairs with both non-null."""
    return (
        facts.select(F.col(owner).alias("owner"), F.col("secondary_keyword").alias("kw"))
        .filter(F.col("owner").isNotNull() & F.col("kw").isNotNull())
        .distinct()
    )


def _pair_counter(chunk: int):
    """Build the per-task function; it is a closure so that it travels to the
    Python workers by value and needs nothing but numpy and pandas there."""

    def pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Partial co-occurrence counts of one task: the sum over its keywords of
        outer products of each keyword's country indicator vector."""
        totals: dict[tuple[int, int], int] = {}
        for pdf in batches:
            for start in range(0, len(pdf), chunk):
                part = pdf.iloc[start : start + chunk]
                lists = [np.asarray(x, dtype=np.int64) for x in part["locs"]]
                codes = np.unique(np.concatenate(lists)) if lists else np.array([], dtype=np.int64)
                if len(codes) < 2:
                    continue
                m = np.zeros((len(part), len(codes)), dtype=np.int32)
                for r, locs in enumerate(lists):
                    m[r, np.searchsorted(codes, locs)] = 1
                co = m.T @ m
                ia, ib = np.triu_indices(len(codes), k=1)
                vals = co[ia, ib]
                keep = vals > 0
                for a, b, v in zip(codes[ia[keep]], codes[ib[keep]], vals[keep]):
                    key = (int(a), int(b))
                    totals[key] = totals.get(key, 0) + int(v)
        if totals:
            keys = list(totals)
            yield pd.DataFrame(
                {
                    "location_a": [k[0] for k in keys],
                    "location_b": [k[1] for k in keys],
                    "n": [totals[k] for k in keys],
                }
            )

    return pair_counts


def country_overlap(facts: DataFrame) -> DataFrame:
    """Pairs of location codes a < b sharing a related keyword: common, union, Jaccard."""
    sets = keyword_sets(facts.withColumn("loc", F.col("location_code")), "loc")
    sizes = sets.groupBy("owner").agg(F.count(F.lit(1)).alias("size"))
    per_kw = sets.groupBy("kw").agg(F.array_sort(F.collect_list(F.col("owner").cast("long"))).alias("locs"))
    partial = per_kw.select("locs").mapInPandas(_pair_counter(CHUNK), "location_a long, location_b long, n long")
    common = partial.groupBy("location_a", "location_b").agg(F.sum("n").alias("n_common"))
    sa = sizes.select(F.col("owner").cast("long").alias("location_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("owner").cast("long").alias("location_b"), F.col("size").alias("size_b"))
    out = common.join(sa, on="location_a").join(sb, on="location_b")
    n_union = F.col("size_a") + F.col("size_b") - F.col("n_common")
    return out.select(
        F.col("location_a").cast("int").alias("location_a"),
        F.col("location_b").cast("int").alias("location_b"),
        F.col("n_common").cast("bigint").alias("n_common"),
        n_union.cast("bigint").alias("n_union"),
        (F.col("n_common") / n_union).alias("jaccard"),
    )


def similar_owners(facts: DataFrame, owner: str = "main_keyword", min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Pairs (a < b) of owners whose keyword sets have Jaccard similarity >= ``min_jaccard``.

    With keywords ordered by rarity, similar sets share a keyword among the
    first ``size - min_jaccard * size + 1`` of each. At their first shared
    keyword, enough of both sets must be left to reach the similarity.
    """
    sets = keyword_sets(facts, owner)
    rarity = sets.groupBy("kw").agg(F.count(F.lit(1)).alias("n_owners"))
    members = Window.partitionBy("owner")
    placed = sets.join(rarity, on="kw").select(
        "owner",
        "kw",
        F.row_number().over(members.orderBy("n_owners", "kw")).alias("place"),
        F.count(F.lit(1)).over(members).alias("size"),
    )
    # The small margin keeps pairs that reach the limit exactly.
    needed = F.ceil(F.col("size") * F.lit(min_jaccard) - 1e-9)
    rarest = placed.filter(F.col("place") <= F.col("size") - needed + 1)
    left, right = (rarest.select("kw", *[F.col(c).alias(f"{c}_{side}") for c in ("owner", "place", "size")]) for side in "ab")
    reachable = 1 + F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    least_common = (F.col("size_a") + F.col("size_b")) * F.lit(min_jaccard / (1 + min_jaccard)) - 1e-9
    candidates = (
        left.join(right, on="kw")
        .filter((F.col("owner_a") < F.col("owner_b")) & (reachable >= least_common))
        .select("owner_a", "owner_b", "size_a", "size_b")
        .distinct()
    )
    sets_a, sets_b = (sets.select(F.col("owner").alias(f"owner_{side}"), "kw") for side in "ab")
    common = (
        candidates.join(sets_a, on="owner_a")
        .join(sets_b, on=["owner_b", "kw"])
        .groupBy("owner_a", "owner_b", "size_a", "size_b")
        .agg(F.count(F.lit(1)).alias("n_common"))
    )
    jaccard = F.col("n_common") / (F.col("size_a") + F.col("size_b") - F.col("n_common"))
    return common.select(F.col("owner_a").alias("keyword_a"), F.col("owner_b").alias("keyword_b"), jaccard.alias("est_jaccard")).filter(
        F.col("est_jaccard") >= min_jaccard
    )
