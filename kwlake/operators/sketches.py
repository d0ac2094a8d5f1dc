"""Approximate and sampled views of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1% keeps every group well
# within a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_keywords(facts: DataFrame) -> DataFrame:
    """Estimated distinct related keywords per country (HyperLogLog++, combined map-side)."""
    return facts.groupBy("location_name").agg(
        F.approx_count_distinct("secondary_keyword", rsd=DISTINCT_RSD).cast("bigint").alias("est_keywords")
    )


def approx_volume_quantiles(facts: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of volume per country; null where a country has no volume."""
    agg = (
        facts.filter(F.col("location_name").isNotNull())
        .groupBy("location_name")
        .agg(
            F.count("search_volume").alias("n"),
            F.percentile_approx("search_volume", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        )
    )
    return agg.select(
        "location_name",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def keyword_counts_with_total(facts: DataFrame) -> DataFrame:
    """Rows per related keyword plus the grand total, in one pass over the facts.

    A rollup on the keyword yields every keyword's count (``is_total`` false)
    and one total row (``is_total`` true) from the same scan; counting is a
    distributed hash aggregation combined map-side, so no task holds more
    than its share of distinct keywords and the counts are exact.
    """
    return (
        facts.filter(F.col("secondary_keyword").isNotNull())
        .rollup("secondary_keyword")
        .agg(F.count(F.lit(1)).alias("est_count"), (F.grouping_id() == 1).alias("is_total"))
    )


def heavy_hitters(counts: DataFrame, total: int, support: float = 0.001) -> DataFrame:
    """Related keywords occurring in at least ``support`` of the rows with a keyword,
    from ``keyword_counts_with_total`` and its total."""
    return counts.filter(~F.col("is_total") & (F.col("est_count") >= F.lit(support * total))).select(
        "secondary_keyword", "est_count"
    )


def stratified_sample(facts: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample: every row kept independently with probability ``fraction``,
    so every country is sampled at the same rate.

    The choice is a seeded hash of the row's place in its file, so it does not
    depend on how the files are split among tasks. ``facts`` must come straight
    from files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    chosen = F.pmod(place, F.lit(1 << 31)) < F.lit(int(fraction * (1 << 31)))
    return facts.filter(chosen)
