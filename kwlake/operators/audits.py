"""Data-quality audits of the lake, the dimension and the keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwlake.operators.enrich import clean_dimension
from kwlake.operators.joins import bounded_broadcast
from kwlake.schemas import DIMENSION_COLUMNS, FACT_COLUMNS, KEY_PARTS


def hashed_key_collisions(facts: DataFrame) -> DataFrame:
    """Hashed keys shared by two or more distinct CK values."""
    pairs = facts.select("CK", "hashed_key").distinct()
    return (
        pairs.groupBy("hashed_key")
        .agg(F.count(F.lit(1)).alias("n_keys"), F.min("CK").alias("first_ck"), F.max("CK").alias("last_ck"))
        .filter(F.col("n_keys") >= 2)
    )


def composite_key_ambiguity(facts: DataFrame) -> DataFrame:
    """CK values produced by more than one distinct tuple of key parts (nulls are values)."""
    per_tuple = facts.groupBy("CK", *KEY_PARTS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_tuple.groupBy("CK")
        .agg(F.count(F.lit(1)).alias("n_tuples"), F.sum("n").cast("bigint").alias("n_rows"))
        .filter(F.col("n_tuples") >= 2)
    )


def lake_duplicate_audit(facts: DataFrame) -> DataFrame:
    """Per source document: rows, distinct rows and the extra copies left by re-run appends.

    A first pass shuffles only names and row hashes. Equal rows have equal
    hashes, so only the documents it finds are compared in all columns.
    """
    hashed = facts.groupBy("file_name", F.xxhash64(*FACT_COLUMNS)).agg(F.count(F.lit(1)).alias("n"))
    suspects = hashed.filter("n > 1").select(F.col("file_name").alias("suspect")).distinct()
    checked = facts.join(suspects, F.col("file_name").eqNullSafe(F.col("suspect")), "left_semi")
    per_row = checked.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_file = per_row.groupBy("file_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_file.withColumn("n_extra", F.col("n_rows") - F.col("n_distinct")).filter(F.col("n_extra") > 0)


def unmatched_locale_facts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Codes of lake facts without a complete dimension row, and whether the location is known."""
    complete_keys = bounded_broadcast(clean_dimension(dim).select("location_code", "language_code").distinct())
    unmatched = facts.select("location_code", "language_code").join(
        complete_keys, on=["location_code", "language_code"], how="left_anti"
    )
    counts = unmatched.groupBy("location_code", "language_code").agg(F.count(F.lit(1)).alias("n_facts"))
    known = bounded_broadcast(
        dim.filter(F.col("location_code").isNotNull()).select("location_code").distinct().withColumn("known_location", F.lit(True))
    )
    return counts.join(known, on="location_code", how="left").select(
        "location_code", "language_code", "n_facts", F.coalesce("known_location", F.lit(False)).alias("known_location")
    )


def dimension_key_conflicts(dim: DataFrame) -> DataFrame:
    """Dimension keys held by several rows, which multiply facts in the enrichment join."""
    return (
        dim.groupBy("location_code", "language_code")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*DIMENSION_COLUMNS)).alias("n_distinct"),
            F.count_distinct("location_name").alias("n_names"),
        )
        .filter(F.col("n_rows") >= 2)
        .select("location_code", "language_code", "n_rows", "n_distinct", (F.col("n_names") > 1).alias("names_differ"))
    )
