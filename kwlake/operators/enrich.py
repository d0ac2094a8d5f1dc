"""Locale enrichment: clean the dimension and join it to facts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kwlake.operators.joins import bounded_broadcast
from kwlake.schemas import DIMENSION_COLUMNS, FACT_COLUMNS


def clean_dimension(dim: DataFrame) -> DataFrame:
    """Keep dimension rows without a null in any of the eight columns.

    Exact duplicates and repeated keys stay: the enrichment join repeats a
    fact once per matching row, as the lake always has.
    """
    return dim.select(*DIMENSION_COLUMNS).dropna(how="any")


def enrich_with_locale(flat: DataFrame, dim: DataFrame, clean: bool = True) -> DataFrame:
    """Left join on (location_code, language_code); unmatched facts keep six nulls.

    The dimension is small and fixed, so it is broadcast after a size check:
    the fact side is never shuffled, and a hot location costs nothing extra.
    """
    d = clean_dimension(dim) if clean else dim
    joined = flat.join(bounded_broadcast(d), on=["location_code", "language_code"], how="left")
    cols = [c for c in FACT_COLUMNS if c not in ("CK", "hashed_key")]
    return joined.select(*cols)
