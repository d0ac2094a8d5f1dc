"""Consecutive numbers for the rows of a table in a given order."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# monotonically_increasing_id holds a row's partition above its place there.
PLACE_BITS = 33


def number_rows(df: DataFrame, order: list[str], name: str, path: str) -> DataFrame:
    """``df`` with a column ``name`` that counts its rows from 0 in ``order``.

    The rows are range-sorted and stored under ``path`` with their place in
    their partition; each partition then starts where those before it end. Only
    one row count per partition passes through the driver.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumn(name, F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    part = F.shiftright(name, PLACE_BITS)
    counts = sorted(stored.groupBy(part.alias("part")).count().collect())
    starts = accumulate((row["count"] for row in counts), initial=0)
    known = F.create_map(*[F.lit(value) for row, start in zip(counts, starts) for value in (row.part, start)]) if counts else F.create_map()
    place = F.col(name).bitwiseAND((1 << PLACE_BITS) - 1)
    return stored.withColumn(name, F.coalesce(F.try_element_at(known, part), F.lit(0)) + place)
