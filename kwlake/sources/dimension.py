"""The locale dimension from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwlake.schemas import DIMENSION_COLUMNS


def read_dimension_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The whole dimension table over JDBC; the dialect maps the column types.

    The table is small and read once per job; joins broadcast it after a size
    check (JDBC gives the planner no size estimate).
    """
    return spark.read.jdbc(url, table, properties=properties or {}).select(*DIMENSION_COLUMNS)
