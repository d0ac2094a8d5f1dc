"""The fact lake: Parquet, one folder per ``location_name``, append-only.

Inside a country's folder every load has a folder of its own, whether it came
from a batch append or from a stream's micro-batch. So a retried micro-batch
can replace its own rows, and all of them are read as one table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.schemas import FACT_COLUMNS, FACT_SCHEMA
from kwlake.streaming.batches import BATCH_COLUMN

PARTITION_COLUMN = "location_name"

# Countries that one task writes side by side; it sorts only the rows of further ones.
OPEN_COUNTRIES = 64
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def append_to_lake(facts: DataFrame, lake_path: str) -> None:
    """Append facts, never deduplicating: a rerun of a batch doubles its rows.

    ``rebalance`` on the partition column lets each country be written by a
    few tasks instead of every task writing a small file into every country;
    adaptive execution splits a hot country over several tasks. A task keeps
    the files of its countries open together: otherwise Spark first sorts all
    its rows by country, which holds them unpacked in memory or spills them.
    """
    conf = facts.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, OPEN_COUNTRIES)
    try:
        (
            facts.select(*FACT_COLUMNS)
            .withColumn(BATCH_COLUMN, F.lit(f"load-{uuid.uuid4().hex[:12]}"))
            .hint("rebalance", PARTITION_COLUMN)
            .write.mode("append")
            .partitionBy(PARTITION_COLUMN, BATCH_COLUMN)
            .parquet(lake_path)
        )
    finally:
        conf.set(_OPEN_FILES, before)


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The lake with its declared types; the default partition reads as null."""
    return spark.read.schema(FACT_SCHEMA).parquet(lake_path).select(*FACT_COLUMNS)


def register_lake(spark: SparkSession, table: str, lake_path: str) -> DataFrame:
    """Declare the lake as an external partitioned table, discover its partitions and return its facts."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({cols}, {BATCH_COLUMN} string) USING parquet "
        f"PARTITIONED BY ({PARTITION_COLUMN}, {BATCH_COLUMN}) LOCATION '{lake_path}'"
    )
    spark.catalog.recoverPartitions(table)
    return spark.table(table).select(*FACT_COLUMNS)


def partition_counts(lake: DataFrame) -> DataFrame:
    """Rows and summed volume per lake partition (null for the default one)."""
    return lake.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("search_volume").cast("bigint").alias("total_volume"),
    )
