"""Incremental warehouse load: every new lake file loaded exactly once.

The lake folder is read as a file stream, so the checkpoint remembers which
files were loaded and a restart resumes with the files not yet seen. Each
micro-batch is written to the warehouse table under its own batch id; a
retried batch replaces its own rows. Repeated rows inside the lake stay
repeated: the load never deduplicates content.

The warehouse is a Parquet table or, with ``jdbc_target``, a relational one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kwlake.schemas import FACT_COLUMNS, FACT_SCHEMA
from kwlake.streaming.batches import file_source, write_batch


def start_warehouse_load(
    spark: SparkSession,
    lake_path: str,
    warehouse: str | Callable[[DataFrame, int], None],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the incremental load of new lake files into the warehouse: a
    table's folder, or a function that stores a batch's rows under its id."""
    store = warehouse if callable(warehouse) else lambda rows, batch_id: write_batch(rows, warehouse, batch_id)
    reader = file_source(spark, FACT_SCHEMA, max_files_per_trigger)
    lake = reader.parquet(lake_path)
    writer = lake.writeStream.foreachBatch(lambda df, batch_id: store(df.select(*FACT_COLUMNS), batch_id))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_warehouse(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """The warehouse table with the 17 lake columns."""
    return spark.read.parquet(warehouse_path).select(*FACT_COLUMNS)


def jdbc_target(url: str, table: str, properties: dict | None = None) -> Callable[[DataFrame, int], None]:
    """Store batches in a relational table.

    Tasks commit on their own, so a failed attempt can leave rows behind. Each
    attempt therefore has a name, and is listed in ``<table>_loads`` once all
    its rows are stored; ``loaded_once`` selects the rows that count.
    """

    def store(rows: DataFrame, batch_id: int) -> None:
        load = [F.lit(batch_id).cast("long").alias("batch_id"), F.lit(uuid.uuid4().hex).alias("attempt")]
        rows.select("*", *load).write.jdbc(url, table, mode="append", properties=properties or {})
        rows.sparkSession.range(1).select(*load).write.jdbc(url, f"{table}_loads", mode="append", properties=properties or {})

    return store


def loaded_once(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """The stored rows of one complete attempt per batch."""
    counted = loads.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(counted, ["batch_id", "attempt"]).select(*FACT_COLUMNS)
