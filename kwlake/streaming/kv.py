"""Keep the key-value table current from the fact topic.

Each micro-batch decodes and validates its messages once into a staging
table, appends the rejects (with their position) to the reject table, and
appends the newest accepted message per key to the item table. However large
that table is, a batch writes only its own items. A rerun batch replaces its
own rows alone, so restarts and retries give the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kwlake.operators.serving import (
    ORDERED_KV_COLUMNS,
    POSITION,
    decode_messages,
    latest_per_key,
    validate_messages,
)
from kwlake.schemas import KV_COLUMNS
from kwlake.session import apply_job_conf
from kwlake.sinks.item_log import ItemLog
from kwlake.streaming.batches import file_source, remove_own_folder, write_batch

MESSAGE_TABLE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)


class KvBatchWriter:
    """Per micro-batch: stage, reject, append the newest items; every
    ``compact_every`` batches a compaction bounds how much readers reduce."""

    def __init__(self, spark: SparkSession, kv_root: str, rejects_path: str, compact_every: int = 32):
        self.spark = spark
        self.kv_root = kv_root
        self.rejects_path = rejects_path
        self.items = ItemLog(spark, kv_root)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stage = f"{self.kv_root}/_stage/batch={batch_id}"
        validate_messages(decode_messages(batch)).write.mode("overwrite").parquet(stage)
        checked = self.spark.read.parquet(stage)
        rejects = checked.filter(F.col("status") != "ok").select(*POSITION, "timestamp", "status", "missing")
        write_batch(rejects, self.rejects_path, batch_id)
        self.items.append(latest_per_key(checked).select(*ORDERED_KV_COLUMNS), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.items.compact(batch_id)
        remove_own_folder(self.spark, stage)


def message_stream(spark: SparkSession, topic_path: str | dict, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic's messages as they arrive, from a message table folder or with Kafka options."""
    if isinstance(topic_path, dict):
        apply_job_conf(spark)
        return spark.readStream.format("kafka").options(**{"startingOffsets": "earliest", **topic_path}).load()
    table = file_source(spark, MESSAGE_TABLE_SCHEMA, max_files_per_trigger).parquet(topic_path)
    # A message written without a time arrived with its file.
    return table.withColumn("timestamp", F.coalesce("timestamp", "_metadata.file_modification_time"))


def start_kv_stream(
    spark: SparkSession,
    topic_path: str | dict,
    kv_root: str,
    rejects_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream the topic (a message table folder, or Kafka options) into the item table."""
    writer = message_stream(spark, topic_path, max_files_per_trigger).writeStream.foreachBatch(KvBatchWriter(spark, kv_root, rejects_path))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_items(spark: SparkSession, kv_root: str) -> DataFrame:
    """The item table: one row per key."""
    items = ItemLog(spark, kv_root).read()
    if items is None:
        raise FileNotFoundError(f"no items under {kv_root}")
    return items.select(*KV_COLUMNS)
