"""From landed documents to the key-value table in one run: lake, topic and items.

The items are read from the topic alone. There the newest message of a key
wins, so messages are numbered in the order of their documents' landing, and
within a document in its own order. A run that stops and starts again under the
same number goes on after its last finished step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.operators.numbering import number_rows
from kwlake.plans.ingest import parsed_documents, staged_facts, staged_rejects, write_stage
from kwlake.sinks.lake import PARTITION_COLUMN
from kwlake.sinks.topic import FACT_TOPIC, fact_messages
from kwlake.streaming.batches import path_exists, write_batch
from kwlake.streaming.kv import current_items, start_kv_stream

DOCUMENT_ORDER = ["landed_at", "file_name", "place"]


def numbered_messages(facts: DataFrame, path: str) -> DataFrame:
    """One message per fact (with landed_at and place), its offset growing from older to newer facts."""
    numbered = number_rows(facts, DOCUMENT_ORDER, "offset", path)
    columns = [F.lit(FACT_TOPIC).alias("topic"), F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")]
    encoded = fact_messages(numbered, "offset")
    return encoded.select("key", "value", *columns)


def refresh_items(spark: SparkSession, responses: DataFrame, dim: DataFrame, root: str, run: int) -> DataFrame:
    """Take the documents to the lake and the topic, and the topic's new messages into the items.

    All tables lie under ``root``; ``run`` numbers the runs over them. Returns the current items.
    """
    stage, messages = f"{root}/runs/{run}/documents", f"{root}/topic/run={run}"
    if not path_exists(spark, f"{stage}/_SUCCESS"):
        write_stage(parsed_documents(responses), dim, stage)
    if not path_exists(spark, f"{messages}/_SUCCESS"):
        write_batch(staged_facts(spark, stage).hint("rebalance", PARTITION_COLUMN), f"{root}/lake", run, [PARTITION_COLUMN])
        write_batch(staged_rejects(spark, stage), f"{root}/document_rejects", run)
        facts = staged_facts(spark, stage, "landed_at", "place")
        numbered_messages(facts, f"{root}/runs/{run}/numbered").write.mode("overwrite").parquet(messages)
    start_kv_stream(spark, f"{root}/topic/*", f"{root}/items", f"{root}/message_rejects", f"{root}/checkpoint").awaitTermination()
    return current_items(spark, f"{root}/items")
