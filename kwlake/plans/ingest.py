"""Ingestion: landed response documents -> enriched, keyed facts -> lake and topic.

Parsing the bodies (up to a few hundred KB of JSON each) is the expensive
step, so it happens exactly once per run: one pass turns every document into
its fact rows plus a marker row for each rejected document, enriches and keys
the facts, and writes the result to a staging table in the shared work
folder. The lake append, the topic publish, the reject report and the list
of written partitions then read that columnar staging table. A lost executor
therefore never forces a re-parse, and nothing large is held in memory.
The streaming job runs the same steps per micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.functions.keys import composite_key, hashed_key
from kwlake.operators.enrich import clean_dimension
from kwlake.operators.flatten import document_rows
from kwlake.operators.joins import bounded_broadcast
from kwlake.schemas import DIMENSION_ATTRIBUTES, FACT_COLUMNS
from kwlake.session import fresh_folder
from kwlake.sinks.lake import PARTITION_COLUMN, append_to_lake
from kwlake.sinks.topic import fact_messages, publish
from kwlake.sources.responses import documents
from kwlake.streaming.batches import remove_own_folder

REJECT_FLAG = "is_reject"
REJECT_COLUMNS = ["file_name", "landed_at", "reason", "body"]


@dataclass(frozen=True)
class IngestTargets:
    """Where one ingestion writes: lake folder, topic (path or Kafka options), reject folder."""

    lake_path: str
    topic: str | dict
    rejects_path: str


def parsed_documents(responses: DataFrame) -> DataFrame:
    """Parsed documents with the raw body kept only where the document is rejected."""
    docs = documents(responses)
    return docs.select(
        "fetch_month",
        "object_name",
        "landed_at",
        "file_name",
        "doc",
        "status",
        F.when(F.col("status") != "ok", F.col("body")).alias("body"),
    )


def staged_rows(docs: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts (17 lake columns) and reject markers of the documents, in one frame.

    The enrichment is a left join to the complete dimension rows, broadcast
    after a size check; marker rows never match it.
    """
    rows = document_rows(docs)
    d = bounded_broadcast(clean_dimension(dim)).alias("d")
    cond = (
        (F.col("r.location_code") == F.col("d.location_code"))
        & (F.col("r.language_code") == F.col("d.language_code"))
        & ~F.col(f"r.{REJECT_FLAG}")
    )
    joined = rows.alias("r").join(d, cond, "left")
    cols = [
        F.col(f"d.{c}" if c in DIMENSION_ATTRIBUTES else f"r.{c}").alias(c)
        for c in FACT_COLUMNS
        if c not in ("CK", "hashed_key")
    ]
    out = joined.select(
        *cols,
        F.col("r.landed_at").alias("landed_at"),
        F.col("r.place").alias("place"),
        F.col("r.status").alias("reason"),
        F.when(F.col(f"r.{REJECT_FLAG}"), F.col("r.body")).alias("body"),
        F.col(f"r.{REJECT_FLAG}").alias(REJECT_FLAG),
    )
    return out.withColumn("CK", composite_key()).withColumn("hashed_key", hashed_key("CK"))


def facts_of(docs: DataFrame, dim: DataFrame) -> DataFrame:
    """Parsed documents -> the 17 lake columns."""
    return staged_rows(docs, dim).filter(~F.col(REJECT_FLAG)).select(*FACT_COLUMNS)


def rejects_of(docs: DataFrame) -> DataFrame:
    """Documents that failed to parse or held out-of-range values, with the raw body."""
    return docs.filter(F.col("status") != "ok").select("file_name", "landed_at", F.col("status").alias("reason"), "body")


def write_stage(docs: DataFrame, dim: DataFrame, path: str) -> None:
    """Parse, flatten, enrich and key the documents once into a staging table."""
    staged_rows(docs, dim).write.mode("overwrite").partitionBy(REJECT_FLAG).parquet(path)


def _staged(spark: SparkSession, path: str, rejects: bool) -> DataFrame:
    # The flag is a partition folder (is_reject=true/false); the filter prunes to one of them.
    return spark.read.parquet(path).filter(F.col(REJECT_FLAG).cast("string") == F.lit(str(rejects).lower()))


def staged_facts(spark: SparkSession, path: str, *more: str) -> DataFrame:
    """The fact rows of a staging table, with ``more`` of its columns (landed_at, place)."""
    return _staged(spark, path, False).select(*FACT_COLUMNS, *more)


def staged_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The reject rows of a staging table, with their raw bodies."""
    return _staged(spark, path, True).select(*REJECT_COLUMNS)


def ingest_batch(spark: SparkSession, responses: DataFrame, dim: DataFrame, targets: IngestTargets) -> DataFrame:
    """Append the batch's facts to the lake, publish them, keep the rejects.

    Returns the partitions written with their fact counts (at most one row per
    dimension country plus the default partition, so it is safe to bring back).
    """
    stage = fresh_folder(spark, "ingest-stage")
    write_stage(parsed_documents(responses), dim, stage)
    facts = staged_facts(spark, stage)
    append_to_lake(facts, targets.lake_path)
    publish(fact_messages(facts), targets.topic)
    staged_rejects(spark, stage).write.mode("append").parquet(targets.rejects_path)
    written = facts.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n_facts")).collect()
    remove_own_folder(spark, stage)
    return spark.createDataFrame([tuple(r) for r in written], f"{PARTITION_COLUMN} string, n_facts bigint")
