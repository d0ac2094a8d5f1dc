"""Continuous ingestion of newly landed response documents.

The landing folder is read as a file stream (files in arrival order), the
dimension is a static lookup, and every micro-batch runs the same transform
as the batch job, writing lake, topic and rejects idempotently per batch.
Progress lives in the checkpoint: a restart resumes after the last
committed batch, and a rerun batch replaces its own output. With
``archive_dir`` Spark moves each source file there once its batch is
committed (``cleanSource=archive``), i.e. only after its facts are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kwlake.operators.enrich import clean_dimension
from kwlake.plans.ingest import IngestTargets, parsed_documents, staged_facts, staged_rejects, write_stage
from kwlake.sources.responses import JSON_FILE_OPTIONS, documents_from_json_files
from kwlake.schemas import LANDED_RESPONSE_SCHEMA, RESPONSE_SCHEMA
from kwlake.sinks.console import print_facts
from kwlake.sinks.lake import PARTITION_COLUMN
from kwlake.sinks.topic import FACT_TOPIC, fact_messages
from kwlake.streaming.batches import file_source, path_exists, remove_own_folder, write_batch


class IngestBatchWriter:
    """The per-micro-batch job: documents -> staged facts and rejects -> lake, topic, rejects.

    The batch is parsed once into ``<stage_root>/batch=<id>``; every output is
    written from there under the batch's own id, replacing an earlier attempt.
    The stage stays until the next batch starts: a retry writes the same rows
    into the same country folders, even if the dimension has changed since.
    """

    def __init__(
        self,
        spark: SparkSession,
        dim: DataFrame,
        targets: IngestTargets,
        stage_root: str,
        topic: str = FACT_TOPIC,
        console_rows: int = 0,
        json_files: bool = False,
    ):
        self.spark = spark
        self.json_files = json_files
        self.dim = clean_dimension(dim)
        self.targets = targets
        self.stage_root = stage_root
        self.topic = topic
        self.console_rows = console_rows
        self.finished: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stage = f"{self.stage_root}/batch={batch_id}"
        if self.finished not in (None, stage):
            remove_own_folder(self.spark, self.finished)
        if not path_exists(self.spark, f"{stage}/_SUCCESS"):
            docs = documents_from_json_files(batch) if self.json_files else parsed_documents(batch)
            write_stage(docs, self.dim, stage)
        facts = staged_facts(self.spark, stage)
        if self.console_rows:
            print_facts(facts, self.console_rows)
        write_batch(facts.hint("rebalance", PARTITION_COLUMN), self.targets.lake_path, batch_id, [PARTITION_COLUMN])
        messages = fact_messages(facts)
        write_batch(messages.selectExpr("key", "value", f"'{self.topic}' AS topic"), self.targets.topic, batch_id)
        write_batch(staged_rejects(self.spark, stage), self.targets.rejects_path, batch_id)
        self.finished = stage


def start_ingest_stream(
    spark: SparkSession,
    landing_path: str,
    dim: DataFrame,
    targets: IngestTargets,
    checkpoint: str,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    console_rows: int = 0,
    json_files: bool = False,
) -> StreamingQuery:
    """Start the ingestion stream over a landing folder.

    The landing holds tables of bodies (Parquet, the default) or, with
    ``json_files``, one JSON file per response under ``<fetch_month>/``
    folders (``landing_path`` then names the file pattern). Each micro-batch
    goes, in order, to the console (first ``console_rows`` facts, if any),
    the lake and the topic.
    """
    reader = file_source(spark, RESPONSE_SCHEMA if json_files else LANDED_RESPONSE_SCHEMA, max_files_per_trigger)
    if json_files:
        reader = reader.options(**JSON_FILE_OPTIONS)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    source = reader.json(landing_path).select("*", "_metadata") if json_files else reader.parquet(landing_path)
    batch_writer = IngestBatchWriter(
        spark, dim, targets, f"{checkpoint}/stage", console_rows=console_rows, json_files=json_files
    )
    writer = source.writeStream.foreachBatch(batch_writer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
