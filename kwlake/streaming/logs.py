"""Hourly log-level counts maintained from the log stream.

Each micro-batch counts its own records per (UTC hour, level) and adds those
counts into the count table: the new version ``counts=<batch_id>`` is the
previous version plus the batch's counts. The table holds one row per hour
and level, so this state stays small however long the stream runs, and a
record is counted whatever its lateness (hours or months). A rerun batch
rebuilds its own version from the same previous one, and a restart resumes
from the checkpoint, so every record counts exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kwlake.schemas import LOG_EVENT_SCHEMA
from kwlake.streaming.batches import child_names, file_source, path_exists, remove_own_folder


def hourly_level_counts(events: DataFrame) -> DataFrame:
    """Records per UTC hour and level."""
    return events.groupBy(F.date_trunc("hour", "created").alias("window_start"), F.col("levelname").alias("level")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _version(root: str, batch_id: int) -> str:
    return f"{root}/counts={batch_id}"


def _latest_version(spark: SparkSession, root: str, below: int | None = None) -> str | None:
    ids = sorted(
        (int(name.split("=", 1)[1]) for name in child_names(spark, root) if name.startswith("counts=")), reverse=True
    )
    for batch_id in ids:
        if below is not None and batch_id >= below:
            continue
        if path_exists(spark, f"{_version(root, batch_id)}/_SUCCESS"):
            return _version(root, batch_id)
    return None


class LogCountWriter:
    """Per micro-batch: add the batch's hourly counts into a new version of the count table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counts = hourly_level_counts(batch)
        previous = _latest_version(self.spark, self.root, below=batch_id)
        if previous is not None:
            counts = counts.unionByName(self.spark.read.parquet(previous))
            counts = counts.groupBy("window_start", "level").agg(F.sum("n").alias("n"))
        path = _version(self.root, batch_id)
        counts.write.mode("overwrite").parquet(path)
        # Of this run's versions two stay: the newest, and the one before for its readers.
        self.written = [*(p for p in self.written if p != path), path]
        for old in self.written[:-2]:
            remove_own_folder(self.spark, old)
        self.written = self.written[-2:]


def start_log_count_stream(
    spark: SparkSession, source_path: str, out_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the log-count stream over a folder of log-record tables."""
    reader = file_source(spark, LOG_EVENT_SCHEMA, max_files_per_trigger)
    events = reader.parquet(source_path).select("created", "levelname")
    writer = events.writeStream.foreachBatch(LogCountWriter(spark, out_root))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_log_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The current count table."""
    latest = _latest_version(spark, out_root)
    if latest is None:
        return spark.createDataFrame([], "window_start timestamp, level string, n bigint")
    return spark.read.parquet(latest).select("window_start", "level", "n")
