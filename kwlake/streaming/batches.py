"""Idempotent micro-batch output.

``foreachBatch`` is at-least-once: after a failure Spark reruns the last
micro-batch with the same id and the same input files. Each batch therefore
writes into its own ``batch_id=<id>`` partition with dynamic partition
overwrite: a rerun replaces exactly the folders of its own batch and never
touches another batch's output (and never a whole country's history).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kwlake.session import apply_job_conf

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under ``<partition_by...>/batch_id=<id>``, replacing a previous attempt."""
    cols = list(partition_by or []) + [BATCH_COLUMN]
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .format(fmt)
        .save(path)
    )


def file_source(spark: SparkSession, schema, max_files_per_trigger: int | None = None) -> DataStreamReader:
    """A reader of arriving files, whatever their age: by default Spark skips
    files dated a week before the newest one. Applies the job settings first."""
    apply_job_conf(spark)
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
