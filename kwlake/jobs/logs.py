"""Log jobs: index documents and dashboard counts over the log record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kwlake.operators import logs as op
from kwlake.session import fresh_folder
from kwlake.sources.tables import read_table
from kwlake.jobs import job

LOG_DOC_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("log_date", T.DateType()),
    ]
)


def _events(spark, base_dir):
    return read_table(spark, base_dir, "log_events")


def write_log_documents(docs: DataFrame, path: str) -> None:
    """JSON lines, one folder per ``log_date``, ready for bulk loading into an index.

    ``rebalance`` on the date gathers each day's documents into few files
    instead of one small file per task and day; a busy day is split.
    """
    docs.hint("rebalance", "log_date").write.mode("append").partitionBy("log_date").json(path)


@job
def export_log_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log records as index documents, written as JSON lines in daily folders and read back."""
    out = fresh_folder(spark, "logdocs")
    write_log_documents(op.log_documents(_events(spark, base_dir)), out)
    return spark.read.schema(LOG_DOC_SCHEMA).json(out).select("timestamp", "level", "message", "log_date")


@job
def log_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log records per UTC day and level (the dashboard's table)."""
    return op.log_level_counts(_events(spark, base_dir))


@job
def log_errors_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily error and warning counts and error rate per module file."""
    return op.log_errors_by_file(_events(spark, base_dir))


# Reference SQL (DuckDB dialect, session time zone UTC) for the log jobs.

_ISO = """strftime(created, '%Y-%m-%dT%H:%M:%S') ||
  CASE WHEN epoch_us(created) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(created) % 1000000 AS VARCHAR), 6, '0') ELSE '' END"""

EXPORT_LOG_DOCUMENTS_SQL = f"""
SELECT {_ISO} || 'Z' AS timestamp, levelname AS level,
       ' ' || name || '- [' || levelname || '] - ' || filename || ' - ' || message || ' - '
       || strftime(created, '%Y-%m-%d %H:%M:%S') || ',' || lpad(CAST((epoch_us(created) % 1000000) // 1000 AS VARCHAR), 3, '0') || ' ' AS message,
       CAST(created AS DATE) AS log_date
FROM log_events
"""

LOG_LEVEL_COUNTS_SQL = """
SELECT CAST(created AS DATE) AS day, levelname AS level, count(*) AS n FROM log_events GROUP BY ALL
"""

LOG_ERRORS_BY_FILE_SQL = """
SELECT filename, CAST(created AS DATE) AS day, count(*) AS n_total,
       count(*) FILTER (WHERE levelname IN ('ERROR', 'CRITICAL')) AS n_error,
       count(*) FILTER (WHERE levelname = 'WARNING') AS n_warning,
       count(*) FILTER (WHERE levelname IN ('ERROR', 'CRITICAL')) / count(*) AS error_rate
FROM log_events GROUP BY ALL
"""
