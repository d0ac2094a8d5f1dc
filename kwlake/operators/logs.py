"""Application log records -> search-index documents and dashboard counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwlake.functions.timefmt import asctime, log_timestamp


def log_documents(events: DataFrame) -> DataFrame:
    """One index document per record: ISO ``timestamp`` with ``Z``, ``level`` and
    the formatted ``message`` line; ``log_date`` is the UTC day."""
    message = F.concat(
        F.lit(" "),
        F.col("name"),
        F.lit("- ["),
        F.col("levelname"),
        F.lit("] - "),
        F.col("filename"),
        F.lit(" - "),
        F.col("message"),
        F.lit(" - "),
        asctime("created"),
        F.lit(" "),
    )
    return events.select(
        log_timestamp("created").alias("timestamp"),
        F.col("levelname").alias("level"),
        message.alias("message"),
        F.to_date("created").alias("log_date"),
    )


def log_level_counts(events: DataFrame) -> DataFrame:
    """Records per UTC day and level."""
    return events.groupBy(F.to_date("created").alias("day"), F.col("levelname").alias("level")).agg(
        F.count(F.lit(1)).alias("n")
    )


def log_errors_by_file(events: DataFrame) -> DataFrame:
    """Daily totals, errors (ERROR or CRITICAL), warnings and error rate per module file."""
    level = F.col("levelname")
    out = events.groupBy("filename", F.to_date("created").alias("day")).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(level.isin("ERROR", "CRITICAL")).alias("n_error"),
        F.count_if(level == "WARNING").alias("n_warning"),
    )
    return out.withColumn("error_rate", F.col("n_error") / F.col("n_total"))
