"""Live gate over the request stream: fetch each key at most once a month.

Within a session only the last entry of a keyword counts, and a session's
entries all carry its login time. The stream therefore keeps, per (session,
login time, capitalised keyword), the entry with the largest request id, as
streaming state with a watermark on the login time (sessions older than the
watermark are closed and their state dropped). Each micro-batch resolves the
updated entries to a location and language (static lookups) and appends them
as candidates; the gated result keeps, per (keyword, language, location,
month), one request among the sessions' final entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kwlake.functions.text import capitalize
from kwlake.functions.timefmt import year_month
from kwlake.operators.intake import country_key, location_lookup, top_language_per_location
from kwlake.operators.joins import bounded_broadcast
from kwlake.schemas import REQUEST_SCHEMA
from kwlake.streaming.batches import file_source, write_batch

SESSION_LATENESS = "32 days"


def session_last_entries(requests: DataFrame, lateness: str = SESSION_LATENESS) -> DataFrame:
    """Streaming state: each session's last entry per capitalised keyword."""
    return (
        requests.withWatermark("login_datetime", lateness)
        .groupBy("session_id", "login_datetime", capitalize("keyword").alias("keyword"))
        .agg(F.max(F.struct("request_id", "country")).alias("w"))
        .select("session_id", "login_datetime", "keyword", F.col("w.request_id").alias("request_id"), F.col("w.country").alias("country"))
    )


class GateBatchWriter:
    """Per micro-batch: resolve updated session entries and append them as candidates."""

    def __init__(self, dim: DataFrame, out_path: str):
        self.lookup = location_lookup(dim)
        self.languages = top_language_per_location(dim).select("location_code", "language_code")
        self.out_path = out_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        resolved = (
            batch.withColumn("country_key", country_key(F.col("country")))
            .join(bounded_broadcast(self.lookup), on="country_key", how="left")
            .join(bounded_broadcast(self.languages), on="location_code", how="left")
            .select(
                "session_id",
                "keyword",
                "request_id",
                "location_code",
                "language_code",
                year_month("login_datetime").alias("login_month"),
            )
        )
        write_batch(resolved, self.out_path, batch_id)


def start_request_gate_stream(
    spark: SparkSession, source_path: str, dim: DataFrame, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the request gate over a folder of request tables."""
    reader = file_source(spark, REQUEST_SCHEMA, max_files_per_trigger)
    entries = session_last_entries(reader.parquet(source_path))
    writer = entries.writeStream.outputMode("update").foreachBatch(GateBatchWriter(dim, out_path))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_gated_requests(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per (keyword, language, location, month) among the sessions' final entries."""
    cands = spark.read.parquet(out_path)
    final = cands.groupBy("session_id", "keyword").agg(
        F.max(F.struct("request_id", "location_code", "language_code", "login_month")).alias("w")
    )
    resolved = final.select(
        F.lower("keyword").alias("keyword"),
        F.col("w.language_code").alias("language_code"),
        F.col("w.location_code").alias("location_code"),
        F.col("w.login_month").alias("login_month"),
        F.col("w.request_id").alias("request_id"),
    ).filter(F.col("location_code").isNotNull())
    return resolved.groupBy("keyword", "language_code", "location_code", "login_month").agg(
        F.min("request_id").alias("request_id")
    )
