"""Acquisition: due requests -> keyword-service calls -> landed responses -> ledger rows.

The request plan (normalise, dedupe, resolve, monthly gate) is one Catalyst
plan over the request table. Calls to the keyword service run on executors
with ``mapInPandas``, one client per task; the number of partitions bounds
how many calls run at once. Responses are written once to a fetch log and
everything after reads that log, so a retried task or a second action never
repeats a call. Only successful, landed responses reach the ledger; a failed
fetch leaves its key due for the next run.
"""

from __future__ import annotations

import datetime as dt
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.functions.encoding import request_payload
from kwlake.functions.names import landing_object_name
from kwlake.functions.timefmt import year_month
from kwlake.operators.intake import DEFAULT_AS_OF, plan_requests

# A transport takes one JSON payload and returns (HTTP status, body text).
Transport = Callable[[str], tuple[int, str]]


def http_transport(url: str, auth_header: str, timeout: float = 60.0) -> Callable[[], Transport]:
    """Factory of a POST transport to the keyword service (one per task)."""

    def make() -> Transport:
        def call(payload: str) -> tuple[int, str]:
            req = urllib.request.Request(
                url,
                data=payload.encode("utf-8"),
                headers={"Authorization": auth_header, "Content-Type": "application/json"},
                method="POST",
            )
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")

        return call

    return make


# Characters of answers that a task holds before it passes them on.
HELD_CHARACTERS = 4_000_000


def _fetcher(make_transport: Callable[[], Transport], held_characters: int = HELD_CHARACTERS):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = make_transport()
        for pdf in batches:
            answers, first, held = [], 0, 0
            for end, payload in enumerate(pdf["payload"], 1):
                try:
                    status, body = call(payload)
                    answers.append((int(status), body, None))
                    held += len(body or "")
                except Exception as exc:  # a failed call is an outcome, not a job failure
                    answers.append((None, None, f"{type(exc).__name__}: {exc}"))
                if held >= held_characters or end == len(pdf):
                    statuses, bodies, errors = map(list, zip(*answers))
                    yield pdf.iloc[first:end].assign(status=statuses, body=bodies, error=errors)
                    answers, first, held = [], end, 0

    return fetch


@dataclass(frozen=True)
class AcquireTargets:
    """Where one acquisition writes: its fetch log (each run adds a folder), the landing table and the ledger."""

    fetch_log: str
    landing: str
    ledger: str


def fetch_responses(due: DataFrame, make_transport: Callable[[], Transport], partitions: int) -> DataFrame:
    """Call the service once per due request, ``partitions`` tasks in parallel."""
    schema = ", ".join(f.name + " " + f.dataType.simpleString() for f in due.schema.fields) + ", status int, body string, error string"
    return due.repartition(partitions, "request_id").mapInPandas(_fetcher(make_transport), schema)


def acquire(
    spark: SparkSession,
    requests: DataFrame,
    dim: DataFrame,
    ledger: DataFrame,
    make_transport: Callable[[], Transport],
    targets: AcquireTargets,
    as_of: dt.datetime = DEFAULT_AS_OF,
    partitions: int = 8,
) -> DataFrame:
    """Run one acquisition; returns one outcome per request:
    ``superseded``, ``unresolved``, ``already_searched``, ``fetched`` or ``failed``."""
    plan = plan_requests(requests, dim, ledger, as_of)
    due = plan.filter(F.col("outcome") == "due").select(
        "request_id",
        "keyword",
        "location_code",
        "language_code",
        "username",
        "login_datetime",
        request_payload(F.col("keyword"), F.col("location_code"), F.col("language_code")).alias("payload"),
        landing_object_name(F.col("keyword"), F.col("location_code")).alias("object_name"),
        year_month("login_datetime").alias("fetch_month"),
    )
    # This run's own part of the log: earlier runs' fetches are landed and recorded already.
    run_log = f"{targets.fetch_log}/run={uuid.uuid4().hex}"
    fetch_responses(due, make_transport, partitions).write.parquet(run_log)
    fetched = spark.read.parquet(run_log)
    ok = fetched.filter((F.col("status") == 200) & F.col("body").isNotNull())
    ok.select("object_name", "fetch_month", F.col("login_datetime").alias("landed_at"), "body").write.mode(
        "append"
    ).partitionBy("fetch_month").parquet(targets.landing)
    ok.select(
        F.col("keyword"),
        F.col("language_code").alias("language"),
        F.col("location_code").alias("location"),
        "username",
        F.col("login_datetime").alias("insertDatetime"),
    ).write.mode("append").parquet(targets.ledger)
    succeeded = (F.col("status") == 200) & F.col("body").isNotNull()
    results = fetched.select("request_id", F.when(succeeded, "fetched").otherwise("failed").alias("result"))
    # Later requests of a key wait on its one fetch: if that fetch failed, so did they.
    failed_keys = fetched.filter(~succeeded).select(
        F.lower("keyword").alias("key_keyword"), "language_code", "location_code", F.lit(True).alias("key_failed")
    ).distinct()
    out = (
        plan.withColumn("key_keyword", F.lower("keyword"))
        .join(results, on="request_id", how="left")
        .join(failed_keys, on=["key_keyword", "language_code", "location_code"], how="left")
    )
    outcome = (
        F.when(F.col("result").isNotNull(), F.col("result"))
        .when(F.col("waits_on_key") & F.coalesce("key_failed", F.lit(False)), F.lit("failed"))
        .otherwise(F.col("outcome"))
    )
    return out.select("request_id", "keyword", "location_code", "language_code", outcome.alias("outcome"))
