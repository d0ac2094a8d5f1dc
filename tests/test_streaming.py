"""Streaming jobs: stream equals batch across a stop and restart, and a
retried micro-batch leaves its output unchanged."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kwlake.jobs import ingest
from kwlake.operators.logs import log_level_counts
from kwlake.plans.ingest import IngestTargets
from kwlake.schemas import FACT_COLUMNS
from kwlake.sinks.lake import append_to_lake, read_lake, register_lake
from kwlake.sources.tables import read_table
from kwlake.streaming import ingest as ingest_stream
from kwlake.streaming import logs as log_stream
from kwlake.streaming import requests as request_stream
from kwlake.streaming import warehouse


def _halves(df, col):
    """Split rows into two arrivals at the median of ``col``."""
    mid = df.select(F.col(col).cast("double").alias("o")).approxQuantile("o", [0.5], 0.0)[0]
    return df.filter(F.col(col).cast("double") < mid), df.filter(F.col(col).cast("double") >= mid)


def _run_twice(parts, source, start):
    for part in parts:
        part.write.mode("append").parquet(source)
        start().awaitTermination()


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="kwlake-stream-")


def test_stream_ingest_equals_batch_across_restart(spark, sf, root):
    responses = read_table(spark, sf, "responses")
    dim = read_table(spark, sf, "countries_languages")
    targets = IngestTargets(f"{root}/lake", f"{root}/topic", f"{root}/rejects")
    early, late = _halves(responses.withColumn("o", F.unix_micros("landed_at")), "o")
    _run_twice(
        [early.drop("o"), late.drop("o")],
        f"{root}/landing",
        lambda: ingest_stream.start_ingest_stream(spark, f"{root}/landing", dim, targets, f"{root}/ckpt", max_files_per_trigger=1),
    )
    streamed = read_lake(spark, targets.lake_path)
    batch = ingest.ingest_responses(spark, sf)
    assert _bag(streamed) == _bag(batch)
    topic = spark.read.parquet(targets.topic)
    assert topic.count() == batch.count()


def test_retried_ingest_batch_changes_nothing(spark, sf, root):
    responses = read_table(spark, sf, "responses")
    dim = read_table(spark, sf, "countries_languages")
    targets = IngestTargets(f"{root}/lake", f"{root}/topic", f"{root}/rejects")
    writer = ingest_stream.IngestBatchWriter(spark, dim, targets, f"{root}/stage")
    writer(responses, 0)
    first = _bag(read_lake(spark, targets.lake_path))
    writer(responses, 0)
    assert _bag(read_lake(spark, targets.lake_path)) == first
    writer(responses, 1)
    doubled = _bag(read_lake(spark, targets.lake_path))
    assert doubled == first + first


def test_retry_after_a_country_was_renamed_doubles_nothing(spark, sf, root):
    responses = read_table(spark, sf, "responses").limit(20)
    dim = read_table(spark, sf, "countries_languages")
    targets = IngestTargets(f"{root}/lake", f"{root}/topic", f"{root}/rejects")
    ingest_stream.IngestBatchWriter(spark, dim, targets, f"{root}/stage")(responses, 0)
    first = _bag(read_lake(spark, targets.lake_path))
    renamed = dim.withColumn("location_name", F.concat("location_name", F.lit(" (new)")))
    ingest_stream.IngestBatchWriter(spark, renamed, targets, f"{root}/stage")(responses, 0)
    assert _bag(read_lake(spark, targets.lake_path)) == first


def test_appended_and_streamed_loads_are_one_lake(spark, sf, root):
    responses = read_table(spark, sf, "responses").limit(20)
    facts = read_table(spark, sf, "search_facts").limit(500)
    targets = IngestTargets(f"{root}/lake", f"{root}/topic", f"{root}/rejects")
    ingest_stream.IngestBatchWriter(spark, read_table(spark, sf, "countries_languages"), targets, f"{root}/stage")(responses, 0)
    streamed = _bag(read_lake(spark, targets.lake_path))
    append_to_lake(facts, targets.lake_path)
    both = streamed + _bag(facts.select(*FACT_COLUMNS))
    assert _bag(register_lake(spark, "one_lake", targets.lake_path)) == both
    warehouse.start_warehouse_load(spark, targets.lake_path, f"{root}/warehouse", f"{root}/loaded").awaitTermination()
    assert _bag(warehouse.read_warehouse(spark, f"{root}/warehouse")) == both


def test_log_stream_counts_late_records(spark, sf, root):
    events = read_table(spark, sf, "log_events").withColumn("o", F.monotonically_increasing_id())
    early, late = _halves(events, "o")
    _run_twice(
        [early.drop("o"), late.drop("o")],
        f"{root}/events",
        lambda: log_stream.start_log_count_stream(spark, f"{root}/events", f"{root}/counts", f"{root}/ckpt"),
    )
    streamed = log_stream.read_log_counts(spark, f"{root}/counts")
    batch = (
        read_table(spark, sf, "log_events")
        .groupBy(F.date_trunc("hour", "created").alias("window_start"), F.col("levelname").alias("level"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    assert _bag(streamed) == _bag(batch)
    assert log_level_counts(read_table(spark, sf, "log_events")).agg(F.sum("n")).first()[0] == streamed.agg(F.sum("n")).first()[0]


def test_request_gate_gives_one_row_per_key_and_month(spark, sf, root):
    requests = read_table(spark, sf, "search_requests")
    dim = read_table(spark, sf, "countries_languages")
    early, late = _halves(requests, "request_id")
    _run_twice(
        [early, late],
        f"{root}/requests",
        lambda: request_stream.start_request_gate_stream(spark, f"{root}/requests", dim, f"{root}/gated", f"{root}/ckpt"),
    )
    gated = request_stream.read_gated_requests(spark, f"{root}/gated")
    key = ["keyword", "language_code", "location_code", "login_month"]
    assert gated.count() == gated.select(*key).distinct().count()
    from kwlake.operators.intake import prepared_requests

    prep = prepared_requests(requests, dim).filter(F.col("kept") & F.col("location_code").isNotNull())
    expected = prep.select(
        F.lower("keyword").alias("keyword"), "language_code", "location_code", F.date_format("login_datetime", "yyyy-MM").alias("login_month")
    ).distinct()
    assert _bag(gated.select(*key)) == _bag(expected)


def test_warehouse_load_mirrors_lake_once(spark, sf, root):
    facts = read_table(spark, sf, "search_facts").select(*FACT_COLUMNS)
    early, late = _halves(facts.withColumn("o", F.xxhash64("file_name")), "o")
    _run_twice(
        [early.drop("o"), late.drop("o")],
        f"{root}/lake",
        lambda: warehouse.start_warehouse_load(spark, f"{root}/lake", f"{root}/wh", f"{root}/ckpt", max_files_per_trigger=1),
    )
    # A run with nothing new loads nothing.
    warehouse.start_warehouse_load(spark, f"{root}/lake", f"{root}/wh", f"{root}/ckpt").awaitTermination()
    assert _bag(warehouse.read_warehouse(spark, f"{root}/wh")) == _bag(facts)


def test_relational_rows_of_failed_and_repeated_attempts_count_once(spark, sf):
    facts = read_table(spark, sf, "search_facts").select(*FACT_COLUMNS).limit(30).cache()
    attempt = lambda rows, batch_id, name: rows.withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(name))
    stored = attempt(facts.limit(7), 0, "a").union(attempt(facts, 0, "b")).union(attempt(facts, 0, "c")).union(attempt(facts, 1, "d"))
    loads = spark.createDataFrame([(0, "b"), (0, "c"), (1, "d")], "batch_id int, attempt string")
    assert _bag(warehouse.loaded_once(stored, loads)) == _bag(facts) + _bag(facts)


def test_stream_ingest_of_json_file_landing(spark, sf, root):
    """The one-file-per-response landing streams to the same facts as the table landing."""
    rows = read_table(spark, sf, "responses").orderBy(F.col("landed_at").desc()).collect()
    seen = set()
    for r in rows:
        key = (r.fetch_month, r.object_name)
        if key in seen:
            continue  # a file landing keeps the latest object per month and name
        seen.add(key)
        os.makedirs(f"{root}/landing/{r.fetch_month}", exist_ok=True)
        with open(f"{root}/landing/{r.fetch_month}/{r.object_name}", "w", encoding="utf-8") as fh:
            fh.write(r.body)
    dim = read_table(spark, sf, "countries_languages")
    targets = IngestTargets(f"{root}/lake", f"{root}/topic", f"{root}/rejects")
    ingest_stream.start_ingest_stream(
        spark, f"{root}/landing/*/*.json", dim, targets, f"{root}/ckpt", json_files=True, max_files_per_trigger=5
    ).awaitTermination()
    streamed = read_lake(spark, targets.lake_path)
    from kwlake.operators.documents import latest_landings
    from kwlake.plans.ingest import facts_of, parsed_documents

    latest = latest_landings(read_table(spark, sf, "responses"))
    expected = facts_of(parsed_documents(latest), dim)
    assert _bag(streamed) == _bag(expected)


def test_processed_documents_are_archived(spark, sf, root):
    import glob

    responses = read_table(spark, sf, "responses")
    dim = read_table(spark, sf, "countries_languages")
    targets = IngestTargets(f"{root}/lake", f"{root}/topic", f"{root}/rejects")
    early, late = _halves(responses.withColumn("o", F.unix_micros("landed_at")), "o")

    def start():
        return ingest_stream.start_ingest_stream(
            spark, f"{root}/landing", dim, targets, f"{root}/ckpt", archive_dir=f"{root}/archive", max_files_per_trigger=1
        )

    _run_twice([early.drop("o"), late.drop("o")], f"{root}/landing", start)
    archived = glob.glob(f"{root}/archive/**/*.parquet", recursive=True)
    remaining = glob.glob(f"{root}/landing/*.parquet")
    assert archived, "processed landing files are moved to the archive"
    # Every landing file is either still in place (its batch may not be cleaned
    # yet) or archived, never lost; and the lake holds every document's facts.
    assert len(archived) + len(remaining) == len({*archived, *remaining})
    assert _bag(read_lake(spark, targets.lake_path)) == _bag(ingest.ingest_responses(spark, sf))


def test_log_count_writer_retry_and_late_records(spark, sf, root):
    events = read_table(spark, sf, "log_events")
    early, late = _halves(events.withColumn("o", F.unix_micros("created")), "o")
    writer = log_stream.LogCountWriter(spark, f"{root}/counts")
    # The later half first, then the earlier half: every record is months late.
    writer(late.drop("o"), 0)
    writer(early.drop("o"), 1)
    writer(early.drop("o"), 1)  # a retried batch counts once
    got = log_stream.read_log_counts(spark, f"{root}/counts")
    want = events.groupBy(F.date_trunc("hour", "created").alias("window_start"), F.col("levelname").alias("level")).agg(
        F.count(F.lit(1)).alias("n")
    )
    assert _bag(got) == _bag(want)
