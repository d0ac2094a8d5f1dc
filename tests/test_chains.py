"""Jobs that feed each other: topic to key-value table, old files, repeated and non-UTC runs, rows with nulls."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from kwlake.functions.encoding import is_json_object
from kwlake.functions.text import capitalize
from kwlake.operators import lake_analysis, sketches
from kwlake.operators.flatten import flatten_documents
from kwlake.operators.intake import month_bounds
from kwlake.plans.ingest import IngestTargets
from kwlake.schemas import FACT_SCHEMA, REQUIRED_ITEM_FIELDS
from kwlake.sinks.lake import append_to_lake
from kwlake.sinks.topic import fact_messages, publish
from kwlake.sources.responses import documents
from kwlake.sources.tables import read_table
from kwlake.streaming.ingest import start_ingest_stream
from kwlake.streaming.kv import current_items, start_kv_stream
from kwlake.streaming.warehouse import start_warehouse_load


def complete_keys(facts):
    return {row.CK for row in facts.dropna(subset=REQUIRED_ITEM_FIELDS).select("CK").distinct().collect()}


def test_published_facts_reach_the_key_value_table(spark, sf, tmp_path):
    facts = read_table(spark, sf, "search_facts").limit(3000)
    publish(fact_messages(facts), str(tmp_path / "topic"))
    start_kv_stream(spark, str(tmp_path / "topic"), str(tmp_path / "kv"), str(tmp_path / "rejects"), str(tmp_path / "cp")).awaitTermination()
    items = current_items(spark, str(tmp_path / "kv")).collect()
    assert sorted(row.CK for row in items) == sorted(complete_keys(facts))
    assert all(row.insert_time_stamp for row in items)


def test_streamed_documents_reach_the_key_value_table(spark, sf, tmp_path):
    at = lambda name: str(tmp_path / name)
    read_table(spark, sf, "responses").limit(12).write.parquet(at("landing"))
    targets = IngestTargets(at("lake"), at("topic"), at("rejects"))
    start_ingest_stream(spark, at("landing"), read_table(spark, sf, "countries_languages"), targets, at("cp1")).awaitTermination()
    start_kv_stream(spark, at("topic"), at("kv"), at("kv-rejects"), at("cp2")).awaitTermination()
    facts = spark.read.schema(FACT_SCHEMA).parquet(at("lake"))
    keys = [row.CK for row in current_items(spark, at("kv")).select("CK").collect()]
    assert sorted(keys) == sorted(complete_keys(facts)) and keys


def test_files_dated_weeks_before_others_are_loaded(spark, sf, tmp_path):
    lake, warehouse = str(tmp_path / "lake"), str(tmp_path / "warehouse")
    facts = read_table(spark, sf, "search_facts").limit(200)
    load = lambda: start_warehouse_load(spark, lake, warehouse, str(tmp_path / "cp")).awaitTermination()
    append_to_lake(facts, lake)
    load()
    before = set(tmp_path.glob("lake/**/*.parquet"))
    append_to_lake(facts, lake)
    for file in set(tmp_path.glob("lake/**/*.parquet")) - before:
        os.utime(file, (time.time() - 40 * 86400,) * 2)
    load()
    assert spark.read.parquet(warehouse).count() == 400


def test_months_start_in_utc_wherever_the_job_runs(monkeypatch, spark):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        start = spark.range(1).select(F.unix_seconds(F.lit(month_bounds(dt.datetime(2026, 3, 9))[0]))).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert start == dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp()


@pytest.mark.parametrize("text, expected", [("ΩΣ", "Ως"), ("ñANDÚ", "Ñandú"), ("İI", "İi"), ("ß", "Ss"), ("", "")])
def test_capitalize_uses_full_case_rules(spark, text, expected):
    assert spark.range(1).select(capitalize(F.lit(text))).first()[0] == expected


@pytest.mark.parametrize(
    "text, complete",
    [('{"a": 1}', True), (' {"a": [1]}\n', True), ("{} {}", False), ("{}, {}", False), ("{}]", False), ("{}}", False), ("{} x", False), ("[1]", False), ('{"a"', False)],
)
def test_text_after_a_document_is_not_part_of_it(spark, text, complete):
    assert spark.range(1).select(is_json_object(F.lit(text))).first()[0] is complete


def test_only_integer_fields_can_be_out_of_range(spark):
    # Made-up documents, some broken on purpose.
    item = '{"keyword_data": {"keyword": "k", "keyword_info": {"monthly_searches": [{"year": %s, "month": 1, "search_volume": 2}]}}, "related_keywords": %s}'
    document = '{"tasks": [{"data": {"keyword": "m", "location_code": %s}, "result": [{"items": [' + item + "]}]}]}"
    bodies = {
        document % (1, 2025, '["a"]'): "ok",
        document % (1, 2025, '"a text"'): "ok",
        document % (1, 2025, '["a"]') + " x": "malformed",
        document % (1, 2025, '"a text"') + "{}": "malformed",
        document % ('"1"', 2025, "null"): "out_of_range",
        document % (1, 99999999999, '"a text"'): "out_of_range",
        "[1, 2]": "ok",
        "17": "ok",
        '{"tasks": null}': "ok",
        "": "malformed",
    }
    landed = spark.createDataFrame([("o", "2025-01", body) for body in bodies], "object_name string, fetch_month string, body string")
    docs = documents(landed.withColumn("landed_at", F.current_timestamp()))
    assert {r.body: r.status for r in docs.select("body", "status").collect()} == bodies
    facts = flatten_documents(docs).filter("related_keywords = '' AND search_volume = 2").count()
    assert facts == 3


def test_rows_with_nulls_have_a_defined_place(spark):
    schema = "location_code int, language_code string, secondary_keyword string, location_name string, year int, month int, search_volume int"
    key = (1, "en", "a", "X")
    facts = spark.createDataFrame(
        [(*key, 2025, 1, 10), (*key, 2025, 2, 20), (*key, 2025, 3, 30), (*key, None, None, 900), (1, "en", "b", "X", None, None, 100), (2, "en", "c", "Y", 2025, 1, None)],
        schema,
    )
    shares = {(r.secondary_keyword, r.month): r.share for r in lake_analysis.keyword_share_of_country(facts).collect()}
    assert shares == {("a", 1): 1, ("a", 2): 1, ("a", 3): 1, ("a", None): 0.9, ("b", None): 0.1}
    assert [r.peak_month for r in lake_analysis.seasonal_peak_month(facts).collect()] == [3]
    (slope,) = lake_analysis.keyword_trend_slope(facts).collect()
    assert (slope.n_points, slope.mean_volume, round(slope.slope, 6)) == (3, 20, 10)
    quantiles = {r.location_name: (r.n, r.p50) for r in sketches.approx_volume_quantiles(facts).collect()}
    assert quantiles["Y"] == (0, None) and quantiles["X"][0] == 5


def test_samples_do_not_depend_on_file_splits(spark, sf):
    chosen = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        chosen.append(sorted(map(str, sketches.stratified_sample(read_table(spark, sf, "search_facts"), 0.01, 3).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert chosen[0] == chosen[1] and chosen[0]
