"""The landing folder's journal, and the way from documents to the key-value table."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kwlake.functions.timefmt import iso_time
from kwlake.jobs import ingest, upkeep
from kwlake.operators.documents import latest_landings
from kwlake.operators.numbering import number_rows
from kwlake.plans import refresh
from kwlake.plans.ingest import IngestTargets
from kwlake.plans.landing import process_landing
from kwlake.schemas import KV_COLUMNS, LANDED_RESPONSE_SCHEMA, REQUIRED_ITEM_FIELDS
from kwlake.session import fresh_folder
from kwlake.sinks.lake import read_lake
from kwlake.sinks.landing import LandingZone
from kwlake.sources.tables import read_table


class Stopped(Exception):
    pass


def document(keyword, months, related="boots"):
    items = [{"keyword_data": {"keyword": related, "keyword_info": {"monthly_searches": [{"year": 2025, "month": m, "search_volume": v} for m, v in months]}}, "related_keywords": ["a"]}]
    return json.dumps({"tasks": [{"data": {"keyword": keyword, "location_code": 1, "language_code": "en"}, "result": [{"items": items}]}]}, ensure_ascii=False)


def landed(spark, *rows):
    stamped = [(name, month, f"2025-0{day}-01 00:00:00", body) for name, month, day, body in rows]
    frame = spark.createDataFrame(stamped, "object_name string, fetch_month string, landed_at string, body string")
    return frame.withColumn("landed_at", F.to_timestamp("landed_at")).select(*LANDED_RESPONSE_SCHEMA.names)


@pytest.fixture(scope="module")
def dim(spark):
    names = "location_code int, location_name string, country_iso_code string, location_type string, language_name string, language_code string, keywords int, serps int"
    return spark.createDataFrame([(1, "Norway", "NO", "Country", "English", "en", 5, 1)], names)


def zone_with_documents(spark):
    root = fresh_folder(spark, "test-zone")
    zone = LandingZone(spark, root)
    bodies = {"s3_é b.json": document("é", [(1, 10), (2, None)]), "s3_c.json": document("c", [(3, 5)]), "broken.json": '{"tasks": [', "none.json": document("d", []), "null.json": None}
    zone.land(landed(spark, *[(name, "2025-03", 3, body) for name, body in bodies.items()]))
    return zone, bodies, IngestTargets(f"{root}/lake", f"{root}/topic", f"{root}/rejects")


def state(spark, zone, targets):
    rows = upkeep.processed_objects(zone, read_lake(spark, targets.lake_path)).collect()
    return {row.object_name: (row.object_key, row.n_facts, row.moved) for row in rows}, len(rows)


FINAL = {
    "s3_é b.json": ("processed_files/2025-03/s3_é b.json", 2, True),
    "s3_c.json": ("processed_files/2025-03/s3_c.json", 1, True),
    "broken.json": ("landing/2025-03/broken.json", 0, False),
    "none.json": ("landing/2025-03/none.json", 0, False),
    "null.json": ("landing/2025-03/null.json", 0, False),
}


def test_documents_are_ingested_and_moved_unchanged(spark, dim):
    zone, bodies, targets = zone_with_documents(spark)
    foreign = f"{zone.root.removeprefix('file:')}/landing/2025-03/other.json"
    with open(foreign, "w") as file:
        file.write(document("other", [(1, 1)]))
    for _ in range(2):
        process_landing(zone, dim, targets)
        found, rows = state(spark, zone, targets)
        # A file that someone else put there is neither read nor moved.
        assert found.pop("other.json") == ("landing/2025-03/other.json", 0, False)
        assert found == FINAL and rows == len(bodies) + 1
    for name, (key, _, _) in FINAL.items():
        with open(f"{zone.root.removeprefix('file:')}/{key}", encoding="utf-8") as file:
            assert file.read() == (bodies[name] or "")


@pytest.mark.parametrize("last_step", ["taken", "ingested", "moved"])
def test_a_stopped_run_is_finished_by_the_next(spark, dim, last_step):
    zone, bodies, targets = zone_with_documents(spark)

    def stop(step):
        if step == last_step:
            raise Stopped

    with pytest.raises(Stopped):
        process_landing(zone, dim, targets, stop)
    process_landing(zone, dim, targets)
    assert state(spark, zone, targets) == (FINAL, len(bodies))


@pytest.mark.parametrize("lost", ["facts", "moved"])
def test_a_step_that_stopped_halfway_is_repeated(spark, dim, lost):
    """Facts were appended but not counted, or files moved but not written down."""
    zone, bodies, targets = zone_with_documents(spark)
    process_landing(zone, dim, targets)
    journal = f"{zone.root.removeprefix('file:')}/journal/run=0"
    for step in {"facts": ("facts", "moved"), "moved": ("moved",)}[lost]:
        os.remove(f"{journal}/{step}/_SUCCESS")
    process_landing(zone, dim, targets)
    assert state(spark, zone, targets) == (FINAL, len(bodies))


def test_all_landed_documents_are_found_once(spark, sf):
    rows = upkeep.process_landing_folder(spark, sf).collect()
    documents = latest_landings(read_table(spark, sf, "responses"))
    facts = Counter(row.file_name for row in ingest.flatten_response_facts(spark, sf).select("file_name").collect())
    assert Counter((row.fetch_month, row.object_name) for row in rows) == Counter(map(tuple, documents.select("fetch_month", "object_name").collect()))
    for row in rows:
        assert row.moved == (row.n_facts > 0) == (f"{row.fetch_month}/{row.object_name}" in facts)


def test_numbers_follow_the_order(spark):
    rows = spark.range(0, 500, 1, 7).select((F.col("id") * 37 % 500).alias("a"), F.lit("x").alias("b"))
    numbered = number_rows(rows, ["b", "a"], "n", fresh_folder(spark, "numbers"))
    assert sorted(map(tuple, numbered.select("n", "a").collect())) == [(n, n) for n in range(500)]
    assert number_rows(rows.limit(0), ["a"], "n", fresh_folder(spark, "numbers")).count() == 0


def test_the_newest_document_gives_the_item(spark, dim):
    rows = landed(
        spark,
        ("b.json", "2025-03", 5, document("k", [(1, 50), (2, 51)])),
        ("a.json", "2025-03", 6, document("k", [(1, 60), (1, 61)])),
        ("z.json", "2025-03", 4, document("k", [(1, 40), (3, None)])),
        ("c.json", "2025-03", 6, "[]"),
    )
    root = fresh_folder(spark, "refresh")
    first = refresh.refresh_items(spark, rows, dim, root, 0).collect()
    assert {(row.month, row.search_volume) for row in first} == {(1, 61), (2, 51)}
    rejected = spark.read.parquet(f"{root}/message_rejects").collect()
    assert [(row.status, row.missing) for row in rejected] == [("incomplete", ["search_volume"])]
    # Started again, the same run changes nothing; a new one only the items' times.
    assert sorted(refresh.refresh_items(spark, rows, dim, root, 0).collect()) == sorted(first)
    again = refresh.refresh_items(spark, rows, dim, root, 1).collect()
    assert sorted(row[:-1] for row in again) == sorted(row[:-1] for row in first)
    assert min(row.insert_time_stamp for row in again) > max(row.insert_time_stamp for row in first)
    assert read_lake(spark, f"{root}/lake").count() == 2 * 6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_items_hold_the_newest_facts(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    found = {row.CK: tuple(row)[1:-1] for row in upkeep.refresh_key_value_table(spark, base).select(*KV_COLUMNS).collect()}
    landed_at = read_table(spark, base, "responses").groupBy("fetch_month", "object_name").agg(F.max("landed_at").alias("at"))
    names = landed_at.select(F.concat_ws("/", "fetch_month", "object_name").alias("file_name"), iso_time("at").alias("at"))
    facts = ingest.ingest_responses(spark, base).dropna(subset=REQUIRED_ITEM_FIELDS).join(names, "file_name").collect()
    newest = {}
    for row in facts:
        newest[row.CK] = max(newest.get(row.CK, ("", "")), (row["at"], row.file_name))
    values = {}
    for row in facts:
        if (row["at"], row.file_name) == newest[row.CK]:
            values.setdefault(row.CK, set()).add(tuple(row[column] for column in KV_COLUMNS[1:-1]))
    assert found.keys() == values.keys()
    assert all(found[key] in values[key] for key in found)
