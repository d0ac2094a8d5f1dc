"""Ingestion jobs against the brute-force Python statement of the rules."""

import pandas as pd
import pytest

from kwlake.jobs import ingest
from kwlake.schemas import FACT_COLUMNS
from tests.reference_impl import document_status, fact_rows, flat_rows, spark_string_hash


def _responses(base):
    return pd.read_parquet(f"{base}/responses.parquet").to_dict("records")


def _dimension(base):
    df = pd.read_parquet(f"{base}/countries_languages.parquet").astype(object)
    return df.where(df.notna(), None).to_dict("records")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_matches_reference(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    expected = [row for r in _responses(base) for row in flat_rows(f"{r['fetch_month']}/{r['object_name']}", r["body"])]
    assert _rows(ingest.flatten_response_facts(spark, base)) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_reference(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = ingest.ingest_responses(spark, base)
    assert got.columns == FACT_COLUMNS
    assert _rows(got) == sorted(fact_rows(_responses(base), _dimension(base)), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_reference(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    expected = []
    for r in _responses(base):
        status = document_status(r["body"])
        if status != "ok":
            expected.append((f"{r['fetch_month']}/{r['object_name']}", r["landed_at"].to_pydatetime().replace(tzinfo=None), status))
    got = [(a, b, c) for a, b, c in _rows(ingest.quarantine_bad_responses(spark, base))]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_hash_reference_values():
    # Values of Spark's hash for strings, as documented for the lake's hashed_key.
    assert spark_string_hash("") == 142593372
    assert spark_string_hash("a") == 1485273170
    assert spark_string_hash("abcd") == -396302900
    assert spark_string_hash("é") == 2119106806
    assert spark_string_hash("1001~en~Tea~green tea~2023~7") == 1279204918
    assert spark_string_hash("1002~fr~Thé~thé vert~2023~12") == -2058769307


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_notification_triggered_ingest_matches_reference(spark, data_root, scale):
    from urllib.parse import unquote_plus

    from kwlake.jobs import notifications

    base = f"{data_root}/{scale}"
    notices = pd.read_parquet(f"{base}/notifications.parquet").to_dict("records")
    keys = set()
    for n in notices:
        for rec in n["Records"] if n["Records"] is not None else []:
            key = rec["s3"]["object"]["key"] if rec.get("s3") and rec["s3"].get("object") else None
            if key is not None:
                keys.add(unquote_plus(key, encoding="utf-8", errors="strict"))
    latest = {}
    for r in _responses(base):
        k = f"landing/{r['fetch_month']}/{r['object_name']}"
        if k in keys and (k not in latest or r["landed_at"] > latest[k]["landed_at"]):
            latest[k] = r
    expected = fact_rows(list(latest.values()), _dimension(base))
    assert _rows(notifications.notification_triggered_ingest(spark, base)) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_statuses_match_reference(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    expected = sorted(
        (f"{r['fetch_month']}/{r['object_name']}", r["landed_at"].to_pydatetime().replace(tzinfo=None), document_status(r["body"]))
        for r in _responses(base)
    )
    got = sorted((r.file_name, r.landed_at, r.status) for r in ingest.scan_response_documents(spark, base).collect())
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_enrich_and_keys_match_reference(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    facts = fact_rows(_responses(base), _dimension(base))
    enriched = [f[:14] + f[16:] for f in facts]
    assert _rows(ingest.enrich_facts_with_locale(spark, base)) == sorted(enriched, key=repr)
    keys = sorted({(f[8], f[14], f[15]) for f in facts}, key=repr)
    got = sorted(set(map(tuple, ingest.composite_key_hash(spark, base).collect())), key=repr)
    assert got == keys


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_document_stats_match_reference(spark, data_root, scale):
    import json as _json

    base = f"{data_root}/{scale}"
    expected = {}
    for r in _responses(base):
        status = document_status(r["body"])
        try:
            doc = _json.loads(r["body"])
        except ValueError:
            doc = None
        tasks = doc.get("tasks") if isinstance(doc, dict) else None
        rows = flat_rows("x", r["body"])
        task = tasks[0] if isinstance(tasks, list) and tasks else None
        result = (task or {}).get("result") if isinstance(task, dict) else None
        first = result[0] if isinstance(result, list) and result else None
        items = first.get("items") if isinstance(first, dict) else None
        expected[(r["fetch_month"], r["object_name"], r["landed_at"].to_pydatetime().replace(tzinfo=None))] = (
            len(tasks) if isinstance(tasks, list) and status != "malformed" else None,
            len(items) if isinstance(items, list) and status != "malformed" else 0,
            len(rows),
            sum(1 for x in rows if x[7] is None),
            status != "ok",
        )
    got = {(r.fetch_month, r.object_name, r.landed_at): (r.n_tasks, r.n_items, r.n_facts, r.n_null_volume, r.corrupt)
           for r in ingest.response_document_stats(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_messages_round_trip(spark, data_root, scale):
    import json as _json

    base = f"{data_root}/{scale}"
    facts = pd.read_parquet(f"{base}/search_facts.parquet").astype(object)
    facts = facts.where(facts.notna(), None).to_dict("records")
    want = sorted(
        (r["CK"].encode("utf-8"), [(k, v) for k, v in r.items() if v is not None]) for r in facts
    )
    got = sorted(
        (bytes(m.key), list(_json.loads(bytes(m.value).decode("utf-8")).items())) for m in ingest.publish_fact_messages(spark, base).collect()
    )
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lake_sample_is_first_ten_by_key(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    facts = pd.read_parquet(f"{base}/search_facts.parquet").astype(object)
    facts = facts.where(facts.notna(), None).to_dict("records")
    ordered = sorted(
        facts, key=lambda r: (r["CK"].encode("utf-8"), r["file_name"].encode("utf-8"), r["search_volume"] is not None, r["search_volume"] or 0)
    )[:10]
    got = [(r.CK, r.file_name, r.search_volume, r.location_name) for r in ingest.lake_sample(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(((r["CK"], r["file_name"], r["search_volume"], r["location_name"]) for r in ordered), key=repr)
