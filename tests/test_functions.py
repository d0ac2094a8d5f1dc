"""Column functions on small rows built here, including odd ones."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kwlake.functions.encoding import request_payload, typed_item
from kwlake.functions.keys import composite_key, hashed_key
from kwlake.functions.names import landing_object_name, local_copy_name
from kwlake.functions.text import capitalize, join_related_keywords
from kwlake.functions.timefmt import iso_time, log_timestamp
from tests.reference_impl import spark_string_hash


def test_capitalize_examples(spark):
    rows = [("uNITED states",), ("élan VITAL",), ("ßeta",), (" glass lunch box",), ("",), (None,), ("ǆungla",), ("ŉX",), ("ᾳΑ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(capitalize("t")).collect()]
    assert got == ["United states", "Élan vital", "Sseta", " glass lunch box", "", None, "ǅungla", "ʼNx", "ᾼα"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FFF, exclude_categories=("Cs",)), max_size=12), min_size=1, max_size=20))
def test_capitalize_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(capitalize("t")).collect()]
    assert got == [t.capitalize() for t in texts]


def test_capitalize_is_idempotent(spark):
    rows = [("ßeta",), ("ÉLAN",), ("x",), ("  a",)]
    df = spark.createDataFrame(rows, "t string").select(capitalize("t").alias("t"))
    once = [r[0] for r in df.collect()]
    twice = [r[0] for r in df.select(capitalize("t")).collect()]
    assert once == twice


def test_related_keywords_join(spark):
    rows = [(["matcha", None, "sencha"],), (None,), ([],)]
    got = [r[0] for r in spark.createDataFrame(rows, "a array<string>").select(join_related_keywords("a")).collect()]
    assert got == ["matcha, sencha", "", ""]


def test_composite_key_and_hash(spark):
    # Keyword pairs (a~b, c) and (a, b~c) give the same key: the format does not escape.
    rows = [(1001, "en", "Tea", "green tea", 2023, 7), (1, "x", "a~b", "c", 2020, 1), (1, "x", "a", "b~c", 2020, 1),
            (1002, None, "Thé", "thé vert", 2023, 12)]
    df = spark.createDataFrame(rows, "location_code int, language_code string, main_keyword string, secondary_keyword string, year int, month int")
    out = df.select(composite_key().alias("CK")).withColumn("h", hashed_key("CK")).collect()
    assert out[0].CK == "1001~en~Tea~green tea~2023~7" and out[0].h == 1279204918
    assert out[1].CK == out[2].CK
    assert out[3].CK == "1002~Thé~thé vert~2023~12"
    assert all(r.h == spark_string_hash(r.CK) for r in out)


def test_iso_time(spark):
    rows = [(dt.datetime(2023, 11, 14, 22, 13, 20),), (dt.datetime(2023, 11, 14, 22, 13, 20, 123000),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [tuple(r) for r in df.select(iso_time("t"), log_timestamp("t")).collect()]
    assert got == [("2023-11-14T22:13:20", "2023-11-14T22:13:20Z"), ("2023-11-14T22:13:20.123000", "2023-11-14T22:13:20.123000Z"), (None, None)]


def test_epoch_millis_render(spark):
    df = spark.createDataFrame([(1700000000000,), (1700000000123,)], "ms long")
    got = [r[0] for r in df.select(iso_time(F.timestamp_millis("ms"))).collect()]
    assert got == ["2023-11-14T22:13:20", "2023-11-14T22:13:20.123000"]


def test_payload_and_names(spark):
    df = spark.createDataFrame([("Green tea", 1001, "en", dt.datetime(2024, 1, 5, 10, 0))], "k string, loc int, lang string, t timestamp")
    row = df.select(
        request_payload(F.col("k"), F.col("loc"), F.col("lang")).alias("p"),
        landing_object_name(F.col("k"), F.col("loc")).alias("o"),
        local_copy_name(F.col("k"), F.col("t")).alias("l"),
    ).first()
    import json

    assert json.loads(row.p) == [{"keyword": "Green tea", "location_code": 1001, "language_code": "en", "depth": 3,
                                  "include_seed_keyword": False, "include_serp_info": False, "limit": 100, "offset": 0}]
    assert row.o == "s3_Green_tea_1001.json"
    assert row.l == "Green_tea_2024-01-05.json"


def test_typed_item(spark):
    import json

    cols = ["CK", "hashed_key", "location_code", "language_code", "main_keyword", "secondary_keyword", "related_keywords",
            "year", "month", "search_volume", "location_name", "language_name", "insert_time_stamp"]
    row = ("1~en~a~b~2020~1", -5, 1, "en", "a", "b", "", 2020, 1, 7, "X", "English", "2020-01-01T00:00:00")
    df = spark.createDataFrame([row], ", ".join(f"{c} {'int' if c in ('hashed_key','location_code','year','month','search_volume') else 'string'}" for c in cols))
    item = json.loads(df.select(typed_item()).first()[0])
    assert item["hashed_key"] == {"N": "-5"} and item["CK"] == {"S": "1~en~a~b~2020~1"} and len(item) == 13


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4_102_444_800_000_000), min_size=1, max_size=25))
def test_iso_time_matches_python(spark, micros):
    df = spark.createDataFrame([(m,) for m in micros], "us long").select(iso_time(F.timestamp_micros("us")).alias("iso"))
    got = [r.iso for r in df.collect()]
    want = []
    for m in micros:
        t = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=m)
        whole = t.strftime("%Y-%m-%dT%H:%M:%S")
        want.append(whole if t.microsecond == 0 else f"{whole}.{t.microsecond:06d}")
    assert got == want


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FFF, exclude_categories=("Cs",)), max_size=20), min_size=1, max_size=20))
def test_object_key_decoding_inverts_url_encoding(spark, texts):
    from urllib.parse import quote_plus

    from kwlake.functions.text import url_decode_key

    df = spark.createDataFrame([(quote_plus(t, safe="/"),) for t in texts], "k string")
    assert [r[0] for r in df.select(url_decode_key("k")).collect()] == texts
