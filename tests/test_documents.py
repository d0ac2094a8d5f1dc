"""Response documents built here: the golden document and odd layouts.

All documents below are made up for the tests.
"""

import json
import os
import tempfile

from pyspark.sql import functions as F

from kwlake.operators.documents import document_stats
from kwlake.operators.flatten import flatten_documents
from kwlake.plans.ingest import facts_of, parsed_documents, rejects_of
from kwlake.functions.text import join_related_keywords
from kwlake.schemas import FLAT_COLUMNS
from kwlake.sources.responses import documents, read_response_files

GOLDEN = {
    "tasks": [
        {
            "data": {"keyword": "Tea", "location_code": 1001, "language_code": "en"},
            "result": [
                {
                    "items": [
                        {
                            "keyword_data": {
                                "keyword": "green tea",
                                "language_code": "xx",
                                "keyword_info": {"monthly_searches": [{"year": 2023, "month": 7, "search_volume": 900}]},
                            },
                            "related_keywords": ["matcha", None, "sencha"],
                        },
                        {"keyword_data": {"keyword": "rare tea", "keyword_info": {"monthly_searches": []}}, "related_keywords": None},
                    ]
                }
            ],
        }
    ]
}

DIM_SCHEMA = "location_code int, location_name string, country_iso_code string, location_type string, language_name string, language_code string, keywords int, serps int"
DIM_ROWS = [
    (1001, "Teaville", "T1", "Country", "English", "en", 1000, 10),
    (1002, "Dupland", "D2", "Country", "French", "fr", 5, 1),
    (1002, "Dupland", "D2", "Country", "French", "fr", 5, 1),
    (1003, "Holey", None, "Country", "English", "en", 1, 1),
]


def _responses(spark, bodies):
    rows = [(f"s3_doc{i}.json", "2024-01", None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "object_name string, fetch_month string, landed_at timestamp, body string")


def test_golden_document(spark):
    facts = facts_of(parsed_documents(_responses(spark, [json.dumps(GOLDEN, indent=4)])), spark.createDataFrame(DIM_ROWS, DIM_SCHEMA))
    rows = facts.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.language_code, r.related_keywords, r.CK, r.hashed_key) == ("en", "matcha, sencha", "1001~en~Tea~green tea~2023~7", 1279204918)
    assert (r.location_name, r.file_name, r.search_volume) == ("Teaville", "2024-01/s3_doc0.json", 900)


def test_odd_layouts(spark):
    two_tasks = {"tasks": [GOLDEN["tasks"][0], {"data": {"keyword": "X", "location_code": 1, "language_code": "en"}, "result": GOLDEN["tasks"][0]["result"]}]}
    second_result = {"tasks": [{"data": GOLDEN["tasks"][0]["data"], "result": [{"items": []}, GOLDEN["tasks"][0]["result"][0]]}]}
    big = json.loads(json.dumps(GOLDEN))
    big["tasks"][0]["result"][0]["items"][0]["keyword_data"]["keyword_info"]["monthly_searches"].append({"year": 2023, "month": 8, "search_volume": 3000000000})
    quoted = json.loads(json.dumps(GOLDEN))
    quoted["tasks"][0]["data"]["location_code"] = "1001"
    dup_key = json.loads(json.dumps(GOLDEN))
    dup_key["tasks"][0]["data"].update({"location_code": 1002, "language_code": "fr"})
    holey = json.loads(json.dumps(GOLDEN))
    holey["tasks"][0]["data"]["location_code"] = 1003
    bodies = [
        json.dumps(two_tasks),
        json.dumps(second_result),
        json.dumps({"tasks": []}),
        json.dumps({"tasks": None}),
        json.dumps({"tasks": [{"data": GOLDEN["tasks"][0]["data"], "result": None}]}),
        json.dumps({"tasks": [{"data": GOLDEN["tasks"][0]["data"], "result": [{"items": None}]}]}),
        json.dumps(GOLDEN)[:60],
        json.dumps(big),
        json.dumps(quoted),
        json.dumps(dup_key),
        json.dumps(holey),
    ]
    docs = parsed_documents(_responses(spark, bodies))
    facts = facts_of(docs, spark.createDataFrame(DIM_ROWS, DIM_SCHEMA)).orderBy("file_name", "month", "location_name").collect()
    by_file = {}
    for r in facts:
        by_file.setdefault(r.file_name, []).append(r)
    assert len(by_file["2024-01/s3_doc0.json"]) == 1  # first task only
    assert "2024-01/s3_doc1.json" not in by_file  # first result is empty
    for i in range(2, 7):
        assert f"2024-01/s3_doc{i}.json" not in by_file  # empty, null or truncated
    big_rows = by_file["2024-01/s3_doc7.json"]
    assert [r.search_volume for r in big_rows] == [900, None]
    assert by_file["2024-01/s3_doc8.json"][0].location_code is None and by_file["2024-01/s3_doc8.json"][0].CK == "en~Tea~green tea~2023~7"
    assert len(by_file["2024-01/s3_doc9.json"]) == 2  # a repeated dimension key repeats the fact
    assert by_file["2024-01/s3_doc10.json"][0].location_name is None  # dimension row with a null is dropped
    rejects = {r.file_name: r.reason for r in rejects_of(docs).collect()}
    assert rejects == {
        "2024-01/s3_doc6.json": "malformed",
        "2024-01/s3_doc7.json": "out_of_range",
        "2024-01/s3_doc8.json": "out_of_range",
    }


def flatten_documents_by_explode(docs):
    """The same facts as ``flatten_documents``, as a plain chain of two explodes."""
    task = F.get(F.col("doc.tasks"), 0)
    result = F.get(task["result"], 0)
    items = docs.select(
        F.col("file_name"),
        task["data"]["keyword"].alias("main_keyword"),
        task["data"]["location_code"].alias("location_code"),
        task["data"]["language_code"].alias("language_code"),
        F.explode(result["items"]).alias("item"),
    )
    months = items.select(
        "file_name",
        "main_keyword",
        "location_code",
        "language_code",
        F.col("item.keyword_data.keyword").alias("secondary_keyword"),
        join_related_keywords(F.col("item.related_keywords")).alias("related_keywords"),
        F.explode(F.col("item.keyword_data.keyword_info.monthly_searches")).alias("m"),
    )
    return months.select(
        "main_keyword",
        "location_code",
        "language_code",
        "secondary_keyword",
        "related_keywords",
        F.col("m.year").alias("year"),
        F.col("m.month").alias("month"),
        F.col("m.search_volume").alias("search_volume"),
        "file_name",
    ).select(*FLAT_COLUMNS)


def test_two_flatten_forms_agree(spark, sf):
    docs = documents(spark.read.parquet(f"{sf}/responses.parquet"))
    a = flatten_documents(docs).collect()
    b = flatten_documents_by_explode(docs).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_one_file_per_response_landing(spark):
    root = tempfile.mkdtemp(prefix="kwlake-landing-")
    os.makedirs(f"{root}/2024-01")
    with open(f"{root}/2024-01/s3_Tea_1001.json", "w", encoding="utf-8") as fh:
        fh.write(json.dumps(GOLDEN, indent=4))
    with open(f"{root}/2024-01/s3_Bad_1001.json", "w", encoding="utf-8") as fh:
        fh.write(json.dumps(GOLDEN)[:50])
    docs = read_response_files(spark, f"{root}/*/*.json")
    flat = flatten_documents(docs).collect()
    assert [(r.file_name, r.secondary_keyword, r.search_volume) for r in flat] == [("2024-01/s3_Tea_1001.json", "green tea", 900)]
    statuses = {r.file_name: r.status for r in docs.select("file_name", "status").collect()}
    assert statuses["2024-01/s3_Bad_1001.json"] == "malformed"
    assert docs.filter(F.col("status") == "ok").count() == 1


def test_only_integer_fields_can_be_out_of_range(spark):
    def with_months(months):
        return json.dumps({"tasks": [{"data": {"location_code": 1}, "result": [{"items": [{"keyword_data": {"keyword_info": {"monthly_searches": months}}}]}, None]}]})

    bodies = {
        "text for items": ('{"tasks": [{"data": {"location_code": 1}, "result": [{"items": "txt"}]}]}', "ok"),
        "text for tasks": ('{"tasks": "txt"}', "ok"),
        "number for keyword": ('{"tasks": [{"data": {"keyword": {"a": 1}, "location_code": 5}}]}', "ok"),
        "list": ("[1]", "ok"),
        "quoted code": ('{"tasks": [{"data": {"location_code": "5"}}]}', "out_of_range"),
        "code in a second task": ('{"tasks": [{"data": null}, {"data": {"location_code": 1.5}}]}', "out_of_range"),
        "large volume": (with_months([{"year": 2025, "month": 1, "search_volume": 3000000000}]), "out_of_range"),
        "quoted month beside text for items": (with_months([{"month": "1"}])[:-2] + ', {"result": [{"items": "txt"}]}]}', "out_of_range"),
        "no volume": (with_months([{"year": 2025, "month": 1, "search_volume": None}, None]), "ok"),
        "cut off": ('{"tasks": [', "malformed"),
    }
    rows = [(name, "2025-01", None, body) for name, (body, _) in bodies.items()]
    frame = spark.createDataFrame(rows, "object_name string, fetch_month string, landed_at timestamp, body string")
    found = {row.object_name: row.status for row in documents(frame).select("object_name", "status").collect()}
    assert found == {name: status for name, (_, status) in bodies.items()}


def test_stats_count_each_body_of_a_document(spark):
    golden = json.dumps(GOLDEN)
    rows = [("a.json", "2025-01", None, body) for body in (golden, golden, golden + " trailing", '{"tasks": []}')]
    frame = spark.createDataFrame(rows, "object_name string, fetch_month string, landed_at timestamp, body string")
    stats = sorted(tuple(row)[3:] for row in document_stats(documents(frame)).fillna(-1).collect())
    assert stats == [(-1, 0, 0, 0, True), (0, 0, 0, 0, False), (1, 2, 1, 0, False)]
