"""Acquisition on small tables built here (all rows and responses are made up
for the test): outcomes, landing, ledger rows and the monthly gate on rerun."""

import datetime as dt
import json
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from kwlake.plans.acquire import AcquireTargets, _fetcher, acquire

AS_OF = dt.datetime(2024, 1, 31)
LOGIN = dt.datetime(2024, 1, 10, 9, 0)

REQUESTS = [
    (1, "s1", "ana", LOGIN, "green tea", "teaville"),
    (2, "s1", "ana", LOGIN, "Green Tea", "Teaville"),  # same keyword later in the session: supersedes 1
    (3, "s1", "ana", LOGIN, "black tea", "Nowhere"),  # unknown country
    (4, "s2", "bo", LOGIN, "green tea", "Teaville"),  # same key in another session: waits on request 2
    (5, "s2", "bo", LOGIN, "fail tea", "Teaville"),  # the service answers 500
    (6, "s3", "cy", LOGIN, "fail tea", "Teaville"),  # waits on the failed fetch of request 5
    (7, "s3", "cy", LOGIN, "oolong", "Teaville"),  # already fetched this month
]
DIM = [(1001, "Teaville", "T1", "Country", "English", "en", 10, 1)]
LEDGER = [("Oolong", "en", 1001, "zed", dt.datetime(2024, 1, 2))]


def fake_service():
    def make():
        def call(payload):
            task = json.loads(payload)[0]
            if "fail" in task["keyword"].lower():
                return 500, ""
            doc = {"tasks": [{"data": task, "result": [{"items": []}]}]}
            return 200, json.dumps(doc)

        return call

    return make


def _frames(spark, ledger_rows):
    reqs = spark.createDataFrame(REQUESTS, "request_id long, session_id string, username string, login_datetime timestamp, keyword string, country string")
    dim = spark.createDataFrame(DIM, "location_code int, location_name string, country_iso_code string, location_type string, language_name string, language_code string, keywords int, serps int")
    ledger = spark.createDataFrame(ledger_rows, "keyword string, language string, location int, username string, insertDatetime timestamp")
    return reqs, dim, ledger


def test_acquire_outcomes_landing_and_ledger(spark):
    root = tempfile.mkdtemp(prefix="kwlake-acquire-")
    reqs, dim, ledger = _frames(spark, LEDGER)
    targets = AcquireTargets(f"{root}/log1", f"{root}/landing", f"{root}/ledger")
    out = {r.request_id: r.outcome for r in acquire(spark, reqs, dim, ledger, fake_service(), targets, AS_OF, partitions=2).collect()}
    assert out == {1: "superseded", 2: "fetched", 3: "unresolved", 4: "already_searched", 5: "failed", 6: "failed", 7: "already_searched"}
    landed = spark.read.parquet(targets.landing).collect()
    assert [(r.object_name, r.fetch_month) for r in landed] == [("s3_Green_tea_1001.json", "2024-01")]
    new_ledger = spark.read.parquet(targets.ledger).collect()
    assert [(r.keyword, r.language, r.location, r.username, r.insertDatetime) for r in new_ledger] == [("Green tea", "en", 1001, "ana", LOGIN)]

    # A second run in the same month, with the appended ledger, fetches only what failed.
    reqs, dim, ledger2 = _frames(spark, LEDGER + [tuple(r) for r in new_ledger])
    targets2 = AcquireTargets(f"{root}/log2", f"{root}/landing", f"{root}/ledger")
    again = {r.request_id: r.outcome for r in acquire(spark, reqs, dim, ledger2, fake_service(), targets2, AS_OF, partitions=2).collect()}
    assert again[2] == "already_searched" and again[4] == "already_searched"
    assert again[5] == "failed"
    assert spark.read.parquet(targets2.fetch_log).filter(F.col("status") == 200).count() == 0


def test_long_answers_are_passed_on_before_the_batch_ends():
    # Made-up answers: ten characters for each call, and an error for every fifth.
    def call(payload):
        if int(payload) % 5 == 4:
            raise OSError("no answer")
        return 200, payload.rjust(10)

    batch = pd.DataFrame({"payload": [str(i) for i in range(12)]})
    parts = list(_fetcher(lambda: call, held_characters=30)([batch]))
    assert [len(part) for part in parts] == [3, 4, 4, 1]
    rows = pd.concat(parts)
    assert rows["payload"].tolist() == batch["payload"].tolist()
    assert rows["body"].tolist() == [None if i % 5 == 4 else str(i).rjust(10) for i in range(12)]
    assert rows["error"].notna().tolist() == [i % 5 == 4 for i in range(12)]
