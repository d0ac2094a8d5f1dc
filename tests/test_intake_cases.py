"""Request intake rules on small rows built here (all made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from kwlake.operators import intake

AS_OF = dt.datetime(2024, 1, 31, 12, 0)
LOGIN = dt.datetime(2024, 1, 20, 8, 0)
REQ_SCHEMA = "request_id long, session_id string, username string, login_datetime timestamp, keyword string, country string"
DIM_SCHEMA = "location_code int, location_name string, country_iso_code string, location_type string, language_name string, language_code string, keywords int, serps int"
LEDGER_SCHEMA = "keyword string, language string, location int, username string, insertDatetime timestamp"

DIM = [
    (1001, "Teaville", "T1", "Country", "English", "en", 100, 1),
    (1001, "Teaville", "T1", "Country", "French", "fr", 100, 1),  # tie with en: the smaller code wins
    (1002, "Élan Land", "E2", "Country", "German", "de", 5, None),  # a null elsewhere still resolves
    (1003, "Twin", "W1", "Country", "English", "en", 1, 1),
    (1004, "twin", "W2", "Country", "English", "en", 1, 1),  # one name, two codes: the smaller wins
    (1005, "Quiet", "Q1", "Country", "English", "en", None, 1),
    (1005, "Quiet", "Q1", "Country", "Dutch", "nl", 3, 1),  # all-null keywords rank lowest
]


def _plan(spark, requests, ledger, as_of=AS_OF):
    reqs = spark.createDataFrame(requests, REQ_SCHEMA)
    dim = spark.createDataFrame(DIM, DIM_SCHEMA)
    led = spark.createDataFrame(ledger, LEDGER_SCHEMA)
    return {r.request_id: r for r in intake.plan_requests(reqs, dim, led, as_of).collect()}, reqs, dim, led


def test_resolution_and_language(spark):
    rows = [
        (1, "s", "u", LOGIN, "tea", "TEAVILLE"),
        (2, "s", "u", LOGIN, "coffee", "élan land"),
        (3, "s", "u", LOGIN, "milk", "twin"),
        (4, "s", "u", LOGIN, "water", "Atlantis"),
        (5, "s", "u", LOGIN, "juice", "quiet"),
        (6, "s", "u", LOGIN, "soda", " Teaville"),  # a leading space is kept, so it does not resolve
    ]
    plan, *_ = _plan(spark, rows, [])
    assert (plan[1].location_code, plan[1].language_code) == (1001, "en")
    assert (plan[2].location_code, plan[2].language_code) == (1002, "de")
    assert plan[3].location_code == 1003
    assert plan[4].outcome == "unresolved" and plan[4].location_code is None
    assert plan[5].language_code == "nl"
    assert plan[6].outcome == "unresolved"


def test_session_dedupe_and_one_fetch_per_key(spark):
    rows = [
        (1, "s1", "u", LOGIN, "green tea", "Teaville"),
        (2, "s1", "u", LOGIN, "Green Tea", "Twin"),  # same keyword later, other country: request 1 is superseded
        (3, "s2", "v", LOGIN, "green tea", "Twin"),  # same key in another session: waits on request 2
        (4, "s3", "w", LOGIN, "green tea", "Teaville"),  # key of the superseded request: due on its own
    ]
    plan, *_ = _plan(spark, rows, [])
    assert {k: v.outcome for k, v in plan.items()} == {1: "superseded", 2: "due", 3: "already_searched", 4: "due"}
    assert plan[1].location_code == 1001 and plan[1].keyword == "Green tea"


def test_monthly_gate_and_year_mode(spark):
    rows = [
        (1, "s1", "u", LOGIN, "a", "Teaville"),
        (2, "s2", "u", LOGIN, "b", "Teaville"),
        (3, "s3", "u", LOGIN, "c", "Teaville"),
        (4, "s4", "u", LOGIN, "d", "Teaville"),
    ]
    ledger = [
        ("a", "en", 1001, "x", dt.datetime(2023, 1, 15)),  # same month number, a year before
        ("B", "en", 1001, "x", dt.datetime(2023, 1, 15)),
        ("b", "en", 1001, "x", dt.datetime(2023, 12, 15)),  # latest is December: due in both modes
        ("C", "en", 1001, "x", dt.datetime(2024, 1, 3)),  # this month
        ("d", None, 1001, "x", dt.datetime(2024, 1, 3)),  # a null language matches nothing
    ]
    plan, reqs, dim, led = _plan(spark, rows, ledger)
    assert {k: v.outcome for k, v in plan.items()} == {1: "due", 2: "due", 3: "already_searched", 4: "due"}
    strict = intake.gate_requests(reqs, dim, led, AS_OF, ignore_year=False).filter(~F.col("searched"))
    loose = intake.gate_requests(reqs, dim, led, AS_OF, ignore_year=True).filter(~F.col("searched"))
    assert sorted(r.request_id for r in strict.collect()) == [1, 2, 4]
    assert sorted(r.request_id for r in loose.collect()) == [2, 4]
