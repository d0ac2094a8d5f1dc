"""What to ask next and how forecasts fare, against reference SQL."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kwlake.jobs import planning
from kwlake.operators.forecast import backtest
from kwlake.operators.lake_analysis import current_facts
from kwlake.operators.suggestions import answers_from_lake, ranked_by_volume, remaining_calls
from kwlake.sources.tables import read_table
from tests.oracle import assert_matches, normalized

JOBS = [
    (planning.answer_due_requests, planning.ANSWER_DUE_REQUESTS_SQL),
    (planning.suggest_new_searches, planning.SUGGEST_NEW_SEARCHES_SQL),
    (planning.plan_remaining_pages, planning.PLAN_REMAINING_PAGES_SQL),
    (planning.backtest_forecast, planning.BACKTEST_FORECAST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_jobs_match_sql(spark, data_root, job, sql, folder):
    assert_matches(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_forecasts_do_not_see_their_month_or_later_ones(spark, sf):
    facts = current_facts(read_table(spark, sf, "search_facts"))
    as_of = dt.datetime(2026, 12, 31)
    later = (F.col("year") == 2026) & (F.col("month") >= 9)
    # Volumes from September on change for keywords that have one in August, but August's errors stay.
    changed = facts.withColumn("search_volume", F.when(later, F.col("search_volume") * 7 + 1).otherwise(F.col("search_volume")))
    until_august = [normalized(backtest(rows, as_of).filter("target_month <= '2026-08'").collect(), 9) for rows in (facts, changed)]
    assert until_august[0] and until_august[0] == until_august[1]


def test_ranks_across_blocks_and_ties(spark):
    volumes = [0, 0, 5, 70_000, 70_000, 70_001, 200_000, 20_000_000_000]
    rows = [(1, "en", f"k{i}", 1, volume) for i, volume in enumerate(volumes)] + [(2, "en", "k", 1, 3)]
    table = spark.createDataFrame(rows, "location_code int, language_code string, keyword string, n_seeds long, volume long")
    ranks = {(row.location_code, row.keyword): row.volume_rank for row in ranked_by_volume(table).collect()}
    assert ranks == {(1, f"k{i}"): 1 + sum(other > volume for other in volumes) for i, volume in enumerate(volumes)} | {(2, "k"): 1}


def test_remaining_calls_of_made_up_responses(spark):
    def body(data, total, n_items):
        return json.dumps({"tasks": [{"data": data, "result": [{"total_count": total, "items": [{}] * n_items}]}]})

    key = {"keyword": "Red Shoes", "location_code": 1, "language_code": "en"}
    landed = dt.datetime(2026, 1, 1)
    bodies = [
        body(key, 350, 100),
        body({**key, "location_code": 2, "offset": 100}, 300, 100),
        body({**key, "location_code": 3}, 100, 100),
        body({**key, "location_code": 4, "keyword": 12}, 350, 100),
        body({**key, "location_code": 2**40}, 350, 100),
        body({**key, "location_code": 5}, "350", 100),
        body({**key, "location_code": 6}, 350, 100) + " x",
        body({**key, "location_code": 7, "offset": None}, 1, 0),
        None,
        "{}",
    ]
    rows = [(f"o{i}", "2026-01", landed, text) for i, text in enumerate(bodies)]
    rows.append(("newer", "2026-01", landed + dt.timedelta(days=1), body({**key, "keyword": "red shoes", "offset": 200}, 350, 100)))
    found = remaining_calls(spark.createDataFrame(rows, "object_name string, fetch_month string, landed_at timestamp, body string")).collect()
    assert sorted((row.location_code, row.keyword, row.offset) for row in found) == [(1, "red shoes", 300), (2, "Red Shoes", 200), (7, "Red Shoes", 0)]
    assert all(json.loads(row.payload)[0]["offset"] == row.offset for row in found)


def test_related_keywords_are_not_gathered_for_every_month(spark, sf):
    due = spark.createDataFrame([(1, "Shoes", 1, "en")], "request_id long, keyword string, location_code int, language_code string")
    plan = answers_from_lake(due, read_table(spark, sf, "search_facts"), dt.datetime(2026, 12, 31))._jdf.queryExecution().executedPlan().toString()
    monthly = [line for line in plan.splitlines() if "Aggregate" in line and "year#" in line]
    assert monthly and not any("related_keywords" in line for line in monthly)
