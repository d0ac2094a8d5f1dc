"""Physical plans: broadcast dimension joins, pushed filters, pruned columns
and partitions, no Python evaluation on the hot paths."""

import datetime as dt

from pyspark.sql import functions as F

from kwlake.jobs import ingest, lake
from kwlake.operators import intake
from kwlake.plans.ingest import parsed_documents, staged_rows
from kwlake.session import fresh_folder
from kwlake.sinks.lake import append_to_lake, register_lake
from kwlake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_plan_broadcasts_dimension_and_stays_in_jvm(spark, sf):
    rows = staged_rows(parsed_documents(read_table(spark, sf, "responses")), read_table(spark, sf, "countries_languages"))
    plan = _plan(rows)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange hashpartitioning" not in plan


def test_ledger_month_filter_reaches_scan(spark, sf):
    keys = intake.month_ledger_keys(read_table(spark, sf, "keyword_ledger"), dt.datetime(2026, 12, 31))
    plan = _plan(keys)
    assert "PushedFilters: [IsNotNull(insertDatetime), GreaterThanOrEqual(insertDatetime" in plan


def test_lake_queries_read_only_needed_columns(spark, sf):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(lake.current_facts(spark, sf))
    assert "ReadSchema: struct<location_code:int,language_code:string,secondary_keyword:string,year:int,month:int,search_volume:int,file_name:string,location_name:string>" in plan


def test_lake_partition_pruning(spark, sf):
    path = fresh_folder(spark, "lake-plan")
    append_to_lake(read_table(spark, sf, "search_facts"), path)
    table = register_lake(spark, "plan_check_lake", path)
    one = table.filter(F.col("location_name") == "Morithu").select("search_volume")
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(location_name" in plan
    assert one.count() == read_table(spark, sf, "search_facts").filter(F.col("location_name") == "Morithu").count()


def test_top_k_uses_group_limit(spark, sf):
    df = lake.top_related_keywords_per_country(spark, sf)
    df.collect()
    assert "WindowGroupLimit" in _plan(df) or "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_adhoc_sql_runs_on_registered_lake(spark, sf):
    out = ingest.adhoc_lake_sql(spark, sf).collect()
    assert out and all(r.rank <= 3 for r in out)
