"""Reports about fetches and users against reference SQL, and how hot keys are dealt."""

import pytest
from pyspark.sql import functions as F

from kwlake.jobs import fetches
from kwlake.operators.fetches import user_keyword_report
from kwlake.sources.tables import read_table
from tests.oracle import assert_matches, normalized

REPORTS = [
    (fetches.fetch_success_rate, fetches.FETCH_SUCCESS_RATE_SQL),
    (fetches.plan_fetch_retries, fetches.PLAN_FETCH_RETRIES_SQL),
    (fetches.locale_fetch_coverage, fetches.LOCALE_FETCH_COVERAGE_SQL),
    (fetches.user_keyword_report, fetches.USER_KEYWORD_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("report", "sql"), REPORTS, ids=[report.__name__ for report, _ in REPORTS])
def test_reports_match_sql(spark, data_root, report, sql, folder):
    assert_matches(report(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_users_of_a_hot_keyword_are_dealt_over_tasks(spark, sf):
    tables = [read_table(spark, sf, name) for name in ("search_requests", "countries_languages", "search_facts")]
    facts = tables[2].filter("lower(main_keyword) = 'trail running shoes' AND location_name IS NOT NULL")
    country = facts.groupBy("location_name").count().orderBy(F.desc("count")).first().location_name
    # Every request asks for the same keyword in the same country.
    tables[0] = tables[0].withColumn("keyword", F.lit("Trail running shoes")).withColumn("country", F.lit(country)).withColumn("username", F.col("session_id"))
    at_once, dealt = user_keyword_report(*tables), user_keyword_report(*tables, users_per_task=20)
    assert normalized(dealt.collect()) == normalized(at_once.collect())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sizes = [row["count"] for row in user_keyword_report(*tables, users_per_task=20).groupBy(F.spark_partition_id()).count().collect()]
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(sizes) < 0.5 * sum(sizes)
