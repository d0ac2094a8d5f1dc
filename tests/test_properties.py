"""Properties that tie jobs together: round trips and partitions of the input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kwlake.functions.encoding import decode_message, message_value
from kwlake.jobs import ingest, intake
from kwlake.operators import intake as intake_ops
from kwlake.schemas import FACT_COLUMNS
from kwlake.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_message_decoding_inverts_encoding(spark, data_root, scale):
    facts = read_table(spark, f"{data_root}/{scale}", "search_facts").select(*FACT_COLUMNS)
    decoded = facts.select(decode_message(message_value()).alias("m")).select(*[F.col(f"m.{c}").alias(c) for c in FACT_COLUMNS])
    assert decoded.exceptAll(facts).count() == 0 and facts.exceptAll(decoded).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_count_is_sum_of_month_arrays(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    per_doc = ingest.response_document_stats(spark, base)
    landed = read_table(spark, base, "responses").groupBy("fetch_month", "object_name", "landed_at").count()
    weighted = per_doc.join(landed, ["fetch_month", "object_name", "landed_at"]).agg(F.sum(F.col("n_facts") * F.col("count"))).first()[0]
    assert weighted == ingest.flatten_response_facts(spark, base).count()


@pytest.mark.parametrize("ignore_year", [False, True])
@pytest.mark.parametrize("as_of", [dt.datetime(2026, 12, 31, 23, 59, 59), dt.datetime(2025, 6, 15)])
def test_due_and_already_searched_partition_the_kept_requests(spark, sf, ignore_year, as_of):
    due = intake.due_requests(spark, sf, as_of, ignore_year).select("request_id")
    done = intake.already_searched_requests(spark, sf, as_of, ignore_year).select("request_id")
    prep = intake_ops.prepared_requests(read_table(spark, sf, "search_requests"), read_table(spark, sf, "countries_languages"))
    kept = prep.filter(F.col("kept") & F.col("location_code").isNotNull()).select("request_id")
    assert due.intersect(done).count() == 0
    assert due.union(done).exceptAll(kept).count() == 0 and kept.exceptAll(due.union(done)).count() == 0


def test_plan_outcomes_cover_every_request_once(spark, sf):
    plan = intake.plan_fetch_requests(spark, sf)
    requests = read_table(spark, sf, "search_requests")
    assert plan.count() == requests.count() == plan.select("request_id").distinct().count()
    outcomes = {r.outcome for r in plan.select("outcome").distinct().collect()}
    assert outcomes <= {"superseded", "unresolved", "already_searched", "due"}
    due_keys = plan.filter(F.col("outcome") == "due").select(F.lower("keyword"), "language_code", "location_code")
    assert due_keys.count() == due_keys.distinct().count()
