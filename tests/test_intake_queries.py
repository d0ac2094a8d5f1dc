"""Request intake jobs against reference SQL on DuckDB."""

import pytest

from kwlake.jobs import intake
from tests.oracle import assert_matches

CASES = [
    (intake.normalize_request_text, intake.NORMALIZE_REQUEST_TEXT_SQL),
    (intake.dedupe_session_requests, intake.DEDUPE_SESSION_REQUESTS_SQL),
    (intake.resolve_request_location, intake.RESOLVE_REQUEST_LOCATION_SQL),
    (intake.distinct_locations, intake.DISTINCT_LOCATIONS_SQL),
    (intake.top_language_per_location, intake.TOP_LANGUAGE_PER_LOCATION_SQL),
    (intake.last_searched, intake.LAST_SEARCHED_SQL),
    (intake.fetch_freshness, intake.FETCH_FRESHNESS_SQL),
    (intake.refetch_gate_violations, intake.REFETCH_GATE_VIOLATIONS_SQL),
    (intake.due_requests, intake.DUE_REQUESTS_SQL),
    (intake.already_searched_requests, intake.ALREADY_SEARCHED_REQUESTS_SQL),
    (intake.plan_fetch_requests, intake.PLAN_FETCH_REQUESTS_SQL),
    (intake.request_payloads, intake.REQUEST_PAYLOADS_SQL),
    (intake.landing_object_names, intake.LANDING_OBJECT_NAMES_SQL),
    (intake.record_ledger_fetches, intake.RECORD_LEDGER_FETCHES_SQL),
    (intake.user_request_activity, intake.USER_REQUEST_ACTIVITY_SQL),
    (intake.country_resolution_rate, intake.COUNTRY_RESOLUTION_RATE_SQL),
    (intake.session_summary, intake.SESSION_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intake_query_matches_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_matches(job(spark, base), sql, base)
