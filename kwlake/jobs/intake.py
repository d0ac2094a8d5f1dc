"""Request intake jobs: normalisation, resolution, the monthly refetch gate and
the fetch plan, over the request, dimension and ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.functions.encoding import request_payload
from kwlake.functions.names import landing_object_name, local_copy_name
from kwlake.functions.text import capitalize
from kwlake.functions.timefmt import year_month
from kwlake.operators import intake as op
from kwlake.operators.joins import bounded_broadcast
from kwlake.plans import erasure
from kwlake.session import fresh_folder
from kwlake.sources.tables import read_table
from kwlake.jobs import job


def _requests(spark, base_dir):
    return read_table(spark, base_dir, "search_requests")


def _dimension(spark, base_dir):
    return read_table(spark, base_dir, "countries_languages")


def _ledger(spark, base_dir):
    return read_table(spark, base_dir, "keyword_ledger")


@job
def plan_fetch_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every request at the default as_of."""
    plan = op.plan_requests(_requests(spark, base_dir), _dimension(spark, base_dir), _ledger(spark, base_dir))
    return plan.select("request_id", "keyword", "location_code", "language_code", "outcome")


def _due(spark, base_dir):
    plan = op.plan_requests(_requests(spark, base_dir), _dimension(spark, base_dir), _ledger(spark, base_dir))
    return plan.filter(F.col("outcome") == "due")


@job
def normalize_request_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed keyword and country capitalised as the request form stores them."""
    return op.normalize_requests(_requests(spark, base_dir))


@job
def dedupe_session_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each session's last entry per capitalised keyword (the form's keyword map)."""
    return op.dedupe_session_requests(_requests(spark, base_dir))


@job
def resolve_request_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """The location code of each request's typed country, or null when unknown."""
    reqs = _requests(spark, base_dir).select("request_id", "country")
    return op.resolve_locations(reqs, _dimension(spark, base_dir)).select("request_id", "location_code")


@job
def distinct_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (location name, location code) pairs of the dimension."""
    return op.distinct_locations(_dimension(spark, base_dir))


@job
def top_language_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's request language: the one with the most keywords."""
    return op.top_language_per_location(_dimension(spark, base_dir))


@job
def last_searched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest fetch time and fetch count per ledger key."""
    return op.last_searched(_ledger(spark, base_dir))


@job
def due_requests(spark: SparkSession, base_dir: str, as_of=op.DEFAULT_AS_OF, ignore_year: bool = False) -> DataFrame:
    """Kept, resolved requests whose key has no fetch in as_of's month."""
    gated = op.gate_requests(_requests(spark, base_dir), _dimension(spark, base_dir), _ledger(spark, base_dir), as_of, ignore_year)
    return gated.filter(~F.col("searched")).select("request_id", "keyword", "language_code", "location_code")


@job
def already_searched_requests(spark: SparkSession, base_dir: str, as_of=op.DEFAULT_AS_OF, ignore_year: bool = False) -> DataFrame:
    """Kept, resolved requests whose key already has data this month."""
    gated = op.gate_requests(_requests(spark, base_dir), _dimension(spark, base_dir), _ledger(spark, base_dir), as_of, ignore_year)
    return gated.filter(F.col("searched")).select("request_id", "keyword", "language_code", "location_code", "last_search")


@job
def request_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON body sent to the keyword service for each due request."""
    due = _due(spark, base_dir)
    return due.select("request_id", request_payload(F.col("keyword"), F.col("location_code"), F.col("language_code")).alias("payload"))


@job
def landing_object_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object name, dated local name and landing month of each due request."""
    due = _due(spark, base_dir)
    return due.select(
        "request_id",
        landing_object_name(F.col("keyword"), F.col("location_code")).alias("object_name"),
        local_copy_name(F.col("keyword"), F.col("login_datetime")).alias("local_name"),
        year_month("login_datetime").alias("fetch_month"),
    )


def ledger_rows(due: DataFrame) -> DataFrame:
    """Ledger rows of fetched requests: codes, user and the session's login time."""
    return due.select(
        F.col("keyword"),
        F.col("language_code").alias("language"),
        F.col("location_code").alias("location"),
        F.col("username"),
        F.col("login_datetime").alias("insertDatetime"),
    )


@job
def record_ledger_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows appended for the due requests (all taken as landed); returns the appended rows."""
    out = fresh_folder(spark, "ledger")
    ledger_rows(_due(spark, base_dir)).write.mode("append").parquet(out)
    return spark.read.parquet(out)


@job
def erase_users(spark: SparkSession, base_dir: str, usernames: tuple[str, ...] = ("refresh_bot",)) -> DataFrame:
    """The ledger after users were erased from stored copies of the requests, the ledger and the log.

    A report of deleted and changed rows per table is stored beside them.
    """
    root = fresh_folder(spark, "erasure")
    stores = {name: erasure.StoredTable(spark, f"{root}/{name}") for name in erasure.STORES}
    for name, store in stores.items():
        store.write(read_table(spark, base_dir, name))
    report, _ = erasure.erase_users(stores, usernames)
    spark.createDataFrame(report, "store string, n_deleted long, n_changed long").write.parquet(f"{root}/report")
    return stores["keyword_ledger"].read()


@job
def fetch_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole calendar months since each key's last fetch, and whether it is due."""
    return op.fetch_freshness(_ledger(spark, base_dir))


@job
def refetch_gate_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys fetched more than once within one calendar month."""
    return op.refetch_gate_violations(_ledger(spark, base_dir))


@job
def user_request_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, sessions, distinct keywords and unresolved countries per user and month."""
    reqs = _requests(spark, base_dir).select("request_id", "session_id", "username", "login_datetime", "keyword", "country")
    resolved = op.resolve_locations(reqs, _dimension(spark, base_dir))
    return resolved.groupBy("username", year_month("login_datetime").alias("login_month")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.count_distinct(capitalize("keyword")).alias("n_keywords"),
        F.count_if(F.col("location_code").isNull()).alias("n_unresolved"),
    )


@job
def country_resolution_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per capitalised country text: request count and whether it resolves."""
    counts = _requests(spark, base_dir).groupBy(capitalize("country").alias("country")).agg(F.count(F.lit(1)).alias("n_requests"))
    lookup = bounded_broadcast(op.location_lookup(_dimension(spark, base_dir)))
    joined = counts.withColumn("country_key", F.lower("country")).join(lookup, on="country_key", how="left")
    return joined.select("country", "n_requests", F.col("location_code").isNotNull().alias("resolved"), "location_code")


@job
def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, kept entries, superseded entries and unresolved kept requests per session."""
    prep = op.prepared_requests(_requests(spark, base_dir), _dimension(spark, base_dir))
    return prep.groupBy("session_id").agg(
        F.max("username").alias("username"),
        F.max("login_datetime").alias("login_datetime"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if("kept").alias("n_kept"),
        F.count_if(~F.col("kept")).alias("n_superseded"),
        F.count_if(F.col("kept") & F.col("location_code").isNull()).alias("n_unresolved"),
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the intake queries return at the default as_of (2026-12-31 23:59:59
# UTC); the test suite compares the jobs with it. Capitalisation is written
# as upper(first) || lower(rest), which equals the full Unicode rule for every
# text whose first character has a one-character title case.


def _cap(col: str) -> str:
    return f"(upper(substr({col}, 1, 1)) || lower(substr({col}, 2)))"


NORMALIZE_REQUEST_TEXT_SQL = f"""
SELECT request_id, {_cap('keyword')} AS keyword, {_cap('country')} AS country FROM search_requests
"""

DEDUPE_SESSION_REQUESTS_SQL = f"""
SELECT session_id, {_cap('keyword')} AS keyword, max(request_id) AS request_id, arg_max(country, request_id) AS country
FROM search_requests GROUP BY session_id, {_cap('keyword')}
"""

_LOOKUP = """lk AS (
  SELECT lower(location_name) AS k, min(location_code) AS location_code
  FROM countries_languages WHERE location_name IS NOT NULL GROUP BY 1
)"""

_TOP_LANGUAGE = """tl AS (
  SELECT location_code, language_code, keywords FROM (
    SELECT *, row_number() OVER (PARTITION BY location_code ORDER BY keywords DESC NULLS LAST, language_code ASC) AS rn
    FROM (SELECT location_code, language_code, max(keywords) AS keywords FROM countries_languages GROUP BY ALL)
  ) WHERE rn = 1
)"""

RESOLVE_REQUEST_LOCATION_SQL = f"""
WITH {_LOOKUP}
SELECT r.request_id, lk.location_code FROM search_requests r LEFT JOIN lk ON lk.k = lower({_cap('r.country')})
"""

DISTINCT_LOCATIONS_SQL = "SELECT DISTINCT location_name, location_code FROM countries_languages"

TOP_LANGUAGE_PER_LOCATION_SQL = f"WITH {_TOP_LANGUAGE} SELECT location_code, language_code, keywords FROM tl"

LAST_SEARCHED_SQL = """
SELECT lower(keyword) AS keyword, language, location, max(insertDatetime) AS last_search, count(*) AS n_fetches
FROM keyword_ledger GROUP BY ALL
"""

FETCH_FRESHNESS_SQL = f"""
WITH ls AS ({LAST_SEARCHED_SQL})
SELECT keyword, language, location, last_search,
       CAST(2026 * 12 + 12 - (year(last_search) * 12 + month(last_search)) AS INTEGER) AS months_since,
       2026 * 12 + 12 - (year(last_search) * 12 + month(last_search)) >= 1 AS due
FROM ls
"""

REFETCH_GATE_VIOLATIONS_SQL = """
SELECT lower(keyword) AS keyword, language, location, strftime(insertDatetime, '%Y-%m') AS year_month,
       count(*) AS n_fetches, count(DISTINCT username) AS n_users,
       min(insertDatetime) AS first_fetch, max(insertDatetime) AS last_fetch
FROM keyword_ledger GROUP BY ALL HAVING count(*) >= 2
"""

# Every request with capitalised keyword, kept flag, location, language and
# whether its key has a ledger row in December 2026.
_PREPARED = f"""
r AS (SELECT *, {_cap('keyword')} AS kw, lower({_cap('country')}) AS ck FROM search_requests),
keep AS (SELECT max(request_id) AS request_id FROM r GROUP BY session_id, kw),
{_LOOKUP},
{_TOP_LANGUAGE},
led AS (
  SELECT lower(keyword) AS k, language, location, max(insertDatetime) AS last_search,
         bool_or(insertDatetime >= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND insertDatetime < TIMESTAMPTZ '2027-01-01 00:00:00+00') AS in_month
  FROM keyword_ledger WHERE language IS NOT NULL GROUP BY ALL
),
p AS (
  SELECT r.request_id, r.kw AS keyword, r.username, r.login_datetime, lk.location_code, tl.language_code,
         r.request_id IN (SELECT request_id FROM keep) AS kept,
         coalesce(led.in_month, false) AS in_month, led.last_search
  FROM r LEFT JOIN lk ON lk.k = r.ck
  LEFT JOIN tl ON tl.location_code = lk.location_code
  LEFT JOIN led ON led.k = lower(r.kw) AND led.language = tl.language_code AND led.location = lk.location_code
)"""

DUE_REQUESTS_SQL = f"""
WITH {_PREPARED}
SELECT request_id, keyword, language_code, location_code FROM p
WHERE kept AND location_code IS NOT NULL AND NOT in_month
"""

ALREADY_SEARCHED_REQUESTS_SQL = f"""
WITH {_PREPARED}
SELECT request_id, keyword, language_code, location_code, last_search FROM p
WHERE kept AND location_code IS NOT NULL AND in_month
"""

_PLAN = f"""
WITH {_PREPARED},
first AS (
  SELECT min(request_id) AS request_id FROM p
  WHERE kept AND location_code IS NOT NULL AND NOT in_month
  GROUP BY lower(keyword), language_code, location_code
),
plan AS (
  SELECT p.*, CASE
      WHEN NOT kept THEN 'superseded'
      WHEN location_code IS NULL THEN 'unresolved'
      WHEN in_month THEN 'already_searched'
      WHEN request_id IN (SELECT request_id FROM first) THEN 'due'
      ELSE 'already_searched' END AS outcome
  FROM p
)"""

PLAN_FETCH_REQUESTS_SQL = _PLAN + "\nSELECT request_id, keyword, location_code, language_code, outcome FROM plan"

REQUEST_PAYLOADS_SQL = _PLAN + """
SELECT request_id, CAST(json_array(json_object('keyword', keyword, 'location_code', location_code,
       'language_code', language_code, 'depth', 3, 'include_seed_keyword', false, 'include_serp_info', false,
       'limit', 100, 'offset', 0)) AS VARCHAR) AS payload
FROM plan WHERE outcome = 'due'
"""

LANDING_OBJECT_NAMES_SQL = _PLAN + """
SELECT request_id, 's3_' || replace(keyword, ' ', '_') || '_' || CAST(location_code AS VARCHAR) || '.json' AS object_name,
       replace(keyword, ' ', '_') || '_' || strftime(login_datetime, '%Y-%m-%d') || '.json' AS local_name,
       strftime(login_datetime, '%Y-%m') AS fetch_month
FROM plan WHERE outcome = 'due'
"""

RECORD_LEDGER_FETCHES_SQL = _PLAN + """
SELECT keyword, language_code AS language, location_code AS location, username, login_datetime AS insertDatetime
FROM plan WHERE outcome = 'due'
"""

USER_REQUEST_ACTIVITY_SQL = f"""
WITH {_LOOKUP}
SELECT r.username, strftime(r.login_datetime, '%Y-%m') AS login_month, count(*) AS n_requests,
       count(DISTINCT r.session_id) AS n_sessions, count(DISTINCT {_cap('r.keyword')}) AS n_keywords,
       count(*) FILTER (WHERE lk.location_code IS NULL) AS n_unresolved
FROM search_requests r LEFT JOIN lk ON lk.k = lower({_cap('r.country')})
GROUP BY ALL
"""

COUNTRY_RESOLUTION_RATE_SQL = f"""
WITH {_LOOKUP}, c AS (SELECT {_cap('country')} AS country, count(*) AS n_requests FROM search_requests GROUP BY 1)
SELECT c.country, c.n_requests, lk.location_code IS NOT NULL AS resolved, lk.location_code
FROM c LEFT JOIN lk ON lk.k = lower(c.country)
"""

SESSION_SUMMARY_SQL = f"""
WITH {_PREPARED}
SELECT r.session_id, max(r.username) AS username, max(r.login_datetime) AS login_datetime, count(*) AS n_requests,
       count(*) FILTER (WHERE p.kept) AS n_kept, count(*) FILTER (WHERE NOT p.kept) AS n_superseded,
       count(*) FILTER (WHERE p.kept AND p.location_code IS NULL) AS n_unresolved
FROM r JOIN p USING (request_id) GROUP BY r.session_id
"""

ERASE_USERS_SQL = """
SELECT keyword, language, location, CASE WHEN username = 'refresh_bot' THEN 'erased' ELSE username END AS username, insertDatetime FROM keyword_ledger
"""
