"""Jobs that watch the keyword service and report what it brought to users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwlake.jobs import job
from kwlake.operators import fetches as op
from kwlake.operators.intake import DEFAULT_AS_OF
from kwlake.sources.tables import read_table


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in names]


@job
def fetch_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location and month, how many requests were due, fetched, failed or already searched."""
    return op.fetch_success_rate(*_tables(spark, base_dir, "search_requests", "countries_languages", "fetch_attempts"))


@job
def plan_fetch_retries(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Keywords whose fetches failed in as_of's month and that still have no data."""
    return op.plan_fetch_retries(*_tables(spark, base_dir, "fetch_attempts"), as_of)


@job
def locale_fetch_coverage(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Requested keywords, fetched keywords and facts of each locale in the last twelve months."""
    return op.locale_fetch_coverage(*_tables(spark, base_dir, "countries_languages", "search_requests", "keyword_ledger", "search_facts"), as_of)


@job
def user_keyword_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The related keywords and volumes of everything each user asked for."""
    return op.user_keyword_report(*_tables(spark, base_dir, "search_requests", "countries_languages", "search_facts"))


# Reference SQL (DuckDB dialect, session time zone UTC). Requests come from PREPARED,
# which states anew which requests count and what they resolve to.

PREPARED = """
WITH typed AS (
  SELECT *, CASE WHEN left(keyword, 1) = 'ß' THEN 'ss' || lower(substr(keyword, 2)) ELSE lower(keyword) END AS low,
         max(request_id) OVER (PARTITION BY session_id, CASE WHEN left(keyword, 1) = 'ß' THEN 'ss' || lower(substr(keyword, 2)) ELSE lower(keyword) END) AS last_id
  FROM search_requests
), places AS (
  SELECT lower(location_name) AS place, min(location_code) AS location_code FROM countries_languages WHERE location_name IS NOT NULL GROUP BY 1
), languages AS (
  SELECT location_code, language_code FROM (
    SELECT location_code, language_code, row_number() OVER (PARTITION BY location_code ORDER BY max(keywords) DESC NULLS LAST, language_code NULLS FIRST) AS r
    FROM countries_languages GROUP BY 1, 2) WHERE r = 1
), counted AS (
  SELECT request_id, username, login_datetime, low AS keyword, places.location_code, language_code
  FROM typed JOIN places ON place = lower(country) LEFT JOIN languages ON languages.location_code = places.location_code
  WHERE request_id = last_id
)
"""

FETCH_SUCCESS_RATE_SQL = PREPARED + """
, tried AS (
  SELECT request_id, bool_or(coalesce(http_status = 200, FALSE) AND object_name IS NOT NULL) AS fetched FROM fetch_attempts GROUP BY 1
), known AS (
  SELECT c.*, strftime(login_datetime, '%Y-%m') AS month, fetched,
         bool_or(fetched) OVER (PARTITION BY keyword, location_code, language_code, strftime(login_datetime, '%Y-%m')) AS any_fetched
  FROM counted c LEFT JOIN tried USING (request_id)
)
SELECT location_code, month,
       count(*) FILTER (fetched IS NOT NULL OR any_fetched IS NOT TRUE) AS n_due,
       count(*) FILTER (fetched) AS n_fetched,
       count(*) FILTER (NOT fetched) AS n_failed,
       count(*) FILTER (fetched IS NULL AND any_fetched) AS n_already_searched,
       count(*) FILTER (fetched) / nullif(count(fetched), 0) AS success_rate
FROM known GROUP BY ALL
"""

PLAN_FETCH_RETRIES_SQL = """
WITH once AS (
  SELECT DISTINCT ON (attempt_id) *, coalesce(http_status = 200, FALSE) AND object_name IS NOT NULL AS fetched
  FROM fetch_attempts WHERE attempted_at >= '2026-12-01' AND attempted_at <= '2026-12-31 23:59:59'
)
SELECT lower(keyword) AS keyword, location_code, language_code, count(*) AS n_attempts, count(DISTINCT request_id) AS n_requests,
       max(attempted_at) AS last_attempt, last(http_status ORDER BY attempted_at, attempt_id) AS last_status
FROM once GROUP BY 1, 2, 3 HAVING NOT bool_or(fetched)
"""

LOCALE_FETCH_COVERAGE_SQL = PREPARED + """
SELECT d.location_code, d.language_code, min(location_name) AS location_name,
  (SELECT count(DISTINCT keyword) FROM counted c WHERE year(login_datetime) = 2026
     AND c.location_code = d.location_code AND c.language_code = d.language_code) AS n_requested,
  (SELECT count(DISTINCT lower(keyword)) FROM keyword_ledger l WHERE year(insertDatetime) = 2026
     AND l.location = d.location_code AND l.language = d.language_code) AS n_fetched,
  (SELECT count(DISTINCT (secondary_keyword, year, month)) FROM search_facts f WHERE f.year = 2026 AND f.month IS NOT NULL
     AND f.location_code = d.location_code AND f.language_code = d.language_code) AS n_facts
FROM countries_languages d GROUP BY 1, 2
"""

USER_KEYWORD_REPORT_SQL = PREPARED + """
, asked AS (
  SELECT username, keyword, location_code, language_code, max(login_datetime) AS last_requested FROM counted GROUP BY ALL
), dated AS (
  SELECT lower(main_keyword) AS keyword, location_code, language_code, secondary_keyword, year, month, search_volume,
         regexp_extract(file_name, '([^/]*)/[^/]*$', 1) AS fetch_month
  FROM search_facts
), newest AS (
  SELECT * FROM (SELECT *, max(fetch_month) OVER (PARTITION BY keyword, location_code, language_code) AS latest FROM dated) WHERE fetch_month = latest
), monthly AS (
  SELECT keyword, location_code, language_code, fetch_month, secondary_keyword, year, month, max(search_volume) AS volume FROM newest GROUP BY ALL
), related AS (
  SELECT keyword, location_code, language_code, fetch_month, secondary_keyword, count(*) FILTER (year IS NOT NULL AND month IS NOT NULL) AS n_months,
         CAST(sum(volume) FILTER (year IS NOT NULL AND month IS NOT NULL) AS BIGINT) AS total_volume
  FROM monthly GROUP BY ALL
)
SELECT username, keyword, location_code, language_code, secondary_keyword, fetch_month, coalesce(n_months, 0) AS n_months, total_volume, last_requested
FROM asked LEFT JOIN related USING (keyword, location_code, language_code)
"""
