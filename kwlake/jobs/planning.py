"""Jobs that decide what to ask the keyword service next, and how far forecasts can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwlake.jobs import job
from kwlake.jobs.intake import PLAN_FETCH_REQUESTS_SQL
from kwlake.jobs.lake import CURRENT_FACTS_SQL
from kwlake.operators import suggestions as op
from kwlake.operators.forecast import backtest
from kwlake.operators.intake import DEFAULT_AS_OF, plan_requests
from kwlake.operators.lake_analysis import current_facts
from kwlake.session import fresh_folder
from kwlake.sources.tables import read_table


@job
def answer_due_requests(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Due requests with what the lake already knows about their keyword through other searches."""
    tables = [read_table(spark, base_dir, name) for name in ("search_requests", "countries_languages", "keyword_ledger")]
    due = plan_requests(*tables, as_of).filter("outcome = 'due'")
    return op.answers_from_lake(due, read_table(spark, base_dir, "search_facts"), as_of)


@job
def suggest_new_searches(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Related keywords that nobody has fetched yet, ranked by volume in each locale."""
    path = fresh_folder(spark, "unfetched-keywords")
    op.unfetched_keywords(read_table(spark, base_dir, "search_facts"), read_table(spark, base_dir, "keyword_ledger"), as_of).write.parquet(path)
    return op.ranked_by_volume(spark.read.parquet(path))


@job
def plan_remaining_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The further calls that would complete each fetched keyword's related keywords."""
    return op.remaining_calls(read_table(spark, base_dir, "responses"))


@job
def backtest_forecast(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How far forecasts of the last six months miss, next to last year's values."""
    return backtest(current_facts(read_table(spark, base_dir, "search_facts")), as_of)


# Reference SQL (DuckDB dialect, session time zone UTC).

ANSWER_DUE_REQUESTS_SQL = f"""
WITH due AS (
  SELECT * FROM ({PLAN_FETCH_REQUESTS_SQL}) WHERE outcome = 'due'
), known AS (
  SELECT d.request_id, regexp_extract(file_name, '([^/]*)/[^/]*$', 1) AS fetch_month, f.year, f.month, search_volume, related_keywords
  FROM due d JOIN search_facts f
    ON f.location_code = d.location_code AND f.language_code = d.language_code AND lower(f.secondary_keyword) = lower(d.keyword)
  WHERE regexp_extract(file_name, '([^/]*)/[^/]*$', 1) <= '2026-12'
), newest AS (
  SELECT * FROM (SELECT *, max(fetch_month) OVER (PARTITION BY request_id) AS latest FROM known) WHERE fetch_month = latest
), months AS (
  SELECT request_id, count(*) AS n_months, CAST(sum(volume) AS BIGINT) AS total_volume
  FROM (SELECT request_id, year, month, max(search_volume) AS volume FROM newest WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL) GROUP BY 1
), related AS (
  SELECT request_id, list(part ORDER BY encode(part)) AS parts
  FROM (SELECT DISTINCT request_id, unnest(string_split(related_keywords, ', ')) AS part FROM newest) WHERE part != '' GROUP BY 1
)
SELECT d.request_id, keyword, location_code, language_code, coalesce(latest = '2026-12', FALSE) AS answered, latest AS fetch_month,
       coalesce(parts, []) AS related_keywords, coalesce(n_months, 0) AS n_months, total_volume
FROM due d LEFT JOIN (SELECT DISTINCT request_id, latest FROM newest) USING (request_id) LEFT JOIN months USING (request_id) LEFT JOIN related USING (request_id)
"""

SUGGEST_NEW_SEARCHES_SQL = f"""
WITH cf AS ({CURRENT_FACTS_SQL}), monthly AS (
  SELECT location_code, language_code, lower(secondary_keyword) AS keyword, month, max(search_volume) AS volume FROM cf WHERE year = 2026 AND month BETWEEN 1 AND 12 GROUP BY ALL
), volumes AS (
  SELECT location_code, language_code, keyword, sum(volume) AS volume FROM monthly GROUP BY ALL
), found AS (
  SELECT location_code, language_code, lower(secondary_keyword) AS keyword, count(DISTINCT lower(main_keyword)) AS n_seeds
  FROM search_facts f
  WHERE location_code IS NOT NULL AND language_code IS NOT NULL AND secondary_keyword != ''
    AND NOT EXISTS (SELECT 1 FROM keyword_ledger l WHERE l.location = f.location_code AND l.language = f.language_code AND lower(l.keyword) = lower(f.secondary_keyword))
    AND NOT EXISTS (SELECT 1 FROM search_facts g WHERE g.location_code = f.location_code AND g.language_code = f.language_code AND lower(g.main_keyword) = lower(f.secondary_keyword))
  GROUP BY ALL
)
SELECT location_code, language_code, keyword, n_seeds, CAST(coalesce(volume, 0) AS BIGINT) AS volume,
       CAST(rank() OVER (PARTITION BY location_code, language_code ORDER BY coalesce(volume, 0) DESC) AS INTEGER) AS volume_rank
FROM found LEFT JOIN volumes USING (location_code, language_code, keyword)
"""

PLAN_REMAINING_PAGES_SQL = """
WITH parsed AS (
  SELECT *, try_cast(body AS JSON) -> '$.tasks[0]' AS task FROM (SELECT DISTINCT * FROM responses)
), typed AS (
  SELECT landed_at, fetch_month, object_name, task -> '$.data' AS data, task -> '$.result[0]' AS result FROM parsed
), pages AS (
  SELECT landed_at, fetch_month, object_name, data ->> '$.keyword' AS keyword, CAST(data ->> '$.location_code' AS INTEGER) AS location_code,
         data ->> '$.language_code' AS language_code, CAST(result ->> '$.total_count' AS INTEGER) AS total,
         coalesce(CAST(data ->> '$.offset' AS INTEGER), 0) + coalesce(json_array_length(result -> '$.items'), 0) AS next
  FROM typed WHERE json_type(data, '$.keyword') = 'VARCHAR' AND json_type(data, '$.language_code') = 'VARCHAR'
    AND json_type(data, '$.location_code') IN ('UBIGINT', 'BIGINT') AND json_type(result, '$.total_count') IN ('UBIGINT', 'BIGINT')
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY lower(keyword), location_code, language_code ORDER BY landed_at DESC, fetch_month DESC, object_name DESC) AS r FROM pages
), calls AS (
  SELECT keyword, location_code, language_code, CAST(unnest(range(CAST(next AS BIGINT), total, 100)) AS INTEGER) AS "offset" FROM latest WHERE r = 1
)
SELECT *, CAST(json_array(json_object('keyword', keyword, 'location_code', location_code, 'language_code', language_code, 'depth', 3,
       'include_seed_keyword', false, 'include_serp_info', false, 'limit', 100, 'offset', "offset")) AS VARCHAR) AS payload FROM calls
"""

BACKTEST_FORECAST_SQL = f"""
WITH cf AS ({CURRENT_FACTS_SQL}), points AS (
  SELECT location_code, language_code, secondary_keyword, year * 12 + month AS m, search_volume AS v FROM cf
  WHERE location_code IS NOT NULL AND language_code IS NOT NULL AND secondary_keyword IS NOT NULL AND month BETWEEN 1 AND 12 AND search_volume IS NOT NULL
), tested AS (
  SELECT a.*, b.v AS naive,
    (SELECT avg(v) FROM points p WHERE p.location_code = a.location_code AND p.language_code = a.language_code AND p.secondary_keyword = a.secondary_keyword AND p.m BETWEEN a.m - 3 AND a.m - 1) AS recent,
    (SELECT avg(v) FROM points p WHERE p.location_code = a.location_code AND p.language_code = a.language_code AND p.secondary_keyword = a.secondary_keyword AND p.m BETWEEN a.m - 15 AND a.m - 13) AS year_ago
  FROM points a JOIN points b ON a.location_code = b.location_code AND a.language_code = b.language_code AND a.secondary_keyword = b.secondary_keyword AND b.m = a.m - 12
  WHERE a.m BETWEEN 2026 * 12 + 6 AND 2026 * 12 + 11
)
SELECT location_code, language_code, '2026-' || lpad(CAST(m - 2026 * 12 AS VARCHAR), 2, '0') AS target_month, count(*) AS n_series,
       sum(abs(v - naive)) / nullif(sum(v), 0) AS naive_error,
       sum(abs(v - naive * CASE WHEN year_ago > 0 AND recent IS NOT NULL THEN recent / year_ago ELSE 1 END)) / nullif(sum(v), 0) AS forecast_error
FROM tested GROUP BY location_code, language_code, m
"""
