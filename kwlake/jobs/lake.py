"""Lake analysis, audit and sketch jobs over the fact lake table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.operators import audits, lake_analysis as la, sketches
from kwlake.session import fresh_folder
from kwlake.sources.tables import read_table
from kwlake.jobs import job


def _facts(spark, base_dir):
    return read_table(spark, base_dir, "search_facts")


def _current(spark, base_dir):
    return la.current_facts(_facts(spark, base_dir))


@job
def current_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current volume per (location, language, related keyword, year, month)."""
    return _current(spark, base_dir)


@job
def top_related_keywords_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three related keywords with the most volume in each country."""
    return la.top_keywords_per_country(_current(spark, base_dir)).select(
        "location_name", "secondary_keyword", "total_volume", F.col("rank").cast("int").alias("rank")
    )


@job
def monthly_volume_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total monthly volume, keyword count and null volumes per country."""
    return la.monthly_volume_by_country(_current(spark, base_dir))


@job
def yearly_volume_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly volume per locale keyword and its change against the previous year."""
    return la.yearly_volume_change(_current(spark, base_dir))


@job
def month_over_month_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's volume next to the previous calendar month's."""
    return la.month_over_month_change(_current(spark, base_dir))


@job
def rolling_three_month_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing three-calendar-month volume per locale keyword."""
    return la.rolling_three_month_volume(_current(spark, base_dir))


@job
def seasonal_peak_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar month in which each locale keyword peaks on average."""
    return la.seasonal_peak_month(_current(spark, base_dir))


@job
def keyword_share_of_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each related keyword's share of its country's monthly volume."""
    return la.keyword_share_of_country(_current(spark, base_dir))


@job
def new_related_keywords_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Related keywords seen for the first time, per locale and fetch month."""
    return la.new_keywords_per_month(_facts(spark, base_dir))


@job
def keyword_trend_slope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares volume trend per locale keyword."""
    return la.keyword_trend_slope(_current(spark, base_dir))


@job
def volume_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly volumes more than three standard deviations from their key's mean."""
    return la.volume_anomalies(_current(spark, base_dir))


@job
def hashed_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed keys shared by distinct composite keys."""
    return audits.hashed_key_collisions(_facts(spark, base_dir))


@job
def composite_key_ambiguity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite keys produced by more than one tuple of key parts."""
    return audits.composite_key_ambiguity(_facts(spark, base_dir))


@job
def lake_duplicate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated lake rows per source document."""
    return audits.lake_duplicate_audit(_facts(spark, base_dir))


@job
def unmatched_locale_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of lake facts without a complete dimension row."""
    return audits.unmatched_locale_facts(_facts(spark, base_dir), read_table(spark, base_dir, "countries_languages"))


@job
def dimension_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension keys held by several rows."""
    return audits.dimension_key_conflicts(read_table(spark, base_dir, "countries_languages"))


@job
def approx_distinct_keywords_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct related keywords per country (HyperLogLog++)."""
    return sketches.approx_distinct_keywords(_facts(spark, base_dir))


@job
def approx_volume_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of volume per country."""
    return sketches.approx_volume_quantiles(_facts(spark, base_dir))


@job
def heavy_hitter_related_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Related keywords in at least 0.1% of the rows that have one, with their counts."""
    # One pass over the lake: per-keyword counts and their total, staged in the
    # work folder; the total row then sets the threshold.
    stage = fresh_folder(spark, "keyword-counts")
    sketches.keyword_counts_with_total(_facts(spark, base_dir)).write.parquet(stage)
    counts = spark.read.parquet(stage)
    total = counts.filter(F.col("is_total")).select("est_count").first()
    return sketches.heavy_hitters(counts, total[0] if total else 0)


@job
def stratified_fact_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of lake facts (every country at the same rate)."""
    return sketches.stratified_sample(_facts(spark, base_dir))


@job
def seed_keyword_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each requested keyword's newest fetch holds, per locale."""
    return la.seed_keyword_summary(_facts(spark, base_dir))


@job
def locale_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dimension locale: newest fetch month in the lake and the share of stale related keywords."""
    from kwlake.operators.intake import DEFAULT_AS_OF

    return la.locale_freshness(_facts(spark, base_dir), read_table(spark, base_dir, "countries_languages"), DEFAULT_AS_OF)


@job
def refresh_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys due for a refetch, ordered by the volume their newest data carries."""
    from kwlake.operators.intake import DEFAULT_AS_OF

    return la.refresh_priority(read_table(spark, base_dir, "keyword_ledger"), _facts(spark, base_dir), DEFAULT_AS_OF)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the lake queries return; the test suite compares the jobs with it.

# One current volume per (location, language, related keyword, year, month).
CURRENT_FACTS_SQL = """
WITH f AS (
  SELECT *, regexp_extract(file_name, '([^/]*)/[^/]*$', 1) AS fm FROM search_facts
), g AS (
  SELECT location_code, language_code, secondary_keyword, year, month,
         max(fm) AS fetch_month, max(location_name) AS location_name, count(*) AS n_rows
  FROM f GROUP BY ALL
), v AS (
  SELECT f.location_code, f.language_code, f.secondary_keyword, f.year, f.month, max(f.search_volume) AS search_volume
  FROM f JOIN g
    ON f.location_code IS NOT DISTINCT FROM g.location_code AND f.language_code IS NOT DISTINCT FROM g.language_code
   AND f.secondary_keyword IS NOT DISTINCT FROM g.secondary_keyword AND f.year IS NOT DISTINCT FROM g.year
   AND f.month IS NOT DISTINCT FROM g.month AND f.fm = g.fetch_month
  GROUP BY ALL
)
SELECT g.location_code, g.language_code, g.secondary_keyword, g.year, g.month, v.search_volume,
       g.fetch_month, g.location_name, g.n_rows
FROM g LEFT JOIN v
  ON g.location_code IS NOT DISTINCT FROM v.location_code AND g.language_code IS NOT DISTINCT FROM v.language_code
 AND g.secondary_keyword IS NOT DISTINCT FROM v.secondary_keyword AND g.year IS NOT DISTINCT FROM v.year
 AND g.month IS NOT DISTINCT FROM v.month
"""

_CF = f"WITH cf AS ({CURRENT_FACTS_SQL})\n"

# Top three related keywords by summed volume per country.
TOP_RELATED_KEYWORDS_SQL = _CF + """
, t AS (
  SELECT location_name, secondary_keyword, CAST(sum(search_volume) AS BIGINT) AS total_volume
  FROM cf WHERE location_name IS NOT NULL AND search_volume IS NOT NULL GROUP BY ALL
)
SELECT location_name, secondary_keyword, total_volume, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY total_volume DESC, secondary_keyword ASC NULLS FIRST) AS rank
  FROM t
) WHERE rank <= 3
"""

# Monthly volume, keyword count and null volumes per country.
MONTHLY_VOLUME_BY_COUNTRY_SQL = _CF + """
SELECT location_name, year, month, CAST(sum(search_volume) AS BIGINT) AS total_volume,
       count(DISTINCT secondary_keyword) AS n_keywords,
       count(*) FILTER (WHERE search_volume IS NULL) AS n_null_volume
FROM cf GROUP BY ALL
"""

_SAME_KEY = """a.location_code IS NOT DISTINCT FROM b.location_code AND a.language_code IS NOT DISTINCT FROM b.language_code
 AND a.secondary_keyword IS NOT DISTINCT FROM b.secondary_keyword"""

# Yearly volume per locale keyword against exactly the previous year.
YEARLY_VOLUME_CHANGE_SQL = _CF + f"""
, y AS (
  SELECT location_code, language_code, secondary_keyword, year, CAST(sum(search_volume) AS BIGINT) AS volume,
         CAST(count(search_volume) AS INTEGER) AS n_months
  FROM cf GROUP BY ALL
)
SELECT a.location_code, a.language_code, a.secondary_keyword, a.year, a.volume, a.n_months, b.volume AS prev_volume,
       CASE WHEN a.volume IS NOT NULL AND b.volume IS NOT NULL AND b.volume <> 0
            THEN 100.0::DOUBLE * (a.volume - b.volume) / b.volume END AS change_pct
FROM y a LEFT JOIN y b ON {_SAME_KEY} AND b.year = a.year - 1
"""

# Each month's volume next to exactly the previous calendar month's.
MONTH_OVER_MONTH_CHANGE_SQL = _CF + f"""
SELECT a.location_code, a.language_code, a.secondary_keyword, a.year, a.month, a.search_volume,
       b.search_volume AS prev_volume, CAST(a.search_volume AS BIGINT) - b.search_volume AS change
FROM cf a LEFT JOIN cf b ON {_SAME_KEY} AND b.year * 12 + b.month = a.year * 12 + a.month - 1
"""

# Trailing three-calendar-month window per locale keyword.
ROLLING_THREE_MONTH_VOLUME_SQL = _CF + f"""
, r AS (
  SELECT a.location_code, a.language_code, a.secondary_keyword, a.year, a.month,
         CAST(sum(b.search_volume) AS BIGINT) AS volume_3m, CAST(count(b.search_volume) AS INTEGER) AS n_months
  FROM cf a LEFT JOIN cf b ON {_SAME_KEY}
   AND b.year * 12 + b.month BETWEEN a.year * 12 + a.month - 2 AND a.year * 12 + a.month
  GROUP BY ALL
)
SELECT *, CASE WHEN n_months > 0 THEN volume_3m::DOUBLE / n_months END AS avg_3m FROM r
"""

# Calendar month with the largest mean volume across years.
SEASONAL_PEAK_MONTH_SQL = _CF + """
, pm AS (
  SELECT location_code, language_code, secondary_keyword, month, sum(search_volume)::DOUBLE AS s, count(*) AS n
  FROM cf WHERE search_volume IS NOT NULL AND month IS NOT NULL GROUP BY ALL
), k AS (
  SELECT location_code, language_code, secondary_keyword, sum(s) / sum(n) AS overall_mean FROM pm GROUP BY ALL
), p AS (
  SELECT *, s / n AS peak_mean,
         row_number() OVER (PARTITION BY location_code, language_code, secondary_keyword ORDER BY s / n DESC, month ASC) AS rk
  FROM pm
)
SELECT p.location_code, p.language_code, p.secondary_keyword, CAST(p.month AS INTEGER) AS peak_month, p.peak_mean,
       k.overall_mean, CASE WHEN k.overall_mean <> 0 THEN p.peak_mean / k.overall_mean END AS peak_ratio
FROM p JOIN k ON p.location_code IS NOT DISTINCT FROM k.location_code AND p.language_code IS NOT DISTINCT FROM k.language_code
 AND p.secondary_keyword IS NOT DISTINCT FROM k.secondary_keyword
WHERE p.rk = 1
"""

# Each related keyword's share of its country's monthly volume.
KEYWORD_SHARE_OF_COUNTRY_SQL = _CF + """
, b AS (SELECT * FROM cf WHERE location_name IS NOT NULL AND search_volume IS NOT NULL),
kw AS (SELECT location_name, year, month, secondary_keyword, CAST(sum(search_volume) AS BIGINT) AS volume FROM b GROUP BY ALL),
tot AS (SELECT location_name, year, month, CAST(sum(search_volume) AS BIGINT) AS total FROM b GROUP BY ALL)
SELECT kw.location_name, kw.year, kw.month, kw.secondary_keyword, kw.volume,
       CASE WHEN tot.total <> 0 THEN kw.volume / tot.total END AS share
FROM kw JOIN tot ON kw.location_name = tot.location_name AND kw.year IS NOT DISTINCT FROM tot.year AND kw.month IS NOT DISTINCT FROM tot.month
"""

# Related keywords seen for the first time, per locale and fetch month.
NEW_RELATED_KEYWORDS_PER_MONTH_SQL = """
WITH first AS (
  SELECT location_code, language_code, secondary_keyword,
         min(regexp_extract(file_name, '([^/]*)/[^/]*$', 1)) AS fetch_month
  FROM search_facts WHERE secondary_keyword IS NOT NULL GROUP BY ALL
)
SELECT location_code, language_code, fetch_month, count(*) AS n_new FROM first GROUP BY ALL
"""

# Least-squares trend per locale keyword (compared with a tolerance).
KEYWORD_TREND_SLOPE_SQL = _CF + """
, pts AS (SELECT *, (year * 12 + month)::DOUBLE AS x, search_volume::DOUBLE AS y FROM cf WHERE search_volume IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL),
agg AS (
  SELECT location_code, language_code, secondary_keyword, CAST(count(*) AS INTEGER) AS n_points,
         regr_slope(y, x) AS slope, avg(y) AS mean_volume
  FROM pts GROUP BY ALL
)
SELECT *, CASE WHEN mean_volume <> 0 THEN slope / mean_volume END AS rel_slope
FROM agg WHERE n_points >= 3 AND slope IS NOT NULL
"""

# Points more than three sample standard deviations from their key's mean (tolerance compare).
VOLUME_ANOMALIES_SQL = _CF + """
, s AS (
  SELECT *, count(*) OVER k AS n, avg(search_volume::DOUBLE) OVER k AS mean, stddev_samp(search_volume::DOUBLE) OVER k AS sd
  FROM cf WHERE search_volume IS NOT NULL
  WINDOW k AS (PARTITION BY location_code, language_code, secondary_keyword)
)
SELECT location_code, language_code, secondary_keyword, year, month, search_volume, (search_volume - mean) / sd AS z
FROM s WHERE n >= 6 AND sd > 0 AND abs((search_volume - mean) / sd) > 3
"""

# Distinct composite keys sharing one hashed key.
HASHED_KEY_COLLISIONS_SQL = """
SELECT hashed_key, count(*) AS n_keys, min(CK) AS first_ck, max(CK) AS last_ck
FROM (SELECT DISTINCT CK, hashed_key FROM search_facts) GROUP BY hashed_key HAVING count(*) >= 2
"""

# Composite keys produced by more than one tuple of key parts.
COMPOSITE_KEY_AMBIGUITY_SQL = """
SELECT CK, count(*) AS n_tuples, CAST(sum(n) AS BIGINT) AS n_rows FROM (
  SELECT CK, location_code, language_code, main_keyword, secondary_keyword, year, month, count(*) AS n
  FROM search_facts GROUP BY ALL
) GROUP BY CK HAVING count(*) >= 2
"""

# Per document: rows, distinct rows and extra copies.
LAKE_DUPLICATE_AUDIT_SQL = """
WITH r AS (
  SELECT file_name, count(*) AS n FROM search_facts
  GROUP BY location_code, language_code, main_keyword, secondary_keyword, related_keywords, year, month, search_volume,
           file_name, country_iso_code, location_type, language_name, keywords, serps, CK, hashed_key, location_name
)
SELECT file_name, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(sum(n) AS BIGINT) - count(*) AS n_extra
FROM r GROUP BY file_name HAVING sum(n) > count(*)
"""

# Codes of lake facts without a complete dimension row.
UNMATCHED_LOCALE_FACTS_SQL = """
WITH d AS (
  SELECT DISTINCT location_code, language_code FROM countries_languages
  WHERE location_code IS NOT NULL AND location_name IS NOT NULL AND country_iso_code IS NOT NULL
    AND location_type IS NOT NULL AND language_name IS NOT NULL AND language_code IS NOT NULL
    AND keywords IS NOT NULL AND serps IS NOT NULL
), u AS (
  SELECT f.location_code, f.language_code, count(*) AS n_facts FROM search_facts f
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.location_code = f.location_code AND d.language_code = f.language_code)
  GROUP BY ALL
)
SELECT u.*, u.location_code IN (SELECT location_code FROM countries_languages WHERE location_code IS NOT NULL)
       IS TRUE AS known_location
FROM u
"""

# Dimension keys held by several rows.
DIMENSION_KEY_CONFLICTS_SQL = """
SELECT location_code, language_code, count(*) AS n_rows,
       count(DISTINCT (location_code, location_name, country_iso_code, location_type, language_name, language_code, keywords, serps)) AS n_distinct,
       count(DISTINCT location_name) > 1 AS names_differ
FROM countries_languages GROUP BY location_code, language_code HAVING count(*) >= 2
"""

# Country pairs sharing related keywords (exact pair counts).
CROSS_COUNTRY_KEYWORD_OVERLAP_SQL = """
WITH s AS (SELECT DISTINCT location_code, secondary_keyword FROM search_facts
           WHERE location_code IS NOT NULL AND secondary_keyword IS NOT NULL),
sz AS (SELECT location_code, count(*) AS size FROM s GROUP BY ALL),
c AS (SELECT a.location_code AS location_a, b.location_code AS location_b, count(*) AS n_common
      FROM s a JOIN s b ON a.secondary_keyword = b.secondary_keyword AND a.location_code < b.location_code GROUP BY ALL)
SELECT location_a, location_b, n_common, sa.size + sb.size - n_common AS n_union,
       n_common / (sa.size + sb.size - n_common) AS jaccard
FROM c JOIN sz sa ON sa.location_code = c.location_a JOIN sz sb ON sb.location_code = c.location_b
"""

# Related keywords in at least 0.1% of the rows that have one (exact counts).
HEAVY_HITTER_RELATED_KEYWORDS_SQL = """
SELECT secondary_keyword, count(*) AS est_count FROM search_facts WHERE secondary_keyword IS NOT NULL
GROUP BY ALL HAVING count(*) >= 0.001 * (SELECT count(*) FROM search_facts WHERE secondary_keyword IS NOT NULL)
"""

# What each seed's newest fetch holds, per locale.
SEED_KEYWORD_SUMMARY_SQL = """
WITH f AS (
  SELECT *, CASE WHEN instr(file_name, '/') > 0 THEN regexp_extract(file_name, '([^/]*)/[^/]*$', 1) ELSE '' END AS fm
  FROM search_facts WHERE main_keyword IS NOT NULL
), pf AS (
  SELECT main_keyword, location_code, language_code, fm, count(DISTINCT secondary_keyword) AS n_related,
         count(DISTINCT (year, month)) FILTER (WHERE year IS NOT NULL AND month IS NOT NULL) AS n_months,
         CAST(sum(search_volume) AS BIGINT) AS total_volume
  FROM f GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY main_keyword, location_code, language_code ORDER BY fm DESC) AS rk,
         count(*) OVER (PARTITION BY main_keyword, location_code, language_code) AS n_fetch_months
  FROM pf
)
SELECT main_keyword, location_code, language_code, fm AS last_fetch_month, n_fetch_months, n_related, n_months, total_volume
FROM ranked WHERE rk = 1
"""

# Keys due for a refetch at 2026-12-31, with their seed's newest volume.
REFRESH_PRIORITY_SQL = f"""
WITH s AS ({SEED_KEYWORD_SUMMARY_SQL}),
seeds AS (
  SELECT lower(main_keyword) AS keyword, language_code AS language, location_code AS location,
         arg_max(last_fetch_month, (last_fetch_month, n_related, total_volume)) AS last_fetch_month,
         arg_max(n_related, (last_fetch_month, n_related, total_volume)) AS n_related,
         arg_max(total_volume, (last_fetch_month, n_related, total_volume)) AS total_volume
  FROM s GROUP BY ALL
),
k AS (
  SELECT lower(keyword) AS keyword, language, location, max(insertDatetime) AS last_search
  FROM keyword_ledger WHERE language IS NOT NULL GROUP BY ALL
  HAVING max(insertDatetime) < TIMESTAMPTZ '2026-12-01 00:00:00+00'
)
SELECT k.keyword, k.language, k.location, k.last_search,
       CAST(2026 * 12 + 12 - (year(k.last_search) * 12 + month(k.last_search)) AS INTEGER) AS months_since,
       seeds.last_fetch_month, seeds.n_related, seeds.total_volume
FROM k LEFT JOIN seeds USING (keyword, language, location)
"""

# Per complete dimension locale at 2026-12, newest lake fetch month and stale keywords (3+ months).
LOCALE_FRESHNESS_SQL = """
WITH d AS (
  SELECT location_code, language_code, max(location_name) AS location_name FROM countries_languages
  WHERE location_code IS NOT NULL AND location_name IS NOT NULL AND country_iso_code IS NOT NULL
    AND location_type IS NOT NULL AND language_name IS NOT NULL AND language_code IS NOT NULL
    AND keywords IS NOT NULL AND serps IS NOT NULL
  GROUP BY ALL
), k AS (
  SELECT location_code, language_code, secondary_keyword,
         max(CASE WHEN instr(file_name, '/') > 0 THEN regexp_extract(file_name, '([^/]*)/[^/]*$', 1) ELSE '' END) AS newest
  FROM search_facts WHERE secondary_keyword IS NOT NULL GROUP BY ALL
), l AS (
  SELECT location_code, language_code, max(newest) AS last_fetch_month, count(*) AS n_keywords,
         count(*) FILTER (WHERE 2026 * 12 + 12 - (TRY_CAST(substr(newest, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(newest, 6, 2) AS INTEGER)) >= 3) AS n_stale
  FROM k GROUP BY ALL
)
SELECT d.location_code, d.language_code, d.location_name, l.last_fetch_month,
       coalesce(l.n_keywords, 0) AS n_keywords, coalesce(l.n_stale, 0) AS n_stale,
       CASE WHEN l.n_keywords > 0 THEN l.n_stale / l.n_keywords END AS stale_share
FROM d LEFT JOIN l ON d.location_code = l.location_code AND d.language_code = l.language_code
"""
