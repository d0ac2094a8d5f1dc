"""Lake analyses against reference SQL on DuckDB."""

import pytest

from kwlake.jobs import graph, lake
from tests.oracle import assert_matches

CASES = [
    (lake.current_facts, lake.CURRENT_FACTS_SQL, 9),
    (lake.top_related_keywords_per_country, lake.TOP_RELATED_KEYWORDS_SQL, 9),
    (lake.monthly_volume_by_country, lake.MONTHLY_VOLUME_BY_COUNTRY_SQL, 9),
    (lake.yearly_volume_change, lake.YEARLY_VOLUME_CHANGE_SQL, 9),
    (lake.month_over_month_change, lake.MONTH_OVER_MONTH_CHANGE_SQL, 9),
    (lake.rolling_three_month_volume, lake.ROLLING_THREE_MONTH_VOLUME_SQL, 9),
    (lake.seasonal_peak_month, lake.SEASONAL_PEAK_MONTH_SQL, 9),
    (lake.keyword_share_of_country, lake.KEYWORD_SHARE_OF_COUNTRY_SQL, 12),
    (lake.new_related_keywords_per_month, lake.NEW_RELATED_KEYWORDS_PER_MONTH_SQL, 9),
    (lake.keyword_trend_slope, lake.KEYWORD_TREND_SLOPE_SQL, 6),
    (lake.volume_anomalies, lake.VOLUME_ANOMALIES_SQL, 6),
    (lake.hashed_key_collisions, lake.HASHED_KEY_COLLISIONS_SQL, 9),
    (lake.composite_key_ambiguity, lake.COMPOSITE_KEY_AMBIGUITY_SQL, 9),
    (lake.lake_duplicate_audit, lake.LAKE_DUPLICATE_AUDIT_SQL, 9),
    (lake.unmatched_locale_facts, lake.UNMATCHED_LOCALE_FACTS_SQL, 9),
    (lake.dimension_key_conflicts, lake.DIMENSION_KEY_CONFLICTS_SQL, 9),
    (lake.heavy_hitter_related_keywords, lake.HEAVY_HITTER_RELATED_KEYWORDS_SQL, 9),
    (graph.cross_country_keyword_overlap, lake.CROSS_COUNTRY_KEYWORD_OVERLAP_SQL, 12),
    (lake.seed_keyword_summary, lake.SEED_KEYWORD_SUMMARY_SQL, 9),
    (lake.refresh_priority, lake.REFRESH_PRIORITY_SQL, 9),
    (lake.locale_freshness, lake.LOCALE_FRESHNESS_SQL, 12),
]


@pytest.mark.parametrize("job,sql,digits", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lake_query_matches_sql(spark, data_root, job, sql, digits, scale):
    base = f"{data_root}/{scale}"
    assert_matches(job(spark, base), sql, base, digits)
