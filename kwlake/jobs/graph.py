"""Link-graph, overlap, similarity and forecast jobs over the fact lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwlake.operators import forecast, graph, similarity
from kwlake.operators.lake_analysis import current_facts
from kwlake.session import work_root
from kwlake.sources.tables import read_table
from kwlake.jobs import job


def _facts(spark, base_dir):
    return read_table(spark, base_dir, "search_facts")


def _keyword_lists(spark, base_dir):
    """Each related keyword with its own list once, however many months and documents repeat it."""
    return _facts(spark, base_dir).select("secondary_keyword", "related_keywords").distinct()


@job
def related_keyword_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of keywords connected through related-keyword links; each named by its smallest keyword."""
    work_root(spark)
    facts = _keyword_lists(spark, base_dir)
    return graph.connected_components(graph.keyword_nodes(facts), graph.keyword_edges(facts))


@job
def related_keyword_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every keyword in the related-keyword link graph."""
    work_root(spark)
    facts = _keyword_lists(spark, base_dir)
    return graph.pagerank(graph.keyword_nodes(facts), graph.keyword_edges(facts))


@job
def cross_country_keyword_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared related keywords of every two location codes: common, union, Jaccard."""
    return similarity.country_overlap(_facts(spark, base_dir))


@job
def similar_main_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of requested keywords whose related-keyword sets overlap strongly (Jaccard >= 0.5)."""
    return similarity.similar_owners(_facts(spark, base_dir), "main_keyword")


@job
def forecast_search_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next month's volume per related keyword and locale from its history and seasonality."""
    return forecast.forecast_next_month(current_facts(_facts(spark, base_dir)))
