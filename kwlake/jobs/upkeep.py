"""Jobs that keep the lake and the key-value table usable and in step with what landed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.jobs import job
from kwlake.operators import upkeep as op
from kwlake.operators.flatten import flatten_documents
from kwlake.operators.documents import latest_landings
from kwlake.plans.ingest import IngestTargets
from kwlake.plans.landing import process_landing
from kwlake.plans.refresh import refresh_items
from kwlake.session import fresh_folder
from kwlake.sinks.lake import append_to_lake, read_lake
from kwlake.sinks.landing import NAME, LandingZone
from kwlake.sinks.lake_versions import VersionedLake
from kwlake.sources.responses import documents
from kwlake.sources.tables import read_table


def compact_lake(lake: VersionedLake, report_path: str) -> DataFrame:
    """Write the lake anew without exact repeats and in few files; returns the rows removed per country."""
    before = lake.read()
    lake.replace(op.distinct_facts(before))
    op.removed_rows(before, lake.read()).write.parquet(report_path)
    return lake.spark.read.parquet(report_path)


def refresh_locales(lake: VersionedLake, dim: DataFrame, report_path: str) -> DataFrame:
    """Bring the facts' locale attributes up to date; returns the changed rows per locale.

    Only countries that hold changed facts are written anew, none if nothing changed.
    """
    facts = op.with_current_locale(lake.read(), dim)
    changes = facts.filter("changed").groupBy("location_code", "language_code", "old_location_name").agg(F.count(F.lit(1)).alias("n_changed"))
    changes.write.parquet(report_path)
    report = lake.spark.read.parquet(report_path)
    countries = [row.old_location_name for row in report.select("old_location_name").distinct().collect()]
    if countries:
        touched = F.lit(False)
        for country in countries:
            touched |= F.col("old_location_name").eqNullSafe(F.lit(country))
        lake.replace(facts.filter(touched), countries)
    return report.groupBy("location_code", "language_code").agg(F.sum("n_changed").alias("n_changed"))


def _lake(spark: SparkSession, base_dir: str) -> tuple[VersionedLake, str]:
    """The facts laid out as a registered lake, and the folder of this run."""
    root = fresh_folder(spark, "lake-upkeep")
    append_to_lake(read_table(spark, base_dir, "search_facts"), f"{root}/lake")
    lake = VersionedLake(spark, f"search_facts_{uuid.uuid4().hex[:12]}", f"{root}/versions")
    lake.register(f"{root}/lake")
    return lake, root


@job
def compact_fact_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lake after a compaction: no exact repeats, few files per country."""
    lake, root = _lake(spark, base_dir)
    compact_lake(lake, f"{root}/removed-rows")
    return lake.read()


@job
def refresh_lake_locales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lake with its locale attributes as the dimension has them now."""
    lake, root = _lake(spark, base_dir)
    refresh_locales(lake, read_table(spark, base_dir, "countries_languages"), f"{root}/changed-rows")
    return lake.read()


@job
def reconcile_lake_with_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected, stored, missing and unexpected keys of every landed or stored document.

    Documents that miss keys are also written to a list, to be ingested again.
    """
    out = fresh_folder(spark, "reconciliation")
    responses = read_table(spark, base_dir, "responses")
    compared = op.compare_with_documents(flatten_documents(documents(responses)), responses, read_table(spark, base_dir, "search_facts"))
    compared.write.parquet(f"{out}/documents")
    result = spark.read.parquet(f"{out}/documents")
    result.filter("n_missing > 0").select("document", "n_missing").write.parquet(f"{out}/to-ingest")
    return result


@job
def repair_key_value_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys that the key-value table lacked or held outdated, with the lake's values.

    The corrected items are in a new version of the table, beside all others.
    """
    out = fresh_folder(spark, "item-repair")
    items = read_table(spark, base_dir, "kv_items")
    op.find_item_repairs(read_table(spark, base_dir, "search_facts"), items).write.parquet(f"{out}/repairs")
    repairs = spark.read.parquet(f"{out}/repairs")
    op.repaired_items(items, repairs, F.current_timestamp()).write.parquet(f"{out}/items")
    return repairs


def processed_objects(zone: LandingZone, lake: DataFrame) -> DataFrame:
    """Every document of a landing zone: where it lies, how many facts the lake has of it, and whether it was moved."""
    counts = lake.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_facts"))
    found = zone.found().withColumn("file_name", F.concat_ws("/", *NAME)).join(counts, "file_name", "left")
    return found.select(*NAME, "object_key", F.coalesce("n_facts", F.lit(0)).alias("n_facts"), "moved")


@job
def process_landing_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land all documents as files, ingest them and move the ingested ones; one row per document."""
    root = fresh_folder(spark, "landing-zone")
    zone = LandingZone(spark, root)
    zone.land(latest_landings(read_table(spark, base_dir, "responses")))
    targets = IngestTargets(f"{root}/lake", f"{root}/topic", f"{root}/rejects")
    process_landing(zone, read_table(spark, base_dir, "countries_languages"), targets)
    return processed_objects(zone, read_lake(spark, targets.lake_path))


@job
def refresh_key_value_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The key-value table filled from landed documents by way of lake and topic."""
    root = fresh_folder(spark, "refresh")
    return refresh_items(spark, read_table(spark, base_dir, "responses"), read_table(spark, base_dir, "countries_languages"), root, 0)


# Reference SQL (DuckDB dialect) for the jobs that need no JSON parsing.

COMPACT_FACT_LAKE_SQL = "SELECT DISTINCT * FROM search_facts"

REFRESH_LAKE_LOCALES_SQL = """
WITH complete AS (
  SELECT DISTINCT * FROM countries_languages
  WHERE location_code IS NOT NULL AND location_name IS NOT NULL AND country_iso_code IS NOT NULL AND location_type IS NOT NULL
    AND language_name IS NOT NULL AND language_code IS NOT NULL AND keywords IS NOT NULL AND serps IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER () AS id FROM search_facts
), matched AS (
  SELECT f.*, d.country_iso_code AS iso, d.location_type AS type, d.language_name AS lang, d.keywords AS kw, d.serps AS sp, d.location_name AS name,
         row_number() OVER (PARTITION BY f.id ORDER BY (f.country_iso_code, f.location_type, f.language_name, f.keywords, f.serps, f.location_name)
           IS NOT DISTINCT FROM (d.country_iso_code, d.location_type, d.language_name, d.keywords, d.serps, d.location_name) DESC, d.keywords DESC, d.serps DESC) AS r
  FROM numbered f LEFT JOIN complete d ON f.location_code = d.location_code AND f.language_code = d.language_code
)
SELECT location_code, language_code, main_keyword, secondary_keyword, related_keywords, year, month, search_volume, file_name,
  CASE WHEN iso IS NULL THEN country_iso_code ELSE iso END AS country_iso_code, CASE WHEN iso IS NULL THEN location_type ELSE type END AS location_type,
  CASE WHEN iso IS NULL THEN language_name ELSE lang END AS language_name, CASE WHEN iso IS NULL THEN keywords ELSE kw END AS keywords,
  CASE WHEN iso IS NULL THEN serps ELSE sp END AS serps, CK, hashed_key, CASE WHEN iso IS NULL THEN location_name ELSE name END AS location_name
FROM matched WHERE r = 1
"""

REPAIR_KEY_VALUE_ITEMS_SQL = """
WITH complete AS (
  SELECT *, regexp_extract(file_name, '([^/]*)/[^/]*$', 1) AS fetch_month FROM search_facts
  WHERE CK IS NOT NULL AND hashed_key IS NOT NULL AND location_code IS NOT NULL AND language_code IS NOT NULL AND main_keyword IS NOT NULL
    AND secondary_keyword IS NOT NULL AND related_keywords IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND search_volume IS NOT NULL
    AND location_name IS NOT NULL AND language_name IS NOT NULL
), newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CK ORDER BY fetch_month DESC, search_volume DESC, encode(related_keywords) DESC,
    hashed_key DESC, location_code DESC, language_code DESC, main_keyword DESC, secondary_keyword DESC, year DESC, month DESC, location_name DESC, language_name DESC) AS r FROM complete) WHERE r = 1
), held AS (
  SELECT * FROM (SELECT *, try_cast(insert_time_stamp AS TIMESTAMP) AS written, row_number() OVER (PARTITION BY CK ORDER BY try_cast(insert_time_stamp AS TIMESTAMP) DESC NULLS LAST) AS r FROM kv_items) WHERE r = 1
)
SELECT n.CK, CASE WHEN h.CK IS NULL THEN 'missing' ELSE 'stale' END AS reason, n.hashed_key, n.location_code, n.language_code, n.main_keyword,
       n.secondary_keyword, n.related_keywords, n.year, n.month, n.search_volume, n.location_name, n.language_name
FROM newest n LEFT JOIN held h ON n.CK = h.CK
WHERE h.CK IS NULL OR ((h.search_volume IS DISTINCT FROM n.search_volume OR h.related_keywords IS DISTINCT FROM n.related_keywords)
  AND (h.written IS NULL OR h.written < try_cast(n.fetch_month || '-01' AS TIMESTAMP)))
"""
