"""Ingestion and lake jobs over a folder of tables.

Every job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame. Jobs that write put their output in a
fresh folder under the session's shared work folder and return what they
wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.functions.encoding import fact_json
from kwlake.functions.keys import composite_key, hashed_key
from kwlake.functions.text import base_name
from kwlake.operators.documents import archive_plan, document_stats, latest_landings
from kwlake.operators.enrich import clean_dimension, enrich_with_locale
from kwlake.operators.flatten import flatten_documents
from kwlake.operators.lake_analysis import current_facts
from kwlake.plans.ingest import IngestTargets, ingest_batch, parsed_documents, rejects_of
from kwlake.schemas import FACT_SCHEMA
from kwlake.session import fresh_folder
from kwlake.sinks.console import print_facts
from kwlake.sinks.lake import append_to_lake, partition_counts, read_lake, register_lake
from kwlake.sinks.topic import fact_messages, publish
from kwlake.sources.responses import documents
from kwlake.sources.tables import read_table
from kwlake.jobs import job

# Default object-store bucket of the landing zone.
DEFAULT_BUCKET = "kw-landing-zone"


def _new_table() -> str:
    """A table name of this run alone, so that results of earlier runs stay as they are."""
    return f"searchresult_{uuid.uuid4().hex[:12]}"


def _responses(spark, base_dir):
    return read_table(spark, base_dir, "responses")


def _dimension(spark, base_dir):
    return read_table(spark, base_dir, "countries_languages")


def _facts(spark, base_dir):
    return read_table(spark, base_dir, "search_facts")


@job
def ingest_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed documents -> lake (one folder per country), topic and rejects; returns the lake."""
    out = fresh_folder(spark, "ingest")
    targets = IngestTargets(f"{out}/lake", f"{out}/topic", f"{out}/rejects")
    ingest_batch(spark, _responses(spark, base_dir), _dimension(spark, base_dir), targets)
    return read_lake(spark, targets.lake_path)


@job
def flatten_response_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (document, item of the first result, monthly element)."""
    return flatten_documents(documents(_responses(spark, base_dir)))


@job
def enrich_facts_with_locale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat facts left-joined to the complete dimension rows."""
    flat = flatten_documents(documents(_responses(spark, base_dir)))
    return enrich_with_locale(flat, _dimension(spark, base_dir))


@job
def clean_locale_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension rows without any null."""
    return clean_dimension(_dimension(spark, base_dir))


@job
def composite_key_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """CK and its 32-bit hash for every flat fact."""
    flat = flatten_documents(documents(_responses(spark, base_dir)))
    return flat.select("file_name", composite_key().alias("CK")).withColumn("hashed_key", hashed_key("CK"))


@job
def quarantine_bad_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected documents (malformed or out of range), also written with their raw body."""
    out = fresh_folder(spark, "quarantine")
    rejects = rejects_of(parsed_documents(_responses(spark, base_dir)))
    rejects.write.mode("append").parquet(out)
    return spark.read.parquet(out).select("file_name", "landed_at", "reason")


@job
def scan_response_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed row's document name, landing time and parse status:
    ``ok``, ``malformed`` (not one complete JSON value) or ``out_of_range``."""
    docs = documents(_responses(spark, base_dir))
    return docs.select("file_name", "landed_at", "status", (F.col("status") != "ok").alias("corrupt"))


@job
def response_document_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items, facts, null volumes and parse status of each landed document."""
    return document_stats(documents(_responses(spark, base_dir)))


@job
def land_raw_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing table: latest landing per (fetch_month, object_name), one folder per month."""
    out = fresh_folder(spark, "landing")
    latest_landings(_responses(spark, base_dir)).write.partitionBy("fetch_month").parquet(out)
    return spark.read.parquet(out).select("fetch_month", "object_name", "landed_at", "body")


@job
def archive_processed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move plan of each landed object into the processed folder."""
    return archive_plan(_responses(spark, base_dir), DEFAULT_BUCKET)


@job
def append_fact_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the facts into an empty lake, append them again (a rerun), read the lake back."""
    lake = fresh_folder(spark, "lake")
    facts = _facts(spark, base_dir)
    append_to_lake(facts, lake)
    append_to_lake(facts, lake)
    return register_lake(spark, _new_table(), lake)


@job
def register_fact_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lay the facts out as the lake, declare the external table, count rows per partition."""
    lake = fresh_folder(spark, "lake")
    append_to_lake(_facts(spark, base_dir), lake)
    return partition_counts(register_lake(spark, _new_table(), lake))


@job
def publish_fact_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lake fact as a keyed message, written to the topic and read back."""
    out = fresh_folder(spark, "topic")
    publish(fact_messages(_facts(spark, base_dir)), out)
    return spark.read.parquet(out).select("key", "value")


@job
def written_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lake partitions a batch of facts writes to, with the fact count of each."""
    return _facts(spark, base_dir).groupBy("location_name").agg(F.count(F.lit(1)).alias("n_facts"))


@job
def processed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source documents behind the facts, with fact and distinct-key counts."""
    facts = _facts(spark, base_dir)
    return facts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_facts"), F.count_distinct("CK").alias("n_keys")
    ).select("file_name", base_name("file_name").alias("base_name"), "n_facts", "n_keys")


@job
def lake_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten facts by CK (byte order), file_name, volume (nulls first), with their message value."""
    facts = _facts(spark, base_dir)
    top = facts.orderBy(F.col("CK").asc(), F.col("file_name").asc(), F.col("search_volume").asc_nulls_first()).limit(10)
    return top.select("CK", "file_name", "search_volume", "location_name", fact_json().alias("value"))


@job
def print_first_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Print the first twenty facts, in order of their columns from CK on, and return them."""
    columns = ["CK", "file_name", "secondary_keyword", "year", "month", "search_volume", "location_name"]
    first = _facts(spark, base_dir).select(*columns).orderBy(*columns).limit(20)
    print_facts(first)
    return first


@job
def print_ingested_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the landed documents, print the first twenty facts of the run and return them."""
    # Taken once: what is returned is what was printed.
    first = spark.createDataFrame(ingest_responses(spark, base_dir).limit(20).collect(), FACT_SCHEMA)
    print_facts(first)
    return first


@job
def adhoc_lake_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free-form SQL over the registered lake; here the question of the month:
    which related keywords carry the most volume in each country."""
    lake = fresh_folder(spark, "lake")
    append_to_lake(_facts(spark, base_dir), lake)
    current = f"{_new_table()}_current"
    current_facts(register_lake(spark, _new_table(), lake)).createTempView(current)
    return spark.sql(TOP_KEYWORDS_SQL.format(table=current))


# Example analyst query over the registered lake: per country, the three
# related keywords with the largest summed volume (ties by keyword).
TOP_KEYWORDS_SQL = """
SELECT location_name, secondary_keyword, total_volume, rank FROM (
  SELECT location_name, secondary_keyword, total_volume,
         row_number() OVER (PARTITION BY location_name ORDER BY total_volume DESC, secondary_keyword) AS rank
  FROM (
    SELECT location_name, secondary_keyword, CAST(SUM(search_volume) AS BIGINT) AS total_volume
    FROM {table}
    WHERE location_name IS NOT NULL AND search_volume IS NOT NULL
    GROUP BY location_name, secondary_keyword
  ) t
) r
WHERE rank <= 3
"""


# Reference SQL (DuckDB dialect) for the jobs that need no JSON parsing.

CLEAN_LOCALE_DIMENSION_SQL = """
SELECT * FROM countries_languages
WHERE location_code IS NOT NULL AND location_name IS NOT NULL AND country_iso_code IS NOT NULL
  AND location_type IS NOT NULL AND language_name IS NOT NULL AND language_code IS NOT NULL
  AND keywords IS NOT NULL AND serps IS NOT NULL
"""

WRITTEN_PARTITIONS_SQL = "SELECT location_name, count(*) AS n_facts FROM search_facts GROUP BY ALL"

PROCESSED_FILES_SQL = """
SELECT file_name, regexp_extract(file_name, '[^/]*$') AS base_name, count(*) AS n_facts, count(DISTINCT CK) AS n_keys
FROM search_facts GROUP BY file_name
"""

PRINT_FIRST_FACTS_SQL = """
SELECT CK, file_name, secondary_keyword, year, month, search_volume, location_name
FROM search_facts ORDER BY ALL ASC NULLS FIRST LIMIT 20
"""

PARTITION_COUNTS_SQL = """
SELECT location_name, count(*) AS n_rows, CAST(sum(search_volume) AS BIGINT) AS total_volume
FROM search_facts GROUP BY ALL
"""

ARCHIVE_PROCESSED_FILES_SQL = """
SELECT DISTINCT 'kw-landing-zone' AS bucket, 'landing/' || fetch_month || '/' || object_name AS src_key,
       'processed_files/' || fetch_month || '/' || object_name AS dest_key
FROM responses
"""

LAND_RAW_RESPONSES_SQL = """
SELECT DISTINCT fetch_month, object_name, landed_at, body FROM (
  SELECT *, max(landed_at) OVER (PARTITION BY fetch_month, object_name) AS latest FROM responses
) WHERE landed_at = latest
"""

# The lake read back after a write and a second append: every row twice.
APPEND_FACT_LAKE_SQL = "SELECT * FROM search_facts UNION ALL SELECT * FROM search_facts"
