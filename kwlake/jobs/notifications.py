"""Arrival-notice jobs: decoded keys, orphan and unnotified audits, and the
notice-triggered ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwlake.operators import notifications as op
from kwlake.plans.ingest import facts_of, parsed_documents
from kwlake.session import fresh_folder
from kwlake.sources.tables import read_table
from kwlake.jobs import job


def _notifications(spark, base_dir):
    return read_table(spark, base_dir, "notifications")


def _responses(spark, base_dir):
    return read_table(spark, base_dir, "responses")


@job
def read_notification_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded object keys of every arrival-notice record, once per notice."""
    return op.notice_keys(_notifications(spark, base_dir))


@job
def orphan_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notice records naming objects that never landed."""
    return op.orphan_notices(_notifications(spark, base_dir), _responses(spark, base_dir))


@job
def unnotified_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed documents no notice names."""
    return op.unnotified_documents(_responses(spark, base_dir), _notifications(spark, base_dir))


@job
def notification_triggered_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts of exactly the notified documents, each processed once; keys that
    name nothing landed are written to a skip log."""
    docs, skipped = op.notified_documents(_notifications(spark, base_dir), _responses(spark, base_dir))
    skipped.write.mode("append").parquet(fresh_folder(spark, "skipped-notices"))
    return facts_of(parsed_documents(docs), read_table(spark, base_dir, "countries_languages"))


# Reference SQL (DuckDB dialect). ``+`` is turned into a space before
# decoding, so that an encoded plus (%2B) still decodes to ``+``.

READ_NOTIFICATION_KEYS_SQL = """
WITH k AS (
  SELECT DISTINCT notification_id, url_decode(replace(r.s3.object.key, '+', ' ')) AS object_key
  FROM (SELECT notification_id, unnest(Records) AS r FROM notifications)
  WHERE r.s3.object.key IS NOT NULL
)
SELECT notification_id, object_key, regexp_extract(object_key, '^(.*)/[^/]*$', 1) AS folder,
       regexp_extract(object_key, '[^/]*$') AS object_name
FROM k
"""

ORPHAN_NOTIFICATIONS_SQL = f"""
WITH k AS ({READ_NOTIFICATION_KEYS_SQL})
SELECT notification_id, object_key FROM k
WHERE object_key NOT IN (SELECT 'landing/' || fetch_month || '/' || object_name FROM responses)
"""

UNNOTIFIED_RESPONSES_SQL = f"""
WITH k AS ({READ_NOTIFICATION_KEYS_SQL})
SELECT fetch_month, object_name, count(*) AS n_landings FROM responses
WHERE 'landing/' || fetch_month || '/' || object_name NOT IN (SELECT object_key FROM k)
GROUP BY ALL
"""
