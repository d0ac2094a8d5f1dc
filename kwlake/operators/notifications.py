"""Object-store arrival notices: decoded object keys, and their match with the
documents that actually landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwlake.functions.names import landing_key
from kwlake.functions.text import parent_folder, url_decode_key
from kwlake.operators.documents import latest_landings


def notice_keys(notifications: DataFrame) -> DataFrame:
    """One row per distinct (notice, decoded object key); every record counts.

    Keys are URL-decoded (``+`` is a space, ``%XX`` a UTF-8 byte); records
    without a key, or with an undecodable one, are skipped.
    """
    records = notifications.select("notification_id", F.explode("Records").alias("r"))
    keys = records.select("notification_id", url_decode_key(F.col("r.s3.object.key")).alias("object_key")).filter(
        F.col("object_key").isNotNull()
    )
    return keys.dropDuplicates(["notification_id", "object_key"]).select(
        "notification_id",
        "object_key",
        parent_folder("object_key").alias("folder"),
        F.substring_index("object_key", "/", -1).alias("object_name"),
    )


def landed_keys(responses: DataFrame) -> DataFrame:
    """Object-store key of every landed document."""
    return responses.select(landing_key().alias("object_key"), "fetch_month", "object_name").distinct()


def orphan_notices(notifications: DataFrame, responses: DataFrame) -> DataFrame:
    """Notice records naming objects that never landed."""
    keys = notice_keys(notifications).select("notification_id", "object_key")
    return keys.join(landed_keys(responses).select("object_key"), on="object_key", how="left_anti").select(
        "notification_id", "object_key"
    )


def unnotified_documents(responses: DataFrame, notifications: DataFrame) -> DataFrame:
    """Landed documents no notice names, with how often each landed."""
    landed = responses.groupBy("fetch_month", "object_name").agg(F.count(F.lit(1)).alias("n_landings"))
    notified = notice_keys(notifications).select("object_key").distinct()
    return (
        landed.withColumn("object_key", landing_key())
        .join(notified, on="object_key", how="left_anti")
        .select("fetch_month", "object_name", "n_landings")
    )


def notified_documents(notifications: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest landing of every distinct notified object, and the notified keys
    that name nothing landed (to be logged and skipped)."""
    notified = notice_keys(notifications).select("object_key").distinct()
    keyed = responses.withColumn("object_key", landing_key())
    # Keep only notified landings before choosing the latest one of each
    # object, so un-notified bodies never enter the shuffle.
    wanted = keyed.join(notified, on="object_key", how="left_semi").drop("object_key")
    docs = latest_landings(wanted)
    skipped = notified.join(keyed.select("object_key"), on="object_key", how="left_anti")
    return docs, skipped
