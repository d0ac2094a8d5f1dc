"""Per-document operators over landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwlake.functions.names import landing_key, processed_key
from kwlake.operators.joins import bounded_broadcast


def document_stats(docs: DataFrame) -> DataFrame:
    """Items, facts and null volumes of each document, computed from its arrays
    without exploding them; identical repeated landings count once, and
    malformed documents have none of them."""
    tasks = F.when(F.col("status") != "malformed", F.col("doc.tasks"))
    items = F.get(F.get(tasks, 0)["result"], 0)["items"]

    def months_of(it):
        return F.coalesce(F.size(it["keyword_data"]["keyword_info"]["monthly_searches"]), F.lit(0))

    def nulls_of(it):
        monthly = it["keyword_data"]["keyword_info"]["monthly_searches"]
        return F.coalesce(F.size(F.filter(monthly, lambda m: m["search_volume"].isNull())), F.lit(0))

    stats = docs.select(
        "fetch_month",
        "object_name",
        "landed_at",
        F.size(tasks).alias("n_tasks"),
        F.coalesce(F.size(items), F.lit(0)).alias("n_items"),
        F.coalesce(F.aggregate(items, F.lit(0).cast("bigint"), lambda acc, it: acc + months_of(it)), F.lit(0).cast("bigint")).alias(
            "n_facts"
        ),
        F.coalesce(F.aggregate(items, F.lit(0).cast("bigint"), lambda acc, it: acc + nulls_of(it)), F.lit(0).cast("bigint")).alias(
            "n_null_volume"
        ),
        (F.col("status") != "ok").alias("corrupt"),
        F.xxhash64("body").alias("body_hash"),
    )
    return stats.dropDuplicates(["fetch_month", "object_name", "landed_at", "body_hash"]).drop("body_hash")


def latest_landings(responses: DataFrame) -> DataFrame:
    """One landing per (fetch_month, object_name): the latest ``landed_at`` wins,
    as an object-store overwrite would.

    Names landed more than once are found from the narrow columns; only their
    bodies are shuffled, reduced map-side first. All others pass through.
    """
    landed = responses.select("fetch_month", "object_name", "landed_at", "body")
    names = landed.groupBy("fetch_month", "object_name").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated = bounded_broadcast(names.select(F.col("fetch_month").alias("month"), F.col("object_name").alias("name")))
    again = F.col("fetch_month").eqNullSafe(F.col("month")) & F.col("object_name").eqNullSafe(F.col("name"))
    latest = landed.join(repeated, again, "left_semi").groupBy("fetch_month", "object_name").agg(
        F.max_by(F.struct("landed_at", "body"), F.struct("landed_at", F.xxhash64("body"))).alias("w")
    )
    return landed.join(repeated, again, "left_anti").unionByName(latest.select("fetch_month", "object_name", "w.landed_at", "w.body"))


def archive_plan(responses: DataFrame, bucket: str) -> DataFrame:
    """Source and destination keys of each distinct landed object."""
    objs = responses.select("fetch_month", "object_name").distinct()
    return objs.select(
        F.lit(bucket).alias("bucket"),
        landing_key().alias("src_key"),
        processed_key().alias("dest_key"),
    )
