"""What to ask the keyword service next, and what the lake can answer without it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kwlake.functions.encoding import ITEMS_PER_CALL, is_json_value, request_payload
from kwlake.functions.text import fetch_month_of, split_related_keywords
from kwlake.operators.lake_analysis import current_facts, month_index

LOCALE = ["location_code", "language_code"]
KEY = [*LOCALE, "keyword"]
# Distinct volumes that a task ranks at a time.
VOLUMES_PER_BLOCK = 1 << 16


def answers_from_lake(due: DataFrame, facts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each due request with what the lake's latest fetch month says about its keyword as a related one.

    Volumes and related keywords are reduced apart, before any join: a list of
    related keywords stands on every month's fact, but is needed once.
    """
    month = as_of.strftime("%Y-%m")
    asked = due.select("request_id", "keyword", *LOCALE, F.lower("keyword").alias("low"))
    key = [*LOCALE, "low"]
    known = facts.select(*LOCALE, F.lower("secondary_keyword").alias("low"), fetch_month_of("file_name").alias("fetch_month"), "year", "month", "search_volume", "related_keywords")
    known = known.filter(F.col("fetch_month") <= month)
    monthly = known.groupBy(*key, "fetch_month", "year", "month").agg(F.max("search_volume").alias("volume"))
    dated = F.col("year").isNotNull() & F.col("month").isNotNull()
    fetched = monthly.join(asked.select(*key).distinct(), key, "left_semi").groupBy(*key, "fetch_month").agg(
        F.count_if(dated).alias("n_months"),
        F.sum(F.when(dated, F.col("volume"))).cast("long").alias("total_volume"),
    )
    newest = fetched.groupBy(*key).agg(F.max(F.struct("fetch_month", "n_months", "total_volume")).alias("found"))
    lists = known.select(*key, "fetch_month", "related_keywords").distinct()
    lists = lists.join(newest.select(*key, "found.fetch_month"), [*key, "fetch_month"]).groupBy(*key).agg(F.collect_list("related_keywords").alias("related"))
    parts = F.array_sort(F.array_distinct(F.flatten(F.transform("related", split_related_keywords))))
    return asked.join(newest, key, "left").join(lists, key, "left").select(
        "request_id",
        "keyword",
        *LOCALE,
        F.coalesce(F.col("found.fetch_month") == month, F.lit(False)).alias("answered"),
        "found.fetch_month",
        F.coalesce(parts, F.array().cast("array<string>")).alias("related_keywords"),
        F.coalesce("found.n_months", F.lit(0)).alias("n_months"),
        "found.total_volume",
    )


def unfetched_keywords(facts: DataFrame, ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Related keywords that were never fetched in their locale: their seeds, and their volume in the year up to as_of's month."""
    end = as_of.year * 12 + as_of.month
    named = facts.select(*LOCALE, F.lower("secondary_keyword").alias("keyword"), F.lower("main_keyword").alias("seed"))
    fetched = ledger.select(F.col("location").alias("location_code"), F.col("language").alias("language_code"), F.lower("keyword").alias("keyword"))
    fetched = fetched.union(named.select(*LOCALE, "seed")).distinct()
    found = named.filter("keyword != ''").dropna(subset=LOCALE).groupBy(*KEY).agg(F.count_distinct("seed").alias("n_seeds"))
    in_period = F.col("month").between(1, 12) & month_index().between(end - 11, end)
    monthly = current_facts(facts.filter(in_period)).groupBy(*LOCALE, F.lower("secondary_keyword").alias("keyword"), "year", "month").agg(F.max("search_volume").alias("volume"))
    volumes = monthly.groupBy(*KEY).agg(F.sum("volume").cast("long").alias("volume"))
    return found.join(fetched, KEY, "left_anti").join(volumes, KEY, "left").fillna(0, ["volume"])


def ranked_by_volume(keywords: DataFrame) -> DataFrame:
    """``volume_rank`` within each locale, the same for equal volumes.

    Only the distinct volumes of a locale are ordered, in blocks, and the
    counts of higher blocks are added; so no task gets all keywords of a large
    locale. Pass a stored table: it is read three times.
    """
    counts = keywords.groupBy(*LOCALE, "volume").agg(F.count(F.lit(1)).alias("n")).withColumn("block", F.floor(F.col("volume") / VOLUMES_PER_BLOCK))
    above = lambda keys, order: F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = counts.groupBy(*LOCALE, "block").agg(F.sum("n").alias("n")).withColumn("in_higher_blocks", above(LOCALE, "block")).drop("n")
    ranks = counts.withColumn("in_block", above([*LOCALE, "block"], "volume")).join(blocks, [*LOCALE, "block"])
    ranks = ranks.select(*LOCALE, "volume", (F.col("in_higher_blocks") + F.col("in_block") + 1).cast("int").alias("volume_rank"))
    return keywords.join(ranks, [*LOCALE, "volume"]).select(*KEY, "n_seeds", "volume", "volume_rank")


# What a response says about its place in the whole answer. Texts are read as variants, which keep the type they were written in.
_PAGE_SCHEMA = """tasks array<struct<
    data: struct<keyword: variant, location_code: int, language_code: variant, offset: int>,
    result: array<struct<total_count: int, items: array<struct<se_type: string>>>>>>"""


def remaining_calls(responses: DataFrame) -> DataFrame:
    """The calls that would bring the related keywords missing from each key's latest response.

    Responses without a keyword, codes or total count of the right types don't
    count. They are left out inside the aggregate: a filter would parse every
    body twice.
    """
    task = F.get(F.from_json("body", _PAGE_SCHEMA)["tasks"], F.lit(0))
    parsed = responses.select("landed_at", "fetch_month", "object_name", task.alias("task"), is_json_value(F.col("body")).alias("complete"))
    data, result = F.col("task.data"), F.get("task.result", F.lit(0))
    text = lambda value: F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    pages = parsed.select(
        "landed_at",
        "fetch_month",
        "object_name",
        "complete",
        text(data["keyword"]).alias("keyword"),
        data["location_code"].alias("location_code"),
        text(data["language_code"]).alias("language_code"),
        result["total_count"].alias("total"),
        (F.coalesce(data["offset"], F.lit(0)).cast("long") + F.coalesce(F.size(result["items"]), F.lit(0))).alias("next"),
    )
    counts = F.col("complete") & F.col("keyword").isNotNull() & F.col("location_code").isNotNull() & F.col("language_code").isNotNull() & F.col("total").isNotNull()
    page = F.when(counts, F.struct("landed_at", "fetch_month", "object_name", "keyword", "total", "next"))
    latest = pages.groupBy(F.lower("keyword").alias("low"), *LOCALE).agg(F.max(page).alias("page")).filter("page.next < page.total")
    offsets = F.sequence(F.col("page.next").cast("int"), F.col("page.total") - 1, F.lit(ITEMS_PER_CALL))
    calls = latest.select("page.keyword", *LOCALE, F.explode(offsets).alias("offset"))
    return calls.withColumn("payload", request_payload(F.col("keyword"), *[F.col(name) for name in LOCALE], F.col("offset")))
