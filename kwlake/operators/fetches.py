"""How requests fare at the keyword service, and what users get for them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwlake.functions.text import fetch_month_of
from kwlake.functions.timefmt import year_month
from kwlake.operators.intake import month_bounds, prepared_requests
from kwlake.operators.joins import bounded_broadcast

REQUEST_KEY = ["keyword", "location_code", "language_code"]
# Users of one key that a task joins with the key's related keywords.
USERS_PER_TASK = 10_000


def counted_requests(requests: DataFrame, dim: DataFrame) -> DataFrame:
    """The requests that count: each session's last ones, for a known country, by lower-cased keyword."""
    prepared = prepared_requests(requests, dim).filter(F.col("kept") & F.col("location_code").isNotNull())
    return prepared.withColumn("keyword", F.col("key_keyword"))


def succeeded() -> F.Column:
    """Whether an attempt got an answer that also landed."""
    return F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("object_name").isNotNull()


def fetch_success_rate(requests: DataFrame, dim: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per location and month: requests that were due, fetched, failed or already searched.

    A request without attempts was already searched if another one of its key
    and month was fetched; that is looked up in the (key, month) pairs that
    were, so the requests of a hot keyword are never gathered.
    """
    tried = attempts.groupBy("request_id").agg(F.max(succeeded()).alias("fetched"))
    month = year_month("login_datetime").alias("month")
    known = counted_requests(requests, dim).select("request_id", *REQUEST_KEY, month).join(tried, "request_id", "left")
    key = [*REQUEST_KEY, "month"]
    fetched_keys = known.filter("fetched").select(*[F.col(name).alias(f"f_{name}") for name in key]).distinct().withColumn("has_data", F.lit(True))
    same = [F.col(name).eqNullSafe(F.col(f"f_{name}")) for name in key]
    # Only requests without attempts look for their key; all others have their answer.
    judged = known.join(fetched_keys, [F.col("fetched").isNull(), *same], "left")
    outcome = F.when(F.col("fetched"), "fetched").when(~F.col("fetched"), "failed").when(F.col("has_data"), "already").otherwise("untried")
    counts = judged.groupBy("location_code", "month").agg(
        F.count_if(outcome != "already").alias("n_due"),
        F.count_if(outcome == "fetched").alias("n_fetched"),
        F.count_if(outcome == "failed").alias("n_failed"),
        F.count_if(outcome == "already").alias("n_already_searched"),
    )
    answered = F.col("n_fetched") + F.col("n_failed")
    return counts.withColumn("success_rate", F.when(answered > 0, F.col("n_fetched") / answered))


def plan_fetch_retries(attempts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Keys that were tried in as_of's month and have no answer yet, with their last attempt."""
    start, _ = month_bounds(as_of)
    until = as_of.replace(tzinfo=as_of.tzinfo or dt.timezone.utc)
    recent = attempts.filter((F.col("attempted_at") >= F.lit(start)) & (F.col("attempted_at") <= F.lit(until)))
    once = recent.groupBy("attempt_id", F.lower("keyword").alias("keyword"), "location_code", "language_code").agg(
        F.max(succeeded()).alias("fetched"), F.max(F.struct("attempted_at", "attempt_id", "http_status")).alias("attempt"), F.max("request_id").alias("request_id")
    )
    keys = once.groupBy(*REQUEST_KEY).agg(
        F.max("fetched").alias("fetched"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_distinct("request_id").alias("n_requests"),
        F.max("attempt").alias("last"),
    )
    columns = [*REQUEST_KEY, "n_attempts", "n_requests", F.col("last.attempted_at").alias("last_attempt"), F.col("last.http_status").alias("last_status")]
    return keys.filter(~F.col("fetched")).select(*columns)


def locale_fetch_coverage(dim: DataFrame, requests: DataFrame, ledger: DataFrame, facts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per dimension locale: keywords requested and fetched, and facts, of the twelve months that end with as_of's."""
    _, end = month_bounds(as_of)
    start = end.replace(year=end.year - 1)
    within = lambda time: (F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end))
    locale = ["location_code", "language_code"]

    def counted(rows: DataFrame, name: str) -> DataFrame:
        # Distinct first: a hot locale's repeats are gone before it is counted.
        return rows.distinct().groupBy(*locale).agg(F.count(F.lit(1)).alias(name))

    requested = counted_requests(requests, dim).filter(within("login_datetime")).select(*locale, "keyword")
    fetched = ledger.filter(within("insertDatetime")).select(F.col("location").alias("location_code"), F.col("language").alias("language_code"), F.lower("keyword"))
    month = F.col("year") * 12 + F.col("month") - 1
    in_period = (month >= start.year * 12 + start.month - 1) & (month < end.year * 12 + end.month - 1) & F.col("month").between(1, 12)
    known = facts.filter(in_period).select(*locale, "secondary_keyword", "year", "month")
    result = dim.groupBy(*locale).agg(F.min("location_name").alias("location_name"))
    for rows, name in ((requested, "n_requested"), (fetched, "n_fetched"), (known, "n_facts")):
        counts = counted(rows, name).select(*[F.col(c).alias(f"of_{c}") for c in locale], name)
        same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in locale]
        result = result.join(counts, same, "left").drop(*[f"of_{c}" for c in locale])
    return result.fillna(0, ["n_requested", "n_fetched", "n_facts"])


def newest_related_keywords(facts: DataFrame) -> DataFrame:
    """Per requested key its latest fetch's related keywords, with months and summed volume.

    Repeats are reduced before each shuffle, so a hot keyword sends one row per
    related keyword and month from each task.
    """
    month = fetch_month_of("file_name").alias("fetch_month")
    keyed = facts.filter("location_code IS NOT NULL AND language_code IS NOT NULL AND main_keyword IS NOT NULL")
    monthly = keyed.groupBy(F.lower("main_keyword").alias("keyword"), "location_code", "language_code", month, "secondary_keyword", "year", "month").agg(
        F.max("search_volume").alias("volume")
    )
    dated = F.col("year").isNotNull() & F.col("month").isNotNull()
    related = monthly.groupBy(*REQUEST_KEY, "fetch_month", "secondary_keyword").agg(
        F.count_if(dated).alias("n_months"), F.sum(F.when(dated, F.col("volume"))).cast("long").alias("total_volume")
    )
    newest = keyed.groupBy(F.lower("main_keyword").alias("keyword"), "location_code", "language_code").agg(F.max(month).alias("fetch_month"))
    return related.join(newest, [*REQUEST_KEY, "fetch_month"], "left_semi")


def user_keyword_report(requests: DataFrame, dim: DataFrame, facts: DataFrame, users_per_task: int = USERS_PER_TASK) -> DataFrame:
    """What each user asked for: the related keywords of every requested keyword, with volumes.

    One keyword can be asked for by very many users. The users of such a key
    are dealt over several tasks, each of which gets the key's related
    keywords; keys with few users are joined as they are.
    """
    asked = counted_requests(requests, dim).groupBy("username", *REQUEST_KEY).agg(F.max("login_datetime").alias("last_requested"))
    hot = asked.groupBy(*REQUEST_KEY).agg(F.ceil(F.count(F.lit(1)) / users_per_task).cast("int").alias("parts")).filter("parts > 1")
    hot = bounded_broadcast(hot)
    dealt = asked.join(hot, REQUEST_KEY, "left").withColumn("part", F.pmod(F.xxhash64("username"), F.coalesce("parts", F.lit(1))).cast("int"))
    related = newest_related_keywords(facts).join(hot, REQUEST_KEY, "left")
    copies = related.withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    report = dealt.drop("parts").join(copies.drop("parts"), [*REQUEST_KEY, "part"], "left")
    return report.select(
        "username", *REQUEST_KEY, "secondary_keyword", "fetch_month", F.coalesce("n_months", F.lit(0)).alias("n_months"), "total_volume", "last_requested"
    )
