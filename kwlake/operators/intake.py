"""Request intake: normalise typed requests, resolve them to a locale and gate
refetches against the fetch ledger.

All lookups are joins over whole tables instead of one database round trip
per request. Joins back to the request table go through ``request_id``
(unique and evenly spread), never through the keyword, so a hot keyword or
user does not pile its rows onto one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwlake.functions.text import capitalize
from kwlake.functions.timefmt import year_month
from kwlake.operators.joins import bounded_broadcast

OUTCOMES = ("superseded", "unresolved", "already_searched", "due")
DEFAULT_AS_OF = dt.datetime(2026, 12, 31, 23, 59, 59)


def month_bounds(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """First instant of as_of's month and of the next month (UTC)."""
    start = dt.datetime(as_of.year, as_of.month, 1, tzinfo=dt.timezone.utc)
    nxt = dt.datetime(as_of.year + (as_of.month == 12), as_of.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, nxt


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Capitalised keyword and country, as the request form stores them."""
    return requests.select(
        "request_id",
        capitalize("keyword").alias("keyword"),
        capitalize("country").alias("country"),
    )


def country_key(country: F.Column) -> F.Column:
    """Lookup key of a typed country: capitalised, then lower-cased."""
    return F.lower(capitalize(country))


def dedupe_session_requests(requests: DataFrame) -> DataFrame:
    """Per (session, capitalised keyword) the request with the largest id and its typed country.

    A max over ``struct(request_id, country)`` is combined map-side, so a
    large session never has to be gathered in one place.
    """
    agg = requests.groupBy("session_id", capitalize("keyword").alias("keyword")).agg(
        F.max(F.struct("request_id", "country")).alias("w")
    )
    return agg.select("session_id", "keyword", F.col("w.request_id").alias("request_id"), F.col("w.country").alias("country"))


def surviving_request_ids(requests: DataFrame) -> DataFrame:
    """``request_id`` of each session's last entry per capitalised keyword."""
    return requests.groupBy("session_id", capitalize("keyword")).agg(F.max("request_id").alias("request_id")).select(
        "request_id", F.lit(True).alias("kept")
    )


def location_lookup(dim: DataFrame) -> DataFrame:
    """Lower-cased location name -> smallest location code (all dimension rows)."""
    return (
        dim.filter(F.col("location_name").isNotNull())
        .groupBy(F.lower("location_name").alias("country_key"))
        .agg(F.min("location_code").alias("location_code"))
    )


def distinct_locations(dim: DataFrame) -> DataFrame:
    """Distinct (location name, location code) pairs, nulls kept as values."""
    return dim.select("location_name", "location_code").distinct()


def top_language_per_location(dim: DataFrame) -> DataFrame:
    """The language with the most keywords per location; null keywords rank
    lowest and ties go to the smaller code."""
    per_language = dim.groupBy("location_code", "language_code").agg(F.max("keywords").alias("keywords"))
    best = per_language.groupBy("location_code").agg(
        F.min(
            F.struct(
                F.col("keywords").isNull().alias("no_kw"),
                (-F.col("keywords").cast("bigint")).alias("neg_kw"),
                F.col("language_code").alias("language_code"),
                F.col("keywords").alias("keywords"),
            )
        ).alias("w")
    )
    return best.select("location_code", F.col("w.language_code").alias("language_code"), F.col("w.keywords").alias("keywords"))


def resolve_locations(requests: DataFrame, dim: DataFrame) -> DataFrame:
    """Requests with ``location_code`` (null when the typed country is unknown)."""
    lookup = bounded_broadcast(location_lookup(dim))
    keyed = requests.withColumn("country_key", country_key(F.col("country")))
    return keyed.join(lookup, on="country_key", how="left").drop("country_key")


def prepared_requests(requests: DataFrame, dim: DataFrame) -> DataFrame:
    """Every request with its capitalised keyword, kept flag, location and language."""
    base = requests.select(
        "request_id",
        "session_id",
        "username",
        "login_datetime",
        capitalize("keyword").alias("keyword"),
        "country",
    )
    kept = surviving_request_ids(requests)
    with_kept = base.join(kept, on="request_id", how="left").withColumn("kept", F.coalesce("kept", F.lit(False)))
    resolved = resolve_locations(with_kept, dim)
    lang = bounded_broadcast(top_language_per_location(dim).select("location_code", "language_code"))
    return resolved.join(lang, on="location_code", how="left").withColumn("key_keyword", F.lower("keyword"))


def ledger_keys(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per ledger key (lower-cased keyword, language, location): latest fetch and
    whether one falls in as_of's calendar month. Null languages match nothing."""
    start, nxt = month_bounds(as_of)
    in_month = (F.col("insertDatetime") >= F.lit(start)) & (F.col("insertDatetime") < F.lit(nxt))
    return (
        ledger.filter(F.col("language").isNotNull())
        .groupBy(
            F.lower("keyword").alias("key_keyword"),
            F.col("language").alias("language_code"),
            F.col("location").alias("location_code"),
        )
        .agg(F.max("insertDatetime").alias("last_search"), F.max(in_month).alias("in_month"))
    )


def month_ledger_keys(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Ledger keys with a fetch in as_of's calendar month.

    The month bounds are literals, so the filter reaches the Parquet scan and
    only row groups of that month are read from the append-only ledger.
    """
    start, nxt = month_bounds(as_of)
    return (
        ledger.filter((F.col("insertDatetime") >= F.lit(start)) & (F.col("insertDatetime") < F.lit(nxt)))
        .filter(F.col("language").isNotNull())
        .select(
            F.lower("keyword").alias("key_keyword"),
            F.col("language").alias("language_code"),
            F.col("location").alias("location_code"),
        )
        .distinct()
        .withColumn("in_month", F.lit(True))
    )


def gate_requests(requests: DataFrame, dim: DataFrame, ledger: DataFrame, as_of: dt.datetime, ignore_year: bool = False) -> DataFrame:
    """Kept, resolved requests with ``searched`` (has data this month) and ``last_search``.

    With ``ignore_year`` the month number of the key's latest fetch is
    compared with as_of's, whatever the year.
    """
    prep = prepared_requests(requests, dim).filter(F.col("kept") & F.col("location_code").isNotNull())
    keys = ledger_keys(ledger, as_of)
    joined = prep.join(keys, on=["key_keyword", "language_code", "location_code"], how="left")
    if ignore_year:
        searched = F.month("last_search") == F.lit(as_of.month)
    else:
        searched = F.col("in_month")
    return joined.withColumn("searched", F.coalesce(searched, F.lit(False)))


def plan_requests(requests: DataFrame, dim: DataFrame, ledger: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Outcome of every request: superseded, unresolved, already_searched or due.

    Of the requests of one key still open, only the earliest is fetched; the
    later ones will find its data and count as already searched
    (``waits_on_key`` marks them, so a caller can report them as failed when
    that fetch fails).
    """
    prep = prepared_requests(requests, dim)
    keys = month_ledger_keys(ledger, as_of)
    joined = prep.join(keys, on=["key_keyword", "language_code", "location_code"], how="left")
    open_ = joined.filter(F.col("kept") & F.col("location_code").isNotNull() & ~F.coalesce("in_month", F.lit(False)))
    first = open_.groupBy("key_keyword", "language_code", "location_code").agg(F.min("request_id").alias("request_id"))
    first = first.select("request_id", F.lit(True).alias("first_of_key"))
    planned = joined.join(first, on="request_id", how="left")
    outcome = (
        F.when(~F.col("kept"), "superseded")
        .when(F.col("location_code").isNull(), "unresolved")
        .when(F.coalesce("in_month", F.lit(False)), "already_searched")
        .when(F.coalesce("first_of_key", F.lit(False)), "due")
        .otherwise("already_searched")
    )
    waits = (
        F.col("kept")
        & F.col("location_code").isNotNull()
        & ~F.coalesce("in_month", F.lit(False))
        & ~F.coalesce("first_of_key", F.lit(False))
    )
    return planned.select(
        "request_id",
        "keyword",
        "location_code",
        "language_code",
        outcome.alias("outcome"),
        "username",
        "login_datetime",
        waits.alias("waits_on_key"),
    )


def last_searched(ledger: DataFrame) -> DataFrame:
    """Latest fetch and fetch count per (lower-cased keyword, language, location)."""
    return ledger.groupBy(F.lower("keyword").alias("keyword"), "language", "location").agg(
        F.max("insertDatetime").alias("last_search"), F.count(F.lit(1)).alias("n_fetches")
    )


def fetch_freshness(ledger: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whole calendar months since each key's last fetch, and whether it is due again."""
    ls = last_searched(ledger)
    months = F.lit(as_of.year * 12 + as_of.month) - (F.year("last_search") * 12 + F.month("last_search"))
    return ls.select(
        "keyword", "language", "location", "last_search", months.cast("int").alias("months_since")
    ).withColumn("due", F.col("months_since") >= 1)


def refetch_gate_violations(ledger: DataFrame) -> DataFrame:
    """Keys fetched two or more times within one calendar month."""
    return (
        ledger.groupBy(
            F.lower("keyword").alias("keyword"), "language", "location", year_month("insertDatetime").alias("year_month")
        )
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.count_distinct("username").alias("n_users"),
            F.min("insertDatetime").alias("first_fetch"),
            F.max("insertDatetime").alias("last_fetch"),
        )
        .filter(F.col("n_fetches") >= 2)
    )
