"""Analysis of the fact lake.

The lake is append-only: monthly re-fetches repeat a (locale, keyword,
month) with newer volumes, and one related keyword can appear under several
seeds. ``current_facts`` reduces it to one current volume per (location,
language, related keyword, year, month); the other analyses start there.
Every per-key window below runs over ``current_facts``, where a key holds at
most one row per calendar month, so no window partition can grow with the
data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kwlake.functions.text import fetch_month_of
from kwlake.operators.intake import month_bounds

LOCALE_KEY = ["location_code", "language_code", "secondary_keyword"]
MONTH_KEY = LOCALE_KEY + ["year", "month"]


def current_facts(facts: DataFrame) -> DataFrame:
    """One row per (location, language, related keyword, year, month).

    The volume comes from the latest fetch month's rows, the largest non-null
    one there (a max over ``struct(fetch_month, volume)``: nulls sort first).
    The max-struct aggregate is combined map-side, so repeats collapse before
    the shuffle.
    """
    fm = fetch_month_of("file_name")
    agg = facts.groupBy(*MONTH_KEY).agg(
        F.max(F.struct(fm.alias("fetch_month"), F.col("search_volume"))).alias("w"),
        F.max("location_name").alias("location_name"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        *MONTH_KEY,
        F.col("w.search_volume").alias("search_volume"),
        F.col("w.fetch_month").alias("fetch_month"),
        "location_name",
        "n_rows",
    )


def month_index(year: str = "year", month: str = "month") -> F.Column:
    """Calendar months since year 0 of a (year, month) pair."""
    return F.col(year).cast("bigint") * 12 + F.col(month).cast("bigint")


def top_keywords_per_country(current: DataFrame, k: int = 3) -> DataFrame:
    """Top-k related keywords by summed volume per country (ties by keyword).

    ``row_number() <= k`` is planned as a group limit that also runs before
    the shuffle, so each task sends at most k rows per country.
    """
    totals = (
        current.filter(F.col("location_name").isNotNull() & F.col("search_volume").isNotNull())
        .groupBy("location_name", "secondary_keyword")
        .agg(F.sum("search_volume").cast("bigint").alias("total_volume"))
    )
    w = Window.partitionBy("location_name").orderBy(F.col("total_volume").desc(), F.col("secondary_keyword").asc_nulls_first())
    return totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def monthly_volume_by_country(current: DataFrame) -> DataFrame:
    """Total volume, distinct keywords and null volumes per country and month."""
    return current.groupBy("location_name", "year", "month").agg(
        F.sum("search_volume").cast("bigint").alias("total_volume"),
        F.count_distinct("secondary_keyword").alias("n_keywords"),
        F.count_if(F.col("search_volume").isNull()).alias("n_null_volume"),
    )


def yearly_volume_change(current: DataFrame) -> DataFrame:
    """Yearly volume per locale keyword and its change against exactly the previous year."""
    yearly = current.groupBy(*LOCALE_KEY, "year").agg(
        F.sum("search_volume").cast("bigint").alias("volume"),
        F.count("search_volume").cast("int").alias("n_months"),
    )
    w = Window.partitionBy(*LOCALE_KEY).orderBy(F.col("year").cast("bigint")).rangeBetween(-1, -1)
    with_prev = yearly.withColumn("prev_volume", F.when(F.col("year").isNotNull(), F.max("volume").over(w)))
    pct = F.when(
        F.col("volume").isNotNull() & F.col("prev_volume").isNotNull() & (F.col("prev_volume") != 0),
        F.lit(100.0) * (F.col("volume") - F.col("prev_volume")) / F.col("prev_volume"),
    )
    return with_prev.withColumn("change_pct", pct)


def month_over_month_change(current: DataFrame) -> DataFrame:
    """Each month's volume next to exactly the previous calendar month's."""
    w = Window.partitionBy(*LOCALE_KEY).orderBy(month_index()).rangeBetween(-1, -1)
    out = current.withColumn("prev_volume", F.when(month_index().isNotNull(), F.max("search_volume").over(w)))
    return out.select(
        *MONTH_KEY,
        "search_volume",
        "prev_volume",
        (F.col("search_volume").cast("bigint") - F.col("prev_volume").cast("bigint")).alias("change"),
    )


def rolling_three_month_volume(current: DataFrame) -> DataFrame:
    """Trailing three-calendar-month sum, count and mean of non-null volumes."""
    w = Window.partitionBy(*LOCALE_KEY).orderBy(month_index()).rangeBetween(-2, 0)
    dated = month_index().isNotNull()
    out = current.select(
        *MONTH_KEY,
        F.when(dated, F.sum("search_volume").over(w)).cast("bigint").alias("volume_3m"),
        F.when(dated, F.count("search_volume").over(w)).otherwise(F.lit(0)).cast("int").alias("n_months"),
    )
    return out.withColumn("avg_3m", F.when(F.col("n_months") > 0, F.col("volume_3m") / F.col("n_months")))


def seasonal_peak_month(current: DataFrame) -> DataFrame:
    """Calendar month with the largest mean volume across years (ties to the smaller month); rows without a month are left out."""
    per_month = (
        current.filter(F.col("search_volume").isNotNull() & F.col("month").isNotNull())
        .groupBy(*LOCALE_KEY, "month")
        .agg(F.sum("search_volume").cast("double").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    per_key = per_month.groupBy(*LOCALE_KEY).agg(
        F.max(F.struct((F.col("s") / F.col("n")).alias("mean"), (-F.col("month")).alias("neg_month"))).alias("peak"),
        (F.sum("s") / F.sum("n")).alias("overall_mean"),
    )
    return per_key.select(
        *LOCALE_KEY,
        (-F.col("peak.neg_month")).cast("int").alias("peak_month"),
        F.col("peak.mean").alias("peak_mean"),
        "overall_mean",
        F.when(F.col("overall_mean") != 0, F.col("peak.mean") / F.col("overall_mean")).alias("peak_ratio"),
    )


def keyword_share_of_country(current: DataFrame) -> DataFrame:
    """Each related keyword's share of its country's monthly volume.

    Country-month totals are few (countries x months), so they are joined
    back instead of using a window that would gather a whole country-month in
    one task; adaptive execution turns the join into a broadcast once the
    totals' real size is known, and keeps a shuffle join beyond that. Both
    sides share one aggregation of the current facts (a reused exchange).
    """
    base = current.filter(F.col("location_name").isNotNull() & F.col("search_volume").isNotNull())
    per_kw = base.groupBy("location_name", "year", "month", "secondary_keyword").agg(
        F.sum("search_volume").cast("bigint").alias("volume")
    )
    totals = base.groupBy("location_name", "year", "month").agg(F.sum("search_volume").cast("bigint").alias("total"))
    named = totals.withColumnsRenamed({c: f"total_{c}" for c in ("location_name", "year", "month")})
    same = [F.col(c).eqNullSafe(F.col(f"total_{c}")) for c in ("location_name", "year", "month")]
    joined = per_kw.join(named, on=same, how="inner")
    share = F.when(F.col("total") != 0, F.col("volume") / F.col("total"))
    return joined.select("location_name", "year", "month", "secondary_keyword", "volume", share.alias("share"))


def new_keywords_per_month(facts: DataFrame) -> DataFrame:
    """Per locale and fetch month, the related keywords seen there for the first time."""
    first = (
        facts.filter(F.col("secondary_keyword").isNotNull())
        .groupBy("location_code", "language_code", "secondary_keyword")
        .agg(F.min(fetch_month_of("file_name")).alias("fetch_month"))
    )
    return first.groupBy("location_code", "language_code", "fetch_month").agg(F.count(F.lit(1)).alias("n_new"))


def keyword_trend_slope(current: DataFrame) -> DataFrame:
    """Least-squares slope of volume on month index per locale keyword (>= 3 points); undated rows are no points."""
    pts = current.filter(F.col("search_volume").isNotNull() & month_index().isNotNull())
    x = month_index().cast("double")
    y = F.col("search_volume").cast("double")
    agg = pts.groupBy(*LOCALE_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.regr_slope(y, x).alias("slope"),
        F.avg(y).alias("mean_volume"),
    )
    out = agg.filter((F.col("n_points") >= 3) & F.col("slope").isNotNull())
    return out.withColumn("rel_slope", F.when(F.col("mean_volume") != 0, F.col("slope") / F.col("mean_volume")))


def volume_anomalies(current: DataFrame, min_points: int = 6, z_limit: float = 3.0) -> DataFrame:
    """Points more than ``z_limit`` sample standard deviations from their key's mean."""
    pts = current.filter(F.col("search_volume").isNotNull())
    w = Window.partitionBy(*LOCALE_KEY)
    v = F.col("search_volume").cast("double")
    scored = pts.select(
        *MONTH_KEY,
        "search_volume",
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg(v).over(w).alias("mean"),
        F.stddev_samp(v).over(w).alias("sd"),
    )
    z = (F.col("search_volume") - F.col("mean")) / F.col("sd")
    return (
        scored.filter((F.col("n") >= min_points) & (F.col("sd") > 0))
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > z_limit)
        .select(*MONTH_KEY, "search_volume", "z")
    )


SEED_KEY = ["main_keyword", "location_code", "language_code"]


def seed_keyword_summary(facts: DataFrame) -> DataFrame:
    """Per requested keyword and locale: what its newest fetch holds.

    Over the rows of the seed's latest fetch month: distinct related keywords,
    distinct (year, month) points and summed non-null volume; plus how many
    fetch months the seed has in the lake. Two grouped aggregations, both
    combined map-side.
    """
    fm = fetch_month_of("file_name")
    per_fetch = (
        facts.filter(F.col("main_keyword").isNotNull())
        .groupBy(*SEED_KEY, fm.alias("fetch_month"))
        .agg(
            F.count_distinct("secondary_keyword").alias("n_related"),
            F.count_distinct("year", "month").alias("n_months"),
            F.sum("search_volume").cast("bigint").alias("total_volume"),
        )
    )
    per_seed = per_fetch.groupBy(*SEED_KEY).agg(
        F.max(F.struct("fetch_month", "n_related", "n_months", "total_volume")).alias("w"),
        F.count(F.lit(1)).alias("n_fetch_months"),
    )
    return per_seed.select(
        *SEED_KEY,
        F.col("w.fetch_month").alias("last_fetch_month"),
        "n_fetch_months",
        F.col("w.n_related").alias("n_related"),
        F.col("w.n_months").alias("n_months"),
        F.col("w.total_volume").alias("total_volume"),
    )


def refresh_priority(ledger: DataFrame, facts: DataFrame, as_of) -> DataFrame:
    """Fetched keys due again (last fetch before as_of's month), with the volume
    their seed's newest lake data carries, largest first.

    Ledger keys and lake seeds meet on the lower-cased keyword, language and
    location. The result is sorted with a distributed range sort; no global
    window is used.
    """
    start = F.lit(month_bounds(as_of)[0])
    keys = (
        ledger.filter(F.col("language").isNotNull())
        .groupBy(F.lower("keyword").alias("keyword"), "language", "location")
        .agg(F.max("insertDatetime").alias("last_search"))
        .filter(F.col("last_search") < start)
    )
    months = F.lit(as_of.year * 12 + as_of.month) - (F.year("last_search") * 12 + F.month("last_search"))
    seeds = seed_keyword_summary(facts).select(
        F.lower("main_keyword").alias("keyword"),
        F.col("language_code").alias("language"),
        F.col("location_code").alias("location"),
        "last_fetch_month",
        "n_related",
        "total_volume",
    )
    seeds = seeds.groupBy("keyword", "language", "location").agg(
        F.max(F.struct("last_fetch_month", "n_related", "total_volume")).alias("w")
    )
    joined = keys.join(seeds, on=["keyword", "language", "location"], how="left")
    return joined.select(
        "keyword",
        "language",
        "location",
        "last_search",
        months.cast("int").alias("months_since"),
        F.col("w.last_fetch_month").alias("last_fetch_month"),
        F.col("w.n_related").alias("n_related"),
        F.col("w.total_volume").alias("total_volume"),
    ).orderBy(F.col("total_volume").desc_nulls_last(), "keyword", "language", "location")


def locale_freshness(facts: DataFrame, dim: DataFrame, as_of, stale_months: int = 3) -> DataFrame:
    """Per dimension locale: the lake's newest fetch month, its related keywords,
    and how many of them have newest data at least ``stale_months`` months old.

    Locales of the (complete) dimension without any lake data appear with
    zero keywords, so neglected locales stand out. The dimension side is
    small; the keyword-level aggregate is combined map-side.
    """
    from kwlake.operators.enrich import clean_dimension

    fm = fetch_month_of("file_name")
    per_kw = (
        facts.filter(F.col("secondary_keyword").isNotNull())
        .groupBy("location_code", "language_code", "secondary_keyword")
        .agg(F.max(fm).alias("newest"))
    )
    newest_index = F.substring("newest", 1, 4).try_cast("int") * 12 + F.substring("newest", 6, 2).try_cast("int")
    age = F.lit(as_of.year * 12 + as_of.month) - newest_index
    per_locale = per_kw.groupBy("location_code", "language_code").agg(
        F.max("newest").alias("last_fetch_month"),
        F.count(F.lit(1)).alias("n_keywords"),
        F.count_if(age >= stale_months).alias("n_stale"),
    )
    locales = clean_dimension(dim).groupBy("location_code", "language_code").agg(F.max("location_name").alias("location_name"))
    joined = locales.join(per_locale, on=["location_code", "language_code"], how="left")
    return joined.select(
        "location_code",
        "language_code",
        "location_name",
        "last_fetch_month",
        F.coalesce("n_keywords", F.lit(0)).cast("bigint").alias("n_keywords"),
        F.coalesce("n_stale", F.lit(0)).cast("bigint").alias("n_stale"),
        F.when(F.col("n_keywords") > 0, F.col("n_stale") / F.col("n_keywords")).alias("stale_share"),
    )
