"""Next-month volume forecast per related keyword and locale.

A seasonal-naive forecast adjusted for the level change: the volume of the
same calendar month a year before, scaled by the ratio of the last three
months' mean to the mean of the same three months a year earlier. Without a
year of history it falls back to the mean of the last three months. All
terms are conditional sums within one grouped aggregation per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kwlake.operators.lake_analysis import LOCALE_KEY, month_index

# Months that a backtest forecasts.
BACKTEST_MONTHS = 6


def _terms(lag: Column) -> dict[str, Column]:
    """What a forecast takes from a series; ``lag`` counts the months from a point ``v`` to the forecast month."""
    return {
        "recent_mean": F.avg(F.when(lag.between(1, 3), F.col("v"))),
        "year_ago_mean": F.avg(F.when(lag.between(13, 15), F.col("v"))),
        "season_value": F.max(F.when(lag == 12, F.col("v"))),
    }


def _seasonal_forecast(recent_mean: Column, year_ago_mean: Column, season_value: Column) -> Column:
    """Last year's value, scaled by the level change where both levels are known."""
    known = year_ago_mean.isNotNull() & (year_ago_mean > 0) & recent_mean.isNotNull()
    return season_value * F.when(known, recent_mean / year_ago_mean).otherwise(F.lit(1.0))


def forecast_next_month(current: DataFrame) -> DataFrame:
    """Forecast of the month after each locale keyword's last month, with the method used."""
    pts = current.filter(F.col("search_volume").isNotNull()).select(
        *LOCALE_KEY, month_index().alias("mi"), F.col("search_volume").cast("double").alias("v")
    )
    pts = pts.withColumn("t", F.max("mi").over(Window.partitionBy(*LOCALE_KEY)))
    agg = pts.groupBy(*LOCALE_KEY).agg(
        F.max("t").alias("t"),
        F.count(F.lit(1)).cast("int").alias("n_points"),
        *[term.alias(name) for name, term in _terms(F.col("t") + 1 - F.col("mi")).items()],
    )
    seasonal = F.col("season_value").isNotNull()
    target = F.col("t") + 1
    return agg.select(
        *LOCALE_KEY,
        ((target - 1) / 12).cast("int").alias("year"),
        ((target - 1) % 12 + 1).cast("int").alias("month"),
        F.when(seasonal, _seasonal_forecast(F.col("recent_mean"), F.col("year_ago_mean"), F.col("season_value"))).otherwise(F.col("recent_mean")).alias("forecast"),
        F.when(seasonal, F.lit("seasonal")).otherwise(F.lit("recent_mean")).alias("method"),
        "n_points",
    )


def backtest(current: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Errors of forecasts for the months before as_of's, next to those of repeating last year's value.

    Each forecast sees only months before its own. Of every series one row
    with all forecast months leaves the aggregation, whatever their number.
    Errors are relative to the summed volumes, and null where these are 0.
    """
    end = as_of.year * 12 + as_of.month
    targets = range(end - BACKTEST_MONTHS, end)
    points = current.filter(F.col("month").between(1, 12) & month_index().between(targets[0] - 15, targets[-1]))
    points = points.select(*LOCALE_KEY, month_index().alias("mi"), F.col("search_volume").cast("double").alias("v")).dropna()

    def tested(target: int) -> Column:
        lag = F.lit(target) - F.col("mi")
        terms = _terms(lag)
        month = F.lit(f"{(target - 1) // 12:04d}-{(target - 1) % 12 + 1:02d}")
        actual = F.max(F.when(lag == 0, F.col("v")))
        return F.struct(month.alias("target_month"), actual.alias("actual"), terms["season_value"].alias("naive"), _seasonal_forecast(**terms).alias("forecast"))

    series = points.groupBy(*LOCALE_KEY).agg(F.array(*[tested(target) for target in targets]).alias("months"))
    months = series.select("location_code", "language_code", F.inline("months")).filter("actual IS NOT NULL AND naive IS NOT NULL")
    error = lambda guess: F.try_divide(F.sum(F.abs(F.col("actual") - F.col(guess))), F.sum("actual"))
    return months.groupBy("location_code", "language_code", "target_month").agg(
        F.count(F.lit(1)).alias("n_series"), error("naive").alias("naive_error"), error("forecast").alias("forecast_error")
    )
