"""Time renderings used on key-value items and log documents (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def iso_time(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus ``.`` and six fraction digits when non-zero."""
    t = _c(ts)
    whole = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    return F.when(t.isNull(), F.lit(None)).when(frac == 0, whole).otherwise(
        F.concat(whole, F.lit("."), F.lpad(frac.cast("string"), 6, "0"))
    )


def log_timestamp(ts: Column | str) -> Column:
    """The index document's timestamp: ``iso_time`` followed by ``Z``."""
    return F.concat(iso_time(ts), F.lit("Z"))


def asctime(ts: Column | str) -> Column:
    """Log record time as ``yyyy-MM-dd HH:mm:ss,SSS`` (milliseconds truncated)."""
    return F.date_format(_c(ts), "yyyy-MM-dd HH:mm:ss,SSS")


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch."""
    return F.unix_millis(_c(ts))


def year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp in the session zone (UTC)."""
    return F.date_format(_c(ts), "yyyy-MM")


def month_index(ts: Column | str) -> Column:
    """Calendar months since year 0: ``year * 12 + month``."""
    t = _c(ts)
    return F.year(t) * 12 + F.month(t)
