"""Bounded samples for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 31


def sample_rows(df: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows, all of them if there are no more; the choice depends on the rows' values alone.

    A share by hash is taken first, so that no task or driver gets many more
    rows than asked for, however large ``df`` is.
    """
    order = F.xxhash64(*df.columns)
    share = min(1.0, 1.2 * (rows + 50) / max(df.count(), 1))
    return df.filter(F.pmod(order, F.lit(_PARTS)) < int(share * _PARTS)).orderBy(F.pmod(order, F.lit(_PARTS)), *df.columns).limit(rows)
