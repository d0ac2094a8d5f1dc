"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension-sized side: at about 100 bytes a row this stays near 20 MB,
# well inside executor memory on every node it is copied to.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    Sources such as JDBC give the planner no size estimate, so a hint is
    needed for the small side; but a hint on a side that has grown would copy
    it to every executor. The count stops early (limit) and is cheap for the
    small tables this is used on. Beyond the bound the join is left to the
    planner (sort-merge with adaptive skew handling).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
