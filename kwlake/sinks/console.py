"""Run report output: the first fact rows on the console."""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_facts(facts: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows through Spark's console sink (no collect of the table)."""
    facts.limit(n).write.format("console").option("numRows", n).option("truncate", False).save()
