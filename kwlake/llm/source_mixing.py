"""Mixing sources to target weights, with DataFrame functions only.

Every document gets a hash-random key from all it has, so that those without
an id spread, too. Keys are cut into ranges, the ranges' word counts are summed
per source, and running sums over them tell in which range a source's budget
ends; only that range's documents need a running sum of their own. So the
corpus itself is never sorted or moved, however large one source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges of the random key, as a power of two. A source's budget ends inside
# one of them, whose documents (one in 4096 of the source) are sorted.
RANGE_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Each source's share of the total size by weight, but at most ``most_repeats`` times its own size.

    ``sizes`` has a row per source: source (may be null) and source_size. What
    a full source cannot take goes to the others by weight. A source's share
    per unit of weight is the same for all that are not full, so sorting the
    sources by the level at which they fill up finds that level.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(most_repeats))
    earlier = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before("limit")) / (F.sum("weight").over(everything) - before("weight"))
    levels = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
    )
    shared = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(shared, F.lit(float("inf"))) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3, seed: int = 0) -> DataFrame:
    """How many words the mix takes of each document.

    ``documents`` has doc_id, source and size (words). Sources are ordered by
    name, null last, and get ``weights`` in turn. Returns doc_id, source,
    size, source_size, target and taken, then ``document`` if there is such a
    column: it may hold whatever else belongs to the row. A source gives its whole documents
    as often as its target allows, then documents in random order up to the
    exact budget, so one document per source may be taken in part. Equal rows
    are interchangeable; the result depends on the rows and the seed alone.
    """
    carried = [name for name in documents.columns if name == "document"]
    keyed = documents.select("doc_id", "source", "size", *carried).withColumn("key", F.xxhash64("doc_id", "size", *carried, F.lit(seed)))
    keyed = keyed.withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0).cast("long")
    budgets = targets.withColumn("epochs", whole).withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))

    # The range in which the rest of the budget ends, and what is left of it there.
    running = F.sum("range_size").over(Window.partitionBy("source").orderBy("range"))
    ends = ranges.withColumn("running", running).withColumnRenamed("source", "range_source")
    cut = (
        budgets.join(ends, F.col("source").eqNullSafe(F.col("range_source")) & (F.col("running") > F.col("rest")), "left")
        .groupBy("source", "source_size", "target", "epochs", "rest")
        .agg(F.min(F.struct("range", (F.col("running") - F.col("range_size")).alias("before"))).alias("end"))
        .select(F.col("source").alias("budget_source"), "source_size", "target", "epochs", "end.range", (F.col("rest") - F.col("end.before")).alias("left"))
        .withColumnRenamed("range", "end_range")
    )
    rows = keyed.join(cut, F.col("source").eqNullSafe(F.col("budget_source")))
    at_end = F.col("range").eqNullSafe(F.col("end_range"))
    inside = F.when(F.col("end_range").isNull() | (F.col("range") < F.col("end_range")), F.col("size")).otherwise(0)
    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "size", *map(F.xxhash64, carried)).rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("left") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    partly = F.greatest(F.lit(0), F.least(F.col("size"), room))
    result = lambda extra: ("doc_id", "source", "size", "source_size", "target", (F.col("epochs") * F.col("size") + extra).cast("long").alias("taken"), *carried)
    return rows.filter(~at_end).select(*result(inside)).unionByName(rows.filter(at_end).select(*result(partly)))
