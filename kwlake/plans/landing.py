"""Ingesting the documents of a landing zone, each exactly once, and moving them away.

A journal keeps every run's steps: which documents it takes, how many facts
each gave, and which were moved. Each step can be repeated and is skipped once
its table in the journal is complete. The next run first finishes one that
stopped, so no fact is lost or doubled wherever that was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwlake.plans.ingest import IngestTargets, staged_facts
from kwlake.sinks.landing import NAME, LandingZone
from kwlake.streaming.batches import child_names
from kwlake.streaming.ingest import IngestBatchWriter


def _take(zone: LandingZone, run: str) -> None:
    """Write down which documents the run takes."""
    if not zone.complete(f"{run}/taken"):
        zone.waiting().select(*NAME).write.mode("overwrite").parquet(f"{run}/taken")


def _ingest(zone: LandingZone, run: str, number: int, dim: DataFrame, targets: IngestTargets) -> None:
    """Append the documents' facts under the run's number, which replaces those of an attempt that stopped."""
    if not zone.complete(f"{run}/facts"):
        taken = zone.spark.read.parquet(f"{run}/taken")
        IngestBatchWriter(zone.spark, dim, targets, f"{run}/stage")(zone.waiting().join(taken, NAME, "left_semi"), number)
        facts = staged_facts(zone.spark, f"{run}/stage/batch={number}")
        facts.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_facts")).write.mode("overwrite").parquet(f"{run}/facts")


def _move(zone: LandingZone, run: str) -> None:
    """Move the documents that gave facts."""
    facts = zone.spark.read.parquet(f"{run}/facts")
    month, name = F.substring_index("file_name", "/", 1), F.substring_index("file_name", "/", -1)
    zone.move_processed(facts.select(month.alias("fetch_month"), name.alias("object_name")), f"{run}/moved")


def process_landing(zone: LandingZone, dim: DataFrame, targets: IngestTargets, after_step: Callable[[str], None] = lambda step: None) -> None:
    """Ingest what waits in the zone, then move each document that gave a fact.

    Documents without facts stay and are looked at again by the next run.
    ``after_step`` is told each step that is done.
    """
    journal = f"{zone.root}/journal"
    numbers = sorted(int(name.removeprefix("run=")) for name in child_names(zone.spark, journal) if name.startswith("run="))
    unfinished = [number for number in numbers if not zone.complete(f"{journal}/run={number}/moved")]
    for number in [*unfinished, max(numbers, default=-1) + 1]:
        run = f"{journal}/run={number}"
        _take(zone, run)
        after_step("taken")
        _ingest(zone, run, number, dim, targets)
        after_step("ingested")
        _move(zone, run)
        after_step("moved")
