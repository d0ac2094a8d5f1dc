"""Erase users from the stored tables that name them.

Their requests go. Their fetches stay, without the name, as the once-a-month
rule needs them, and log messages lose the names. Each table is written anew
beside its old version and read from the newest complete one, so a stopped run
can start again, and a run that finds nothing to erase writes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.streaming.batches import child_names, path_exists, remove_own_folder

ERASED = "erased"
STORES = ("search_requests", "keyword_ledger", "log_events")


class StoredTable:
    """A table kept in versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[int] = []

    def versions(self) -> list[int]:
        """All versions, also those of runs that stopped half-way."""
        return sorted(int(name.removeprefix("version=")) for name in child_names(self.spark, self.root) if name.startswith("version="))

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def _newest(self) -> int:
        return max(version for version in self.versions() if path_exists(self.spark, f"{self._path(version)}/_SUCCESS"))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._path(self._newest()))

    def write(self, rows: DataFrame) -> None:
        """Store ``rows`` as the newest version."""
        version = max(self.versions(), default=-1) + 1
        rows.write.parquet(self._path(version))
        self._written.append(version)

    def drop_old_versions(self) -> list[str]:
        """Remove older versions that this object wrote; returns the folders of all others, for whoever keeps them."""
        newest = self._newest()
        old = [version for version in self.versions() if version != newest]
        for version in old:
            if version in self._written:
                remove_own_folder(self.spark, self._path(version))
        return [self._path(version) for version in old if version not in self._written]


def without_names(text: Column, names: Iterable[str]) -> Column:
    """``text`` with each name replaced, the longest first, where it isn't part of a longer word."""
    for name in sorted(set(names), key=lambda name: (-len(name), name)):
        text = F.regexp_replace(text, rf"(?<![\p{{L}}\p{{N}}_]){re.escape(name)}(?![\p{{L}}\p{{N}}_])", ERASED)
    return text


def erase_users(stores: dict[str, StoredTable], usernames: Iterable[str]) -> tuple[list[tuple[str, int, int]], list[str]]:
    """Erase the users from the stores named in ``STORES``.

    Returns each store's deleted and changed rows, and the folders of old
    versions that other runs wrote: they still hold the names and have to be
    removed by their owner.
    """
    names = [name for name in usernames if name]
    named = F.coalesce(F.col("username").isin(names), F.lit(False))
    message = without_names(F.col("message"), names)
    changes = {
        "search_requests": (named, F.lit(False), {}),
        "keyword_ledger": (F.lit(False), named & (F.col("username") != ERASED), {"username": F.when(named, F.lit(ERASED)).otherwise(F.col("username"))}),
        "log_events": (F.lit(False), ~message.eqNullSafe(F.col("message")), {"message": message}),
    }
    report, left = [], []
    for store, (deleted, changed, columns) in changes.items():
        rows = stores[store].read()
        counts = rows.agg(F.count_if(deleted).alias("deleted"), F.count_if(changed).alias("changed")).first()
        if counts.deleted or counts.changed:
            stores[store].write(rows.filter(~deleted).withColumns(columns) if columns else rows.filter(~deleted))
        left += stores[store].drop_old_versions()
        report.append((store, counts.deleted, counts.changed))
    return report, left
