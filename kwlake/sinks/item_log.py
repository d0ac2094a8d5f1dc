"""A keyed table kept as appended changes, for upserts without a table format.

Each batch adds only its own items, under ``changes/batch=<id>``. Readers take
the newest item of every key. Now and then all items are written as
``compacted/upto=<id>``, and readers then skip the changes up to that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwlake.operators.serving import newest_items
from kwlake.streaming.batches import child_names, path_exists, remove_own_folder


class ItemLog:
    """The changes and compacted items under one root folder, written in order of batch ids."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Folders of this run: still read, and replaced by the last compaction.
        self._written: list[str] = []
        self._replaced: list[str] = []

    def _ids(self, folder: str, prefix: str) -> list[int]:
        names = child_names(self.spark, f"{self.root}/{folder}")
        return [int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)]

    def append(self, items: DataFrame, batch_id: int) -> None:
        """Add a batch's items; a repeated attempt replaces its own."""
        path = f"{self.root}/changes/batch={batch_id}"
        items.write.mode("overwrite").parquet(path)
        self._written.append(path)

    def read(self) -> DataFrame | None:
        """The newest item of every key; None if nothing was ever written."""
        complete = [i for i in self._ids("compacted", "upto=") if path_exists(self.spark, f"{self.root}/compacted/upto={i}/_SUCCESS")]
        last = max(complete, default=-1)
        paths = [f"{self.root}/compacted/upto={last}"] if complete else []
        paths += [f"{self.root}/changes/batch={i}" for i in self._ids("changes", "batch=") if i > last]
        return newest_items(self.spark.read.parquet(*paths)) if paths else None

    def compact(self, batch_id: int) -> None:
        """Write all items up to this batch, the last one added.

        What this run wrote before the previous compaction is then removed;
        later folders stay for readers that began before this one.
        """
        path = f"{self.root}/compacted/upto={batch_id}"
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            return
        self.read().write.mode("overwrite").parquet(path)
        for folder in self._replaced:
            remove_own_folder(self.spark, folder)
        self._replaced, self._written = self._written, [path]
