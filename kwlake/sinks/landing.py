"""A landing zone that holds each response document as a file of its own.

Documents land under ``landing/<fetch_month>/`` and are moved to
``processed_files/<fetch_month>/`` once they are ingested. Tasks write and move
the files, through the file system that the folder's URI names. The zone lists
what it landed itself and never moves any other file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.functions.names import LANDING_PREFIX, PROCESSED_PREFIX, landing_key, processed_key
from kwlake.streaming.batches import path_exists

NAME = ["fetch_month", "object_name"]


def _file_system(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (a URI or an absolute path) and the folder's path there."""
    return fs.FileSystem.from_uri(root)


class LandingZone:
    """The landed and processed documents under ``root``, a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def land(self, landings: DataFrame) -> None:
        """Write one file per row (fetch_month, object_name, body); a document without a body is an empty file."""
        root = self.root

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, folder = _file_system(root)
            for batch in batches:
                for key, body in zip(batch.column("key").to_pylist(), batch.column("body").to_pylist()):
                    path = f"{folder}/{key}"
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    with store.open_output_stream(path) as file:
                        file.write(body or b"")
                yield batch.select(NAME)

        store, folder = _file_system(root)
        for prefix in (LANDING_PREFIX, PROCESSED_PREFIX):
            store.create_dir(f"{folder}/{prefix}", recursive=True)
        rows = landings.select(*NAME, landing_key().alias("key"), F.encode("body", "UTF-8").alias("body"))
        rows.mapInArrow(write, "fetch_month string, object_name string").write.parquet(f"{self.root}/landed/{uuid.uuid4().hex}")

    def landed(self) -> DataFrame:
        """The names of all documents that the zone ever landed."""
        return self.spark.read.schema("fetch_month string, object_name string").parquet(f"{self.root}/landed/*").distinct()

    def _files(self, prefix: str) -> DataFrame:
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{self.root}/{prefix}")
        name = F.substring_index("path", "/", -1)
        return files.select(F.substring_index(F.substring_index("path", "/", -2), "/", 1).alias("fetch_month"), name.alias("object_name"), "modificationTime", "content")

    def waiting(self) -> DataFrame:
        """The landed documents that were not moved yet, as rows of a landing table."""
        files = self._files(LANDING_PREFIX).join(self.landed(), NAME, "left_semi")
        return files.select("object_name", "fetch_month", F.col("modificationTime").alias("landed_at"), F.col("content").cast("string").alias("body"))

    def found(self) -> DataFrame:
        """Every document's name and the key under which it lies now.

        Spark's listing leaves out empty files; as they have no facts, those
        documents are still where they landed.
        """
        processed = self._files(PROCESSED_PREFIX).select(*NAME, processed_key().alias("object_key"), F.lit(True).alias("moved"))
        listed = self._files(LANDING_PREFIX).select(*NAME)
        empty = self.landed().join(listed.unionByName(processed.select(*NAME)), NAME, "left_anti")
        return listed.unionByName(empty).select(*NAME, landing_key().alias("object_key"), F.lit(False).alias("moved")).unionByName(processed)

    def move_processed(self, documents: DataFrame, done_path: str) -> None:
        """Move documents of this zone out of the landing folder; those already moved are passed over.

        The moved names are written to ``done_path``, which is complete once all are moved.
        """
        root = self.root

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, folder = _file_system(root)
            for batch in batches:
                for source, target in zip(batch.column("source").to_pylist(), batch.column("target").to_pylist()):
                    if store.get_file_info(f"{folder}/{source}").type == fs.FileType.File:
                        store.create_dir(f"{folder}/{target}".rpartition("/")[0], recursive=True)
                        store.move(f"{folder}/{source}", f"{folder}/{target}")
                yield batch.select(NAME)

        own = documents.select(*NAME).join(self.landed(), NAME, "left_semi")
        moved = own.select(*NAME, landing_key().alias("source"), processed_key().alias("target")).mapInArrow(move, "fetch_month string, object_name string")
        moved.write.mode("overwrite").parquet(done_path)

    def complete(self, path: str) -> bool:
        """Whether a table of the zone was written to its end."""
        return path_exists(self.spark, f"{path}/_SUCCESS")
