"""Suffixes of word streams, sorted by their first words.

Each task keeps the suffixes of its own streams sorted (a suffix array cut off
at a fixed depth) and compares neighbours: those with equal beginnings become
one row with the least and greatest owner. Spark merges the tasks' rows, so a
passage that stands everywhere costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SORTED = "beginning long, least long, most long"


def merge_equal_neighbours(beginning: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
    """Every beginning once, in order, with its least and greatest owner."""
    order = np.lexsort((owner, beginning))
    beginning, owner = beginning[order], owner[order]
    new = np.ones(len(beginning), dtype=bool)
    new[1:] = beginning[1:] != beginning[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(beginning))[: len(first)] - 1
    return pa.RecordBatch.from_arrays([pa.array(beginning[first].view(np.int64)), pa.array(owner[first]), pa.array(owner[last])], names=["beginning", "least", "most"])


def _sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield merge_equal_neighbours(batch.column("beginning").to_numpy(), batch.column("owner").to_numpy())


def shared_beginnings(suffixes: DataFrame) -> DataFrame:
    """The beginnings that suffixes of different owners have, given (beginning, owner)."""
    return in_several(suffixes.select("beginning", "owner").mapInArrow(_sort_batches, SORTED))


def in_several(merged: DataFrame) -> DataFrame:
    """Merge all tasks' rows and keep the beginnings with more than one owner."""
    return merged.groupBy("beginning").agg(F.min("least").alias("least"), F.max("most").alias("most")).filter("least != most")
