"""Writing key-value items to an external key-value store.

Items are written in their typed-attribute form, one store client per task
and in batches; a put replaces the whole item under its key, so a retried
task rewrites the same items and changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from kwlake.functions.encoding import typed_item

# A writer takes a batch of typed items (dicts) and stores them.
ItemWriter = Callable[[list[dict]], None]


def _partition_writer(make_writer: Callable[[], ItemWriter], batch_size: int):
    def write_partition(rows: Iterable) -> None:
        put = make_writer()
        batch: list[dict] = []
        for row in rows:
            batch.append(json.loads(row.item))
            if len(batch) >= batch_size:
                put(batch)
                batch = []
        if batch:
            put(batch)

    return write_partition


def put_items(items: DataFrame, make_writer: Callable[[], ItemWriter], batch_size: int = 25) -> None:
    """Put every item (key-value columns) into the store through ``make_writer()`` clients."""
    items.select(typed_item().alias("item")).foreachPartition(_partition_writer(make_writer, batch_size))
