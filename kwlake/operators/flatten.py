"""Response documents -> flat monthly facts.

Only the first task and, within it, the first result are read (one task is
sent per call). Each item of that result becomes one row per element of its
``monthly_searches``; null or empty arrays give no rows, never an error.

``document_rows`` does this in a single generator: the item/month nesting
is flattened with higher-order functions inside each document and exploded
once, and a rejected document adds one marker row, so facts and rejects come
out of one parse of the bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwlake.functions.text import join_related_keywords
from kwlake.schemas import FLAT_COLUMNS


_ROW_FIELDS = ["secondary_keyword", "related_keywords", "year", "month", "search_volume", "is_reject"]


def document_rows(docs: DataFrame) -> DataFrame:
    """Parsed documents -> one row per (item, monthly element) plus one
    ``is_reject`` marker row per document whose status is not ``ok``.

    Rows carry the document's ``file_name``, ``landed_at``, ``status`` and
    ``body``, the first task's seed, location and language, and their ``place``
    in the document.
    """
    task = F.get(F.col("doc.tasks"), 0)
    result = F.get(task["result"], 0)

    def month_rows(item):
        related = join_related_keywords(item["related_keywords"])
        months = F.coalesce(item["keyword_data"]["keyword_info"]["monthly_searches"], F.array())
        return F.transform(
            months,
            lambda m: F.struct(
                item["keyword_data"]["keyword"].alias("secondary_keyword"),
                related.alias("related_keywords"),
                m["year"].alias("year"),
                m["month"].alias("month"),
                m["search_volume"].alias("search_volume"),
                F.lit(False).alias("is_reject"),
            ),
        )

    facts = F.flatten(F.transform(F.coalesce(result["items"], F.array()), month_rows))
    marker = F.array(
        F.struct(
            F.lit(None).cast("string").alias("secondary_keyword"),
            F.lit(None).cast("string").alias("related_keywords"),
            F.lit(None).cast("int").alias("year"),
            F.lit(None).cast("int").alias("month"),
            F.lit(None).cast("int").alias("search_volume"),
            F.lit(True).alias("is_reject"),
        )
    )
    # Text after a document makes it malformed, though its beginning can be read.
    rows = F.when(F.col("status") == "malformed", marker).when(F.col("status") != "ok", F.concat(facts, marker)).otherwise(facts)
    exploded = docs.select(
        "file_name",
        "landed_at",
        "status",
        "body",
        task["data"]["keyword"].alias("main_keyword"),
        task["data"]["location_code"].alias("location_code"),
        task["data"]["language_code"].alias("language_code"),
        F.posexplode(rows).alias("place", "r"),
    )
    return exploded.select(
        "file_name", "landed_at", "status", "body", "main_keyword", "location_code", "language_code", "place",
        *[F.col(f"r.{c}").alias(c) for c in _ROW_FIELDS],
    )


def flatten_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (``file_name``, ``doc``, ``status``, ``body``) -> the nine flat fact columns."""
    return document_rows(docs).filter(~F.col("is_reject")).select(*FLAT_COLUMNS)
