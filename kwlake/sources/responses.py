"""Response documents: parse bodies with the fixed layout and classify them.

Two landing forms yield the same document frame:

* a table of landed bodies (``object_name``, ``fetch_month``, ``landed_at``,
  ``body``), as the landing step writes it;
* one JSON file per response under ``<root>/<fetch_month>/<object_name>``, as
  outside producers land them.

The document frame has ``file_name`` (``<fetch_month>/<object_name>``),
``landed_at``, the parsed ``doc`` and its ``status``: ``ok``, ``malformed``
(not one complete JSON value) or ``out_of_range`` (an integer field of the
layout holding something else than a 32-bit JSON integer; that field alone
becomes null). Values that do not fit the layout elsewhere, such as a text in
place of a list, are read as null and the document stays ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.functions.encoding import is_json_value
from kwlake.functions.names import document_path
from kwlake.schemas import CORRUPT_COLUMN, RESPONSE_SCHEMA

PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}

# The same layout with its integer fields read as text, whatever they hold.
TEXT_SCHEMA = RESPONSE_SCHEMA.simpleString().replace(":int", ":string")


def parse_body(body: Column) -> Column:
    """Parse a body with the fixed response layout (partial results kept)."""
    return F.from_json(body, RESPONSE_SCHEMA, PARSE_OPTIONS)


def _integers(doc: Column) -> Column:
    """How many integer fields of the layout have a value."""

    def joined(lists: Column) -> Column:
        return F.flatten(F.filter(lists, lambda x: x.isNotNull()))

    items = joined(joined(doc["tasks"]["result"])["items"])
    months = joined(items["keyword_data"]["keyword_info"]["monthly_searches"])
    fields = [doc["tasks"]["data"]["location_code"], *[months[name] for name in ("year", "month", "search_volume")]]
    counts = [F.coalesce(F.size(F.filter(field, lambda x: x.isNotNull())), F.lit(0)) for field in fields]
    return sum(counts[1:], counts[0])


def document_status(doc: Column, body: Column) -> Column:
    """Classify a parsed document. The typed parse ignores text after the
    document, so every body is also checked to be complete. Documents that do
    not fit the layout are parsed once more: one of their integer fields is out
    of range if it has a value as text that the typed parse made null."""
    fits = doc.isNotNull() & doc[CORRUPT_COLUMN].isNull()
    as_text = F.from_json(body, TEXT_SCHEMA, PARSE_OPTIONS)
    return (
        F.when(body.isNull() | ~is_json_value(body), F.lit("malformed"))
        .when(fits | doc["tasks"].isNull(), F.lit("ok"))
        .when(_integers(as_text) > _integers(doc), F.lit("out_of_range"))
        .otherwise(F.lit("ok"))
    )


def documents(responses: DataFrame) -> DataFrame:
    """file_name, landed_at, doc and status of every landed row (repeats kept)."""
    docs = responses.select(
        "fetch_month",
        "object_name",
        "landed_at",
        document_path().alias("file_name"),
        parse_body(F.col("body")).alias("doc"),
        "body",
    )
    return docs.withColumn("status", document_status(F.col("doc"), F.col("body")))


JSON_FILE_OPTIONS = {"multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def documents_from_json_files(raw: DataFrame) -> DataFrame:
    """Documents from rows of a one-JSON-file-per-response read (batch or stream).

    ``file_name`` is the file's last folder and base name, matching the
    ``<fetch_month>/<object_name>`` form of the table landing; ``landed_at``
    is the file's modification time. Paths are split with string functions.
    """
    path = F.col("_metadata.file_path")
    object_name = F.substring_index(path, "/", -1)
    fetch_month = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    doc = F.struct(F.col("tasks"), F.col(CORRUPT_COLUMN))
    out = raw.select(
        fetch_month.alias("fetch_month"),
        object_name.alias("object_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.concat(fetch_month, F.lit("/"), object_name).alias("file_name"),
        doc.alias("doc"),
    )
    # The whole text of a file that does not fit is in the corrupt-record field: keep it as the raw body.
    body = F.col(f"doc.{CORRUPT_COLUMN}")
    status = F.when(body.isNull(), "ok").otherwise(document_status(F.col("doc"), body))
    return out.withColumn("status", status).withColumn("body", body)


def read_response_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Documents from one-JSON-file-per-response landings (``<root>/<fetch_month>/<object_name>``)."""
    raw = spark.read.schema(RESPONSE_SCHEMA).options(**JSON_FILE_OPTIONS).json(paths)
    return documents_from_json_files(raw)
