"""JSON encodings: fact messages, typed key-value items and request payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kwlake.schemas import CORRUPT_COLUMN, FACT_COLUMNS, INTEGER_FACT_FIELDS, KV_COLUMNS, MESSAGE_SCHEMA


def fact_json(columns: list[str] | None = None) -> Column:
    """One fact as compact JSON in lake column order; null fields are left out."""
    cols = columns or FACT_COLUMNS
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def message_key(ck: Column | str = "CK") -> Column:
    """The topic message key: the UTF-8 bytes of ``CK``."""
    c = F.col(ck) if isinstance(ck, str) else ck
    return F.encode(c, "UTF-8")


def message_value(columns: list[str] | None = None) -> Column:
    """The topic message value: the fact as compact UTF-8 JSON."""
    return F.encode(fact_json(columns), "UTF-8")


def decode_message(value: Column | str) -> Column:
    """Parse a message value into the lake fields (case-sensitive names).

    A field of the wrong JSON type or beyond 32 bits becomes null; the
    corrupt-record field then holds the raw text.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(
        v.cast("string"),
        MESSAGE_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN},
    )


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object, with nothing after it."""
    return is_json_value(text) & F.json_object_keys(text).isNotNull()


def is_json_value(text: Column) -> Column:
    """True when the text is one complete JSON value, with nothing after it.

    The JSON functions stop at the end of the first value, so the text is put
    inside an array and inside an object: text after the value breaks one of them.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(in_array & in_object, F.lit(False))


def typed_item(columns: list[str] | None = None) -> Column:
    """A key-value item in typed-attribute form: ``{"N": "12"}`` or ``{"S": "x"}``."""
    cols = columns or KV_COLUMNS
    fields = []
    for c in cols:
        tag = "N" if c in INTEGER_FACT_FIELDS else "S"
        fields.append(F.struct(F.col(c).cast("string").alias(tag)).alias(c))
    return F.to_json(F.struct(*fields))


# Items that one answer of the keyword service holds at most.
ITEMS_PER_CALL = 100


def request_payload(keyword: Column, location_code: Column, language_code: Column, offset: Column | None = None) -> Column:
    """Body of one related-keywords request: a one-element JSON array."""
    # Fixed request parameters of the keyword service: search depth 3, no seed
    # keyword and no SERP data in the answer, and a full answer from the offset on.
    task = F.struct(
        keyword.alias("keyword"),
        location_code.alias("location_code"),
        language_code.alias("language_code"),
        F.lit(3).alias("depth"),
        F.lit(False).alias("include_seed_keyword"),
        F.lit(False).alias("include_serp_info"),
        F.lit(ITEMS_PER_CALL).alias("limit"),
        (F.lit(0) if offset is None else offset).alias("offset"),
    )
    return F.to_json(F.array(task))
