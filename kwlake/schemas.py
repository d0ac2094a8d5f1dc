"""Schemas of every table the library reads or writes.

The response layout is deliberately narrow: only the fields the fact
transform uses are declared, so the JSON reader skips everything else in
the (large) documents and never materialises it.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

_MONTHLY = T.ArrayType(
    T.StructType(
        [
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("search_volume", T.IntegerType()),
        ]
    )
)

_ITEM = T.StructType(
    [
        T.StructField(
            "keyword_data",
            T.StructType(
                [
                    T.StructField("keyword", T.StringType()),
                    T.StructField("language_code", T.StringType()),
                    T.StructField(
                        "keyword_info",
                        T.StructType([T.StructField("monthly_searches", _MONTHLY)]),
                    ),
                ]
            ),
        ),
        T.StructField("related_keywords", T.ArrayType(T.StringType())),
    ]
)

_TASK = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("keyword", T.StringType()),
                    T.StructField("location_code", T.IntegerType()),
                    T.StructField("language_code", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "result",
            T.ArrayType(T.StructType([T.StructField("items", T.ArrayType(_ITEM))])),
        ),
    ]
)

# The fixed response layout, plus the column that receives the raw text of a
# document that failed to parse or held a value not fitting its type.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("tasks", T.ArrayType(_TASK)),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

# Locale dimension, in table order.
DIMENSION_COLUMNS = [
    "location_code",
    "location_name",
    "country_iso_code",
    "location_type",
    "language_name",
    "language_code",
    "keywords",
    "serps",
]

# The six attributes the enrichment join adds to a fact.
DIMENSION_ATTRIBUTES = [
    "country_iso_code",
    "location_type",
    "language_name",
    "keywords",
    "serps",
    "location_name",
]

# Columns of a flattened (not yet enriched) fact.
FLAT_COLUMNS = [
    "main_keyword",
    "location_code",
    "language_code",
    "secondary_keyword",
    "related_keywords",
    "year",
    "month",
    "search_volume",
    "file_name",
]

# Lake columns, in lake order; location_name is the partition column.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("location_code", T.IntegerType()),
        T.StructField("language_code", T.StringType()),
        T.StructField("main_keyword", T.StringType()),
        T.StructField("secondary_keyword", T.StringType()),
        T.StructField("related_keywords", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("search_volume", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("country_iso_code", T.StringType()),
        T.StructField("location_type", T.StringType()),
        T.StructField("language_name", T.StringType()),
        T.StructField("keywords", T.IntegerType()),
        T.StructField("serps", T.IntegerType()),
        T.StructField("CK", T.StringType()),
        T.StructField("hashed_key", T.IntegerType()),
        T.StructField("location_name", T.StringType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# The key parts of the composite key, in key order.
KEY_PARTS = ["location_code", "language_code", "main_keyword", "secondary_keyword", "year", "month"]

# Fields a message must carry, non-null, to become a key-value item, in the
# order rejects list them.
REQUIRED_ITEM_FIELDS = [
    "location_code",
    "language_code",
    "main_keyword",
    "secondary_keyword",
    "related_keywords",
    "year",
    "month",
    "search_volume",
    "location_name",
    "language_name",
    "CK",
    "hashed_key",
]

# Key-value item columns, in table order.
KV_COLUMNS = [
    "CK",
    "hashed_key",
    "location_code",
    "language_code",
    "main_keyword",
    "secondary_keyword",
    "related_keywords",
    "year",
    "month",
    "search_volume",
    "location_name",
    "language_name",
    "insert_time_stamp",
]

INTEGER_FACT_FIELDS = {
    f.name for f in FACT_SCHEMA.fields if isinstance(f.dataType, T.IntegerType)
}

# Message value parser: the lake fields plus the corrupt-record column.
MESSAGE_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])

# Landed raw response, as written by the landing step and read by ingestion.
LANDED_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("fetch_month", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

LEDGER_COLUMNS = ["keyword", "language", "location", "username", "insertDatetime"]

LOG_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("created", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("levelname", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("login_datetime", T.TimestampType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)
