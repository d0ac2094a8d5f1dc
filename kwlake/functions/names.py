"""Object names of landed responses and their archive locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level folders of the object store: where responses land, and where
# processed ones are moved.
LANDING_PREFIX = "landing"
PROCESSED_PREFIX = "processed_files"


def _underscored(keyword: Column) -> Column:
    return F.replace(keyword, F.lit(" "), F.lit("_"))


def landing_object_name(keyword: Column, location_code: Column) -> Column:
    """``s3_<keyword>_<location_code>.json`` with spaces as ``_``."""
    return F.concat(F.lit("s3_"), _underscored(keyword), F.lit("_"), location_code.cast("string"), F.lit(".json"))


def local_copy_name(keyword: Column, login_datetime: Column) -> Column:
    """``<keyword>_<yyyy-MM-dd>.json``: the dated local copy of a response."""
    return F.concat(_underscored(keyword), F.lit("_"), F.date_format(login_datetime, "yyyy-MM-dd"), F.lit(".json"))


def document_path(fetch_month: Column | str = "fetch_month", object_name: Column | str = "object_name") -> Column:
    """``<fetch_month>/<object_name>``: a landed document's name within the landing zone."""
    fm = F.col(fetch_month) if isinstance(fetch_month, str) else fetch_month
    on = F.col(object_name) if isinstance(object_name, str) else object_name
    return F.concat(fm, F.lit("/"), on)


def landing_key(fetch_month: Column | str = "fetch_month", object_name: Column | str = "object_name") -> Column:
    """Object-store key of a landed document: ``landing/<fetch_month>/<object_name>``."""
    return F.concat(F.lit(LANDING_PREFIX + "/"), document_path(fetch_month, object_name))


def processed_key(fetch_month: Column | str = "fetch_month", object_name: Column | str = "object_name") -> Column:
    """Archive key, keeping the month folder so names never collide across months."""
    return F.concat(F.lit(PROCESSED_PREFIX + "/"), document_path(fetch_month, object_name))
