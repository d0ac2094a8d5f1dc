"""Composite fact key and its 32-bit hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kwlake.schemas import KEY_PARTS

KEY_SEPARATOR = "~"


def composite_key(*parts: Column | str) -> Column:
    """``CK``: the key parts joined with ``~``, integers in plain decimal.

    Null parts vanish together with their separator and nothing is escaped,
    so different part tuples can share a key (see the key-ambiguity audit).
    """
    cols = parts or tuple(KEY_PARTS)
    return F.concat_ws(KEY_SEPARATOR, *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])


def hashed_key(ck: Column | str) -> Column:
    """Spark's Murmur3 x86-32 hash (seed 42) of the key text, as a signed int.

    It hashes the UTF-8 bytes of ``CK``, each of the final one to three bytes
    sign-extended and mixed as a word of its own. Distinct keys can collide,
    so it is carried along but never used as identity.
    """
    c = F.col(ck) if isinstance(ck, str) else ck
    return F.hash(c)
