"""Text column expressions (all JVM built-ins, no Python per row)."""

from __future__ import annotations

import functools
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


@functools.lru_cache(maxsize=1)
def _title_exceptions() -> tuple[tuple[str, str], ...]:
    """Characters whose full title case is not "first character of the upper
    case, the rest lowered" (e.g. ``ŉ`` -> ``ʼN``, ``ᾀ`` -> ``ᾈ``), derived
    from Python's Unicode case tables."""
    out = []
    for cp in range(sys.maxunicode + 1):
        c = chr(cp)
        upper = c.upper()
        if len(upper) > 1 and c.capitalize() != upper[0] + upper[1:].lower():
            out.append((c, c.capitalize()))
    return tuple(out)


def capitalize(col: Column | str) -> Column:
    """First character in title case, the rest in lower case; nothing trimmed.

    The request form stores typed text this way. Title case follows the full
    Unicode mapping: a character whose upper case expands to several
    characters (``ß`` -> ``SS``) keeps the first one upper and lowers the
    rest (``Ss``); a single-character mapping goes through ``initcap`` so that
    digraphs such as ``ǆ`` take their title form ``ǅ``; the few characters
    whose title form is neither (``ŉ``, Greek letters with ypogegrammeni)
    come from a small map derived from the Unicode case tables.
    """
    c = F.col(col) if isinstance(col, str) else col
    first = F.substring(c, 1, 1)
    upper_first = F.upper(first)
    simple = F.when(F.char_length(upper_first) == 1, F.initcap(first)).otherwise(
        F.concat(F.substring(upper_first, 1, 1), F.lower(F.substring(upper_first, 2, 1 << 20)))
    )
    special = F.create_map(*[F.lit(x) for pair in _title_exceptions() for x in pair])
    title_first = F.coalesce(F.try_element_at(special, first), simple)
    # Lowered as a whole, since a final sigma depends on the letters before it.
    rest = F.substr(F.lower(c), F.char_length(F.lower(first)) + 1)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.concat(title_first, rest))


def join_related_keywords(arr: Column | str) -> Column:
    """Join the non-null elements with ``", "``; a null or empty array gives ``""``."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.concat_ws(", ", a)


def split_related_keywords(text: Column | str) -> Column:
    """Split a joined related-keywords string back into its non-empty elements."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(t, ", "), lambda x: x != "")


def base_name(path: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def fetch_month_of(file_name: Column | str) -> Column:
    """The last folder of a document path, i.e. the ``YYYY-MM`` landing folder
    (``""`` for a bare name). Plain string functions: no regex per row."""
    p = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(F.instr(p, "/") > 0, F.substring_index(F.substring_index(p, "/", -2), "/", 1)).otherwise(F.lit(""))


def parent_folder(path: Column | str) -> Column:
    """The part of a path before its last ``/`` (``""`` for a bare name)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.when(F.instr(p, "/") > 0, F.left(p, F.length(p) - F.length(F.substring_index(p, "/", -1)) - 1)).otherwise(F.lit(""))


def url_decode_key(key: Column | str) -> Column:
    """URL-decode an object key: ``+`` is a space, ``%XX`` a byte, bytes are UTF-8."""
    k = F.col(key) if isinstance(key, str) else key
    return F.try_url_decode(k)
