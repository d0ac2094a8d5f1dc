"""Run reference SQL on DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "countries_languages",
    "search_requests",
    "keyword_ledger",
    "responses",
    "notifications",
    "search_facts",
    "fact_messages",
    "kv_items",
    "log_events",
    "fetch_attempts",
]


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, ndigits: int | None):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, ndigits) if ndigits is not None else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x, ndigits) for x in v)
    return v


def normalized(rows, ndigits: int | None = None) -> Counter:
    return Counter(tuple(_norm(v, ndigits) for v in r) for r in rows)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 3)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql: str, base_dir: str, ndigits: int | None = 9) -> None:
    """Same column names and the same multiset of rows; floats equal within 10**-ndigits (relative)."""
    cols, expected = duck_rows(sql, base_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted((tuple(_norm(v, None) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v, None) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    rel = 10.0 ** -(ndigits or 9)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
