"""Plain-Python statements of the document and message rules, used as
brute-force references for the Spark jobs on small tables."""

from __future__ import annotations

import json

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def spark_string_hash(text: str | None) -> int:
    """Murmur3 x86-32, seed 42, over UTF-8 bytes; trailing bytes sign-extended and mixed one by one."""
    if text is None:
        return 42
    data = text.encode("utf-8")
    mask = 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    def mix(h, k):
        k = (k * 0xCC9E2D51) & mask
        k = rotl(k, 15)
        k = (k * 0x1B873593) & mask
        h ^= k
        h = rotl(h, 13)
        return (h * 5 + 0xE6546B64) & mask

    h = 42
    n4 = len(data) // 4 * 4
    for i in range(0, n4, 4):
        h = mix(h, int.from_bytes(data[i : i + 4], "little"))
    for b in data[n4:]:
        h = mix(h, (b - 256 if b > 127 else b) & mask)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def _int(v):
    """A 32-bit JSON integer, else None (quoted, fractional, boolean or too large)."""
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT_MIN <= v <= INT_MAX else None


def _str(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _get(d, key):
    return d.get(key) if isinstance(d, dict) else None


def _first(a):
    return a[0] if isinstance(a, list) and a else None


def parse(body: str):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    return doc if isinstance(doc, dict) else None


def flat_rows(file_name: str, body: str) -> list[tuple]:
    doc = parse(body)
    if doc is None:
        return []
    task = _first(_get(doc, "tasks"))
    data = _get(task, "data")
    result = _first(_get(task, "result"))
    items = _get(result, "items")
    out = []
    for item in items if isinstance(items, list) else []:
        kd = _get(item, "keyword_data")
        months = _get(_get(kd, "keyword_info"), "monthly_searches")
        rk = _get(item, "related_keywords")
        related = ", ".join(_str(x) for x in rk if x is not None) if isinstance(rk, list) else ""
        for m in months if isinstance(months, list) else []:
            out.append(
                (
                    _str(_get(data, "keyword")),
                    _int(_get(data, "location_code")),
                    _str(_get(data, "language_code")),
                    _str(_get(kd, "keyword")),
                    related,
                    _int(_get(m, "year")),
                    _int(_get(m, "month")),
                    _int(_get(m, "search_volume")),
                    file_name,
                )
            )
    return out


def composite_key(location_code, language_code, main_keyword, secondary_keyword, year, month) -> str:
    parts = [location_code, language_code, main_keyword, secondary_keyword, year, month]
    return "~".join(str(p) for p in parts if p is not None)


def fact_rows(responses: list[dict], dimension: list[dict]) -> list[tuple]:
    """The 17 lake columns for every landed row, as the ingestion job defines them."""
    cols = ["location_code", "location_name", "country_iso_code", "location_type", "language_name", "language_code", "keywords", "serps"]
    complete = [d for d in dimension if all(d[c] is not None for c in cols)]
    out = []
    for r in responses:
        for main, loc, lang, sec, related, year, month, vol, fname in flat_rows(f"{r['fetch_month']}/{r['object_name']}", r["body"]):
            matches = [d for d in complete if loc is not None and lang is not None and d["location_code"] == loc and d["language_code"] == lang]
            ck = composite_key(loc, lang, main, sec, year, month)
            base = (loc, lang, main, sec, related, year, month, vol, fname)
            for d in matches or [None]:
                attrs = (
                    (d["country_iso_code"], d["location_type"], d["language_name"], d["keywords"], d["serps"])
                    if d
                    else (None,) * 5
                )
                out.append(base + attrs + (ck, spark_string_hash(ck), d["location_name"] if d else None))
    return out


def document_status(body: str) -> str:
    """ok, malformed or out_of_range, by the fixed-layout rules."""
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return "malformed"

    def bad(v):
        return v is not None and _int(v) is None

    tasks = _get(doc, "tasks")
    for task in tasks if isinstance(tasks, list) else []:
        if bad(_get(_get(task, "data"), "location_code")):
            return "out_of_range"
        results = _get(task, "result")
        for res in results if isinstance(results, list) else []:
            items = _get(res, "items")
            for item in items if isinstance(items, list) else []:
                months = _get(_get(_get(item, "keyword_data"), "keyword_info"), "monthly_searches")
                for m in months if isinstance(months, list) else []:
                    if any(bad(_get(m, k)) for k in ("year", "month", "search_volume")):
                        return "out_of_range"
    return "ok"


FACT_FIELDS = [
    ("location_code", int), ("language_code", str), ("main_keyword", str), ("secondary_keyword", str),
    ("related_keywords", str), ("year", int), ("month", int), ("search_volume", int), ("file_name", str),
    ("country_iso_code", str), ("location_type", str), ("language_name", str), ("keywords", int), ("serps", int),
    ("CK", str), ("hashed_key", int), ("location_name", str),
]
REQUIRED = [
    "location_code", "language_code", "main_keyword", "secondary_keyword", "related_keywords", "year", "month",
    "search_volume", "location_name", "language_name", "CK", "hashed_key",
]


def iso_time(ts) -> str:
    whole = ts.strftime("%Y-%m-%dT%H:%M:%S")
    return whole if ts.microsecond == 0 else f"{whole}.{ts.microsecond:06d}"


def decode(value: bytes | None) -> tuple[bool, dict]:
    """(corrupt, fields) of one message value."""
    doc = parse(value.decode("utf-8", errors="replace")) if value is not None else None
    if doc is None:
        return True, {name: None for name, _ in FACT_FIELDS}
    fields = {}
    for name, kind in FACT_FIELDS:
        v = doc.get(name)
        fields[name] = _int(v) if kind is int else _str(v)
    return False, fields


def validated(messages: list[dict]) -> list[dict]:
    """One record per distinct position with status, missing fields and item time."""
    seen = {}
    for m in messages:
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    out = []
    for pos, m in seen.items():
        corrupt, fields = decode(m["value"])
        missing = [] if corrupt else [f for f in REQUIRED if fields[f] is None]
        status = "malformed" if corrupt else ("incomplete" if missing else "ok")
        out.append(dict(fields, topic=pos[0], partition=pos[1], offset=pos[2], timestamp=m["timestamp"],
                        status=status, missing=missing, insert_time_stamp=iso_time(m["timestamp"])))
    return out


def latest_items(valid: list[dict]) -> dict:
    best = {}
    for v in valid:
        order = (v["timestamp"], v["partition"], v["offset"])
        if v["CK"] not in best or order > (best[v["CK"]]["timestamp"], best[v["CK"]]["partition"], best[v["CK"]]["offset"]):
            best[v["CK"]] = v
    return best


def late(valid: list[dict]) -> list[tuple]:
    out = []
    for v in valid:
        earlier = [w["timestamp"] for w in valid if w["CK"] == v["CK"] and w["topic"] == v["topic"]
                   and w["partition"] == v["partition"] and w["offset"] < v["offset"] and w["timestamp"] > v["timestamp"]]
        if earlier:
            lag = max(earlier) - v["timestamp"]
            out.append((v["topic"], v["partition"], v["offset"], v["CK"], v["timestamp"], lag // __import__("datetime").timedelta(milliseconds=1)))
    return out
