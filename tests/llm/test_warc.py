"""Archives read back as written, revisits, and the order of merged runs."""

import base64
import hashlib
import random

from pyspark.sql import functions as F

from kwlake.llm.jobs import archive_pages
from kwlake.llm.warc import capture_history, merge_runs, read_records, write_archives


def test_runs_merge_in_order():
    dice = random.Random(1)
    for k in range(9):
        runs = [sorted(dice.choices(range(50), k=dice.randint(0, 20))) for _ in range(k)]
        assert list(merge_runs([[(value, value) for value in run] for run in runs])) == sorted(sum(runs, []))


def test_archives_round_trip(spark, odd_texts, tmp_path):
    rows = [(i if i % 30 else None, f"http://h{i % 4}.example.com/p q\n{i}" if i % 7 else None, text) for i, text in enumerate(odd_texts)]
    rows += [(900, "http://x.example/", "WARC/1.1\r\nContent-Length: 3\r\n\r\n\r\n"), rows[9]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("sha1", F.lit("clash"))
    path = str(tmp_path / "archives")
    write_archives(pages, path, F.timestamp_seconds(F.coalesce("page_id", F.lit(0)) % 10), records_per_file=7)
    found = capture_history(spark, path).collect()
    assert len(found) == len(rows)

    payloads = [(page, (html or "").encode()) for page, _, html in rows]
    first = {}
    for page, payload in payloads:
        if page is not None:
            first[payload] = min(page, first.get(payload, page))
    expected = []
    for page, payload in payloads:
        other = first.get(payload) if first.get(payload) != page else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, len(payload), digest, "response" if other is None else "revisit", other))
    assert sorted(map(str, expected)) == sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in found)
    assert [(r.url_key, r.captured_at) for r in found] == sorted((r.url_key, r.captured_at) for r in found)

    contents = [content for file in (tmp_path / "archives").glob("part-*") for _, content in read_records(file.read_bytes())]
    assert {c for c in contents if c} == {payload for _, payload in payloads if payload}


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"), F.current_timestamp())
    assert capture_history(spark, str(tmp_path / "none")).count() == 0


def test_any_page_id_gives_a_capture_time(spark, tmp_path):
    rows = [(2**62, "http://a.example/", "x"), (-(2**63), "http://b.example/", "y"), (3 * 10**11, "http://a.example/", "z"), (None, "http://a.example/", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = archive_pages(spark, str(tmp_path)).collect()
    assert {row.page_id for row in found} == {row[0] for row in rows}
    assert all(len(row.captured_at) == 20 and "1970" <= row.captured_at[:4] <= "2070" for row in found)
