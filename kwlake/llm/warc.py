"""WARC archives of web pages, and the order of captures across archives.

Archives are written and read with Spark's own text and binary sources, so
they may lie in any store Spark reaches. A payload is archived once; later
pages with the same payload are revisits that refer to it.

The index of an archive is a run of captures sorted by URL key and time. Runs
are cut into ranges of keys, and each range is put together by a loser tree:
every inner node keeps the loser of its match, so taking the next capture
replays one path to the root.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.llm.storage import stored

RECORDS_PER_FILE = 1000
LINE_END = "\r\n"
# Payloads of at least this many bytes are archived once only.
LEAST_REVISITED_BYTES = 0

CAPTURE = "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _base32(digests: pa.Array) -> pa.Array:
    return pa.array([base64.b32encode(bytes.fromhex(d)).decode() for d in digests.to_pylist()], pa.string())


def _record(page_id: Column, refers_to: Column, url: Column, captured_at: Column, digest: Column, payload: Column) -> Column:
    """One WARC record but for its last line end, which the writer adds. A revisit has no payload."""
    revisit = refers_to.isNotNull()
    urn = lambda value: F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))
    content = F.when(revisit, "").otherwise(payload)
    # Line ends and spaces in a URL would break the header.
    target = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "%20")
    return F.concat_ws(
        LINE_END,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn(page_id)),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn(refers_to))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Date: "), F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.concat(F.lit("X-Payload-Length: "), F.octet_length(payload)),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(content)),
        F.lit(""),
        content,
        F.lit(""),
    )


def write_archives(pages: DataFrame, path: str, captured_at: Column, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html), as gzipped WARC files under ``path``.

    A null html is an empty payload. Of equal payloads, the smallest page_id's
    is the response (rows without an id never are, unless no row has one).
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    large = F.octet_length("payload") >= LEAST_REVISITED_BYTES
    # Stored first, so that Spark knows the size of what is joined to the pages.
    repeated = stored(
        hashed.filter(large).groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("sha1", "first_id"),
        "repeated-payloads",
    )
    joined = hashed.join(repeated, "sha1", "left")
    refers_to = F.when(F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    digest = F.arrow_udf(_base32, "string")("sha1")
    record = _record(F.col("page_id"), refers_to, F.col("url"), captured_at, digest, F.col("payload"))
    joined.select(record.alias("value")).write.option("lineSep", LINE_END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


class _Unzipped(io.RawIOBase):
    """The bytes of a gzip file of one or more members, unpacked as they are read."""

    def __init__(self, packed: bytes):
        self.packed, self.unpack = memoryview(packed), zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        while True:
            part = self.unpack.decompress(self.packed, len(target))
            self.packed = self.unpack.unconsumed_tail or self.unpack.unused_data
            if self.unpack.eof and self.packed:
                self.unpack = zlib.decompressobj(31)
            if part or not self.packed:
                target[: len(part)] = part
                return len(part)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and content of every record of a gzipped WARC file."""
    source = io.BufferedReader(_Unzipped(archive), 1 << 20)
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        header = {}
        while (line := source.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.lower()] = value.strip()
        content = source.read(int(header["content-length"]))
        if len(content) != int(header["content-length"]) or source.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {header.get('warc-record-id')} is cut off")
        yield header, content


def url_key(url: str) -> str:
    """The host's parts from the last to the first, then the path: captures of a site sort together."""
    host, _, path = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")/" + path


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _capture(header: dict[str, str], content: bytes) -> dict:
    """An index entry; a response's digest and length are taken from its content."""
    digest, size = header["warc-payload-digest"].removeprefix("sha1:"), int(header["x-payload-length"])
    if header["warc-type"] == "response":
        found = base64.b32encode(hashlib.sha1(content).digest()).decode()
        if (found, len(content)) != (digest, size):
            raise ValueError(f"record {header['warc-record-id']} does not match its digest")
    url = header["warc-target-uri"]
    return {
        "url_key": url_key(url), "captured_at": header["warc-date"], "page_id": _page_of(header["warc-record-id"]), "url": url,
        "payload_bytes": size, "payload_digest": digest, "record_type": header["warc-type"], "refers_to": _page_of(header.get("warc-refers-to")),
    }


def _order(capture: dict) -> tuple:
    return capture["url_key"], capture["captured_at"], capture["page_id"] is None, capture["page_id"] or 0


def _read_runs(schema: pa.Schema):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                run = sorted((_capture(*record) for record in read_records(content.as_buffer())), key=_order)
                yield pa.RecordBatch.from_pylist([{"run": path.as_py(), **capture} for capture in run], schema)

    return read


def merge_runs(runs: list[Iterable]) -> Iterator:
    """The items of sorted runs in order, by a loser tree; items compare as tuples whose last part is the payload."""
    runs = [iter(run) for run in runs]
    heads = [next(run, None) for run in runs]
    k = len(runs)
    beats = lambda a, b: heads[b] is None or (heads[a] is not None and (heads[a][0], a) < (heads[b][0], b))
    losers = [-1] * k
    winner = [-1] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winner[1] if k > 1 else 0
    while k and heads[best] is not None:
        yield heads[best][1]
        heads[best] = next(runs[best], None)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def _merge_range(schema: pa.Schema):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        runs = [[(_order(row), row) for row in run] for _, run in groupby(rows, key=lambda row: row["run"])]
        block = []
        for row in merge_runs(runs):
            block.append(row)
            if len(block) == 10_000:
                yield pa.RecordBatch.from_pylist(block, schema)
                block = []
        yield pa.RecordBatch.from_pylist(block, schema)

    return merge


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives under ``path``, ordered by URL key, time and page across partitions."""
    fields = [
        ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ]
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = stored(files.mapInArrow(_read_runs(pa.schema([("run", pa.string()), *fields])), f"run string, {CAPTURE}"), "capture-runs")
    keys = ("url_key", "captured_at", F.col("page_id").asc_nulls_last())
    ranges = runs.repartitionByRange(*keys).sortWithinPartitions("run", *keys)
    return ranges.mapInArrow(_merge_range(pa.schema(fields)), CAPTURE)
