"""Web archives: write pages as WARC files, read them back, and index the captures.

Equal payloads are stored once; later pages with the same payload become
revisit records. Reading gives one locally sorted run of captures per archive
file. The runs are then merged by URL key and time: each task takes one range
of keys and merges the runs' slices with a loser tree, so that the whole index
is in order without any task seeing more than its range.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kipimo.llm.storage import new_folder, stored
from kipimo.session import ship_package

PAGES_PER_FILE = 4000
CAPTURES_PER_RANGE = 200_000
BROADCAST_COPIES = 200_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, file string, position long, record_bytes long")


def base32_sha1(data: Column) -> Column:
    """SHA-1 digest in base 32, as archives write it: five hex digits give four characters."""
    digest = F.sha1(data)
    parts = []
    for i in range(8):
        value = F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int")
        parts += [F.substring(F.lit(BASE32), F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*parts)


def archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z", least_shared_bytes: int = 0) -> None:
    """Write page_id, url and html as WARC 1.1 files below ``path``.

    Of pages with equal payloads of ``least_shared_bytes`` or more, the one
    with the largest page_id is stored as a response and the others as revisits
    that refer to it. A null html is an empty payload; a null url leaves the
    target out. Rows repeated with the largest page_id are all responses.
    ``captured_at`` dates pages without a captured_at column or value.
    """
    date = F.coalesce(F.col("captured_at").cast("string"), F.lit(captured_at)) if "captured_at" in pages.columns else F.lit(captured_at)
    rows = pages.select(
        F.col("page_id").cast("long").alias("id"), F.regexp_replace("url", r"[\r\n]", "").alias("url"), date.alias("date"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"),
    ).withColumns({"digest": F.sha1(F.col("payload").cast("binary")), "size": F.octet_length("payload")})
    copies = stored(rows.where(F.col("size") >= least_shared_bytes).groupBy("digest").agg(F.max("id").alias("first_id"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", "first_id"), "payload-copies")
    copies = F.broadcast(copies) if copies.count() <= BROADCAST_COPIES else copies
    again = F.col("first_id").isNotNull() & (F.col("size") >= least_shared_bytes) & ~F.col("id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.when(again, http).otherwise(F.concat(http, F.col("payload")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), F.when(again, "WARC-Type: revisit\r\n").otherwise("WARC-Type: response\r\n"),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("none")), F.lit(">"))),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("payload").cast("binary")))),
        F.when(again, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first_id"), F.lit(">"))),
                               F.lit(f"WARC-Profile: {PROFILE}\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), F.col("block"), F.lit("\r\n"))
    # The writer ends each row with the second of the two line ends that close a record.
    (rows.join(copies, "digest", "left").withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", "\r\n").option("maxRecordsPerFile", PAGES_PER_FILE).text(path))


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the right, then path and query, in lower case and without fragment."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return (url or "").lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def parse_archive(data: bytes, file: str) -> Iterator[tuple]:
    """The captures in one archive file, in the columns of ``CAPTURE``; a damaged payload is an error."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        size = int(head["Content-Length"])
        block = data[end + 4:end + 4 + size]
        http, _, payload = block.partition(b"\r\n\r\n")
        length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
        digest, kind, url = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"], head.get("WARC-Target-URI")
        if kind == "response" and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
            raise ValueError(f"{file}, byte {at}: the payload doesn't match its record")
        number = lambda name: int(n) if (n := head.get(name, "none>").split(":")[-1].rstrip(">")) != "none" else None
        after = end + 4 + size + 4
        yield url_key(url), head["WARC-Date"], number("WARC-Record-ID"), url, kind, number("WARC-Refers-To"), length, digest, file, at, after - at
        at = after


def _order(row: tuple) -> tuple:
    return row[0], row[1], -1 if row[2] is None else row[2], row[8], row[9]


def merge_runs(runs: list[list[tuple]], key=_order) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, the winner moves up."""
    k = len(runs)
    if not k:
        return
    at = [0] * k
    heads = [(0, key(run[0])) if run else (1,) for run in runs]  # (1,) sorts after every row
    losers = [-1] * k
    for run in range(k):  # enter the runs one by one; the first at a node waits there
        node, winner = (run + k) // 2, run
        while node and losers[node] >= 0:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[node] = winner
    winner = losers[0]
    while heads[winner] != (1,):
        yield runs[winner][at[winner]]
        at[winner] += 1
        heads[winner] = (0, key(runs[winner][at[winner]])) if at[winner] < len(runs[winner]) else (1,)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def _batches(rows: list[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(rows), size):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*rows[k:k + size], strict=True), schema.types, strict=True)], schema=schema)


_ARROW = pa.schema([(c.split()[0], pa.string() if c.split()[1] == "string" else pa.int64()) for c in CAPTURE.split(", ")])


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the archives below ``path``, ordered by URL key, time and page."""
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column(0), batch.column(1), strict=True):
                yield from _batches(sorted(parse_archive(data.as_py(), file.as_py()), key=_order), _ARROW)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    runs = stored(files.mapInArrow(read, CAPTURE), "capture-runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_run: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                by_run.setdefault(row[8], []).append(row)
        for run in by_run.values():
            run.sort(key=_order)  # a shuffle may deliver a run's blocks out of turn
        yield from _batches(list(merge_runs(list(by_run.values()))), _ARROW)

    ranges = -(-runs.count() // CAPTURES_PER_RANGE) or 1
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id", "file", "position").mapInArrow(merge, CAPTURE)


def round_trip(pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive pages in the shared checkpoint folder and return their capture index."""
    path = new_folder(pages.sparkSession, "archive")
    archive(pages, path, captured_at)
    return capture_index(pages.sparkSession, path)
