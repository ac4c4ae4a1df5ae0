"""Web captures as WARC archives, and one index over all archives.

Spark writes the archives as text: a capture's page is UTF-8 and the blank lines that end a
record are the line separator, so any file system Spark knows can hold them. Each archive
is read back as one sorted run of index entries. The runs are dealt out by ranges of URL key
and time, and a loser tree merges the runs of each range, which gives every URL's captures
in order across all archives.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.llm.tables import small_side, written

END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Smaller payloads are stored again rather than referred to.
LEAST_REVISIT = 1000
# Index entries that one merge task holds, about.
TASK_ENTRIES = 200_000

_ID = re.compile(r"<urn:page:(-?\d+)>")
ENTRY = {
    "url_key": pa.string(),
    "captured_at": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "archive": pa.string(),
    "position": pa.int64(),
}
SCHEMA = "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
SCHEMA += "payload_bytes long, payload_digest string, archive string, position long"


def write_archives(captures: DataFrame, path: str, least_revisit: int = LEAST_REVISIT) -> None:
    """Write one record for each row of ``captures(page_id, url, html, captured_at)`` under ``path``.

    Among equal payloads of at least ``least_revisit`` bytes, the one with the largest
    ``page_id`` is stored; the others are revisits that refer to it. Null pages are empty.
    Null ids, addresses and times are left out of their record. Other columns are ignored.
    """
    page = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = captures.select("page_id", "url", "captured_at", page.alias("page"))
    pages = pages.select("*", F.sha1(F.col("page").cast("binary")).alias("digest"), F.octet_length("page").alias("bytes"))
    large = pages.where(F.col("bytes") >= least_revisit)
    stored = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    stored = small_side(written(stored.select("digest", "refers_to"), "stored"))
    pages = pages.join(stored, "digest", "left")
    revisit = F.coalesce(F.col("refers_to") != F.col("page_id"), F.lit(False))

    def line(name: str, value, when=F.lit(True)):
        return F.when(when & value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise(F.lit(""))

    def urn(column: str):
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    utc = F.to_utc_timestamp("captured_at", F.current_timezone())
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END)
    )
    stated = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\n"),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Target-URI", address),
        line("WARC-Date", F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Refers-To", urn("refers_to"), revisit),
        line("WARC-Profile", F.lit(REVISIT), revisit),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        F.lit("Content-Length: "),
        stated.cast("string"),
        F.lit(END),
        http,
        F.when(revisit, "").otherwise(F.col("page")),
    )
    pages.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def url_key(url: str | None) -> str:
    """An address as it sorts in an index: host names backwards, without scheme and fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port and parts.port not in (80, 443) else ""
    except ValueError:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}".lower()


def read_records(data: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and block of each record of an archive."""
    at = 0
    while first := data.readline():
        size, fields = len(first), {}
        while (text := data.readline()).strip():
            size += len(text)
            name, _, value = text.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        block = data.read(int(fields["content-length"]))
        yield at, fields, block
        at += size + len(text) + len(block) + len(data.read(len(END)))


def _entry(archive: str, at: int, fields: dict[str, str], block: bytes) -> tuple:
    head, _, payload = block.partition(END.encode())
    kind, url = fields["warc-type"], fields.get("warc-target-uri")
    stated = int(re.search(rb"(?i)\ncontent-length: *(\d+)", head)[1])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != stated or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{archive}: the record at {at} is damaged")
    ids = [int(m[1]) if (m := _ID.fullmatch(fields.get(n, ""))) else None for n in ("warc-record-id", "warc-refers-to")]
    return url_key(url), fields.get("warc-date", ""), ids[0], url, kind, ids[1], stated, digest, archive, at


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[8], entry[9]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            name = path.rpartition("/")[2]
            with gzip.open(pa.BufferReader(content.as_buffer())) as data:
                found = sorted((_entry(name, *r) for r in read_records(data)), key=_order)
            for k in range(0, len(found), 10_000):
                columns = zip(*found[k : k + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, ENTRY.values())], list(ENTRY))


def merged(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of index entries with a tree of losers: each entry costs one
    comparison for each level of the tree."""
    runs = [iter(r) for r in runs]
    heads = [next(r, None) for r in runs]
    keys = [h and _order(h) for h in heads]
    k = len(runs)
    losers = [0] * k

    def before(i: int, j: int) -> bool:
        return keys[j] is None or keys[i] is not None and keys[i] < keys[j]

    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if k else 0
    while k and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        keys[best] = heads[best] and _order(heads[best])
        node = (best + k) // 2
        while node:
            if before(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def _merge(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in frames:
        for entry in zip(*[c.to_pylist() for c in batch.columns]):
            runs.setdefault(entry[8], []).append(entry)
    for run in runs.values():
        run.sort(key=_order)  # the shuffle may have swapped blocks of a run
    out = list(merged(runs.values()))
    for k in range(0, len(out), 10_000):
        columns = zip(*out[k : k + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, ENTRY.values())], list(ENTRY))


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Index of all records of the archives under ``path``, in order of URL key and time.

    One row for each record, with the archive and the position in it that hold the record.
    Payloads are checked against their digests. The rows are in order from the first
    partition to the last; captures of one URL may cross partitions.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    entries = written(files.mapInArrow(_runs, SCHEMA), "capture_runs")
    ranges = max(1, round(entries.count() / TASK_ENTRIES))
    dealt = entries.repartitionByRange(ranges, "url_key", "captured_at", "page_id", "archive", "position")
    return dealt.mapInArrow(_merge, SCHEMA)
