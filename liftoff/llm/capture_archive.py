"""Web captures as WARC archives, and one globally ordered index of their histories.

Payloads that repeat are stored once; later captures refer to the first. Every archive is
indexed on its own into a run sorted by URL key and time. The runs are then dealt to
tasks by ranges of that order, and each task merges its parts of the runs with a tree of
losers, so the index is in order from the first partition to the last.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_ARCHIVE = 500
MIN_SHARED_BYTES = 100
# For captures whose time is not known.
NO_TIME = "1970-01-01T00:00:00Z"

_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
_INDEX = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("run", pa.string()), ("place", pa.int64()),
])
_DDL = "url_key string, captured_at string, page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, run string, place long"


def url_key(url: str) -> str:
    """Sort key of a URL: the host's labels from last to first, then the rest as it stands."""
    host, rest = re.match(r"(?:[^:/?#]+://)?([^/?#]*)(.*)", url, re.S).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + (rest or "/")


def write_archives(pages: DataFrame, path: str, records_per_archive: int = RECORDS_PER_ARCHIVE) -> None:
    """Write each row of ``page_id, url, html`` as a record of gzipped WARC files in a new folder.

    Of equal payloads of at least 100 bytes, the one with the smallest page_id is a
    response record (every row that repeats this id is) and the others are revisits. A
    null html is an empty payload, a null url an empty target. Rows without a page_id are
    responses. An optional column ``captured_at`` (text, ISO 8601) gives the time.
    """
    time = F.coalesce("captured_at", F.lit(NO_TIME)) if "captured_at" in pages.columns else F.lit(NO_TIME)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), time.alias("time")).withColumn("digest", F.sha2("html", 256))
    firsts = pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"))
    revisit = F.col("page_id") > F.col("first")
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("html")))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)

    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")
    record = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">")))).otherwise(""),
        line("WARC-Target-URI", target),
        line("WARC-Date", F.col("time")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("Payload-Length", F.octet_length("html").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_END),
        block,
    )
    # A record ends with two line breaks, as rows of a text file may.
    pages.join(firsts, "digest", "left").select(record.alias("value")).write.option("lineSep", _END).option(
        "compression", "gzip"
    ).option("maxRecordsPerFile", records_per_archive).text(path)


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content block of each record of an unpacked WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        at = end + 4 + int(fields["Content-Length"])
        yield fields, data[end + 4 : at]
        at += 4


def _page(urn: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(number[1]) if number else None


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def _index_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            rows = []
            for fields, block in parse_archive(gzip.decompress(content.as_buffer())):
                payload = block.partition(b"\r\n\r\n")[2]
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                if fields["WARC-Type"] == "revisit":
                    size, digest = int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
                rows.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], _page(fields["WARC-Record-ID"]), fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), size, digest))
            rows.sort(key=_order)
            yield _batch([(*row, path, i) for i, row in enumerate(rows)])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_INDEX)], schema=_INDEX)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of index rows: each inner node of the tree keeps the loser of its match."""
    k = len(runs)
    heads = [iter(run) for run in runs]
    rows = [next(head, None) for head in heads]
    keys = [None if row is None else _order(row) for row in rows]

    def beats(x: int, y: int) -> bool:
        return keys[y] is None or (keys[x] is not None and (keys[x], x) < (keys[y], y))

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        x, y = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (x, y) if beats(x, y) else (y, x)
    best = winners[1] if k > 1 else 0
    while k and keys[best] is not None:
        yield rows[best]
        rows[best] = next(heads[best], None)
        keys[best] = None if rows[best] is None else _order(rows[best])
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            runs.setdefault(row[7], []).append(row)
    place, out = TaskContext.get().partitionId() << 40, []
    for row in merge_runs(list(runs.values())):
        out.append((*row[:8], place))
        place += 1
        if len(out) == 10_000:
            yield _batch(out)
            out = []
    yield _batch(out)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The merged index of all archives in a folder, a row per record.

    ``place`` rises in the order of URL key, time and page_id over the whole index, so
    the captures of one URL are its history. ``payload_bytes`` and ``payload_digest``
    (SHA-256) describe the full payload, also of revisits; those of responses are worked
    out from the stored bytes. A URL of any number of captures is spread over tasks.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    runs = archives.mapInArrow(_index_runs, _DDL)
    ranges = runs.repartitionByRange("url_key", "captured_at", "page_id").sortWithinPartitions("run", "place")
    return ranges.mapInArrow(_merge, _DDL).drop("run")
