"""WARC archives of web pages and a globally ordered index of their captures.

Spark writes the archives as text: a record is its header and payload, and the
line separator is the two line ends that WARC puts after every record. Each
archive's index entries are sorted where the archive is read. These runs are
then dealt out by ranges of url key and time, and each task merges its pieces of
all runs with a loser tree.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.storage import stored
from forecourt.session import scratch_path

_END = "\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
_ID = "urn:page:"
_INDEX = "url_key string, captured string, page_id bigint, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, archive string, offset bigint"
_FIELDS = [f.split()[0] for f in _INDEX.split(", ")]
_KINDS = [pa.string() if f.endswith("string") else pa.int64() for f in _INDEX.split(", ")]


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base32, as WARC writes digests: 20 bits of hex make four digits."""
    digest = F.sha1(payload.cast("binary"))
    parts = (F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit(""))


def write_archives(pages: DataFrame, captured: str, least_bytes: int = 0, archive_pages: int = 5000) -> str:
    """Write a record for each page and return the new folder.

    ``pages`` needs ``page_id, url, html``; a null page is empty. Of pages with
    equal html of at least ``least_bytes`` bytes, the one with the largest
    ``page_id`` is written whole and the others refer to it.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint"), F.regexp_replace("url", r"\s", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumns({"digest": base32_sha1(F.col("html")), "size": F.octet_length("html").cast("bigint")})
    whole = pages.where(F.col("size") >= least_bytes).groupBy("digest", "size").agg(F.max("page_id").alias("whole_id"))
    pages = pages.join(whole, ["digest", "size"], "left")
    again = F.coalesce(F.col("page_id") != F.col("whole_id"), F.lit(False))
    body = F.when(again, "").otherwise(F.concat(F.lit(_HTTP), "html"))
    record = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), F.col("page_id").cast("string"), F.lit(">"))),
        _line("WARC-Date", F.lit(captured)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("WARC-Payload-Length", F.col("size").cast("string")),
        _line("WARC-Refers-To", F.when(again, F.concat(F.lit(f"<{_ID}"), F.col("whole_id").cast("string"), F.lit(">")))),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length(body).cast("string")),
        F.lit(_END), body,
    )
    path = scratch_path(pages.sparkSession, "archives")
    pages.select(record.alias("value")).write.options(
        lineSep=_END * 2, compression="gzip", maxRecordsPerFile=archive_pages
    ).text(path)
    return path


def url_key(url: str) -> str:
    """Host labels from the last to the first, then the rest of the url."""
    try:
        parts = urlsplit(url)
    except ValueError:
        return url
    host = ",".join(reversed(parts.netloc.lower().split(".")))
    return f"{host}){parts.path}" + (f"?{parts.query}" if parts.query else "")


def _records(data: bytes) -> Iterator[tuple]:
    """Index entries of an archive. Payload digests are worked out anew."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split(_END)[1:])
        body = end + 4
        after = body + int(fields["Content-Length"])
        size, digest = int(fields["WARC-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response":
            payload = data[data.index(b"\r\n\r\n", body) + 4 : after]
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        page, other = (
            int(fields[f].strip("<>").removeprefix(_ID)) if fields.get(f, f"<{_ID}>") != f"<{_ID}>" else None
            for f in ("WARC-Record-ID", "WARC-Refers-To")
        )
        key = url_key(fields.get("WARC-Target-URI", ""))
        yield key, fields["WARC-Date"], page, fields["WARC-Type"], size, digest, other, at
        at = after + 4


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def _batches(entries: Iterator[tuple], size: int = 5000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for entry in entries:
        held.append(entry)
        if len(held) == size:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*entries), _KINDS)], _FIELDS)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Inner nodes hold the run that lost there, so that after each output only
    the games on the way from one leaf to the root are played again.
    """
    count = len(runs)
    if not count:
        return
    places = [0] * count

    def head(run: int) -> tuple:
        return (0, _order(runs[run][places[run]]), run) if places[run] < len(runs[run]) else (1, (), run)

    heads = [head(run) for run in range(count)]
    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        one, two = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (one, two) if heads[one] <= heads[two] else (two, one)
    best = winners[1] if count > 1 else 0
    while heads[best][0] == 0:
        yield runs[best][places[best]]
        places[best] += 1
        heads[best] = head(best)
        node = (best + count) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """Index of all records of a folder of archives, in order of url key and time.

    Partitions follow each other in that order. Captures of one url at one time
    are ordered by ``page_id``, so one very frequent url is split over tasks.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                entries = _records(gzip.decompress(content.as_buffer()))
                yield from _batches((*e[:-1], name, e[-1]) for e in sorted(entries, key=_order))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list[tuple]] = []
        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns)):
                if not runs or _order(entry) < _order(runs[-1][-1]):
                    runs.append([])
                runs[-1].append(entry)
        yield from _batches(merge_runs(runs))

    archives = spark.read.format("binaryFile").load(path).select(F.regexp_extract("path", "[^/]+$", 0), "content")
    index = stored(archives.mapInArrow(read, _INDEX))
    return index.repartitionByRange("url_key", "captured", "page_id").mapInArrow(merge, _INDEX)
