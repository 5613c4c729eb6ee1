"""Token id files in a Simple-8b coding that numpy can decode at once.

A file is a row of segments, each followed by one line-end byte. A segment holds
whole documents: a header, the documents' ids and lengths, its most frequent
token ids, the first id's number for every block of words, the 64-bit words and
the escaped ids. Ids are coded as their rank among the frequent ones, from 1;
rank 0 is an escape, for which the id itself stands in the last part. A word has
a 4-bit selector and as many equally wide ranks as fit in 60 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.tokens import Encoder
from forecourt.llm.words import portions
from forecourt.session import scratch_path

MAGIC = 0x42385331
RANKS = 4095
BLOCK_WORDS = 1024
SEGMENT_IDS = 1 << 20
#: Segments in a file: some hundred megabytes, as readers load a file whole.
FILE_SEGMENTS = 128
#: Ranks in a word, and bits of each, by selector.
COUNTS = np.array([5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS
#: Bits that each rank needs.
RANK_BITS = np.searchsorted(1 << np.arange(13), np.arange(RANKS + 1), side="right").astype(np.uint8)
#: Ids below this are ranked by a table, others by a search.
TABLE_IDS = 1 << 20


def pack_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words for ranks up to ``RANKS``, and the number of the first rank of each."""
    need = np.zeros(len(ranks) + 60, dtype=np.uint8)
    need[: len(ranks)] = RANK_BITS[ranks]
    selector = np.zeros(len(ranks), dtype=np.uint8)
    widest, span = need, 1
    for i, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        while span < count:
            step = min(span, count - span)
            widest = np.maximum(widest[:-step], widest[step:])
            span += step
        selector[widest[: len(ranks)] <= width] = i
    starts, at, steps = [], 0, COUNTS[selector].tolist()
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    start = np.array(starts, dtype=np.int64)
    padded = np.concatenate([ranks.astype(np.uint64), np.zeros(60, dtype=np.uint64)])
    chosen = selector[start].astype(np.uint64)
    words = chosen << np.uint64(60)
    for i, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        own = chosen == i
        slots = padded[start[own][:, None] + np.arange(count)]
        words[own] |= np.bitwise_or.reduce(slots << (np.arange(count) * width).astype(np.uint64), axis=1)
    return words, start


def unpack_ranks(words: np.ndarray) -> np.ndarray:
    """The ranks of some words, with what was padded in the last one."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    ranks = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for i, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        own = selector == i
        places = (ends[own] - count)[:, None] + np.arange(count)
        shifts = (np.arange(count) * width).astype(np.uint64)
        ranks[places] = (words[own][:, None] >> shifts) & np.uint64((1 << width) - 1)
    return ranks


def write_segment(doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    """Segment of some documents' little-endian unsigned 32-bit ids."""
    ids = np.frombuffer(b"".join(texts), dtype="<u4")
    seen, times = np.unique(ids, return_counts=True)
    frequent = seen[np.argsort(-times, kind="stable")[:RANKS]]
    if len(seen) and seen[-1] >= TABLE_IDS:
        order = np.argsort(frequent)
        found = order[np.minimum(np.searchsorted(frequent, ids, sorter=order), len(frequent) - 1)]
        ranks = np.where(frequent[found] == ids, found + 1, 0)
    else:
        table = np.zeros(TABLE_IDS, dtype=np.int64)
        table[frequent] = np.arange(1, len(frequent) + 1)
        ranks = table[ids]
    words, start = pack_ranks(ranks)
    escaped, blocks = ids[ranks == 0], start[::BLOCK_WORDS]
    header = [MAGIC, len(doc_ids), len(ids), len(frequent), len(blocks), len(words), len(escaped)]
    named = np.array([d is not None for d in doc_ids], dtype=np.uint8)
    parts = (
        np.array(header, dtype="<i8"), np.array([d or 0 for d in doc_ids], dtype="<i8"), named,
        np.array([len(t) // 4 for t in texts], dtype="<i8"), frequent, blocks, words, escaped,
    )
    return b"".join(p.tobytes() for p in parts)


class Segment:
    """A segment of a file, read from ``at``; its ids are decoded on demand."""

    def __init__(self, data: bytes, at: int = 0):
        def part(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, dtype=kind, count=count, offset=at)
            at += found.nbytes
            return found

        magic, docs, self.size, frequent, blocks, words, escaped = part("<i8", 7).tolist()
        if magic != MAGIC:
            raise ValueError("this is no token id file")
        ids, named = part("<i8", docs), part("u1", docs)
        self.doc_ids = [i if n else None for i, n in zip(ids.tolist(), named.tolist())]
        self.lengths = part("<i8", docs)
        self.frequent, self.blocks = part("<u4", frequent), part("<i8", blocks)
        self.words, self.escaped = part("<u8", words), part("<u4", escaped)
        self.end = at + 1

    def ranks(self, first: int, last: int) -> np.ndarray:
        """Ranks ``first`` to ``last`` of the segment; only their blocks are decoded."""
        low, high = np.searchsorted(self.blocks, [first, max(first, last - 1)], side="right") - 1
        found = unpack_ranks(self.words[low * BLOCK_WORDS : (high + 1) * BLOCK_WORDS])
        return found[first - self.blocks[low] : last - self.blocks[low]]

    def ids(self) -> np.ndarray:
        """All token ids of the segment."""
        if not self.size:
            return np.zeros(0, dtype="<u4")
        ranks = self.ranks(0, self.size)
        ids = np.concatenate([np.zeros(1, dtype="<u4"), self.frequent])[ranks]
        ids[ranks == 0] = self.escaped
        return ids


def write_token_files(
    docs: DataFrame, tokenizer: Broadcast, end_id: int, doc_id: str = "doc_id", text: str = "text",
    segment_ids: int = SEGMENT_IDS, file_segments: int = FILE_SEGMENTS,
) -> str:
    """Write the token ids of all texts, in order of ``doc_id``; return the new folder.

    Every document ends in ``end_id``, so null and empty texts have that id
    alone. Rows without id come first; rows that share an id are ordered by
    their texts' hash. A task writes its range of documents to one or more files of
    ``file_segments`` segments, and begins a new segment after ``segment_ids`` ids.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(tokenizer)
        keys, texts, size = [], [], 0
        for part in (part for batch in batches for part in portions(batch, 1)):
            for key, ids in zip(part.column(0).to_pylist(), encoder.encode_column(part.column(1))):
                keys.append(key)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= segment_ids:
                    yield pa.RecordBatch.from_arrays([pa.array([write_segment(keys, texts)], pa.binary())], ["value"])
                    keys, texts, size = [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array([write_segment(keys, texts)], pa.binary())], ["value"])

    path = scratch_path(docs.sparkSession, "tokens")
    order = [F.col("doc_id"), F.xxhash64("text")]
    segments = (
        docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
        .mapInArrow(encode, "value binary")
    )
    segments.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", file_segments).text(path)
    return path


def file_order(file: str = "file") -> list[Column]:
    """Order in which files were written: by the number of the task, then of the file."""
    return [F.regexp_extract(file, pattern, 1).cast("int") for pattern in (r"^part-(\d+)", r"-c(\d+)[^-]*$")]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, file, place, start, ids`` of every document in a folder.

    ``file`` (see ``file_order``) and ``place`` (the document's number in its file)
    give the order of writing; ``start`` counts the ids before the document in its file.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, at, place, start = content.as_buffer(), 0, 0, 0
                while at < len(data):
                    segment = Segment(data, at)
                    ids, ends = segment.ids().tobytes(), 4 * np.cumsum(segment.lengths)
                    begins = ends - 4 * segment.lengths
                    count = len(ends)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(segment.doc_ids, pa.int64()), pa.array([name] * count),
                            pa.array(np.arange(place, place + count)), pa.array(start + begins // 4),
                            pa.array([ids[a:b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()),
                        ],
                        ["doc_id", "file", "place", "start", "ids"],
                    )
                    at, place, start = segment.end, place + count, start + segment.size

    files = spark.read.format("binaryFile").load(path).select(F.regexp_extract("path", "[^/]+$", 0), "content")
    return files.mapInArrow(decode, "doc_id bigint, file string, place bigint, start bigint, ids binary")
