"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so a text's tokens are two ascending lists
of end offsets. Where both lists hold an offset, the text can be cut for both at
once; the tokens between two such cuts form a group. Most groups are one token
against one. ``align`` finds these stretches by comparing the two lists at the
current difference of their indexes: it doubles the compared length while all
ends agree and halves it after the first mismatch. Only the irregular groups in
between are walked token by token, after which the difference has changed.

Two tokens are linked where their bytes overlap. The corpus-wide number of links
of each pair of ids tells how well the pair translates one vocabulary into the
other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.storage import written
from forecourt.llm.words import portions

#: How byte-level vocabularies split a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pairs of ids that are sent to every executor at most (about 64 MB); a larger
#: table of pairs is joined by a shuffle.
BROADCAST_PAIRS = 2_000_000


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Index ranges ``i, i2, j, j2`` between common ends, in order.

    Takes ascending int32 end offsets with the same last value. A range whose
    first ends agree is a stretch of one-to-one groups; any other range is one
    irregular group, in which only the last ends agree.
    """
    bytes_a, bytes_b = ends_a.tobytes(), ends_b.tobytes()
    list_a, list_b = ends_a.tolist(), ends_b.tolist()
    size_a, i, shift = len(list_a), 0, 0
    while i < size_a:
        j = i + shift
        if list_a[i] == list_b[j]:
            limit = min(size_a - i, len(list_b) - j)
            known, tried = 1, 2
            while tried <= limit and bytes_a[4 * i : 4 * (i + tried)] == bytes_b[4 * j : 4 * (j + tried)]:
                known, tried = tried, 2 * tried
            tried = min(tried, limit + 1)
            while tried - known > 1:
                middle = (known + tried) // 2
                if bytes_a[4 * (i + known) : 4 * (i + middle)] == bytes_b[4 * (j + known) : 4 * (j + middle)]:
                    known = middle
                else:
                    tried = middle
            yield i, i + known, j, j + known
            i += known
        else:
            first, first_b = i, j
            while list_a[i] != list_b[j]:
                if list_a[i] < list_b[j]:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
            yield first, i, first_b, j
            shift = j - i


def overlaps(i: int, i2: int, j: int, j2: int, ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """Indexes of the overlapping tokens of one irregular group."""
    links_a, links_b = [i], [j]
    while i < i2 - 1 or j < j2 - 1:
        if ends_a[i] < ends_b[j]:
            i += 1
        else:
            j += 1
        links_a.append(i)
        links_b.append(j)
    return links_a, links_b


class TokenizerPair:
    """A byte-level BPE (a tokenizers JSON file) and a sentencepiece model."""

    def __init__(self, byte_level: str, pieces: bytes):
        model = json.loads(byte_level)["model"]
        tokens = {_token_bytes(token): number for token, number in model["vocab"].items() if _is_byte_level(token)}
        merged = [_token_bytes("".join(m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
        order = [tokens[token] for token in merged]
        if order != sorted(order):
            raise ValueError("the ids of the byte-level vocabulary are not in the order of its merges")
        special = {t["id"] for t in json.loads(byte_level).get("added_tokens", [])}
        ranks = {token: number for token, number in tokens.items() if number not in special}
        self.encode_a = tiktoken.Encoding(
            "byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.lengths_a = np.zeros(max(ranks.values()) + 1, dtype=np.int32)
        for token, number in ranks.items():
            self.lengths_a[number] = len(token)
        processor = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.encode_b = processor.encode
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if processor.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in enumerate(map(processor.id_to_piece, range(processor.get_piece_size())))
        ]
        self.lengths_b = np.array([len(b) for b in self.bytes_b], dtype=np.int32)
        self.text_a = [str(i) for i in range(len(self.lengths_a))]
        self.text_b = [str(i) for i in range(len(self.lengths_b))]
        self.bar_a = [text + "|" for text in self.text_a]

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a blank and the text by both; none if the second one alters the text."""
        if not text:
            return [], []
        second = self.encode_b(text)
        spaced = " " + text
        if b"".join(map(self.bytes_b.__getitem__, second)) != spaced.encode():
            return [], []
        return self.encode_a(spaced), second

    def aligned(self, text: str) -> tuple[int, int, int, str, np.ndarray]:
        """Number of tokens of both, number and text of the groups, and the linked
        ids, one array element ``a * size of vocabulary b + b`` for each link."""
        a, b = self.tokens(text)
        if not a:
            return 0, 0, 0, "", np.zeros(0, dtype=np.int64)
        ids_a, ids_b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        ends_a = np.cumsum(self.lengths_a[ids_a], dtype=np.int32)
        ends_b = np.cumsum(self.lengths_b[ids_b], dtype=np.int32)
        list_a, list_b = ends_a.tolist(), ends_b.tolist()
        bars, words = list(map(self.bar_a.__getitem__, a)), list(map(self.text_b.__getitem__, b))
        groups: list[str] = []
        links_a: list[int] = []
        links_b: list[int] = []
        for i, i2, j, j2 in align(ends_a, ends_b):
            if list_a[i] == list_b[j]:
                groups += map(add, bars[i:i2], words[j:j2])
                links_a += range(i, i2)
                links_b += range(j, j2)
            else:
                groups.append(",".join(map(self.text_a.__getitem__, a[i:i2])) + "|" + ",".join(words[j:j2]))
                more_a, more_b = overlaps(i, i2, j, j2, list_a, list_b)
                links_a += more_a
                links_b += more_b
        return len(a), len(b), len(groups), ";".join(groups), ids_a[links_a] * len(self.text_b) + ids_b[links_b]


def _is_byte_level(token: str) -> bool:
    return all(character in _byte_characters() for character in token)


def _token_bytes(token: str) -> bytes:
    return bytes(map(_byte_characters().__getitem__, token))


@cache
def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable
    bytes stand for themselves, the others for the characters from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


_PAIRS: dict[int, TokenizerPair] = {}


def _shared(files: Broadcast) -> TokenizerPair:
    """One pair of tokenizers per worker process."""
    key = hash(files.value)
    if key not in _PAIRS:
        _PAIRS[key] = TokenizerPair(*files.value)
    return _PAIRS[key]


def share_tokenizers(spark: SparkSession, byte_level_path: str, pieces_path: str) -> Broadcast:
    """Send both tokenizers' files (a few MB, whatever the corpus) to the executors."""
    with open(byte_level_path, encoding="utf-8") as first, open(pieces_path, "rb") as second:
        return spark.sparkContext.broadcast((first.read(), second.read()))


_ROW = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups", pa.string()),
    ("pairs", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int32())]))),
])
ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,"
    " pairs array<struct<a int, b int, links int>>"
)


def align_tokens(docs: DataFrame, files: Broadcast, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Both tokenizers' tokens of each text, cut into groups and linked.

    ``groups`` lists the ids of each group (``a1,a2|b1;a3|b2``), ``pairs`` the
    linked ids with their number of links in the text. Null and empty texts, and
    texts that the second tokenizer doesn't give back unchanged, have no tokens:
    all numbers are 0 and ``groups`` is empty. Repeated rows give repeated rows;
    other columns are left out, so their names don't matter.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _shared(files)
        size = len(pair.text_b)
        for batch in batches:
            for part in portions(batch, 1, 1 << 20):
                found = [pair.aligned(value or "") for value in part.column(1).to_pylist()]
                distinct = [np.unique(row[4], return_counts=True) for row in found]
                codes = np.concatenate([codes for codes, _ in distinct])
                counts = np.concatenate([counts for _, counts in distinct])
                pairs = pa.StructArray.from_arrays(
                    [pa.array((codes // size).astype(np.int32)), pa.array((codes % size).astype(np.int32)),
                     pa.array(counts.astype(np.int32))], ["a", "b", "links"],
                )
                offsets = np.cumsum([0, *(len(codes) for codes, _ in distinct)]).astype(np.int32)
                numbers = [pa.array([row[i] for row in found], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *numbers, pa.array([len(row[4]) for row in found], pa.int64()),
                     pa.array([row[3] for row in found], pa.string()), pa.ListArray.from_arrays(offsets, pairs)],
                    schema=_ROW,
                )

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(aligned, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Corpus-wide links of each pair of ids (``a, b, count``), and whether no other
    ``a`` has more links with the same ``b`` (``best``)."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("links").alias("count"))
    counts = written(counts, "token-pairs")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def link_scores(aligned: DataFrame) -> DataFrame:
    """Each text's links, held against the whole corpus.

    Adds ``n_best``, the links whose pair is the most frequent one of its second
    id (ties count), and ``count_sum``, the sum of the links' corpus-wide counts.
    The rows are written to the shared folder first, so long columns that
    aren't needed (``groups``) are better left out before.
    """
    rows = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "token-links")
    counts = pair_counts(rows)
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    scores = (
        rows.select("_row", F.inline("pairs")).join(counts, ["a", "b"]).groupBy("_row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
            F.sum(F.col("links") * F.col("count")).alias("count_sum"),
        )
    )
    return rows.drop("pairs").join(scores, "_row", "left").drop("_row").na.fill(0, ["n_best", "count_sum"])


def groups_digest() -> F.Column:
    """Digest of the groups; empty for a text without tokens."""
    return F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
