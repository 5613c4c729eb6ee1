"""Passages that repeat across documents, found in suffix trees.

The suffixes of all texts are cut off after ``min_words`` words: deeper levels
of the tree would not change which words a repeat covers. Each suffix follows a
path of two edges, its first words and the rest, held as 64-bit hashes. Suffixes
are dealt over tasks by their path and sorted, so each task walks through its
own subtrees in order and holds no more than one node. A node at full depth
with suffixes of several documents is a repeat; neighbouring ones join to the
longest repeated passages.

Most suffixes occur once. Before the trees are built, a few anchors per text
(the smallest hash of every window's short word runs, so equal windows have
equal anchors) tell which windows can repeat at all. Passages that very many
documents share are thinned out before each shuffle: within a batch only the
first document still needs to meet the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.llm.words import find_words, gram_hashes, mix, portions, word_hashes

_ANCHOR_WORDS = 5


class _Windows:
    """Paths and anchors of all windows of ``size`` words of a batch of texts."""

    def __init__(self, texts: pa.Array, size: int):
        words = find_words(texts)
        hashes = word_hashes(words)
        count = max(0, len(hashes) - size + 1)
        short = min(_ANCHOR_WORDS, size)
        row = np.repeat(np.arange(len(texts)), np.diff(words.first))
        inside = row[:count] == row[size - 1 :] if count else np.zeros(0, dtype=bool)
        grams = gram_hashes(hashes, short)
        anchor = grams[:count].copy()
        for i in range(1, size - short + 1):
            np.minimum(anchor, grams[i : i + count], out=anchor)
        self.row = row[:count][inside]
        self.place = (np.arange(count) - words.first[row[:count]])[inside]
        self.anchor = anchor[inside]
        self.branch = grams[:count][inside]
        self.leaf = gram_hashes(mix(hashes), size)[inside]


def _first_of_each(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each row, the smallest document among the rows with its key."""
    order = np.lexsort((doc, key))
    ordered = key[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.empty(len(key), dtype=doc.dtype)
    first[order] = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]] if len(key) else doc
    return first


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], list(columns))


def _state(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """What a batch knows of each row: its key is ``_ALONE`` in one document, or
    shared, and the row is of the ``_FIRST`` document with it or a ``_LATER`` one."""
    first = _first_of_each(key, doc)
    later = doc > first
    shared = np.isin(key, key[later])
    return np.where(later, _LATER, np.where(shared, _FIRST, _ALONE)).astype(np.int8)


_ALONE, _FIRST, _LATER = 0, 1, 2


def _dealt(rows: DataFrame, *path: str) -> DataFrame:
    """Rows of equal paths together and in order; later ones, which need no more
    partners, are spread by document."""
    later = F.col("state") == _LATER
    keys = [F.when(later, F.xxhash64("doc_id", F.lit(i))).otherwise(F.col(c)) for i, c in enumerate(path)]
    return rows.repartition(*keys).sortWithinPartitions(*path, "doc_id")


def _anchors(docs: DataFrame, size: int) -> DataFrame:
    """``anchor, doc_id, state`` for the anchors of each text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in portions(b, 1)):
            windows = _Windows(part.column(1), size)
            new = np.ones(len(windows.row), dtype=bool)
            new[1:] = (windows.anchor[1:] != windows.anchor[:-1]) | (windows.row[1:] != windows.row[:-1])
            anchor, doc = windows.anchor[new], part.column(0).to_numpy()[windows.row[new]]
            yield _batch(anchor=anchor.view(np.int64), doc_id=doc, state=_state(anchor, doc))

    return docs.where("doc_id is not null").mapInArrow(find, "anchor bigint, doc_id bigint, state tinyint")


def _shared_anchors(anchors: DataFrame) -> DataFrame:
    """``doc_id, anchor`` of the anchors that more than one row has."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)]
        for batch in batches:
            anchor, doc, shared = (
                np.concatenate([before, batch.column(i).to_numpy()]) for i, before in enumerate(last)
            )
            shared = shared > _ALONE
            same = anchor[1:] == anchor[:-1]
            shared[1:] |= same
            shared[:-1] |= same
            last = [anchor[-1:], doc[-1:], shared[-1:]]
            yield _batch(doc_id=doc[:-1][shared[:-1]], anchor=anchor[:-1][shared[:-1]])
        yield _batch(doc_id=last[1][last[2]], anchor=last[0][last[2]])

    return _dealt(anchors, "anchor").mapInArrow(scan, "doc_id bigint, anchor bigint")


def _suffixes(docs: DataFrame, size: int) -> DataFrame:
    """``branch, leaf, doc_id, place, state`` of the suffixes that may repeat.

    ``docs`` holds ``doc_id, text, anchors``. ``place`` is the number of the
    suffix's first word, with a check sum of the text above it.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in portions(b, 1)):
            part = part.filter(pa.compute.is_valid(part.column(2)))
            windows = _Windows(part.column(1), size)
            anchors = part.column(2)
            owner = np.repeat(np.arange(len(part)), anchors.value_lengths().to_numpy().astype(np.int64))
            values = anchors.flatten().to_numpy().view(np.uint64)
            able = np.isin(_of_row(windows.anchor, windows.row), _of_row(values, owner))
            row, branch, leaf = windows.row[able], windows.branch[able], windows.leaf[able]
            doc = part.column(0).to_numpy()[row]
            yield _batch(
                branch=branch.view(np.int64), leaf=leaf.view(np.int64), doc_id=doc,
                place=windows.place[able] + (_checks(part.column(1))[row] << 32), state=_state(leaf ^ mix(branch), doc),
            )

    return docs.mapInArrow(find, "branch bigint, leaf bigint, doc_id bigint, place bigint, state tinyint")


def _of_row(value: np.ndarray, row: np.ndarray) -> np.ndarray:
    return mix(value + mix(row.astype(np.uint64)))


def _checks(texts: pa.Array) -> np.ndarray:
    return np.array([crc32((t or "").encode()) >> 1 for t in texts.to_pylist()], dtype=np.int64)


def _repeats(suffixes: DataFrame) -> DataFrame:
    """``doc_id, place`` of the suffixes whose node has an earlier document."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = None
        for batch in batches:
            branch, leaf, doc, place, state = (batch.column(i).to_numpy() for i in range(5))
            if not len(doc):
                continue
            new = np.ones(len(doc), dtype=bool)
            new[1:] = (branch[1:] != branch[:-1]) | (leaf[1:] != leaf[:-1])
            firsts = doc[new]
            if node and node[:2] == (branch[0], leaf[0]):
                firsts[0] = node[2]
            node = (branch[-1], leaf[-1], firsts[-1])
            later = (state == _LATER) | (doc > firsts[np.cumsum(new) - 1])
            yield _batch(doc_id=doc[later], place=place[later])

    return _dealt(suffixes, "branch", "leaf").mapInArrow(walk, "doc_id bigint, place bigint")


def drop_repeats(docs: DataFrame, min_words: int = 13, keep_layout: bool = True) -> DataFrame:
    """Cut passages out of texts that an earlier document has too.

    A word goes if it lies in a run of ``min_words`` consecutive words that also
    occurs in a document with a smaller ``doc_id``; all texts are judged as
    given. ``docs`` needs ``doc_id`` and ``text``; all its columns are kept.
    ``text`` becomes the remaining text, as it was laid out or, without
    ``keep_layout``, as words joined by one blank. ``n_words`` (before) and
    ``n_removed`` are added and replace columns of those names.

    Null texts have no words and stay null. Rows without id are returned
    unchanged and nothing is compared with them. Rows that share an id never
    count as earlier than each other.
    """
    docs = docs.drop("n_words", "n_removed")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", *others)
    texts = docs.select("doc_id", "text")
    copies = _copies(texts)
    hints = (
        _shared_anchors(_anchors(texts, min_words)).join(copies.where("only_copies"), "doc_id", "left_anti")
        .groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    )
    suffixes = _suffixes(docs.join(hints, "doc_id", "left").select("doc_id", "text", "anchors", *others), min_words)
    places = (
        _repeats(suffixes).union(copies.select("doc_id", F.explode("marks")))
        .groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    )
    schema = T.StructType(
        [*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in portions(b, 1)):
            found = [
                _cut(text, places, min_words, keep_layout)
                for text, places in zip(part.column(1).to_pylist(), part.column(part.num_columns - 1))
            ]
            kept, total, removed = zip(*found)
            columns = part.columns[:-1]
            columns[1] = pa.array(kept, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64())], schema.names
            )

    return docs.join(places, "doc_id", "left").mapInArrow(cut, schema)


def _copies(texts: DataFrame) -> DataFrame:
    """``doc_id, only_copies, marks`` of texts that an earlier document has whole.

    Rows may share an id: ``marks`` holds a negative number for the check sum of
    each such text, ``only_copies`` tells whether the id has no other text.
    """
    mark = -1 - F.shiftright(F.crc32(F.col("text").cast("binary")), 1)
    marks = texts.where("doc_id is not null").select("doc_id", F.md5("text").alias("digest"), mark.alias("mark"))
    first = marks.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    later = F.col("doc_id") > F.col("first_id")
    found = marks.join(first, "digest").groupBy("doc_id").agg(
        F.min(later).alias("only_copies"), F.collect_set(F.when(later, F.col("mark"))).alias("marks")
    )
    return found.where(F.size("marks") > 0)


def _cut(text: str | None, places: pa.Scalar, size: int, keep_layout: bool) -> tuple[str | None, int, int]:
    if text is None:
        return None, 0, 0
    data = text.encode()
    words = data.split()
    starts = np.zeros(0, dtype=np.int64)
    if places.is_valid:
        starts = places.values.to_numpy()
        check = crc32(data) >> 1
        if (starts == -1 - check).any():
            starts = np.arange(len(words) - size + 1)
        else:
            starts = starts[starts >> 32 == check] & 0xFFFFFFFF
    if keep_layout and not len(starts):
        return text, len(words), 0
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    gone = np.cumsum(steps[:-1]) > 0
    if not keep_layout:
        kept = b" ".join(w for w, out in zip(words, gone.tolist()) if not out)
        return kept.decode(), len(words), int(gone.sum())
    begins = find_words(pa.array([text])).start
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    bounds = np.append(begins, len(data))[edges].tolist()
    parts = [data[a:b] for a, b in zip([0, *bounds[1::2]], [*bounds[::2], len(data)])]
    return b"".join(parts).decode(), len(words), int(gone.sum())
