"""SimHash fingerprints of texts and groups of near-duplicate documents.

Fingerprints are linked when they differ in at most ``max_bits`` bits. They are
split into ``max_bits + 3`` blocks: two that close agree on at least three
whole blocks, so fingerprints meet under every choice of three blocks (about 32
bits with the default) and their distance is then verified. Equal texts share a
fingerprint and are linked through it, so a group of copies costs one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forecourt.llm.components import connected_components
from forecourt.llm.storage import stored

_SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    A to Z are lower-cased. Repeated shingles count each time. A text of fewer
    words than a shingle has one shingle, all its words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.array([xxh64_intdigest(s, _SEED) for s in shingles], dtype=">u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of every row, the fingerprint as a signed bigint."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(
        add, "doc_id bigint, fingerprint bigint"
    )


def block_masks(max_bits: int) -> list[int]:
    """Signed masks of every choice of three out of ``max_bits + 3`` blocks."""
    edges = np.linspace(0, 64, max_bits + 4).round().astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct fingerprints in its only column. Where many are
    close to each other, the links span the same groups as all close pairs
    would, with fewer links than fingerprints in each block.
    """
    (name,) = prints.columns
    keyed = F.explode(
        F.array(*(F.struct(F.lit(i).alias("choice"), F.col(name).bitwiseAND(F.lit(m)).alias("shared"))
                  for i, m in enumerate(block_masks(max_bits))))
    )
    blocks = prints.select(F.col(name).alias("print"), keyed.alias("block")).select("block.*", "print")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches):
            a, b = _span(group, max_bits)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (
        blocks.repartition("choice", "shared").sortWithinPartitions("choice", "shared")
        .mapInArrow(verify, "a bigint, b bigint").distinct()
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Fingerprints that share a block, from rows sorted by block; single ones are left out."""
    held: list[np.ndarray] = []
    last = None
    for batch in batches:
        choice, shared, prints = (batch.column(i).to_numpy() for i in range(3))
        if not len(prints):
            continue
        cuts = np.flatnonzero((choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])) + 1
        edges = [0, *cuts.tolist(), len(prints)]
        if last != (choice[0], shared[0]) and held:
            yield from _joined(held)
            held = []
        sizes = np.diff(edges)
        held.append(prints[: edges[1]])
        if len(sizes) > 1:
            yield from _joined(held)
            for i in np.flatnonzero(sizes[1:-1] > 1) + 1:
                yield prints[edges[i] : edges[i + 1]].view(np.uint64)
            held = [prints[edges[-2] :]]
        last = (choice[-1], shared[-1])
    yield from _joined(held)


def _joined(held: list[np.ndarray]) -> Iterator[np.ndarray]:
    if sum(map(len, held)) > 1:
        yield np.concatenate(held).view(np.uint64)


def _span(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from the fingerprints reached so far to those not reached yet."""
    starts, ends = [], []
    waiting = prints
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            here = reached.pop()
            near = np.bitwise_count(waiting ^ here) <= max_bits
            if near.any():
                found = waiting[near]
                starts.append(np.full(len(found), here))
                ends.append(found)
                reached += found.tolist()
                reached = [np.uint64(x) for x in reached]
                waiting = waiting[~near]
    none = np.zeros(0, dtype=np.uint64)
    return np.concatenate([none, *starts]), np.concatenate([none, *ends])


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    Documents belong together when a chain of fingerprints, each within
    ``max_bits`` of the next, connects them; the group is named by its smallest
    ``doc_id``. Null, empty and blank texts have fingerprint 0 and are linked
    like others. Rows without id get a group but never name one, unless no row
    of the group has an id. Repeated rows are each returned.
    """
    marked = stored(fingerprints(docs, shingle_words, doc_id, text))
    first = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_links(first.select("fingerprint"), max_bits))
    named = first.join(groups, first["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(names, "component").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
