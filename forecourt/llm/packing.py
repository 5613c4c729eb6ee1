"""Token pieces of documents and their packing into fixed-size sequences.

Packing follows best-two-fit. A sequence is filled greedily with the longest
piece that still fits. Then its shortest piece is taken out again if two
unpacked pieces together fill the larger gap more tightly.

Pieces are dealt out evenly over tasks of about ``group_rows`` pieces, whatever
their ids, and each task packs its own. A task leaves at most one sequence
partly empty for want of pieces, so the number of sequences stays near the
least possible at every size, and no task holds more than its share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.llm.tokens import Encoder


def token_pieces(
    docs: DataFrame, tokenizer: Broadcast, max_tokens: int, end_id: int,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Token ids of every document, cut into pieces of ``max_tokens`` ids.

    Returns ``doc_id, piece, start, length, ids``: pieces count from 0,
    ``start`` is the number of the document's ids before the piece, ``ids`` are
    little-endian unsigned 32-bit integers. Each document ends in ``end_id``; a
    null or empty text gives that id alone. Repeated rows give repeated pieces.
    """
    end, width = end_id.to_bytes(4, "little"), 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(tokenizer)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                rows: list[tuple] = []
                for key, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encoder.encode(value or "") + end
                    rows += [
                        (key, at // width, at // 4, len(ids[at : at + width]) // 4, ids[at : at + width])
                        for at in range(0, len(ids), width)
                    ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), _PIECE_TYPES)],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())


def pack_sequences(
    pieces: DataFrame, capacity: int, length: str = "length", group_rows: int = 25_000
) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset`` (the place of the piece's first token,
    gapless from 0) to the given columns; columns of those names are replaced.
    ``pieces`` is read twice, once to count it, so it should be stored or cheap.
    A null length counts as 0; a piece over the capacity is an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        lengths = np.concatenate(
            [b.column(b.schema.get_field_index(length)).fill_null(0).to_numpy(zero_copy_only=False) for b in held]
        )
        sequence, offset = best_two_fit(lengths.tolist(), capacity)
        sequence += TaskContext.get().partitionId() << 32
        at = 0
        for batch in held:
            end = at + len(batch)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence[at:end]), pa.array(offset[at:end])], schema.names
            )
            at = end

    groups = max(1, math.ceil(pieces.count() / group_rows))
    return pieces.repartition(groups).mapInArrow(pack, schema)


def best_two_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    The lengths still to be packed are kept as the bits of one integer, and
    mirrored in a second one, so that the longest piece that fits, and whether
    two pieces add up to a given gap, are single operations on integers.
    """
    if lengths and max(lengths) > capacity:
        raise ValueError(f"a piece of {max(lengths)} tokens is longer than a sequence of {capacity}")
    waiting: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        waiting.setdefault(n, []).append(i)
    present = sum(1 << n for n in waiting)
    mirrored = sum(1 << (capacity - n) for n in waiting)

    def take(n: int) -> int:
        nonlocal present, mirrored
        piece = waiting[n].pop()
        if not waiting[n]:
            present ^= 1 << n
            mirrored ^= 1 << (capacity - n)
        return piece

    def put_back(piece: int) -> None:
        nonlocal present, mirrored
        n = lengths[piece]
        waiting[n].append(piece)
        present |= 1 << n
        mirrored |= 1 << (capacity - n)

    def two_for(gap: int, least: int) -> tuple[int, int] | None:
        """Waiting lengths with the largest sum from ``least`` to ``gap``."""
        for total in range(gap, least - 1, -1):
            sums = (present << (capacity - total)) & mirrored
            while sums:
                first = sums.bit_length() - 1 - (capacity - total)
                if 2 * first < total:
                    break
                if 2 * first != total or len(waiting[first]) > 1:
                    return first, total - first
                sums ^= 1 << (first + capacity - total)
        return None

    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    number = 0
    while present:
        inside, gap = [], capacity
        while fits := present & ((2 << gap) - 1):
            n = fits.bit_length() - 1
            inside.append(take(n))
            gap -= n
        shortest = lengths[inside[-1]]
        if gap and present and (pair := two_for(gap + shortest, shortest + 1)):
            taken = [take(n) for n in pair]
            put_back(inside.pop())
            inside += taken
        at = 0
        for piece in inside:
            sequence[piece], offset[piece] = number, at
            at += lengths[piece]
        number += 1
    return sequence, offset
