"""Repair of conversation structure with the fewest edits.

A repaired conversation is empty, or user and assistant take turns in it, from a
user's turn to an assistant's, with at most one system turn before. The cheapest
edits are found over a small automaton: for each of its states one number says
what the rest of the conversation costs from there. The numbers of two
neighbouring places differ by a bounded amount, so once their least is taken
away, only a few different vectors exist. For each of them and each sequence of
``BLOCK`` turns the vector before the block is computed once and kept in a table.
Conversations are then read block by block, from their end, with one lookup for
each. Blocks are expanded turn by turn only to write down the edits, from the
first block on, each from the vector behind it: so among equally cheap edits the
first in alphabetical order are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.storage import stored

BLOCK = 4
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1

# States: nothing yet, after a system turn, after a user's, after an assistant's.
# The next user's or assistant's turn that each of them allows, and its state.
_FOLLOWS = ((2, "user"), (2, "user"), (3, "assistant"), (2, "user"))
_AFTER_SYSTEM = 1
# At the end, a conversation may be empty or end with an assistant's turn.
_AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

# Kinds of turns: '0' has to be deleted; the others are numbered by the role's
# initial and by whether the text is truncated.
_INITIALS = "sua"
_KINDS = 1 + 2 * (len(_INITIALS) + 1)


def _kept_state(state: int, initial: str) -> int | None:
    if initial == "s":
        return _AFTER_SYSTEM if state == 0 else None
    following, role = _FOLLOWS[state]
    return following if initial == role[0] else None


def _options(behind: tuple[int, ...], state: int, kind: int) -> Iterator[tuple[int, str, int]]:
    """Costs, letter and next state of the edits that use up a turn, in order of letters."""
    yield behind[state] + DELETE_COST, DELETE, state
    if kind:
        role, truncated = divmod(kind - 1, 2)
        kept = _kept_state(state, _INITIALS[role : role + 1])
        if kept is not None:
            yield behind[kept] + truncated * TRUNCATED_COST, KEEP, kept
        following = _FOLLOWS[state][0]
        yield behind[following] + REROLE_COST + truncated * TRUNCATED_COST, REROLE, following


def costs_before(behind: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Least costs from each state in front of a turn, given those behind it."""
    costs = [min(option[0] for option in _options(behind, state, kind)) for state in range(len(_FOLLOWS))]
    for _ in _FOLLOWS:
        costs = [min(c, INSERT_COST + costs[following]) for c, (following, _) in zip(costs, _FOLLOWS)]
    return tuple(costs)


class BlockTables:
    """Vectors of costs, and what blocks of up to ``BLOCK`` turns make of them."""

    def __init__(self) -> None:
        self.vectors: list[tuple[int, ...]] = [_AT_END]
        numbers = {_AT_END: 0}
        steps: list[list[tuple[int, int]]] = []
        for vector in self.vectors:
            steps.append([])
            for kind in range(_KINDS):
                costs = costs_before(vector, kind)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in numbers:
                    numbers[costs] = len(self.vectors)
                    self.vectors.append(costs)
                steps[-1].append((numbers[costs], least))
        following, added = np.moveaxis(np.array(steps), 2, 0)
        # tables[n][vector behind, code of n kinds] gives the vector before and the added costs.
        empty = np.arange(len(self.vectors))[:, None]
        tables = [(empty, np.zeros_like(empty))]
        for _ in range(BLOCK):
            vector, costs = tables[-1]
            # The new turn stands before the others: it is the highest digit of the code.
            before = following[vector].transpose(0, 2, 1).reshape(len(self.vectors), -1)
            more = (added[vector] + costs[:, :, None]).transpose(0, 2, 1).reshape(len(self.vectors), -1)
            tables.append((before, more))
        self.tables = [(vector.tolist(), costs.tolist()) for vector, costs in tables]


@cache
def _tables() -> BlockTables:
    return BlockTables()


@lru_cache(maxsize=200_000)
def _expand(block: str, vector: int, state: int) -> tuple[str, int]:
    """Letters of a block's edits and the state behind it."""
    behind = [_tables().vectors[vector]]
    for kind in reversed(block):
        behind.append(costs_before(behind[-1], int(kind)))
    letters = ""
    for kind in block:
        costs = behind.pop()
        while True:
            left, following = costs[state], _FOLLOWS[state][0]
            options = list(_options(behind[-1], state, int(kind)))
            options.insert(1, (costs[following] + INSERT_COST, INSERT, following))
            _, letter, state = next(option for option in options if option[0] == left)
            letters += letter
            if letter != INSERT:
                break
    return letters, state


def cheapest_edits(kinds: str) -> tuple[int, str]:
    """Costs and letters of the cheapest edits of a conversation, given the kind of
    each turn as a digit."""
    tables, vector, total = _tables().tables, 0, 0
    starts = range(0, len(kinds), BLOCK)
    behind = bytearray()
    for at in reversed(starts):
        block = kinds[at : at + BLOCK]
        behind.append(vector)
        before, costs = tables[len(block)]
        code = int(block, _KINDS)
        total += costs[vector][code]
        vector = before[vector][code]
    total += _tables().vectors[vector][0]
    state, letters = 0, []
    for at in starts:
        part, state = _expand(kinds[at : at + BLOCK], behind.pop(), state)
        letters.append(part)
    while _AT_END[state]:
        letters.append(INSERT)
        state = _FOLLOWS[state][0]
    return total, "".join(letters)


#: Turns in order. Different turns with one number are ordered by check sums.
_ORDER = ("_conversation", "_listed", "_turn", "_key", "_key2")


def _keyed(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select(
        F.col("conv_id").alias("_conversation"), F.lit(1).alias("_listed"), F.col("turn").alias("_turn"),
        F.xxhash64(role, text).alias("_key"), F.xxhash64(text, F.lit(0), role).alias("_key2"),
        role.alias("_role"), text.alias("_text"),
    )


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest edits of each conversation.

    ``turns`` has ``conv_id, turn, role, text`` (null role or text: a blank).
    Turns are taken in the order of ``turn``, nulls first. A turn's first fault
    counts: ``blank`` (no word), ``duplicate`` (role and text seen earlier) or
    ``truncated`` (doesn't end with ``.``, ``!`` or ``?``). ``illegal`` counts
    neighbours whose roles don't follow each other, ``gaps`` the missing numbers.
    Blank turns and duplicates are always deleted. ``audit`` has one letter for
    each edit: K(eep), R(erole), D(elete), I(nsert); ``cost`` is what they cost.

    ``conversations`` (``conv_id``) names conversations that are listed even if
    they have no turns: their numbers are 0 and ``audit`` is empty. A null
    ``conv_id`` is a conversation of its own; other columns are left out.

    A conversation is read as a stream by one task, which keeps one character for
    each turn, as ``audit`` does.
    """
    blanks = F.lit(" \t\n\x0b\f\r")
    words = F.rtrim("_text", blanks)
    initial = F.position(F.left("_role", F.lit(1)), F.lit(_INITIALS))
    keyed = _keyed(turns).select(
        *_ORDER, (words == "").alias("_blank"), (~F.right(words, F.lit(1)).isin(".", "!", "?")).alias("_truncated"),
        F.when(F.left("_role", F.lit(1)) == "", 0).otherwise(initial).cast("int").alias("_initial"),
    )
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").alias("_conversation"), F.lit(0).alias("_listed")).distinct()
        keyed = keyed.unionByName(listed, allowMissingColumns=True)
    same = Window.partitionBy("_conversation", "_listed", "_key", "_key2").orderBy(F.col("_turn").asc_nulls_first())
    ordered = (
        keyed.repartition("_conversation").withColumn("_again", F.row_number().over(same) > 1)
        .sortWithinPartitions(*_ORDER, "_again")
        .select("_conversation", "_listed", "_turn", "_blank", "_again", "_truncated", "_initial")
    )
    kind = dict(turns.dtypes)["conv_id"]
    return ordered.mapInArrow(
        _planned,
        f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,"
        " cost bigint, audit string",
    )


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    legal = {(1, 2), (2, 3), (3, 2)}  # system user, user assistant, assistant user
    current, kinds = None, bytearray()
    counts = dict.fromkeys(names[:5], 0)
    first = last = initial = None

    def finished() -> tuple:
        cost, audit = cheapest_edits(kinds.decode())
        gaps = 0 if last is None else last - first + 1 - counts["gaps"]
        return (current[0], gaps, *(counts[n] for n in names[1:5]), cost, audit)

    def packed(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * 6, pa.string()]
        return pa.RecordBatch.from_arrays(
            [pa.array(values, t) for values, t in zip(zip(*rows), types)], ["conv_id", *names]
        )

    kind = None
    for batch in batches:
        rows, kind = [], batch.column(0).type
        for key, listed, turn, blank, again, truncated, role in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current[0] != key:
                if current is not None:
                    rows.append(finished())
                current, kinds, counts = (key,), bytearray(), dict.fromkeys(names[:5], 0)
                first = last = initial = None
            if not listed:
                continue
            if turn is not None and turn != last:
                first = turn if first is None else first
                last = turn
                counts["gaps"] += 1  # distinct numbers so far
            if initial is not None and (initial, role) not in legal:
                counts["illegal"] += 1
            initial = role
            if blank or again:
                counts["blank" if blank else "duplicate"] += 1
                kinds += b"0"
            else:
                counts["truncated"] += truncated
                kinds += b"%d" % (1 + 2 * ((role - 1) % 4) + truncated)
        if rows:
            yield packed(rows, kind)
    if current is not None:
        yield packed([finished()], kind)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Conversations after their edits: ``conv_id, place, role, text``.

    ``plans`` is what ``plan_repairs`` returns for the same ``turns``. Places
    count from 0. The turns of a conversation lie next to each other and in
    order within one partition; one task reads them as a stream, whatever their
    number. Conversations that end up without turns have no rows.
    """
    kind = dict(turns.dtypes)["conv_id"]
    audits = plans.select(
        F.col("conv_id").alias("_conversation"), F.lit(0).alias("_listed"), F.col("audit").alias("_text")
    )
    both = _keyed(turns).unionByName(audits, allowMissingColumns=True).repartition("_conversation")
    return both.sortWithinPartitions(*_ORDER).select("_conversation", "_listed", "_role", "_text").mapInArrow(
        _repaired, f"conv_id {kind}, place bigint, role string, text string"
    )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, audit, at, place, state = None, "", 0, 0, 0
    for batch in batches:
        rows: list[tuple] = []

        def inserted() -> None:
            nonlocal at, place, state
            while at < len(audit) and audit[at] == INSERT:
                state, role = _FOLLOWS[state]
                rows.append((key, place, role, ""))
                at, place = at + 1, place + 1

        for key, listed, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not listed:
                audit, at, place, state = text, 0, 0, 0
                inserted()
                continue
            letter, at = audit[at], at + 1
            if letter != DELETE:
                following, other = _FOLLOWS[state]
                if letter == REROLE:
                    role = other
                state = _AFTER_SYSTEM if letter == KEEP and role[:1] == "s" else following
                rows.append((key, place, role, text))
                place += 1
            inserted()
        if rows:
            types = (batch.column(0).type, pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, t) for values, t in zip(zip(*rows), types)], ["conv_id", "place", "role", "text"]
            )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines (``conv_id, sha256``).

    Takes ``repaired_turns`` as it comes, with each conversation's turns in order.
    """
    kind = dict(repaired.dtypes)["conv_id"]
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(_digested, f"conv_id {kind}, sha256 string")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    key, digest, kind = None, None, None

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        keys, digests = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())], ["conv_id", "sha256"])

    for batch in batches:
        rows, kind = [], batch.column(0).type
        for conversation, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                if digest:
                    rows.append((key, digest.hexdigest()))
                key, digest = conversation, sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if rows:
            yield packed(rows)
    if digest:
        yield packed([(key, digest.hexdigest())])


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What ``plan_repairs`` returns, with a digest of each repaired conversation
    (``repaired_sha256``; that of an empty text for one without turns)."""
    plans = stored(plan_repairs(turns, conversations))
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "_conversation")
    return plans.join(digests, plans["conv_id"].eqNullSafe(digests["_conversation"]), "left").select(
        *plans.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
