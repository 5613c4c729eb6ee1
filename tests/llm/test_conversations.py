from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from forecourt.llm.conversations import cheapest_edits, plan_repairs, repair_digests, repaired_turns

TURNS = "conv_id bigint, turn bigint, role string, text string, place string, _key int"


def search(kinds: str) -> tuple[int, str]:
    """Least cost, then first letters, over all edits, one turn at a time."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(at: int, last: str, inserted: int):
        found = [(0, "")] if at == len(kinds) and last in ("", "a") else []
        if inserted < 3:
            found += [add(best(at, r, inserted + 1), 2, "I") for r in follows[last] if r != "s"]
        if at < len(kinds):
            found.append(add(best(at + 1, last, 0), 3, "D"))
            if kinds[at] != "0":
                role, late = divmod(int(kinds[at]) - 1, 2)
                for r in follows[last]:
                    if r == "suax"[role]:
                        found.append(add(best(at + 1, r, 0), late, "K"))
                    if r != "s":
                        found.append(add(best(at + 1, r, 0), 2 + late, "R"))
        return min(found, default=(10**9, ""))

    def add(rest, cost, letter):
        return rest[0] + cost, letter + rest[1]

    return best(0, "", 0)


@pytest.mark.parametrize("seed", range(8))
def test_edits_equal_exhaustive_search(seed):
    pick = random.Random(seed)
    for _ in range(150):
        kinds = "".join(pick.choice("012345678" if seed % 2 else "0355556") for _ in range(pick.randint(0, 14)))
        assert cheapest_edits(kinds) == search(kinds)


def test_faults_and_repaired_turns(spark, workers_find_package):
    # Made-up chat turns with every fault.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 3, "user", "A question"), (2, 3, "user", "A question"), (2, 5, "assistant", " \n"), (2, 9, "user", "Yes."),
        (3, None, "assistant", "No."), (3, None, None, None), (4, 1, "tool", "Result."), (None, 1, "user", "Who?"),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS).repartition(3)
    more = spark.createDataFrame([(i,) for i in (1, 1, 5, None)], "conv_id bigint")
    found = {r.conv_id: tuple(r)[1:] for r in plan_repairs(turns, more).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 1, 1, 1, 1, 9, "KDDR"), 3: (0, 1, 0, 0, 1, 5, found[3][6]),
        4: (0, 0, 0, 0, 0, 3, "D"), 5: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    assert found[3][6] in ("DIK", "IKD")  # both turns have no number
    plans = plan_repairs(turns, more)
    repaired = {}
    for r in repaired_turns(turns, plans).collect():
        repaired.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert repaired[2] == [(0, "user", "A question"), (1, "assistant", "Yes.")]
    assert repaired[None] == [(0, "user", "Who?"), (1, "assistant", "")]
    assert 4 not in repaired
    digests = {r.conv_id: r.repaired_sha256 for r in repair_digests(turns, more).collect()}
    for key in found:
        text = "\n".join(f"{role}:{text}" for _, role, text in repaired.get(key, []))
        assert digests[key] == hashlib.sha256(text.encode()).hexdigest()


def test_one_long_conversation(spark, workers_find_package):
    turns = spark.range(40_001).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text"
    )
    (row,) = repair_digests(turns).collect()
    assert (row.cost, row.audit) == (2, "K" * 40_001 + "I")


def test_no_turns(spark, workers_find_package):
    turns = spark.createDataFrame([], TURNS)
    assert repair_digests(turns).collect() == []
