from __future__ import annotations

import random
from collections import Counter, defaultdict

from forecourt.llm.mixing import mix_sources

SCHEMA = "doc_id bigint, text string, source string, number string, size string, copies string"


def mixed(spark, rows, weights=(5, 2, 1), share=1.5):
    frame = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)
    return mix_sources(frame, weights, share, 2)


def targets(sizes, weights=(5, 2, 1), share=1.5):
    """Targets by pouring out the total again and again until nothing is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    given, left = dict.fromkeys(order, 0.0), share * sum(sizes.values())
    while left > 1e-9:
        open_ones = [s for s in order if given[s] < 2 * sizes[s] - 1e-12]
        level = min(
            left / sum(weight[s] for s in open_ones), min((2 * sizes[s] - given[s]) / weight[s] for s in open_ones)
        )
        for s in open_ones:
            given[s] += weight[s] * level
            left -= weight[s] * level
    return given


def test_sources_come_near_their_targets(spark, workers_find_package):
    pick = random.Random(3)
    # Made-up sources: one holds a third of all rows, one has a single very long text.
    rows = [(i, "w " * pick.randint(0, 60), pick.choice(["hot", "hot", "a", "b", "é", None])) for i in range(900)]
    rows += [(1000, "w\n" * 9000, "long"), (1001, None, "void"), (1002, " \t ", "void"), (None, "one two", "a")]
    rows += [(5007, "w " * 11, "b")] * 5
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    found = mixed(spark, rows).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    source_of = {r[0]: r[2] for r in rows}
    want, taken = targets(sizes), defaultdict(int)
    for r in found:
        source = source_of[r.doc_id]
        assert (r.source_size, round(r.target, 3)) == (sizes[source], round(want[source], 3))
        assert 0 <= r.copies <= 2
        taken[source] += r.copies * r.size
    for source in set(sizes) - {"long"}:
        assert abs(taken[source] - want[source]) <= 5
    assert abs(taken["long"] - want["long"]) <= 4500
    assert Counter(found) == Counter(mixed(spark, rows).collect())


def test_long_texts_stay_in_a_reduced_source(spark, workers_find_package):
    rows = [(i, "w " * (10 if i % 2 else 400), "big") for i in range(400)] + [(1000 + i, "w " * 40, "a") for i in range(900)]
    found = mixed(spark, rows, weights=(9, 1), share=1.0).collect()
    copies = Counter((r.size, r.copies) for r in found if r.doc_id < 1000)
    assert copies[400, 1] > 20 and copies[400, 0] > 20


def test_no_documents(spark, workers_find_package):
    assert mixed(spark, []).collect() == []
