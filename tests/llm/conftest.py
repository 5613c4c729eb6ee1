from __future__ import annotations

import os
import random

import pytest

TEXT_ROWS = "doc_id bigint, text string, doc string"


@pytest.fixture(scope="session")
def workers_find_package(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


@pytest.fixture(scope="session")
def docs(spark, workers_find_package):
    """Made-up texts: copies, near copies, shared passages, empty, blank, null and long ones."""
    pick = random.Random(7)
    words = [f"w{i}" for i in range(300)] + ["Été", "don't", "3.5", "世界"]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage, base = text(40), text(120)
    rows = [(i, text(pick.randint(1, 80))) for i in range(40)]
    rows += [(100 + i, f"{text(9)}\n{passage}  {text(5)}") for i in range(8)]
    rows += [(200 + i, base) for i in range(6)] + [(300 + i, f"{base} extra{i}") for i in range(6)]
    rows += [(400, None), (401, ""), (402, " \n\t "), (403, text(9000)), (None, base), (None, None), (5, rows[5][1])]
    pick.shuffle(rows)
    return spark.createDataFrame([(i, t, "x") for i, t in rows], TEXT_ROWS).repartition(5)
