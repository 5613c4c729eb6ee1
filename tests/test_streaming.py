"""Streams replayed file by file, stopped, restarted and fed a re-delivered
file must end equal to the batch queries over the whole feed."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.plans import intake as I
from forecourt.streaming.snapshots import MergedTable
from tests.conftest import rows_of_spark


def _split_feed(data_dir: str, table: str, folder: Path, parts: int = 4) -> list[Path]:
    feed = pq.read_table(f"{data_dir}/{table}.parquet")
    feed = feed.take(pc.sort_indices(feed, sort_keys=[("received_at", "ascending")]))
    folder.mkdir(parents=True)
    step = (feed.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = folder / f"{table}-{i:03d}.parquet"
        pq.write_table(feed.slice(i * step, step), path)
        files.append(path)
    return files


def _stage(files, live: Path, upto: int, redeliver: bool = False):
    live.mkdir(exist_ok=True)
    for f in files[:upto]:
        target = live / f.name
        if not target.exists():
            shutil.copy(f, target)
    if redeliver:
        shutil.copy(files[0], live / f"again-{files[0].name}")


def _row_key(row):
    return tuple((v is None, str(v)) for v in row)


def _same(a, b):
    assert sorted(rows_of_spark(a), key=_row_key) == sorted(rows_of_spark(b), key=_row_key)


def _replay(tmp_path, data_dir, table, start):
    files = _split_feed(data_dir, table, tmp_path / "all")
    live, out = tmp_path / "live", str(tmp_path / "out")
    _stage(files, live, 2)
    start(str(live), out)
    _stage(files, live, len(files), redeliver=True)
    start(str(live), out)
    return out


def test_appending_adds_few_files_sorted_by_day(spark, tmp_path):
    path = tmp_path / "target"

    def append(*ids):
        rows = [(i, dt.datetime(2025, 1, 1) + dt.timedelta(days=i) if i < 900 else None) for i in ids]
        I.append_new(spark, spark.createDataFrame(rows, "id bigint, at timestamp_ntz"), str(path), "id", "at")
        return len(list(path.glob("part-*")))

    first = append(*range(300), 900)
    assert first <= 4
    assert append(299, 299, 300, 900, 901) - first <= 4
    stored = spark.read.parquet(str(path))
    assert sorted(r["id"] for r in stored.collect()) == [*range(301), 900, 901]
    days = [pq.read_table(f)["event_day"].to_pylist() for f in path.glob("part-*")]
    assert all(d == sorted(d, key=lambda x: (x is not None, x or 0)) for d in days)


def test_merging_leaves_other_buckets_alone(spark, tmp_path):
    base = tmp_path / "table"
    highest = lambda rows: rows.groupBy("id").agg(F.max("v").alias("v"))
    table = MergedTable(spark, str(base), "id bigint, v int", ["id"], highest, buckets=8)
    frame = lambda rows: spark.createDataFrame(rows, "id bigint, v int")
    table.apply(frame([(i, 1) for i in range(200)]), 0)
    before = {p: p.stat().st_mtime_ns for p in base.glob("data/*/bucket=*/part-*")}
    for _ in range(2):  # the second time as after a crash
        table.apply(frame([(7, 5), (7, 3)]), 1)
    assert len(list(base.glob("data/v*1/bucket=*"))) == 1
    assert before == {p: p.stat().st_mtime_ns for p in before}
    assert {r.id: r.v for r in table.read().collect()} == {i: 5 if i == 7 else 1 for i in range(200)}
    for epoch in (2, 3, 4):
        table.apply(frame([(7, epoch + 5)]), epoch)
    assert {int(p.name[1:]) for p in base.glob("data/v*")} == {0, 3, 4}
    assert table.read().where("id = 7").first().v == 9
