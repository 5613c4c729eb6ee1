"""Edits of tasks and modules, the journal and the whole database, one by one."""

from __future__ import annotations

import random
import datetime as dt

import pytest

from forecourt.plans import journal, losses, station_database, tasks, training
from forecourt.sources.tables import StationTables
from tests.conftest import assert_same_rows


def in_order(rows):
    return sorted(rows, key=lambda r: (r.changed_at, r.change_id))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_task_edits_equal_one_by_one(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    t = StationTables(spark, data_dir)
    table = {r.id: r.asDict() for r in t.tasks.collect()}
    known, owners, created = set(table), {r.id for r in t.users.collect()}, []
    for c in in_order(t.task_changes.collect()):
        owner = c.responsible_user_id
        if not c.title.strip() or (owner is not None and owner not in owners) or (c.task_id is not None and c.task_id not in known):
            continue
        values = dict(
            title=c.title.strip(), description=c.description.strip(), responsible_user_id=owner,
            frequency="Quotidienne" if c.frequency is None else c.frequency.strip(), due_time=(c.due_time or "").strip() or "18:00",
        )
        if c.task_id is None:
            created.append(values | dict(created_by=c.changed_by, active=1, created_at=c.changed_at))
        else:
            table[c.task_id] |= values
    rows = [r.asDict() for r in tasks.apply_task_changes(spark, data_dir).collect()]
    assert {r["id"]: r for r in rows if r["id"] in known} == table
    new = [{k: v for k, v in r.items() if k != "id"} for r in rows if r["id"] not in known]
    assert sorted(map(str, (sorted(r.items()) for r in new))) == sorted(map(str, (sorted(r.items()) for r in created)))
    assert len({r["id"] for r in rows}) == len(rows) and created


def sequential_modules(modules, changes):
    titles = {m.id: m.title for m in modules}
    known, status = set(titles), {}
    for c in in_order(changes):
        title, answer = c.title.strip(), "A" if c.correct_option is None else c.correct_option.strip()
        target = c.module_id if c.module_id is not None else ("new", c.change_id)
        if c.module_id is not None and c.module_id not in known:
            status[c.change_id] = "unknown_module"
        elif answer not in ("A", "B", "C"):
            status[c.change_id] = "bad_answer"
        elif any(other != target and held == title for other, held in titles.items()):
            status[c.change_id] = "title_clash"
        else:
            status[c.change_id], titles[target] = "ok", title
    return status


def test_module_edits_equal_one_by_one(spark, odd_dir):
    t = StationTables(spark, odd_dir)
    want = sequential_modules(t.training_modules.collect(), t.module_changes.collect())
    decided = training.decide_module_changes(t.training_modules, t.module_changes)
    assert {r.change_id: r.status for r in decided.collect()} == want
    assert {"ok", "bad_answer", "unknown_module"} <= set(want.values())


def test_journal_is_a_chain_from_the_stored_values(spark, odd_dir):
    t = StationTables(spark, odd_dir)
    rows = journal.change_journal(spark, odd_dir).collect()
    stored = {name: {r.id: r for r in t[name].collect()} for name in ("users", "products", "tasks", "training_modules")}
    held = {}
    for r in in_order(rows):
        key = (r.table_name, r.row_id, r.column_name)
        if key not in held:
            value = stored[r.table_name][r.row_id][r.column_name]
            held[key] = f"{value:.6f}".rstrip("0").rstrip(".") if isinstance(value, float) else None if value is None else str(value)
        assert r.old_value == held[key] and r.new_value != r.old_value
        held[key] = r.new_value
    assert {r.table_name for r in rows} == set(stored)
    # The last values are those of the table after all edits.
    final = {r.id: r for r in tasks.apply_task_changes(spark, odd_dir).collect()}
    for (table, row, column), value in held.items():
        if table == "tasks":
            assert value == (None if final[row][column] is None else str(final[row][column]))


def test_double_losses(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert_same_rows(losses.drop_double_losses(spark, data_dir), data_dir, losses.DROP_DOUBLE_LOSSES_SQL)
    # Made-up: one very large group of alike losses, some of them a second apart.
    pick, at, rows = random.Random(1), dt.datetime(2025, 1, 1), []
    for i in range(4000):
        at += dt.timedelta(seconds=pick.choice([0, 1, 59, 60, 61, 90]))
        rows.append((i, 1, 2.0, "Vol", "2025-01-01", 4, 3.0, "", at))
    frame = spark.createDataFrame(rows, StationTables(spark, odd_dir).losses.schema).repartition(6)
    want, first, before = set(), None, None
    for row in rows:
        if before is not None and row[8] - before <= dt.timedelta(seconds=60):
            want.add((row[0], first))
        else:
            first = row[0]
        before = row[8]
    assert {(r.id, r.kept_id) for r in losses.double_losses(frame).collect()} == want


def test_database_is_built_once_and_survives_a_broken_run(spark, odd_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "station")
    assert station_database.write_station_database(spark, odd_dir, out)
    users = station_database.read_station_table(spark, out, "users").count()
    refused = {r.feed for r in station_database.read_station_table(spark, out, "refused").collect()}
    assert {"user_changes", "loss_declarations", "clock_events", "module_changes", "quiz_attempts"} <= refused
    for name in ("losses", "tasks", "users", "products", "training_modules", "training_quizzes"):
        rows = station_database.read_station_table(spark, out, name)
        assert rows.select("id").distinct().count() == rows.count()
    assert not station_database.write_station_database(spark, odd_dir, out)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(station_database, "write_version", stop)
    with pytest.raises(RuntimeError):
        station_database.write_station_database(spark, str(odd_dir).replace("odd", "sf0.001"), out)
    assert station_database.read_station_table(spark, out, "users").count() == users
