"""Ordered account and catalogue edits against a one-by-one reference."""

from __future__ import annotations

import pytest

from forecourt.plans import accounts as AC
from forecourt.sources.tables import StationTables

ROLES = ("employe", "manager", "admin")


def _order(rows):
    return sorted(rows, key=lambda r: (r["changed_at"], r["change_id"]))


def _new_ids(table_rows, change_rows, target):
    top = max([r["id"] for r in table_rows] + [r[target] or 0 for r in change_rows] + [0])
    ids = {}
    for r in _order([c for c in change_rows if c[target] is None]):
        top += 1
        ids[r["change_id"]] = top
    return ids


def sequential_user_changes(users, changes):
    state = {u["id"]: dict(email=u["email"], role=u["role"], active=u["active"], name=u["name"])
             for u in users}
    base = set(state)
    new_ids = _new_ids(users, changes, "user_id")
    out = {}
    for c in _order(changes):
        role = c["role"].strip(" ") if c["role"] is not None else None
        email = c["email"].strip(" ").lower()
        target = c["user_id"] if c["user_id"] is not None else new_ids[c["change_id"]]
        status = "ok"
        if role not in ROLES:
            status = "bad_role"
        elif c["user_id"] is not None and c["user_id"] not in base:
            status = "unknown_user"
        else:
            if c["user_id"] is not None:
                cur = state[target]
                was = cur["role"] == "admin" and cur["active"] == 1
                will = role == "admin" and c["active"] == 1
                admins = sum(1 for s in state.values() if s["role"] == "admin" and s["active"] == 1)
                if was and not will and admins <= 1:
                    status = "last_admin"
            if status == "ok" and any(
                s["email"] == email for uid, s in state.items() if uid != target
            ):
                status = "duplicate_email"
        if status == "ok":
            state[target] = dict(email=email, role=role, active=c["active"], name=c["name"])
            out[c["change_id"]] = (status, target, c["name"], email, role, c["active"])
        else:
            out[c["change_id"]] = (status, None, None, None, None, None)
    return out


def sequential_product_changes(products, changes):
    state = {p["id"]: dict(name=p["name"], category=p["category"], unit_price=p["unit_price"],
                           unit=p["unit"], active=p["active"]) for p in products}
    base = set(state)
    new_ids = _new_ids(products, changes, "product_id")
    for c in _order(changes):
        target = c["product_id"] if c["product_id"] is not None else new_ids[c["change_id"]]
        if c["unit_price"] is None or c["unit_price"] < 0:
            continue
        if c["product_id"] is not None and c["product_id"] not in base:
            continue
        if any(s["name"] == c["name"] for pid, s in state.items() if pid != target):
            continue
        state[target] = dict(name=c["name"], category=c["category"], unit_price=c["unit_price"],
                             unit=c["unit"], active=c["active"])
    return {(pid, s["name"], s["category"], s["unit_price"], s["unit"], s["active"])
            for pid, s in state.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_user_changes_match_sequential(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    t = StationTables(spark, data_dir)
    expected = sequential_user_changes(
        [r.asDict() for r in t.users.collect()], [r.asDict() for r in t.user_changes.collect()]
    )
    got = {
        r["change_id"]: (r["status"], r["user_id"], r["name"], r["email"], r["role"], r["active"])
        for r in AC.apply_user_changes(spark, data_dir).collect()
    }
    assert got == expected


def test_last_admin_guard_and_email_swap(spark):
    import datetime as dt

    T = dt.datetime
    users = spark.createDataFrame(
        [(1, "Root", "root@x", "admin", 1, T(2025, 1, 1)),
         (2, "Ann", "ann@x", "employe", 1, T(2025, 1, 1))],
        "id bigint, name string, email string, role string, active int, created_at timestamp_ntz",
    )
    # Made-up edits: demote the only admin (refused), promote Ann, then demote
    # Root (now allowed); Ann takes Root's old address only after Root moved.
    changes = spark.createDataFrame(
        [(1, 1, "Root", "root@x", "employe", 1, T(2025, 2, 1)),
         (2, 2, "Ann", "ann@x", "admin", 1, T(2025, 2, 2)),
         (3, 1, "Root", "ROOT2@x ", "employe", 1, T(2025, 2, 3)),
         (4, 2, "Ann", "root@x", "admin", 1, T(2025, 2, 4)),
         (5, None, "New", "Ann@X", "employe", 1, T(2025, 2, 5)),
         (6, None, "Guest", "g@x", "guest", 1, T(2025, 2, 6))],
        "change_id bigint, user_id bigint, name string, email string, role string, active int, "
        "changed_at timestamp_ntz",
    )
    got = {r["change_id"]: r["status"] for r in AC.decide_user_changes(users, changes).collect()}
    assert got == {1: "last_admin", 2: "ok", 3: "ok", 4: "ok", 5: "ok", 6: "bad_role"}


USER_TABLE = "id bigint, name string, email string, role string, active int, created_at timestamp_ntz"
USER_FEED = (
    "change_id bigint, user_id bigint, name string, email string, role string, active int, changed_at timestamp_ntz"
)


def test_long_chain_of_edits_that_wait_for_each_other(spark):
    import datetime as dt

    # Made-up accounts: each edit wants the address that the account after it still
    # holds, twice over; only the last account moves away, so that all second tries work.
    at = lambda i: dt.datetime(2025, 2, 1) + dt.timedelta(minutes=i)
    users = [(i, f"u{i}", f"u{i}@x", "admin" if i == 0 else "employe", 1, at(0)) for i in range(60)]
    first = [(i, i, f"u{i}", f"u{i + 1}@x", "employe", 1, at(i)) for i in range(59)]
    second = [(1000 - i, i, f"u{i}", f"u{i + 1}@x", "manager", 1, at(1000 - i)) for i in range(60)]
    rows = spark.createDataFrame(users, USER_TABLE), spark.createDataFrame(first + second, USER_FEED)
    want = sequential_user_changes(*([r.asDict() for r in frame.collect()] for frame in rows))
    got = {r.change_id: r.status for r in AC.decide_user_changes(*rows).collect()}
    assert got == {key: status for key, (status, *_) in want.items()}
    assert sum(status == "ok" for status in got.values()) == 59


def test_rounds_agree_with_one_task(spark, odd_dir):
    t = StationTables(spark, odd_dir)
    one, rounds = (AC.decide_user_changes(t.users, t.user_changes, limit) for limit in (10**6, 0))
    assert sorted(map(str, one.collect())) == sorted(map(str, rounds.collect()))
