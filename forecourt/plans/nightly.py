"""The station's feeds, loaded night by night, with what each night changed.

Every table is kept as a log of changes: one row per key and night on which the
key's row became another one. The table after any night is the last row of each
key up to then, so late events need no rewriting of what was there.

A load writes the changes of one or many nights to folders of its own. A small index,
written last, makes them valid for all tables together; for a night that was loaded
again, the last load counts. A load that stops half-way changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators.fold import drop_copies, latest_per_key
from forecourt.plans import intake
from forecourt.session import scratch_path
from forecourt.sources.tables import StationTables
from forecourt.streaming.snapshots import read_latest, versions, write_version

REFUSED = "refused"
#: The index: one row for each load, with the nights that it covers.
_LOADS = "load bigint, folder string, first date, last date"


class NightlyRows(NamedTuple):
    """Rows that feeds give a table: ``night``, ``keys``, ``order`` and ``columns``.

    Of the rows of a key the one with the greatest ``order`` stands in the table.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    columns: tuple[str, ...]


def _night(moment: str = "received_at") -> F.Column:
    return F.to_date(moment).alias("night")


def _first_night(checked: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Judged rows with the night on which the first copy of each arrived."""
    nights = feed.groupBy(key).agg(F.min(_night()).alias("night"))
    return checked.join(nights, key)


def rows_by_night(t: StationTables, first: dt.date = dt.date.min, last: dt.date = dt.date.max) -> dict[str, NightlyRows]:
    """What the feeds received from night ``first`` to ``last`` give each table.

    ``refused`` has the rows that no table takes, with their reason.
    """

    def feed(name: str) -> DataFrame:
        received = F.col("received_at")
        begin, end = (F.lit(str(day)).cast("timestamp_ntz") for day in (first, last))
        return t[name].where((received >= begin) & (received < end + F.expr("interval 1 day")))

    declarations, taps, attempts = feed("loss_declarations"), feed("clock_events"), feed("quiz_attempts")
    declared = _first_night(intake.validate_declarations(declarations, t.products), declarations, "decl_id")
    tapped = _first_night(intake.validate_clock_events(taps, t.users), taps, "event_id")
    clicks = intake.classify_clicks(drop_copies(feed("completion_events"), "event_id"), t.tasks, t.users)
    clicks = clicks.withColumns({"night": _night(), "completion_date": F.to_date("completed_at")})
    graded = intake.grade_attempts(attempts, t.training_quizzes)
    no_quiz = drop_copies(attempts, "attempt_id").join(graded.select("attempt_id"), "attempt_id", "left_anti")
    refused = [
        rows.select("night", F.lit(name).alias("feed"), F.col(key).alias("row_id"), F.col(reason).alias("reason"))
        for name, rows, key, reason in (
            ("loss_declarations", declared.where("status <> 'ok'"), "decl_id", "status"),
            ("clock_events", tapped.where("status <> 'ok'"), "event_id", "status"),
            ("completion_events", clicks.where("reason is not null"), "event_id", "reason"),
            ("quiz_attempts", no_quiz.select(_night(), "attempt_id", F.lit("no_quiz").alias("reason")), "attempt_id", "reason"),
        )
    ]
    attempt = ("attempted_at", "attempt_id")
    progress = graded.select(_night(), "user_id", "module_id", *attempt, *intake.progress_values())
    passed = graded.where("passed").select(
        _night(), "user_id", "module_id", *attempt, F.col("score").cast("int"), F.col("attempted_at").alias("validated_at")
    )
    values = lambda columns: tuple(c for c in columns if c != "status")
    found = {
        "losses": (declared.where("status = 'ok'"), ("decl_id",), (), values(intake.DECLARATION_COLUMNS)),
        "attendance_records": (tapped.where("status = 'ok'"), ("event_id",), (), values(intake.ATTENDANCE_COLUMNS)),
        "task_completions": (
            clicks.where("reason is null"), ("task_id", "user_id", "completion_date"), ("completed_at", "event_id"),
            intake.COMPLETION_COLUMNS,
        ),
        "training_progress": (progress, ("user_id", "module_id"), attempt, tuple(c for c in progress.columns if c not in ("night", *attempt))),
        "training_certificates": (passed, ("user_id", "module_id"), attempt, ("user_id", "module_id", "score", "validated_at")),
        REFUSED: (reduce(DataFrame.unionByName, refused), ("feed", "row_id"), (), ("feed", "row_id", "reason")),
    }
    return {
        name: NightlyRows(rows.select("night", *dict.fromkeys([*keys, *order, *columns])), keys, order, columns)
        for name, (rows, keys, order, columns) in found.items()
    }


def changes(part: NightlyRows, before: DataFrame | None = None) -> DataFrame:
    """The nights on which a key's row changed: ``part``'s columns and ``added``.

    ``before`` is the log of earlier nights. The rows of a night are reduced to one
    for each key first, so a key has no more rows than there are nights.
    """
    fields = [c for c in part.rows.columns if c not in ("night", *part.keys)]
    rows = latest_per_key(part.rows, ["night", *part.keys], part.order, fields).withColumn("_new", F.lit(True))
    if before is not None:
        touched = before.join(part.rows.select(*part.keys).distinct(), list(part.keys), "left_semi")
        rows = rows.unionByName(touched.select(*part.rows.columns, F.lit(False).alias("_new")))
    by_night = Window.partitionBy(*part.keys).orderBy("night")
    shown = F.struct(*[F.col(f"_row.{c}") for c in part.columns if c not in part.keys])
    return (
        rows.withColumn("_row", F.max(F.struct(*part.order, *[c for c in fields if c not in part.order])).over(by_night))
        .withColumn("_shown", shown).withColumn("_last", F.lag("_shown").over(by_night))
        .where(F.col("_new") & ~F.col("_last").eqNullSafe(F.col("_shown")))
        .select("night", *part.keys, *[F.col(f"_row.{c}").alias(c) for c in fields], F.col("_last").isNull().alias("added"))
    )


def _loads(spark: SparkSession, out_dir: str) -> list[Row]:
    return read_latest(spark, f"{out_dir}/loads", _LOADS).orderBy("load").collect()


def _read_log(spark: SparkSession, out_dir: str, name: str, part: NightlyRows) -> DataFrame:
    """A table's changes, of every night as last loaded."""
    schema = part.rows.withColumns({"added": F.lit(True), "load": F.lit(0).cast("bigint")}).schema
    loads = _loads(spark, out_dir)
    if not loads:
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema).parquet(*[f"{out_dir}/{load.folder}/{name}" for load in loads])
    for i, old in enumerate(loads):
        for new in loads[i + 1:]:
            if new.first <= old.last and old.first <= new.last:
                log = log.where((F.col("load") != old.load) | ~F.col("night").between(F.lit(new.first), F.lit(new.last)))
    return log


def load_nights(t: StationTables, out_dir: str, first: dt.date = dt.date.min, last: dt.date = dt.date.max) -> None:
    """Load the feeds of some nights (default: all) into the logs under ``out_dir``.

    Nights are loaded in order, one at a time or many at once. Loading a night
    again puts the same rows in the place of the old ones. If its feeds have
    changed since, the nights after it have to be loaded again too.
    """
    loads = _loads(t.spark, out_dir)
    number = max((load.load for load in loads), default=0) + 1
    folder = scratch_path(t.spark, "load").rsplit("/", 1)[1]
    for name, part in rows_by_night(t, first, last).items():
        before = _read_log(t.spark, out_dir, name, part).where(F.col("night") < F.lit(first)) if loads else None
        changes(part, before).withColumn("load", F.lit(number).cast("bigint")).sortWithinPartitions("night").write.parquet(
            f"{out_dir}/{folder}/{name}"
        )
    kept = [tuple(load) for load in loads if load.first < first or load.last > last]
    index = t.spark.createDataFrame([*kept, (number, folder, first, last)], _LOADS).coalesce(1)
    write_version(index, f"{out_dir}/loads", max(versions(t.spark, f"{out_dir}/loads"), default=0) + 1)


def table_after(t: StationTables, out_dir: str, name: str, night: dt.date | None = None) -> DataFrame:
    """A table as it was after a night (default: the last one loaded)."""
    part = rows_by_night(t)[name]
    log = _read_log(t.spark, out_dir, name, part)
    if night:
        log = log.where(F.col("night") <= F.lit(night))
    return latest_per_key(log, part.keys, ["night"], part.columns).select(*part.columns)


def nightly_report(t: StationTables, out_dir: str) -> DataFrame:
    """Keys that each night added to each table, and keys whose row it replaced."""
    parts = rows_by_night(t)
    return reduce(DataFrame.unionByName, [
        _read_log(t.spark, out_dir, name, part).groupBy("night").agg(
            F.count_if("added").alias("added"), F.count_if(~F.col("added")).alias("replaced")
        ).select("night", F.lit(name).alias("table_name"), "added", "replaced")
        for name, part in parts.items() if name != REFUSED
    ])


def nightly_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all nights of the feeds; what each adds to and replaces in the tables."""
    t, out_dir = StationTables(spark, data_dir), scratch_path(spark, "nightly")
    load_nights(t, out_dir)
    return nightly_report(t, out_dir)


def _changes_sql(name: str, rows: str, keys: str, order: str, shown: str) -> str:
    """Changes per night of one table, from the rows that the feeds give it."""
    return f"""
SELECT night, '{name}' AS table_name, count(*) FILTER (was IS NULL) AS added,
       count(*) FILTER (was IS NOT NULL AND was IS DISTINCT FROM now) AS replaced
FROM (SELECT *, lag(now) OVER (PARTITION BY {keys} ORDER BY night) AS was
      FROM (SELECT DISTINCT {keys}, night, arg_max(row({shown}), row({order})) OVER (
              PARTITION BY {keys} ORDER BY night RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS now
            FROM ({rows}) r) s) c
GROUP BY night HAVING count(*) FILTER (was IS DISTINCT FROM now) > 0"""


_FIRST_NIGHT = "(SELECT {key}, min(CAST(received_at AS DATE)) AS night FROM {feed} GROUP BY 1) n USING ({key})"
_GRADED = f"SELECT *, CAST(received_at AS DATE) AS night FROM ({intake.GRADED_ATTEMPTS_SQL}) a"

NIGHTLY_FEED_LOAD_SQL = "\nUNION ALL\n".join(f"({part})" for part in (
    "SELECT night, 'losses' AS table_name, count(*) AS added, 0 AS replaced "
    f"FROM ({intake.INGEST_LOSS_DECLARATIONS_SQL}) i JOIN {_FIRST_NIGHT.format(key='decl_id', feed='loss_declarations')} "
    "WHERE status = 'ok' GROUP BY night",
    "SELECT night, 'attendance_records', count(*), 0 "
    f"FROM ({intake.RECORD_CLOCK_EVENTS_SQL}) i JOIN {_FIRST_NIGHT.format(key='event_id', feed='clock_events')} "
    "WHERE status = 'ok' GROUP BY night",
    _changes_sql(
        "task_completions",
        """SELECT e.*, CAST(e.completed_at AS DATE) AS completion_date, CAST(e.received_at AS DATE) AS night
           FROM completion_events e JOIN tasks t ON t.id = e.task_id AND t.active = 1
           JOIN users u ON u.id = e.user_id AND u.active = 1
           WHERE t.responsible_user_id IS NULL OR t.responsible_user_id = e.user_id OR u.role IN ('manager', 'admin')""",
        "task_id, user_id, completion_date", "completed_at, event_id", "completed_at, comment, event_id",
    ),
    _changes_sql("training_progress", _GRADED, "user_id, module_id", "attempted_at, attempt_id", "passed, score, attempted_at"),
    _changes_sql(
        "training_certificates", f"{_GRADED} WHERE passed", "user_id, module_id", "attempted_at, attempt_id", "score, attempted_at"
    ),
))
