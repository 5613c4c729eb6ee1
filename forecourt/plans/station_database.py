"""The station's ten tables, built in one run from the stored tables and all feeds.

A run writes all tables to a folder of its own and publishes them together at
the end, by one small table that names the folder. Readers follow the newest
published name, so a run that stops half-way changes nothing for them. A run whose
tables equal the published ones isn't published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.fold import drop_copies
from forecourt.operators.sequence import positions
from forecourt.plans import accounts, catalogue, intake, tasks, training
from forecourt.session import scratch_path
from forecourt.sources.tables import StationTables
from forecourt.streaming.snapshots import read_latest, versions, write_version

TABLES = (
    "users", "products", "tasks", "losses", "task_completions", "attendance_records", "training_modules",
    "training_quizzes", "training_progress", "training_certificates",
)
_PUBLISHED = "run string, name string, row_count bigint, digest decimal(38,0)"


def _with_declared(losses: DataFrame, judged: DataFrame) -> DataFrame:
    """Stored losses and accepted declarations, which get the ids after the largest one."""
    top = losses.agg(F.max("id")).first()[0] or 0
    accepted = positions(judged.where("status = 'ok'"), ["decl_id"]).withColumn("id", F.col("position") + top)
    return losses.unionByName(accepted.select(*[F.col(c).cast(kind).alias(c) for c, kind in losses.dtypes]))


def station_tables(t: StationTables) -> tuple[dict[str, DataFrame], DataFrame]:
    """The ten tables, and the refused rows of every feed (``feed, row_id, reason``)."""
    user_edits = accounts.decide_user_changes(t.users, t.user_changes)
    product_edits = catalogue.decide_product_changes(t.products, t.product_changes)
    task_edits = tasks.decide_task_changes(t.tasks, t.users, t.task_changes)
    module_edits = training.decide_module_changes(t.training_modules, t.module_changes)
    modules, quizzes = training.modules_after_changes(t.training_modules, t.training_quizzes, module_edits)
    declared = intake.validate_declarations(t.loss_declarations, t.products)
    taps = intake.validate_clock_events(t.clock_events, t.users)
    clicks = intake.classify_clicks(drop_copies(t.completion_events, "event_id"), t.tasks, t.users)
    graded = intake.grade_attempts(t.quiz_attempts, t.training_quizzes)
    progress = intake.progress_from_graded(graded)
    retired = t.task_deactivations.select(F.col("task_id").alias("id"))
    tables = {
        "users": accounts.users_after_changes(t.users, user_edits),
        "products": catalogue.catalogue_after_changes(t.products, product_edits),
        "tasks": tasks.deactivate(tasks.tasks_after_changes(t.tasks, task_edits), retired),
        "losses": _with_declared(t.losses, declared),
        "task_completions": intake.fold_completions(clicks.where("reason is null")),
        "attendance_records": taps.where("status = 'ok'").drop("status", "moment"),
        "training_modules": modules,
        "training_quizzes": quizzes,
        "training_progress": progress.unionByName(
            training.starting_rows(t.users, t.training_modules, progress), allowMissingColumns=True
        ),
        "training_certificates": intake.certificates_from_graded(graded),
    }
    refused = [
        rows.where(f"{reason} <> 'ok'").select(
            F.lit(feed).alias("feed"), F.col(key).alias("row_id"), F.col(reason).alias("reason")
        )
        for feed, rows, key, reason in (
            ("user_changes", user_edits, "change_id", "status"), ("product_changes", product_edits, "change_id", "status"),
            ("task_changes", task_edits, "change_id", "status"), ("module_changes", module_edits, "change_id", "status"),
            ("loss_declarations", declared, "decl_id", "status"), ("clock_events", taps, "event_id", "status"),
            ("completion_events", clicks, "event_id", "reason"),
            ("quiz_attempts", drop_copies(t.quiz_attempts, "attempt_id").join(
                graded.select("attempt_id"), "attempt_id", "left_anti").withColumn("reason", F.lit("no_quiz")), "attempt_id", "reason"),
            ("task_deactivations", t.task_deactivations.join(
                t.tasks.select(F.col("id").alias("task_id")), "task_id", "left_anti"
            ).withColumn("reason", F.lit("unknown_task")), "request_id", "reason"),
        )
    ]
    return tables, reduce(DataFrame.unionByName, refused)


def read_station_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A published table (one of ``TABLES``, or ``refused``)."""
    run = read_latest(spark, f"{out_dir}/published", _PUBLISHED).select("run").first()[0]
    return spark.read.parquet(f"{out_dir}/{run}/{name}")


def write_station_database(spark: SparkSession, data_dir: str, out_dir: str) -> bool:
    """Build and publish all tables; false if nothing has changed since the last time."""
    tables, refused = station_tables(StationTables(spark, data_dir))
    path = scratch_path(spark, "run").rsplit("/", 1)[1]
    figures = []
    for name, rows in {**tables, "refused": refused}.items():
        rows.write.parquet(f"{out_dir}/{path}/{name}")
        stored = spark.read.parquet(f"{out_dir}/{path}/{name}")
        digest = F.sum(F.xxhash64(*stored.columns).cast("decimal(38,0)")).alias("digest")
        figures.append(stored.agg(F.count("*").alias("row_count"), digest).withColumn("name", F.lit(name)))
    found = reduce(DataFrame.unionByName, figures).collect()  # one row for each table
    last = read_latest(spark, f"{out_dir}/published", _PUBLISHED).collect()
    figures_of = lambda rows: {(r["name"], r["row_count"], r["digest"]) for r in rows}
    if figures_of(last) == figures_of(found):
        return False
    rows = spark.createDataFrame([(path, r["name"], r["row_count"], r["digest"]) for r in found], _PUBLISHED)
    write_version(rows.coalesce(1), f"{out_dir}/published", max(versions(spark, f"{out_dir}/published"), default=0) + 1)
    return True


def build_station_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten tables in a new folder and report their sizes."""
    out_dir = scratch_path(spark, "station")
    write_station_database(spark, data_dir, out_dir)

    def size(name: str) -> DataFrame:
        rows = read_station_table(spark, out_dir, name)
        active = F.count(F.when(F.col("active") == 1, 1)) if "active" in rows.columns else F.lit(None).cast("bigint")
        return rows.agg(F.count("*").alias("row_count"), active.alias("active_count")).select(
            F.lit(name).alias("table_name"), "row_count", "active_count"
        )

    return reduce(DataFrame.unionByName, map(size, TABLES))
