"""Validated intake of the raw station feeds.

Each feed is validated row by row with column expressions (no UDF), joined
to the catalogue or accounts it refers to, and split into accepted rows and
a quarantine that names the first failed check. Exact repeats (same id,
same content) are reduced with a keyed de-duplication that combines
map-side. Keyed last-write-wins folds are aggregates over a struct, so a
hot key never lands whole in one task.

Writers append to a Parquet table idempotently: rows whose key is already
present in the target are skipped, so a rerun over the same input (or a
re-delivered micro-batch) appends nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import (
    UNICODE_DIGITS,
    ASCII_DIGITS,
    declared_value,
    is_decimal_number,
    is_positive_number,
    normalized_number_text,
)
from forecourt.functions.times import hhmmss, iso_date_text, truncate_to_second
from forecourt.operators.fold import drop_copies, first_per_key, latest_per_key
from forecourt.sources.tables import StationTables
from forecourt.vocabulary import (
    ARRIVAL,
    DEFAULT_MOTIVE,
    DEPARTURE,
    FAILED_ATTEMPT_PERCENT,
    PASSING_SCORE,
    ROLE_EMPLOYEE,
    SUPERVISOR_ROLES,
    TRAINING_DONE,
    TRAINING_IN_PROGRESS,
)

# --------------------------------------------------------------------------
# loss declarations

DECLARATION_COLUMNS = (
    "decl_id", "status", "product_id", "user_id", "quantity", "motive", "loss_date",
    "value", "comment", "created_at",
)


def validate_declarations(declarations: DataFrame, products: DataFrame) -> DataFrame:
    """Status and accepted values of each distinct declaration, at current prices.

    See ``judge_declarations`` for the checks.
    """
    decl = drop_copies(declarations, "decl_id")
    offered = products.where(F.col("active") == 1).select(
        F.col("id").alias("_p_id"), F.col("unit_price").alias("_price")
    )
    return judge_declarations(decl.join(offered, decl["product_id"] == offered["_p_id"], "left")).drop("unit_price")


def judge_declarations(priced: DataFrame) -> DataFrame:
    """Status and accepted values of declarations that are joined to the catalogue.

    ``_p_id`` is the offered product, null when there is none, and ``_price`` its
    price. Checks, first failure wins: no product -> 'unknown_product'; quantity
    not a finite decimal number (comma or dot) -> 'bad_quantity'; product not
    offered -> 'unknown_product'; quantity <= 0 -> 'non_positive_quantity';
    amount beyond the value column -> 'value_too_large'. Accepted rows are valued
    exactly. Keeps ``declared_at`` for day-level monitoring and ``unit_price``.
    """
    qty_text = normalized_number_text("quantity_text")
    status = (
        F.when(F.col("product_id").isNull(), "unknown_product")
        .when(~is_decimal_number(qty_text), "bad_quantity")
        .when(F.col("_p_id").isNull(), "unknown_product")
        .when(~is_positive_number(qty_text), "non_positive_quantity")
        .when(F.col("_value").isNull(), "value_too_large")
        .otherwise("ok")
    )
    date_text = F.trim("loss_date_text")
    ok = F.col("status") == "ok"
    motive = F.trim("motive")
    return (
        priced.withColumn("_value", declared_value(qty_text, F.col("_price")))
        .withColumn("status", status)
        .select(
            "decl_id",
            "status",
            "product_id",
            "user_id",
            F.when(ok, F.translate(qty_text, UNICODE_DIGITS, ASCII_DIGITS).try_cast("double"))
            .alias("quantity"),
            F.when(ok, F.coalesce(motive, F.lit(DEFAULT_MOTIVE))).otherwise(motive).alias("motive"),
            F.when(
                ok,
                F.when(date_text == "", iso_date_text("declared_at"))
                .otherwise(date_text),
            ).alias("loss_date"),
            F.when(ok, F.col("_value")).alias("value"),
            F.trim("comment").alias("comment"),
            F.col("declared_at").alias("created_at"),
            "declared_at",
            F.when(ok, F.col("_price")).alias("unit_price"),
        )
    )


def ingest_loss_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, value and classify each distinct raw loss declaration."""
    t = StationTables(spark, data_dir)
    return validate_declarations(t.loss_declarations, t.products).select(*DECLARATION_COLUMNS)


_QN = "replace(trim(d.quantity_text), ',', '.')"
_QA = f"translate({_QN}, '{UNICODE_DIGITS}', '{ASCII_DIGITS}')"
_QA_PLAIN = _QA.replace("d.quantity_text", "quantity_text")

INGEST_LOSS_DECLARATIONS_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY decl_id) AS rn
                          FROM loss_declarations) WHERE rn = 1),
j AS (
  SELECT d.*, p.id AS pid, p.unit_price,
         coalesce(regexp_matches({_QN}, '^[+-]?(?:\\p{{Nd}}+\\.?\\p{{Nd}}*|\\.\\p{{Nd}}+)(?:[eE][+-]?\\p{{Nd}}+)?$'), false) AS readable,
         TRY_CAST({_QA} AS DECIMAL(22,8)) AS qd
  FROM d LEFT JOIN products p ON p.id = d.product_id AND p.active = 1),
s AS (
  SELECT *, CASE WHEN product_id IS NULL THEN 'unknown_product'
                 WHEN NOT readable THEN 'bad_quantity'
                 WHEN pid IS NULL THEN 'unknown_product'
                 WHEN qd <= 0 THEN 'non_positive_quantity'
                 ELSE 'ok' END AS status
  FROM j)
SELECT decl_id, status, product_id, user_id,
       CASE WHEN status = 'ok' THEN TRY_CAST({_QA_PLAIN} AS DOUBLE) END AS quantity,
       CASE WHEN status = 'ok' THEN coalesce(trim(motive), 'Autre') ELSE trim(motive) END AS motive,
       CASE WHEN status = 'ok' THEN CASE WHEN trim(loss_date_text) = '' THEN strftime(declared_at, '%Y-%m-%d')
                                         ELSE trim(loss_date_text) END END AS loss_date,
       CASE WHEN status = 'ok' THEN CAST(round(qd * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(15,5)), 2) AS DECIMAL(14,2)) END AS value,
       trim(comment) AS comment, declared_at AS created_at
FROM s
"""


# --------------------------------------------------------------------------
# clock taps

ATTENDANCE_COLUMNS = (
    "event_id", "user_id", "status", "event_type", "attendance_date", "event_time",
    "created_at",
)


def validate_clock_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Status and attendance fields of each distinct clock tap.

    'not_employee' unless the user is an active employee; then 'bad_type'
    unless the trimmed type is exactly 'arrivee' or 'depart'; else 'ok'.
    Keeps ``moment`` for day-level monitoring.
    """
    taps = drop_copies(events, "event_id")
    staff = users.where(
        (F.col("role") == ROLE_EMPLOYEE) & (F.col("active") == 1)
    ).select(F.col("id").alias("_u_id"))
    joined = taps.join(staff, taps["user_id"] == staff["_u_id"], "left")
    kind = F.trim("event_type")
    status = (
        F.when(F.col("_u_id").isNull(), "not_employee")
        .when(~F.coalesce(kind.isin(ARRIVAL, DEPARTURE), F.lit(False)), "bad_type")
        .otherwise("ok")
    )
    ok = F.col("status") == "ok"
    return joined.withColumn("status", status).select(
        "event_id",
        "user_id",
        "status",
        F.when(ok, kind).alias("event_type"),
        F.when(ok, F.to_date("moment")).alias("attendance_date"),
        F.when(ok, hhmmss("moment")).alias("event_time"),
        F.when(ok, truncate_to_second("moment")).alias("created_at"),
        "moment",
    )


def record_clock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct clock tap and derive its attendance fields."""
    t = StationTables(spark, data_dir)
    return validate_clock_events(t.clock_events, t.users).select(*ATTENDANCE_COLUMNS)


def attendance_records(events: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted taps only: the attendance records table."""
    return validate_clock_events(events, users).where(F.col("status") == "ok").select(
        "event_id", "user_id", "event_type", "attendance_date", "event_time", "created_at"
    )


RECORD_CLOCK_EVENTS_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn
                          FROM clock_events) WHERE rn = 1),
s AS (
  SELECT d.*, CASE WHEN u.id IS NULL THEN 'not_employee'
                   WHEN trim(d.event_type) NOT IN ('arrivee', 'depart') THEN 'bad_type'
                   ELSE 'ok' END AS status
  FROM d LEFT JOIN users u ON u.id = d.user_id AND u.role = 'employe' AND u.active = 1)
SELECT event_id, user_id, status,
       CASE WHEN status = 'ok' THEN trim(event_type) END AS event_type,
       CASE WHEN status = 'ok' THEN CAST(moment AS DATE) END AS attendance_date,
       CASE WHEN status = 'ok' THEN strftime(moment, '%H:%M:%S') END AS event_time,
       CASE WHEN status = 'ok' THEN date_trunc('second', moment) END AS created_at
FROM s
"""

ATTENDANCE_OK_SQL = f"SELECT * FROM ({RECORD_CLOCK_EVENTS_SQL}) r WHERE status = 'ok'"


# --------------------------------------------------------------------------
# task completions

COMPLETION_COLUMNS = (
    "task_id", "user_id", "completion_date", "completed_at", "comment", "event_id",
)


def classify_clicks(clicks: DataFrame, tasks: DataFrame, users: DataFrame) -> DataFrame:
    """Each click with ``reason`` null when allowed, else why it is refused.

    Allowed: the task exists and is active, the user exists and is active,
    and the task is a team task, the user's own, or the user supervises.
    """
    t = tasks.select(
        F.col("id").alias("_t_id"),
        F.col("active").alias("_t_active"),
        F.col("responsible_user_id").alias("_owner"),
    )
    u = users.select(
        F.col("id").alias("_u_id"), F.col("active").alias("_u_active"), F.col("role").alias("_role")
    )
    joined = clicks.join(t, clicks["task_id"] == t["_t_id"], "left").join(
        u, clicks["user_id"] == u["_u_id"], "left"
    )
    visible = (
        F.col("_owner").isNull()
        | (F.col("_owner") == F.col("user_id"))
        | F.col("_role").isin(*SUPERVISOR_ROLES)
    )
    reason = (
        F.when(F.col("_t_id").isNull(), "unknown_task")
        .when(F.col("_t_active") != 1, "inactive_task")
        .when(F.col("_u_id").isNull(), "unknown_user")
        .when(F.col("_u_active") != 1, "inactive_user")
        .when(~F.coalesce(visible, F.lit(False)), "not_visible")
    )
    return joined.withColumn("reason", reason).select(*clicks.columns, "reason")


def fold_completions(allowed: DataFrame) -> DataFrame:
    """Last click per (task, user, day) by completed_at, then event id."""
    dated = allowed.withColumn("completion_date", F.to_date("completed_at"))
    folded = latest_per_key(
        dated, ["task_id", "user_id", "completion_date"], ["completed_at", "event_id"],
        ["comment"],
    )
    return folded.select(*COMPLETION_COLUMNS)


def completions_table(clicks: DataFrame, tasks: DataFrame, users: DataFrame) -> DataFrame:
    classified = classify_clicks(clicks, tasks, users)
    return fold_completions(classified.where(F.col("reason").isNull()))


def apply_task_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completions table folded from the allowed task-done clicks."""
    t = StationTables(spark, data_dir)
    return completions_table(t.completion_events, t.tasks, t.users)


def merge_completions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge folded completions into a table: the later click of a key wins."""
    return fold_completions(current.unionByName(incoming.select(*COMPLETION_COLUMNS)))


APPLY_TASK_COMPLETIONS_SQL = """
WITH c AS (
  SELECT e.*, CAST(e.completed_at AS DATE) AS completion_date
  FROM completion_events e
  JOIN tasks t ON t.id = e.task_id AND t.active = 1
  JOIN users u ON u.id = e.user_id AND u.active = 1
  WHERE t.responsible_user_id IS NULL OR t.responsible_user_id = e.user_id
        OR u.role IN ('manager', 'admin'))
SELECT task_id, user_id, completion_date, completed_at, comment, event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY task_id, user_id, completion_date
                               ORDER BY completed_at DESC, event_id DESC) AS rn FROM c)
WHERE rn = 1
"""


# --------------------------------------------------------------------------
# quiz attempts, progress and certificates


def module_quiz(quizzes: DataFrame) -> DataFrame:
    """Each module's quiz: its active quiz with the lowest id."""
    return first_per_key(
        quizzes.where(F.col("active") == 1), ["module_id"], ["id"],
        ["question", "correct_option"],
    )


def grade_attempts(attempts: DataFrame, quizzes: DataFrame) -> DataFrame:
    """Attempts on modules with a quiz, with ``score`` (100 or 0) and ``passed``.

    The module-quiz side has one row per module (bounded by the module
    catalogue) and is broadcast by size.
    """
    q = module_quiz(quizzes).select(
        F.col("module_id").alias("_q_module"), F.col("correct_option").alias("_correct")
    )
    graded = attempts.join(q, attempts["module_id"] == q["_q_module"], "inner")
    right = F.coalesce(F.trim("selected_option") == F.col("_correct"), F.lit(False))
    score = F.when(right, F.lit(100)).otherwise(F.lit(0)).cast("int")
    return graded.withColumn("score", score).withColumn(
        "passed", F.col("score") >= PASSING_SCORE
    ).drop("_q_module", "_correct")


def progress_values() -> list[F.Column]:
    """What a graded attempt makes of the progress on its module."""
    passed = F.col("passed")
    return [
        F.when(passed, TRAINING_DONE).otherwise(TRAINING_IN_PROGRESS).alias("status"),
        F.when(passed, F.lit(100)).otherwise(F.lit(FAILED_ATTEMPT_PERCENT)).cast("int").alias("progress_percent"),
        F.col("score").cast("int"),
        F.when(passed, F.col("attempted_at")).alias("validated_at"),
        F.col("attempted_at").alias("updated_at"),
    ]


def progress_from_graded(graded: DataFrame) -> DataFrame:
    """Last attempt per (user, module) decides progress, even a failed one."""
    last = latest_per_key(
        graded, ["user_id", "module_id"], ["attempted_at", "attempt_id"], ["score", "passed"]
    )
    return last.select("user_id", "module_id", *progress_values())


def certificates_from_graded(graded: DataFrame) -> DataFrame:
    """Last passing attempt per (user, module); failures never revoke."""
    last_pass = latest_per_key(
        graded.where(F.col("passed")), ["user_id", "module_id"],
        ["attempted_at", "attempt_id"], ["score"],
    )
    return last_pass.select(
        "user_id", "module_id", F.col("score").cast("int"),
        F.col("attempted_at").alias("validated_at"),
    )


def training_progress(attempts: DataFrame, quizzes: DataFrame) -> DataFrame:
    return progress_from_graded(grade_attempts(attempts, quizzes))


def training_certificates(attempts: DataFrame, quizzes: DataFrame) -> DataFrame:
    return certificates_from_graded(grade_attempts(attempts, quizzes))


def apply_quiz_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training progress per (user, module) from the graded quiz attempts."""
    t = StationTables(spark, data_dir)
    return training_progress(t.quiz_attempts, t.training_quizzes)


def award_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One certificate per (user, module) from the last passing attempt."""
    t = StationTables(spark, data_dir)
    return training_certificates(t.quiz_attempts, t.training_quizzes)


ATTEMPT_COLUMNS = ("user_id", "module_id", "attempted_at", "attempt_id", "score", "passed")


def last_attempts(graded: DataFrame) -> DataFrame:
    """The last graded attempt per (user, module), ties broken by the larger id.

    Kept for all and for the passing attempts, these rows are all that later
    attempts have to be merged with.
    """
    return latest_per_key(
        graded, ["user_id", "module_id"], ["attempted_at", "attempt_id"], ["score", "passed"]
    ).select(*ATTEMPT_COLUMNS)


GRADED_ATTEMPTS_SQL = """
WITH q AS (SELECT module_id, min(id) AS qid FROM training_quizzes WHERE active = 1 GROUP BY module_id),
g AS (
  SELECT a.*, CASE WHEN trim(a.selected_option) = z.correct_option THEN 100 ELSE 0 END AS score
  FROM quiz_attempts a JOIN q ON q.module_id = a.module_id
  JOIN training_quizzes z ON z.id = q.qid)
SELECT *, score >= 70 AS passed FROM g
"""

APPLY_QUIZ_ATTEMPTS_SQL = f"""
SELECT user_id, module_id,
       CASE WHEN passed THEN 'Terminé' ELSE 'En cours' END AS status,
       CAST(CASE WHEN passed THEN 100 ELSE 50 END AS INTEGER) AS progress_percent,
       CAST(score AS INTEGER) AS score,
       CASE WHEN passed THEN attempted_at END AS validated_at,
       attempted_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, module_id
                                   ORDER BY attempted_at DESC, attempt_id DESC) AS rn
      FROM ({GRADED_ATTEMPTS_SQL}) g) WHERE rn = 1
"""

AWARD_CERTIFICATES_SQL = f"""
SELECT user_id, module_id, CAST(score AS INTEGER) AS score, attempted_at AS validated_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, module_id
                                   ORDER BY attempted_at DESC, attempt_id DESC) AS rn
      FROM ({GRADED_ATTEMPTS_SQL}) g WHERE passed) WHERE rn = 1
"""


# --------------------------------------------------------------------------
# intake monitoring


def intake_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, day and status: number of distinct declarations or taps."""
    t = StationTables(spark, data_dir)
    loss = validate_declarations(t.loss_declarations, t.products).select(
        F.lit("loss").alias("feed"), F.to_date("declared_at").alias("day"), "status"
    )
    clock = validate_clock_events(t.clock_events, t.users).select(
        F.lit("clock").alias("feed"), F.to_date("moment").alias("day"), "status"
    )
    return loss.unionByName(clock).groupBy("feed", "day", "status").agg(
        F.count(F.lit(1)).alias("rows")
    )


INTAKE_REJECT_SUMMARY_SQL = f"""
SELECT 'loss' AS feed, CAST(created_at AS DATE) AS day, status, CAST(count(*) AS BIGINT) AS rows
FROM ({INGEST_LOSS_DECLARATIONS_SQL}) i GROUP BY 1, 2, 3
UNION ALL
SELECT 'clock', CAST(c.moment AS DATE), r.status, CAST(count(*) AS BIGINT)
FROM ({RECORD_CLOCK_EVENTS_SQL}) r
JOIN (SELECT DISTINCT event_id, moment FROM clock_events) c USING (event_id)
GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------
# idempotent writers


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


#: Day of an append target's rows; its files are sorted by it.
EVENT_DAY = "event_day"


def append_new(
    spark: SparkSession, rows: DataFrame, path: str, key: str, moment: str | None = None
) -> None:
    """Append ``rows`` whose ``key`` is not yet in the Parquet table at ``path``.

    The anti-join reads the target's files as listed when the job is planned
    and the new files are committed at the end, so a rerun over the same
    input, or a re-delivered batch, appends nothing twice.

    ``moment`` names the rows' event time, which copies of a row share. The
    table then gets a column ``event_day`` by which each batch is sorted into a
    few files, and only the days that the batch spans are read: the files'
    statistics rule the others out.
    """
    fresh = rows.dropDuplicates([key])
    if moment:
        fresh = fresh.withColumn(EVENT_DAY, F.to_date(moment))
    if _exists(spark, path):
        existing = spark.read.schema(fresh.schema).parquet(path)
        if moment:
            day = F.col(EVENT_DAY)
            first, last, unknown = fresh.agg(F.min(day), F.max(day), F.count_if(day.isNull())).first()
            spanned = day.between(F.lit(first), F.lit(last)) if first else F.lit(False)
            existing = existing.where(spanned | day.isNull() if unknown else spanned)
        existing = existing.select(F.col(key).alias("_seen"))
        fresh = fresh.join(existing, fresh[key] == existing["_seen"], "left_anti")
    if moment:
        fresh = fresh.repartitionByRange(EVENT_DAY).sortWithinPartitions(EVENT_DAY)
    fresh.write.mode("append").parquet(path)


def run_loss_intake(
    spark: SparkSession, data_dir: str, losses_path: str, quarantine_path: str
) -> None:
    """Append accepted declarations to ``losses_path``; quarantine the rest."""
    t = StationTables(spark, data_dir)
    checked = validate_declarations(t.loss_declarations, t.products)
    accepted = checked.where(F.col("status") == "ok").select(
        F.col("decl_id").alias("id"), "product_id", "quantity", "motive", "loss_date",
        "user_id", "value", "comment", "created_at",
    )
    rejected = checked.where(F.col("status") != "ok").select(
        "decl_id", F.col("status").alias("reason"), "declared_at"
    )
    append_new(spark, accepted, losses_path, "id")
    append_new(spark, rejected, quarantine_path, "decl_id")


def run_clock_intake(
    spark: SparkSession, data_dir: str, attendance_path: str, quarantine_path: str
) -> None:
    """Append accepted taps to ``attendance_path``; quarantine the rest."""
    t = StationTables(spark, data_dir)
    checked = validate_clock_events(t.clock_events, t.users)
    accepted = checked.where(F.col("status") == "ok").drop("status", "moment")
    rejected = checked.where(F.col("status") != "ok").select(
        "event_id", "user_id", F.col("status").alias("reason"), "moment"
    )
    append_new(spark, accepted, attendance_path, "event_id")
    append_new(spark, rejected, quarantine_path, "event_id")


def run_completion_merge(
    spark: SparkSession, data_dir: str, completions_path: str, quarantine_path: str,
    snapshot_path: str,
) -> int:
    """Merge allowed clicks into the completions table; quarantine refusals.

    The merged table is written as a new snapshot at ``snapshot_path``
    (readers switch to it atomically); returns its row count.
    """
    t = StationTables(spark, data_dir)
    classified = classify_clicks(drop_copies(t.completion_events, "event_id"), t.tasks, t.users)
    refused = classified.where(F.col("reason").isNotNull()).select(
        "event_id", "task_id", "user_id", "reason", "completed_at"
    )
    append_new(spark, refused, quarantine_path, "event_id")
    incoming = fold_completions(classified.where(F.col("reason").isNull()))
    if _exists(spark, completions_path):
        merged = merge_completions(spark.read.parquet(completions_path), incoming)
    else:
        merged = incoming
    merged.write.mode("errorifexists").parquet(snapshot_path)
    return spark.read.parquet(snapshot_path).count()


def run_quiz_merge(
    spark: SparkSession, data_dir: str, attempts_path: str, snapshot_path: str
) -> None:
    """Merge graded quiz attempts into the attempts kept so far.

    ``attempts_path`` is an earlier snapshot, or does not exist yet. The new
    one holds ``last`` and ``passed``, the last and the last passing attempt
    per (user, module): ``progress_from_graded`` and ``certificates_from_graded``
    turn them into the progress and certificates tables.
    """
    t = StationTables(spark, data_dir)
    graded = grade_attempts(t.quiz_attempts, t.training_quizzes).select(*ATTEMPT_COLUMNS)
    for name, rows in (("last", graded), ("passed", graded.where(F.col("passed")))):
        if _exists(spark, f"{attempts_path}/{name}"):
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{attempts_path}/{name}"))
        last_attempts(rows).write.mode("errorifexists").parquet(f"{snapshot_path}/{name}")
