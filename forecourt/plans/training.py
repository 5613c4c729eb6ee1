"""Staff training: progress matrix, personal pages, catalogue, certificates.

Progress and certificates are derived from the graded quiz attempts
(``forecourt.plans.intake``). The matrix is every active employee paired
with every active module (a replicated equi-join against the module
catalogue), left-joined to progress on (user, module).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.typed import typed
from forecourt.operators.fold import latest_per_key
from forecourt.operators.ids import with_target_ids
from forecourt.operators.ordered_changes import OK, apply_in_order
from forecourt.operators.pairs import attach_scalars, replicated_pairs
from forecourt.operators.sequence import sequence_within
from forecourt.plans.intake import (
    APPLY_QUIZ_ATTEMPTS_SQL,
    AWARD_CERTIFICATES_SQL,
    GRADED_ATTEMPTS_SQL,
    certificates_from_graded,
    grade_attempts,
    module_quiz,
    progress_from_graded,
    training_certificates,
    training_progress,
)
from forecourt.sources.tables import StationTables
from forecourt.vocabulary import (
    QUIZ_OPTIONS,
    ROLE_EMPLOYEE,
    START_PERCENT_BY_SORT_ORDER,
    SUPERVISOR_ROLES,
    TRAINING_DONE,
    TRAINING_IN_PROGRESS,
    TRAINING_NOT_STARTED,
)


def matrix(users: DataFrame, modules: DataFrame, progress: DataFrame) -> DataFrame:
    """Active employees x active modules with progress or its defaults."""
    staff = users.where((F.col("role") == ROLE_EMPLOYEE) & (F.col("active") == 1)).select(
        F.col("id").alias("user_id"), F.col("name").alias("user_name")
    )
    mods = modules.where(F.col("active") == 1).select(
        F.col("id").alias("module_id"), "title", "sort_order"
    )
    pairs = replicated_pairs(staff, mods)
    p = progress.select(
        F.col("user_id").alias("_p_user"), F.col("module_id").alias("_p_module"),
        "status", "progress_percent", "score",
    )
    joined = pairs.join(
        p, (pairs["user_id"] == p["_p_user"]) & (pairs["module_id"] == p["_p_module"]), "left"
    )
    return joined.select(
        "user_id", "module_id", "user_name", "title", "sort_order",
        F.coalesce("status", F.lit(TRAINING_NOT_STARTED)).alias("status"),
        F.coalesce("progress_percent", F.lit(0)).cast("int").alias("progress_percent"),
        F.col("score").cast("int"),
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress of every active employee on every active module."""
    t = StationTables(spark, data_dir)
    progress = training_progress(t.quiz_attempts, t.training_quizzes)
    return matrix(t.users, t.training_modules, progress)


TRAINING_MATRIX_SQL = f"""
SELECT u.id AS user_id, m.id AS module_id, u.name AS user_name, m.title, m.sort_order,
       coalesce(p.status, 'Non commencé') AS status,
       CAST(coalesce(p.progress_percent, 0) AS INTEGER) AS progress_percent, p.score
FROM users u CROSS JOIN training_modules m
LEFT JOIN ({APPLY_QUIZ_ATTEMPTS_SQL}) p ON p.user_id = u.id AND p.module_id = m.id
WHERE u.role = 'employe' AND u.active = 1 AND m.active = 1
"""


def personal_modules(
    users: DataFrame, modules: DataFrame, progress: DataFrame, quizzes: DataFrame
) -> DataFrame:
    viewers = users.where(F.col("active") == 1).select(F.col("id").alias("user_id"))
    q = module_quiz(quizzes).select(F.col("module_id").alias("_q_module"), "question")
    mods = modules.where(F.col("active") == 1).select(
        F.col("id").alias("module_id"), "title", "sort_order"
    )
    mods = mods.join(q, mods["module_id"] == q["_q_module"], "left").drop("_q_module")
    pairs = replicated_pairs(viewers, mods)
    p = progress.select(
        F.col("user_id").alias("_p_user"), F.col("module_id").alias("_p_module"),
        "status", "progress_percent",
    )
    joined = pairs.join(
        p, (pairs["user_id"] == p["_p_user"]) & (pairs["module_id"] == p["_p_module"]), "left"
    )
    return joined.select(
        "user_id", "module_id", "title", "sort_order",
        F.coalesce("status", F.lit(TRAINING_NOT_STARTED)).alias("status"),
        F.coalesce("progress_percent", F.lit(0)).cast("int").alias("progress_percent"),
        "question",
    )


def modules_by_user(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Each active user's active modules with personal status and quiz question.

    ``user_id`` restricts the rows to one user's own training page.
    """
    t = StationTables(spark, data_dir)
    users = t.users
    if user_id is not None:
        users = users.where(F.col("id") == F.lit(int(user_id)))
    progress = training_progress(t.quiz_attempts, t.training_quizzes)
    return personal_modules(users, t.training_modules, progress, t.training_quizzes)


MODULES_BY_USER_SQL = f"""
SELECT u.id AS user_id, m.id AS module_id, m.title, m.sort_order,
       coalesce(p.status, 'Non commencé') AS status,
       CAST(coalesce(p.progress_percent, 0) AS INTEGER) AS progress_percent,
       q.question
FROM users u CROSS JOIN training_modules m
LEFT JOIN ({APPLY_QUIZ_ATTEMPTS_SQL}) p ON p.user_id = u.id AND p.module_id = m.id
LEFT JOIN (SELECT z.module_id, z.question FROM training_quizzes z
           JOIN (SELECT module_id, min(id) AS qid FROM training_quizzes WHERE active = 1 GROUP BY module_id) f
             ON f.qid = z.id) q ON q.module_id = m.id
WHERE u.active = 1 AND m.active = 1
"""


def module_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every module with each of its quizzes, active or not."""
    t = StationTables(spark, data_dir)
    m = t.training_modules.select(
        F.col("id").alias("module_id"), "title", "active", "sort_order"
    )
    q = t.training_quizzes.select(
        F.col("module_id").alias("_q_module"), F.col("id").alias("quiz_id"), "question",
        "option_a", "option_b", "option_c", "correct_option",
        F.col("active").alias("quiz_active"),
    )
    return m.join(q, m["module_id"] == q["_q_module"], "left").drop("_q_module")


MODULE_CATALOGUE_SQL = """
SELECT m.id AS module_id, m.title, m.active, m.sort_order, q.id AS quiz_id, q.question,
       q.option_a, q.option_b, q.option_c, q.correct_option, q.active AS quiz_active
FROM training_modules m LEFT JOIN training_quizzes q ON q.module_id = m.id
"""


def certificates_enriched(
    spark: SparkSession, data_dir: str, module_id: int | None = None,
    user_id: int | None = None, viewer_id: int | None = None,
) -> DataFrame:
    """Certificates with holder name and module title, ready for printing.

    Optional lookup of one certificate by module and holder; an employee
    viewer only ever sees their own certificates, whatever holder is asked.
    """
    t = StationTables(spark, data_dir)
    certs = training_certificates(t.quiz_attempts, t.training_quizzes)
    if module_id is not None:
        certs = certs.where(F.col("module_id") == F.lit(int(module_id)))
    if user_id is not None:
        certs = certs.where(F.col("user_id") == F.lit(int(user_id)))
    if viewer_id is not None:
        viewer = t.users.where(F.col("id") == F.lit(int(viewer_id))).select(
            F.col("id").alias("_viewer"), F.col("role").alias("_viewer_role")
        )
        certs = attach_scalars(certs, viewer).where(
            (F.col("_viewer_role") != ROLE_EMPLOYEE) | (F.col("user_id") == F.col("_viewer"))
        ).drop("_viewer", "_viewer_role")
    u = t.users.select(F.col("id").alias("_u_id"), F.col("name").alias("user_name"))
    m = t.training_modules.select(F.col("id").alias("_m_id"), F.col("title").alias("module_title"))
    joined = certs.join(u, certs["user_id"] == u["_u_id"]).join(
        m, certs["module_id"] == m["_m_id"]
    )
    return joined.select(
        "user_id", "module_id", "user_name", "module_title", "score", "validated_at",
        F.to_date("validated_at").alias("validated_day"),
    )


CERTIFICATES_ENRICHED_SQL = f"""
SELECT c.user_id, c.module_id, u.name AS user_name, m.title AS module_title, c.score,
       c.validated_at, CAST(c.validated_at AS DATE) AS validated_day
FROM ({AWARD_CERTIFICATES_SQL}) c JOIN users u ON u.id = c.user_id
JOIN training_modules m ON m.id = c.module_id
"""


def printed_matrix(rows: DataFrame) -> DataFrame:
    """Training matrix rows with percent and score formatted for print."""
    return rows.select(
        "user_id", "module_id", "user_name", "title", "status",
        F.concat(F.col("progress_percent").cast("string"), F.lit("%")).alias("percent_text"),
        F.coalesce(F.col("score").cast("string"), F.lit("")).alias("score_text"),
    )


def report_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training section of the period report."""
    return printed_matrix(training_matrix(spark, data_dir))


REPORT_TRAINING_SQL = f"""
SELECT user_id, module_id, user_name, title, status,
       CAST(progress_percent AS VARCHAR) || '%' AS percent_text,
       coalesce(CAST(score AS VARCHAR), '') AS score_text
FROM ({TRAINING_MATRIX_SQL}) x
"""


def training_completion_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active module: employees done, under way, not started, certified.

    Only employees with progress are counted per module; the others have not
    started, so no employee x module pairs are formed.
    """
    t = StationTables(spark, data_dir)
    graded = grade_attempts(t.quiz_attempts, t.training_quizzes)
    staff = t.users.where((F.col("role") == ROLE_EMPLOYEE) & (F.col("active") == 1)).select(
        F.col("id").alias("_s_id")
    )

    def per_module(rows: DataFrame, *figures: Column) -> DataFrame:
        return rows.join(staff, rows["user_id"] == staff["_s_id"]).groupBy("module_id").agg(*figures)

    status = F.col("status")
    progress = per_module(
        progress_from_graded(graded),
        F.count(F.when(status == TRAINING_DONE, 1)).alias("done"),
        F.count(F.when(status == TRAINING_IN_PROGRESS, 1)).alias("under_way"),
    )
    certified = per_module(certificates_from_graded(graded), F.count(F.lit(1)).alias("certified"))
    # Repeated rows of a module count as often as they are listed.
    modules = t.training_modules.where(F.col("active") == 1).groupBy(
        F.col("id").alias("module_id")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    modules = attach_scalars(modules, staff.agg(F.count(F.lit(1)).alias("employees")))
    out = (
        modules.where("employees > 0").join(progress, "module_id", "left")
        .join(certified, "module_id", "left").na.fill(0, ["done", "under_way", "certified"])
        .withColumn("not_started", F.col("employees") - F.col("done") - F.col("under_way"))
    )
    figures = ("employees", "done", "under_way", "not_started", "certified")
    return out.select("module_id", *[(F.col(c) * F.col("_rows")).alias(c) for c in figures])


TRAINING_COMPLETION_BY_MODULE_SQL = f"""
SELECT x.module_id, CAST(count(*) AS BIGINT) AS employees,
       CAST(count(CASE WHEN x.status = 'Terminé' THEN 1 END) AS BIGINT) AS done,
       CAST(count(CASE WHEN x.status = 'En cours' THEN 1 END) AS BIGINT) AS under_way,
       CAST(count(CASE WHEN x.status = 'Non commencé' THEN 1 END) AS BIGINT) AS not_started,
       CAST(count(c.user_id) AS BIGINT) AS certified
FROM ({TRAINING_MATRIX_SQL}) x
LEFT JOIN ({AWARD_CERTIFICATES_SQL}) c ON c.user_id = x.user_id AND c.module_id = x.module_id
GROUP BY x.module_id
"""


def starting_rows(users: DataFrame, modules: DataFrame, progress: DataFrame) -> DataFrame:
    """Starting progress for employee x module pairs that have no row yet."""
    staff = users.where(F.col("role") == ROLE_EMPLOYEE).select(F.col("id").alias("user_id"))
    mods = modules.select(F.col("id").alias("module_id"), "sort_order")
    pairs = replicated_pairs(staff, mods)
    have = progress.select(F.col("user_id").alias("_h_user"), F.col("module_id").alias("_h_module"))
    missing = pairs.join(
        have, (pairs["user_id"] == have["_h_user"]) & (pairs["module_id"] == have["_h_module"]),
        "left_anti",
    )
    pct = F.lit(0)
    for order, value in sorted(START_PERCENT_BY_SORT_ORDER.items(), reverse=True):
        pct = F.when(F.col("sort_order") == order, F.lit(value)).otherwise(pct)
    status = (
        F.when(F.col("progress_percent") == 100, TRAINING_DONE)
        .when(F.col("progress_percent") > 0, TRAINING_IN_PROGRESS)
        .otherwise(TRAINING_NOT_STARTED)
    )
    return missing.withColumn("progress_percent", pct.cast("int")).select(
        "user_id", "module_id", status.alias("status"), "progress_percent",
        F.lit(None).cast("int").alias("score"),
        F.lit(None).cast("timestamp_ntz").alias("validated_at"),
    )


def backfill_training_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """A starting progress row for every employee x module without one."""
    t = StationTables(spark, data_dir)
    progress = training_progress(t.quiz_attempts, t.training_quizzes)
    return starting_rows(t.users, t.training_modules, progress)


BACKFILL_TRAINING_PROGRESS_SQL = f"""
SELECT u.id AS user_id, m.id AS module_id,
       CASE WHEN pct = 100 THEN 'Terminé' WHEN pct > 0 THEN 'En cours' ELSE 'Non commencé' END AS status,
       CAST(pct AS INTEGER) AS progress_percent, CAST(NULL AS INTEGER) AS score,
       CAST(NULL AS TIMESTAMP) AS validated_at
FROM users u
CROSS JOIN (SELECT *, CASE sort_order WHEN 1 THEN 80 WHEN 2 THEN 35 ELSE 0 END AS pct FROM training_modules) m
WHERE u.role = 'employe'
  AND NOT EXISTS (SELECT 1 FROM ({APPLY_QUIZ_ATTEMPTS_SQL}) p WHERE p.user_id = u.id AND p.module_id = m.id)
"""


def training_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active user: own active modules, done and started; team matrix size."""
    t = StationTables(spark, data_dir)
    progress = training_progress(t.quiz_attempts, t.training_quizzes)
    active_mods = t.training_modules.where(F.col("active") == 1).select(
        F.col("id").alias("_m_id")
    )
    mine = progress.join(active_mods, progress["module_id"] == active_mods["_m_id"])
    per_user = mine.groupBy(F.col("user_id").alias("_p_user")).agg(
        F.count(F.when(F.col("status") == TRAINING_DONE, 1)).alias("done"),
        F.count(F.when(F.col("progress_percent") > 0, 1)).alias("started"),
    )
    staff = t.users.where((F.col("role") == ROLE_EMPLOYEE) & (F.col("active") == 1))
    scalars = active_mods.agg(F.count(F.lit(1)).alias("modules"))
    scalars = attach_scalars(scalars, staff.agg(F.count(F.lit(1)).alias("_staff")))
    scalars = scalars.select(
        "modules", (F.col("modules") * F.col("_staff")).alias("_pairs")
    )
    viewers = t.users.where(F.col("active") == 1).select(
        F.col("id").alias("viewer_id"), "role"
    )
    out = attach_scalars(viewers, scalars).join(
        per_user, F.col("viewer_id") == F.col("_p_user"), "left"
    )
    return out.select(
        "viewer_id", F.col("modules").cast("bigint"),
        F.coalesce("done", F.lit(0)).cast("bigint").alias("done"),
        F.coalesce("started", F.lit(0)).cast("bigint").alias("started"),
        F.when(F.col("role").isin(*SUPERVISOR_ROLES), F.col("_pairs")).cast("bigint")
        .alias("team_pairs"),
    )


TRAINING_OVERVIEW_SQL = f"""
SELECT v.id AS viewer_id,
  (SELECT CAST(count(*) AS BIGINT) FROM training_modules WHERE active = 1) AS modules,
  CAST((SELECT count(*) FROM ({APPLY_QUIZ_ATTEMPTS_SQL}) p JOIN training_modules m ON m.id = p.module_id AND m.active = 1
        WHERE p.user_id = v.id AND p.status = 'Terminé') AS BIGINT) AS done,
  CAST((SELECT count(*) FROM ({APPLY_QUIZ_ATTEMPTS_SQL}) p JOIN training_modules m ON m.id = p.module_id AND m.active = 1
        WHERE p.user_id = v.id AND p.progress_percent > 0) AS BIGINT) AS started,
  CASE WHEN v.role IN ('manager', 'admin') THEN (SELECT CAST(count(*) AS BIGINT) FROM ({TRAINING_MATRIX_SQL}) x) END AS team_pairs
FROM users v WHERE v.active = 1
"""


MODULE_VALUES = ("title", "description", "content", "sort_order", "active")
QUIZ_VALUES = ("question", "option_a", "option_b", "option_c", "correct_option", "active")


def decide_module_changes(modules: DataFrame, changes: DataFrame) -> DataFrame:
    """Each module edit with its status, decided in (changed_at, change_id) order.

    ``changes`` has change_id, module_id (null = new module), title,
    description, content, sort_order, active, question, option_a..c,
    correct_option, changed_at. Texts lose the white space around them; a sort
    order that wasn't sent (null) is 0, an answer that wasn't sent 'A'. Refusals:
    'unknown_module', 'bad_answer' (none of A, B and C) and 'title_clash' (the
    title is another module's at that moment). Returns ``_target``, the module's
    id, and the values as ``_new_<column>``.
    """
    texts = ("title", "description", "content", "question", "option_a", "option_b", "option_c")
    values = tuple(dict.fromkeys(MODULE_VALUES + QUIZ_VALUES))
    sent = changes.withColumns({c: F.coalesce(typed(c), F.lit("")) for c in texts} | {
        "sort_order": F.coalesce("sort_order", F.lit(0)),
        "active": F.coalesce((F.col("active") == 1).cast("int"), F.lit(0)),
        "correct_option": F.coalesce(typed("correct_option"), F.lit("A")),
    })
    known = modules.select(F.col("id").alias("_k_id")).distinct()
    found = sent.join(known, sent["module_id"] == known["_k_id"], "left")
    unknown = F.col("module_id").isNotNull() & F.col("_k_id").isNull()
    staged = with_target_ids(found.where(~unknown), modules, "module_id").unionByName(
        found.where(unknown).withColumn("_target", F.col("module_id"))
    ).select(
        "change_id", "changed_at", "_target", F.col("_k_id").isNotNull().alias("_known"), "module_id",
        *[F.col(c).alias(f"_new_{c}") for c in values],
    )
    local = F.when(F.col("module_id").isNotNull() & ~F.col("_known"), "unknown_module").when(
        ~F.col("_new_correct_option").isin(*QUIZ_OPTIONS), "bad_answer"
    )
    return apply_in_order(modules, staged, "title", ["title"], local, "title_clash")


def save_module_changes(
    modules: DataFrame, quizzes: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert modules with their quiz; returns (modules, quizzes) snapshots.

    Of the edits that ``decide_module_changes`` accepts the last one per module
    wins. It rewrites *all* quizzes of the module, which are active when the module
    is; a module without a quiz gets one. New ids follow the largest module and
    quiz ids.
    """
    return modules_after_changes(modules, quizzes, decide_module_changes(modules, changes))


def modules_after_changes(modules: DataFrame, quizzes: DataFrame, decided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Modules and quizzes after the accepted edits, as ``save_module_changes`` returns them."""
    values = tuple(dict.fromkeys(MODULE_VALUES + QUIZ_VALUES))
    last = latest_per_key(
        decided.where(F.col("status") == OK), ["_target"], ["changed_at", "change_id"],
        [f"_new_{c}" for c in values],
    ).withColumnRenamed("changed_at", "_at").drop("change_id")

    def changed(rows: DataFrame, key: str, names: tuple[str, ...]) -> list[Column]:
        kinds = dict(rows.dtypes)
        return [
            F.when(F.col("_target").isNotNull(), F.col(f"_new_{c}").cast(kinds[c])).otherwise(F.col(c)).alias(c)
            if c in names
            else F.coalesce(c, {key: "_target", "created_at": "_at"}[c]).alias(c)
            if c in (key, "created_at")
            else F.col(c)
            for c in rows.columns
        ]

    saved_modules = modules.join(last, modules["id"] == last["_target"], "full").select(
        *changed(modules, "id", MODULE_VALUES)
    )
    top = int(quizzes.agg(F.max("id")).first()[0] or 0)
    without = last.join(quizzes, last["_target"] == quizzes["module_id"], "left_anti").select("_target")
    new_ids = sequence_within(without, [], ["_target"], "_number").select(
        (F.col("_number") + top).alias("id"), F.col("_target").alias("module_id")
    )
    blank = [F.lit(None).cast(kind).alias(c) for c, kind in quizzes.dtypes if c not in ("id", "module_id")]
    all_quizzes = quizzes.unionByName(new_ids.select("id", "module_id", *blank))
    saved_quizzes = all_quizzes.join(last, all_quizzes["module_id"] == last["_target"], "left").select(
        *changed(quizzes, "module_id", QUIZ_VALUES)
    )
    return saved_modules, saved_quizzes


def save_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modules with their quizzes after the module edits, one row for each quiz."""
    t = StationTables(spark, data_dir)
    modules, quizzes = save_module_changes(t.training_modules, t.training_quizzes, t.module_changes)
    quizzes = quizzes.select(
        F.col("module_id").alias("_module"), F.col("id").alias("quiz_id"), "question", "correct_option",
        F.col("active").alias("quiz_active"),
    )
    return modules.join(quizzes, modules["id"] == quizzes["_module"], "left").select(
        F.col("id").alias("module_id"), "title", "sort_order", "active", "quiz_id", "question", "correct_option",
        "quiz_active",
    )


def add_starting_progress(spark: SparkSession, data_dir: str, progress_path: str) -> None:
    """Append a starting row to the progress table where a pair has none yet."""
    t = StationTables(spark, data_dir)
    progress = spark.read.parquet(progress_path)
    starting_rows(t.users, t.training_modules, progress).write.mode("append").parquet(progress_path)


def quiz_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per module with a quiz: graded attempts, passing attempts, pass rate
    and how many users hold its certificate, to spot quizzes people fail."""
    t = StationTables(spark, data_dir)
    graded = grade_attempts(t.quiz_attempts, t.training_quizzes).dropDuplicates(["attempt_id"])
    per_module = graded.groupBy("module_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("passed"), 1)).alias("passed"),
    )
    certified = certificates_from_graded(graded).groupBy(
        F.col("module_id").alias("_c_module")
    ).agg(F.count(F.lit(1)).alias("certified_users"))
    titles = t.training_modules.select(F.col("id").alias("_m_id"), "title")
    out = per_module.join(titles, per_module["module_id"] == titles["_m_id"], "left").join(
        certified, per_module["module_id"] == certified["_c_module"], "left"
    )
    return out.select(
        "module_id", "title", "attempts", "passed",
        (F.col("passed") / F.col("attempts")).alias("pass_rate"),
        F.coalesce("certified_users", F.lit(0)).cast("bigint").alias("certified_users"),
    )


QUIZ_PASS_RATES_SQL = f"""
WITH g AS (SELECT DISTINCT attempt_id, user_id, module_id, attempted_at, score, passed
           FROM ({GRADED_ATTEMPTS_SQL}) x)
SELECT g.module_id, m.title, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(CASE WHEN g.passed THEN 1 END) AS BIGINT) AS passed,
       count(CASE WHEN g.passed THEN 1 END) / count(*) AS pass_rate,
       CAST(coalesce(any_value(c.n), 0) AS BIGINT) AS certified_users
FROM g LEFT JOIN training_modules m ON m.id = g.module_id
LEFT JOIN (SELECT module_id, count(*) AS n FROM ({AWARD_CERTIFICATES_SQL}) a GROUP BY module_id) c
  ON c.module_id = g.module_id
GROUP BY g.module_id, m.title
"""
