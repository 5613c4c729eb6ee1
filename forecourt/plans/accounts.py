"""Accounts: listings, role figures, email hygiene, renames, resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.labels import role_label, status_label
from forecourt.operators.fold import first_per_key, latest_per_key
from forecourt.operators.ordered_changes import IN_ORDER, OK, KeepOne, apply_in_order
from forecourt.operators.sequence import positions
from forecourt.sources.tables import StationTables
from forecourt.vocabulary import ROLE_ADMIN, ROLE_EMPLOYEE

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col) -> F.Column:
    """Lower-case the ASCII letters A-Z only (other letters untouched)."""
    return F.translate(col, _UPPER, _LOWER)


def active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active employees numbered by name then id (binary text order)."""
    t = StationTables(spark, data_dir)
    staff = t.users.where((F.col("role") == ROLE_EMPLOYEE) & (F.col("active") == 1)).select(
        "id", "name", "email"
    )
    return positions(staff, ["name", "id"])


ACTIVE_EMPLOYEES_SQL = """
SELECT id, name, email, row_number() OVER (ORDER BY name, id) AS position
FROM users WHERE role = 'employe' AND active = 1
"""


def accounts_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active accounts per role with the role's display label."""
    t = StationTables(spark, data_dir)
    return (
        t.users.where(F.col("active") == 1)
        .groupBy("role")
        .agg(F.count(F.lit(1)).alias("accounts"))
        .select("role", role_label("role").alias("label"), "accounts")
    )


ACCOUNTS_BY_ROLE_SQL = """
SELECT role, CASE role WHEN 'employe' THEN 'Employé' WHEN 'manager' THEN 'Manager'
                       WHEN 'admin' THEN 'Administrateur' END AS label,
       CAST(count(*) AS BIGINT) AS accounts
FROM users WHERE active = 1 GROUP BY role
"""


def active_admin_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of active administrator accounts."""
    t = StationTables(spark, data_dir)
    admin = (F.col("role") == ROLE_ADMIN) & (F.col("active") == 1)
    return t.users.agg(F.count(F.when(admin, 1)).alias("admins"))


ACTIVE_ADMIN_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS admins FROM users WHERE role = 'admin' AND active = 1
"""


def users_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account with labels, numbered by role, name, id."""
    t = StationTables(spark, data_dir)
    rows = t.users.select(
        "id", "name", "email", "role", role_label("role").alias("role_label"),
        status_label("active").alias("status"),
    )
    return positions(rows, ["role", "name", "id"])


USERS_LISTING_SQL = """
SELECT id, name, email, role,
       CASE role WHEN 'employe' THEN 'Employé' WHEN 'manager' THEN 'Manager'
                 WHEN 'admin' THEN 'Administrateur' END AS role_label,
       CASE WHEN active = 1 THEN 'Actif' ELSE 'Inactif' END AS status,
       row_number() OVER (ORDER BY role, name, id) AS position
FROM users
"""


def duplicate_emails_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose emails collide once trimmed and lower-cased."""
    t = StationTables(spark, data_dir)
    keyed = t.users.select(F.lower(F.trim("email")).alias("email_key"), "id")
    shared = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= 2)
    keys = shared.select(F.col("email_key").alias("_key"))
    ids = (
        keyed.join(keys, keyed["email_key"].eqNullSafe(keys["_key"]), "left_semi")
        .groupBy(F.col("email_key").alias("_key")).agg(F.sort_array(F.collect_list("id")).alias("user_ids"))
    )
    return shared.join(ids, shared["email_key"].eqNullSafe(ids["_key"])).select(
        "email_key", "accounts", "user_ids"
    )


DUPLICATE_EMAILS_CI_SQL = """
SELECT lower(trim(email)) AS email_key, CAST(count(*) AS BIGINT) AS accounts,
       list_sort(list(id)) AS user_ids
FROM users GROUP BY 1 HAVING count(*) >= 2
"""


def rename_by_key(users: DataFrame, names: DataFrame) -> DataFrame:
    """Replace stored names by those of a (user_id, name) map; keep the rest."""
    m = names.select(F.col("user_id").alias("_m_id"), F.col("name").alias("_m_name"))
    joined = users.join(m, users["id"] == m["_m_id"], "left")
    return joined.select(
        *[F.coalesce("_m_name", "name").alias("name") if c == "name" else F.col(c)
          for c in users.columns]
    )


def rename_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest requested name per account replaces the stored one."""
    t = StationTables(spark, data_dir)
    latest = latest_per_key(
        t.user_changes.where(F.col("user_id").isNotNull()), ["user_id"],
        ["changed_at", "change_id"], ["name"],
    )
    return rename_by_key(t.users, latest).select("id", "name")


RENAME_USERS_SQL = """
SELECT u.id, coalesce(m.name, u.name) AS name
FROM users u LEFT JOIN (
  SELECT user_id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM user_changes WHERE user_id IS NOT NULL) WHERE rn = 1) m ON m.user_id = u.id
"""


def resolve_emails(batch: DataFrame, users: DataFrame) -> DataFrame:
    """(change_id, email) rows resolved to the lowest active account id.

    Typed emails are trimmed; both sides compare with ASCII letters lowered.
    """
    accounts = first_per_key(
        users.where(F.col("active") == 1).select(ascii_lower(F.col("email")).alias("_key"), "id"),
        ["_key"], ["id"],
    )
    typed = batch.select("change_id", ascii_lower(F.trim("email")).alias("_typed"))
    joined = typed.join(accounts, typed["_typed"] == accounts["_key"])
    return joined.select("change_id", F.col("id").alias("user_id"))


def resolve_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every typed email of the account-edit feed to an active account."""
    t = StationTables(spark, data_dir)
    return resolve_emails(t.user_changes, t.users)


RESOLVE_ACCOUNTS_SQL = f"""
SELECT c.change_id, min(u.id) AS user_id
FROM user_changes c
JOIN users u ON u.active = 1
 AND translate(u.email, '{_UPPER}', '{_LOWER}') = translate(trim(c.email), '{_UPPER}', '{_LOWER}')
GROUP BY c.change_id
"""


# --------------------------------------------------------------------------
# ordered account changes

USER_VALUES = ("name", "email", "role", "active")


def decide_user_changes(users: DataFrame, changes: DataFrame, in_order: int = IN_ORDER) -> DataFrame:
    """Every account change with its status, decided in (changed_at, change_id) order.

    Refusals: 'bad_role' (trimmed role not one of the three), 'unknown_user'
    (edit of an id that does not exist), 'last_admin' (the edit would leave
    no other active administrator), 'duplicate_email' (the lower-cased,
    trimmed email is held by another account at that moment).
    """
    from forecourt.operators.ids import with_target_ids
    from forecourt.vocabulary import ROLES

    staged = with_target_ids(changes, users, "user_id")
    known = users.select(F.col("id").alias("_k_id"))
    staged = staged.join(known, staged["_target"] == known["_k_id"], "left").withColumn(
        "_known", F.col("_k_id").isNotNull()
    ).drop("_k_id")
    staged = staged.select(
        "change_id", "changed_at", "user_id", "_target", "_known",
        F.col("name").alias("_new_name"),
        F.lower(F.trim("email")).alias("_new_email"),
        F.trim("role").alias("_new_role"),
        F.col("active").alias("_new_active"),
    )
    local = (
        F.when(~F.coalesce(F.col("_new_role").isin(*ROLES), F.lit(False)), F.lit("bad_role"))
        .when(F.col("user_id").isNotNull() & ~F.col("_known"), F.lit("unknown_user"))
    )
    active_admin = KeepOne(
        lambda prefix: (F.col(f"{prefix}role") == ROLE_ADMIN) & (F.col(f"{prefix}active") == 1), "last_admin"
    )
    decided = apply_in_order(users, staged, "email", USER_VALUES, local, "duplicate_email", active_admin, in_order)
    ok = F.col("status") == OK
    return decided.select(
        "change_id", "status", "changed_at",
        F.when(ok, F.col("_target")).alias("user_id"),
        *[F.when(ok, F.col(f"_new_{c}")).alias(c) for c in USER_VALUES],
    )


def apply_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account change with its status and the account right after it."""
    t = StationTables(spark, data_dir)
    return decide_user_changes(t.users, t.user_changes).select(
        "change_id", "status", "user_id", "name", "email", "role",
        F.col("active").cast("int"),
    )


def users_after_changes(users: DataFrame, decided: DataFrame) -> DataFrame:
    """Accounts snapshot after the accepted changes (last accepted one wins)."""
    accepted = decided.where(F.col("status") == "ok")
    last = latest_per_key(accepted, ["user_id"], ["changed_at", "change_id"], list(USER_VALUES))
    last = last.select(
        F.col("user_id").alias("id"), *[F.col(c).alias(f"_n_{c}") for c in USER_VALUES],
        F.col("changed_at").alias("_n_at"),
    )
    joined = users.join(last, "id", "full")
    return joined.select(
        "id",
        *[F.coalesce(F.col(f"_n_{c}"), F.col(c)).alias(c) for c in USER_VALUES],
        F.coalesce("created_at", "_n_at").alias("created_at"),
    )


def write_user_changes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the new accounts snapshot and the refused changes with reasons."""
    t = StationTables(spark, data_dir)
    decided = decide_user_changes(t.users, t.user_changes).checkpoint(eager=True)
    base = out_dir.rstrip("/")
    users_after_changes(t.users, decided).write.mode("errorifexists").parquet(f"{base}/users")
    decided.where(F.col("status") != "ok").select(
        "change_id", F.col("status").alias("reason")
    ).write.mode("errorifexists").parquet(f"{base}/refused")
