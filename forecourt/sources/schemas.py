"""Declared schemas of the station tables (column order as exported)."""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("id", _L), ("name", _S), ("email", _S), ("role", _S), ("active", _I),
        ("created_at", _TS),
    ),
    "products": _schema(
        ("id", _L), ("name", _S), ("category", _S), ("unit_price", _D), ("unit", _S),
        ("active", _I), ("created_at", _TS),
    ),
    "tasks": _schema(
        ("id", _L), ("title", _S), ("description", _S), ("frequency", _S),
        ("responsible_user_id", _L), ("due_time", _S), ("created_by", _L),
        ("active", _I), ("created_at", _TS),
    ),
    "losses": _schema(
        ("id", _L), ("product_id", _L), ("quantity", _D), ("motive", _S),
        ("loss_date", _S), ("user_id", _L), ("value", _D), ("comment", _S),
        ("created_at", _TS),
    ),
    "loss_declarations": _schema(
        ("decl_id", _L), ("user_id", _L), ("product_id", _L), ("quantity_text", _S),
        ("motive", _S), ("loss_date_text", _S), ("comment", _S),
        ("declared_at", _TS), ("received_at", _TS),
    ),
    "clock_events": _schema(
        ("event_id", _L), ("user_id", _L), ("moment", _TS), ("event_type", _S),
        ("received_at", _TS),
    ),
    "completion_events": _schema(
        ("event_id", _L), ("task_id", _L), ("user_id", _L), ("completed_at", _TS),
        ("comment", _S), ("received_at", _TS),
    ),
    "training_modules": _schema(
        ("id", _L), ("title", _S), ("description", _S), ("content", _S),
        ("sort_order", _I), ("active", _I), ("created_at", _TS),
    ),
    "training_quizzes": _schema(
        ("id", _L), ("module_id", _L), ("question", _S), ("option_a", _S),
        ("option_b", _S), ("option_c", _S), ("correct_option", _S), ("active", _I),
        ("created_at", _TS),
    ),
    "quiz_attempts": _schema(
        ("attempt_id", _L), ("user_id", _L), ("module_id", _L),
        ("selected_option", _S), ("attempted_at", _TS), ("received_at", _TS),
    ),
    "user_changes": _schema(
        ("change_id", _L), ("user_id", _L), ("name", _S), ("email", _S), ("role", _S),
        ("active", _I), ("changed_at", _TS),
    ),
    "product_changes": _schema(
        ("change_id", _L), ("product_id", _L), ("name", _S), ("category", _S),
        ("unit_price", _D), ("unit", _S), ("active", _I), ("changed_at", _TS),
    ),
}

STATION_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Later edit feeds and the check-lists.
SCHEMAS |= {
    "task_changes": _schema(
        ("change_id", _L), ("task_id", _L), ("title", _S), ("description", _S), ("frequency", _S),
        ("responsible_user_id", _L), ("due_time", _S), ("changed_by", _L), ("changed_at", _TS),
    ),
    "task_deactivations": _schema(
        ("request_id", _L), ("task_id", _L), ("requested_by", _L), ("requested_at", _TS),
    ),
    "module_changes": _schema(
        ("change_id", _L), ("module_id", _L), ("title", _S), ("description", _S), ("content", _S),
        ("sort_order", _I), ("active", _I), ("question", _S), ("option_a", _S), ("option_b", _S),
        ("option_c", _S), ("correct_option", _S), ("changed_at", _TS),
    ),
    "checklists": _schema(
        ("id", _L), ("position", _I), ("slug", _S), ("title", _S), ("description", _S),
        ("items", T.ArrayType(_S)),
    ),
}

# Schemas of the tables the jobs produce.
ATTENDANCE_SCHEMA = _schema(
    ("event_id", _L), ("user_id", _L), ("event_type", _S),
    ("attendance_date", T.DateType()), ("event_time", _S), ("created_at", _TS),
)
COMPLETIONS_SCHEMA = _schema(
    ("task_id", _L), ("user_id", _L), ("completion_date", T.DateType()),
    ("completed_at", _TS), ("comment", _S), ("event_id", _L),
)
PROGRESS_SCHEMA = _schema(
    ("user_id", _L), ("module_id", _L), ("status", _S), ("progress_percent", _I),
    ("score", _I), ("validated_at", _TS), ("updated_at", _TS),
)
CERTIFICATES_SCHEMA = _schema(
    ("user_id", _L), ("module_id", _L), ("score", _I), ("validated_at", _TS),
)
