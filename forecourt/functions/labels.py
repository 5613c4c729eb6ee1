"""Code-to-label mappings as column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.vocabulary import (
    ATTENDANCE_LABELS,
    ROLE_LABELS,
    STATUS_ACTIVE,
    STATUS_INACTIVE,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label(code: Column | str, mapping: Mapping[str, str], default=None) -> Column:
    """Label of ``code`` from ``mapping``; ``default`` for other codes."""
    c = _col(code)
    expr = None
    for key, text in mapping.items():
        expr = F.when(c == key, text) if expr is None else expr.when(c == key, text)
    return expr.otherwise(F.lit(default))


def role_label(role: Column | str) -> Column:
    return label(role, ROLE_LABELS)


def status_label(active: Column | str) -> Column:
    return F.when(_col(active) == 1, STATUS_ACTIVE).otherwise(STATUS_INACTIVE)


def attendance_label(event_type: Column | str) -> Column:
    """'Arrivée' for an arrival, 'Départ' otherwise."""
    c = _col(event_type)
    return F.when(c == "arrivee", ATTENDANCE_LABELS["arrivee"]).otherwise(
        ATTENDANCE_LABELS["depart"]
    )
