"""Time-of-day rules for task due times and timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.vocabulary import DEFAULT_DUE_SECONDS

# Accepted due-time forms: HH, HHMM, HH:MM, HHMMSS, HH:MM:SS, optionally
# prefixed by 'T'; seconds may carry a '.' or ',' fraction of 1-6 digits
# (further digits ignored). The back-reference keeps one separator style.
DUE_TIME_PATTERN = (
    r"^T?([01][0-9]|2[0-3])(?:(:?)([0-5][0-9])"
    r"(?:\2([0-5][0-9])(?:[.,]([0-9]{1,6})[0-9]*)?)?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def due_parsed(due_time: Column | str) -> Column:
    """True when the due time is a readable time of day."""
    return F.coalesce(_col(due_time).rlike(DUE_TIME_PATTERN), F.lit(False))


def due_seconds(due_time: Column | str) -> Column:
    """Seconds of the day of a free-text due time; 64800 (18:00) if unreadable."""
    c = _col(due_time)

    def part(idx: int) -> Column:
        return F.regexp_extract(c, DUE_TIME_PATTERN, idx)

    def number(idx: int) -> Column:
        g = part(idx)
        return F.when(g != "", g.try_cast("double")).otherwise(F.lit(0.0))

    fraction = F.when(
        part(5) != "", F.concat(F.lit("0."), part(5)).try_cast("double")
    ).otherwise(F.lit(0.0))
    seconds = number(1) * 3600 + number(3) * 60 + number(4) + fraction
    return F.when(due_parsed(c), seconds).otherwise(F.lit(float(DEFAULT_DUE_SECONDS)))


def seconds_of(moment: dt.datetime | dt.time) -> int:
    """Seconds since midnight of a wall-clock time."""
    t = moment.time() if isinstance(moment, dt.datetime) else moment
    return t.hour * 3600 + t.minute * 60 + t.second


def hhmm(ts: Column | str) -> Column:
    """'HH:mm' text of a timestamp, cut from its own text: date patterns would
    read a wall-clock time in the session's zone, where it may not exist."""
    return F.substring(_col(ts).cast("string"), 12, 5)


def hhmmss(ts: Column | str) -> Column:
    """'HH:mm:ss' text of a timestamp."""
    return F.substring(_col(ts).cast("string"), 12, 8)


def iso_date_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd' text of a timestamp."""
    return F.substring(_col(ts).cast("string"), 1, 10)


def truncate_to_second(ts: Column | str) -> Column:
    """Drop the sub-second part of a wall-clock timestamp (stays NTZ)."""
    return F.to_timestamp_ntz(F.substring(_col(ts).cast("string"), 1, 19))


def wall_clock(moment: dt.datetime) -> Column:
    """A wall-clock literal (TIMESTAMP_NTZ), independent of any time zone.

    Built from its text so that neither the Python process's zone nor the
    session zone shifts it when it is compared with wall-clock columns.
    """
    return F.to_timestamp_ntz(F.lit(moment.isoformat(sep=" ")))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (wall-clock, no zone, no DST)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def as_utc_instant(ts: Column | str) -> Column:
    """The instant whose UTC reading is this wall-clock time.

    Event-time operators (watermarks, windows) need zone-aware timestamps;
    reading the wall clock as UTC keeps hours whole and ordered in every
    session zone.
    """
    return F.timestamp_seconds(
        seconds_between(F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), _col(ts))
    )


def hour_start(ts: Column | str) -> Column:
    """Wall-clock start of the hour (TIMESTAMP_NTZ), without any zone."""
    return F.to_timestamp_ntz(F.concat(F.substring(_col(ts).cast("string"), 1, 13), F.lit(":00:00")))
