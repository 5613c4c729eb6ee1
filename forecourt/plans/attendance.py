"""Attendance: daily listings and figures, weekly summaries, work shifts.

Attendance records are the accepted clock taps. Day-bound queries restrict
the raw taps to the day's time range first (a filter the Parquet scan can
use); the attendance date is the date of the tap, so this is equivalent.

Work shifts pair each arrival with the next tap of the same employee, which is
carried back to it over sorted blocks: no window holds a user's whole history and
no tap is joined to another one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import week_start
from forecourt.functions.labels import attendance_label
from forecourt.functions.times import seconds_between, wall_clock
from forecourt.operators.asof import as_of_join
from forecourt.operators.scope import scoped_rows, scoped_totals, split_viewers
from forecourt.operators.sequence import carry_last
from forecourt.plans import calendar
from forecourt.plans.intake import ATTENDANCE_OK_SQL, attendance_records
from forecourt.plans.losses import active_viewers
from forecourt.sources.tables import StationTables
from forecourt.vocabulary import ARRIVAL, DEPARTURE, ROLE_EMPLOYEE


def taps_of_day(events: DataFrame, day: dt.date) -> DataFrame:
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return events.where(
        (F.col("moment") >= wall_clock(start)) & (F.col("moment") < wall_clock(end))
    )


def day_rows(events: DataFrame, users: DataFrame, day: dt.date) -> DataFrame:
    """Attendance of ``day`` joined to the account (name, readable label)."""
    att = attendance_records(taps_of_day(events, day), users)
    names = users.select(F.col("id").alias("_u_id"), F.col("name").alias("user_name"))
    joined = att.join(names, att["user_id"] == names["_u_id"])
    return joined.select(
        "event_id", "user_id", "user_name", "event_type",
        attendance_label("event_type").alias("label"),
        F.substring("event_time", 1, 5).alias("time_text"), "created_at",
    )


def attendance_day(
    spark: SparkSession, data_dir: str, day: dt.date = calendar.AS_OF_DAY
) -> DataFrame:
    """Attendance records of one day with user name and readable type."""
    t = StationTables(spark, data_dir)
    return day_rows(t.clock_events, t.users, day)


ATTENDANCE_DAY_SQL = f"""
SELECT a.event_id, a.user_id, u.name AS user_name, a.event_type,
       CASE WHEN a.event_type = 'arrivee' THEN 'Arrivée' ELSE 'Départ' END AS label,
       substr(a.event_time, 1, 5) AS time_text, a.created_at
FROM ({ATTENDANCE_OK_SQL}) a JOIN users u ON u.id = a.user_id
WHERE a.attendance_date = DATE '2025-06-18'
"""


def attendance_kpis(
    spark: SparkSession, data_dir: str, day: dt.date = calendar.AS_OF_DAY
) -> DataFrame:
    """Arrivals, departures and total of a day for every active viewer."""
    t = StationTables(spark, data_dir)
    rows = day_rows(t.clock_events, t.users, day).select("user_id", "event_type")
    out = scoped_totals(
        active_viewers(t.users),
        rows,
        [
            F.count(F.when(F.col("event_type") == ARRIVAL, 1)).alias("arrivals"),
            F.count(F.when(F.col("event_type") == DEPARTURE, 1)).alias("departures"),
        ],
        {"arrivals": 0, "departures": 0},
    )
    return out.select(
        "viewer_id", F.col("arrivals").cast("bigint"), F.col("departures").cast("bigint"),
        (F.col("arrivals") + F.col("departures")).cast("bigint").alias("total"),
    )


ATTENDANCE_KPIS_SQL = f"""
SELECT v.id AS viewer_id,
  CAST(count(CASE WHEN d.event_type = 'arrivee' THEN 1 END) AS BIGINT) AS arrivals,
  CAST(count(CASE WHEN d.event_type = 'depart' THEN 1 END) AS BIGINT) AS departures,
  CAST(count(CASE WHEN d.event_type IN ('arrivee', 'depart') THEN 1 END) AS BIGINT) AS total
FROM users v LEFT JOIN ({ATTENDANCE_DAY_SQL}) d ON v.role <> 'employe' OR d.user_id = v.id
WHERE v.active = 1
GROUP BY v.id
"""


def attendance_overview(
    spark: SparkSession, data_dir: str, day: dt.date = calendar.AS_OF_DAY,
    viewer_ids=calendar.DEFAULT_VIEWERS,
) -> DataFrame:
    """The day's attendance rows each chosen viewer may see, with labels."""
    t = StationTables(spark, data_dir)
    employees, supervisors = split_viewers(t.users, viewer_ids)
    rows = day_rows(t.clock_events, t.users, day)
    return scoped_rows(rows, employees, supervisors).select(
        "viewer_id", "event_id", "user_name", "label", "time_text"
    )


ATTENDANCE_OVERVIEW_SQL = f"""
SELECT v.id AS viewer_id, d.event_id, d.user_name, d.label, d.time_text
FROM users v JOIN ({ATTENDANCE_DAY_SQL}) d ON v.role <> 'employe' OR d.user_id = v.id
WHERE v.id IN (4, 1)
"""


def attendance_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and ISO week: arrivals, departures, days with an arrival."""
    t = StationTables(spark, data_dir)
    att = attendance_records(t.clock_events, t.users)
    arrival = F.col("event_type") == ARRIVAL
    return att.groupBy("user_id", week_start("attendance_date").alias("week_start")).agg(
        F.count(F.when(arrival, 1)).alias("arrivals"),
        F.count(F.when(F.col("event_type") == DEPARTURE, 1)).alias("departures"),
        F.countDistinct(F.when(arrival, F.col("attendance_date"))).alias("days_present"),
    )


ATTENDANCE_BY_PERIOD_SQL = f"""
SELECT user_id, CAST(date_trunc('week', attendance_date) AS DATE) AS week_start,
       CAST(count(CASE WHEN event_type = 'arrivee' THEN 1 END) AS BIGINT) AS arrivals,
       CAST(count(CASE WHEN event_type = 'depart' THEN 1 END) AS BIGINT) AS departures,
       CAST(count(DISTINCT CASE WHEN event_type = 'arrivee' THEN attendance_date END) AS BIGINT) AS days_present
FROM ({ATTENDANCE_OK_SQL}) a
GROUP BY 1, 2
"""


def with_next_tap(attendance: DataFrame) -> DataFrame:
    """Taps with ``next``, the same employee's next one in (created_at, event_id) order."""
    taps = attendance.select(
        "user_id", "event_id", "event_type", "created_at",
        F.struct("event_type", "created_at").alias("_tap"),
    )
    latest_first = [F.col("created_at").desc(), F.col("event_id").desc()]
    return carry_last(taps, ["user_id"], latest_first, "_tap", "next", inclusive=False).drop("_tap")


def pair_shifts(attendance: DataFrame) -> DataFrame:
    """One row per arrival with the departure that closes it, if any.

    A departure closes the arrival when it is the employee's next tap in
    (created_at, event_id) order; a further arrival first leaves it open.
    """
    end_at = F.when(F.col("next.event_type") == DEPARTURE, F.col("next.created_at"))
    return with_next_tap(attendance).where(F.col("event_type") == ARRIVAL).select(
        "user_id",
        F.col("event_id").alias("arrival_event_id"),
        F.col("created_at").alias("start_at"),
        end_at.alias("end_at"),
        F.floor(seconds_between(F.col("created_at"), end_at) / 60).cast("bigint").alias("minutes"),
    )


def work_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arrival paired with the next departure of the same employee."""
    t = StationTables(spark, data_dir)
    return pair_shifts(attendance_records(t.clock_events, t.users))


WORK_SHIFTS_SQL = f"""
WITH a AS (
  SELECT user_id, event_id, event_type, created_at,
         lead(event_type) OVER w AS next_type, lead(created_at) OVER w AS next_at
  FROM ({ATTENDANCE_OK_SQL}) r
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at, event_id))
SELECT user_id, event_id AS arrival_event_id, created_at AS start_at,
       CASE WHEN next_type = 'depart' THEN next_at END AS end_at,
       CAST(floor(date_diff('second', created_at, CASE WHEN next_type = 'depart' THEN next_at END) / 60) AS BIGINT) AS minutes
FROM a WHERE event_type = 'arrivee'
"""


def tap_anomalies(attendance: DataFrame) -> DataFrame:
    """Per employee and day: arrivals never closed by a departure and
    departures with no open arrival before them.

    Every departure counts as a stray one at first; each arrival that is closed
    takes one away on the day of its departure.
    """
    day = F.to_date("created_at")
    arrival, closed = F.col("event_type") == ARRIVAL, F.coalesce(F.col("next.event_type") == DEPARTURE, F.lit(False))
    entry = (
        F.when(arrival & closed, F.struct(F.to_date("next.created_at").alias("day"), F.lit(0).alias("open"), F.lit(-1).alias("stray")))
        .when(arrival, F.struct(day.alias("day"), F.lit(1).alias("open"), F.lit(0).alias("stray")))
        .otherwise(F.struct(day.alias("day"), F.lit(0).alias("open"), F.lit(1).alias("stray")))
    )
    return (
        with_next_tap(attendance).withColumn("_entry", entry)
        .groupBy("user_id", F.col("_entry.day").alias("attendance_date"))
        .agg(F.sum("_entry.open").alias("open_arrivals"), F.sum("_entry.stray").alias("stray_departures"))
        .where((F.col("open_arrivals") > 0) | (F.col("stray_departures") > 0))
    )


def attendance_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an employee left an arrival open or tapped a departure
    without an open arrival, for the manager to correct the records."""
    t = StationTables(spark, data_dir)
    return tap_anomalies(attendance_records(t.clock_events, t.users))


ATTENDANCE_ANOMALIES_SQL = f"""
WITH a AS (
  SELECT user_id, attendance_date, event_type,
         lead(event_type) OVER w AS next_type, lag(event_type) OVER w AS prev_type
  FROM ({ATTENDANCE_OK_SQL}) r
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at, event_id))
SELECT user_id, attendance_date,
       CAST(count(CASE WHEN event_type = 'arrivee' AND coalesce(next_type, '') <> 'depart' THEN 1 END) AS BIGINT) AS open_arrivals,
       CAST(count(CASE WHEN event_type = 'depart' AND coalesce(prev_type, '') <> 'arrivee' THEN 1 END) AS BIGINT) AS stray_departures
FROM a GROUP BY 1, 2
HAVING open_arrivals > 0 OR stray_departures > 0
"""


def place_on_shifts(losses: DataFrame, shifts: DataFrame) -> DataFrame:
    """Each loss (``id, user_id, created_at``) held against its declarer's last shift.

    'no_arrival' before the first arrival, 'open_shift' when the shift has no
    end, 'on_shift' up to its end, else 'off_shift'.
    """
    placed = as_of_join(
        losses.select("id", "user_id", "created_at"), shifts, "user_id", "created_at", "id", "start_at",
        ["arrival_event_id"], "shift",
    )
    status = (
        F.when(F.col("shift").isNull(), "no_arrival").when(F.col("shift.end_at").isNull(), "open_shift")
        .when(F.col("created_at") <= F.col("shift.end_at"), "on_shift").otherwise("off_shift")
    )
    return placed.select("id", "user_id", status.alias("status"), F.col("shift.arrival_event_id").alias("arrival_event_id"))


def losses_on_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active employee's losses against the clocked shifts, to find losses
    declared by someone who wasn't at work."""
    t = StationTables(spark, data_dir)
    staff = t.users.where((F.col("role") == ROLE_EMPLOYEE) & (F.col("active") == 1)).select(F.col("id").alias("user_id"))
    shifts = pair_shifts(attendance_records(t.clock_events, t.users))
    return place_on_shifts(t.losses.join(staff, "user_id", "left_semi"), shifts)


LOSSES_ON_SHIFT_SQL = f"""
WITH s AS ({WORK_SHIFTS_SQL}),
l AS (SELECT l.* FROM losses l JOIN users u ON u.id = l.user_id AND u.role = 'employe' AND u.active = 1),
p AS (
  SELECT l.id, l.user_id, l.created_at, s.arrival_event_id, s.end_at,
         row_number() OVER (PARTITION BY l.id ORDER BY s.start_at DESC, s.arrival_event_id DESC) AS rn
  FROM l LEFT JOIN s ON s.user_id = l.user_id AND s.start_at <= l.created_at)
SELECT id, user_id, arrival_event_id,
       CASE WHEN arrival_event_id IS NULL THEN 'no_arrival' WHEN end_at IS NULL THEN 'open_shift'
            WHEN created_at <= end_at THEN 'on_shift' ELSE 'off_shift' END AS status
FROM p WHERE rn = 1
"""


def timesheet(shifts: DataFrame, longest_hours: int = 24) -> DataFrame:
    """Seconds worked per employee and calendar day; night shifts are split at midnight.

    A shift without an end, or longer than ``longest_hours``, is unclosed: it counts
    no time, but shows up on the day it started.
    """
    start, end = F.col("start_at"), F.col("end_at")
    length = seconds_between(start, end)
    closed = F.coalesce(length <= longest_hours * 3600, F.lit(False))
    # A shift that ends at midnight doesn't touch the day after.
    last = F.when(closed & (length > 0), F.to_date(end - F.expr("INTERVAL 1 SECOND"))).otherwise(F.to_date(start))
    days = shifts.select("*", closed.alias("_closed"), F.explode(F.sequence(F.to_date(start), last)).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    part = seconds_between(F.greatest(start, midnight), F.least(end, midnight + F.expr("INTERVAL 1 DAY")))
    return days.groupBy("user_id", "day").agg(
        F.sum(F.when(F.col("_closed"), part).otherwise(0)).alias("seconds"),
        F.count_if(~F.col("_closed")).alias("unclosed_shifts"),
    )


def timesheet_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time worked per employee and calendar day, from the clocked shifts."""
    return timesheet(work_shifts(spark, data_dir))


TIMESHEET_BY_DAY_SQL = f"""
WITH s AS (
  SELECT *, coalesce(date_diff('second', start_at, end_at) <= 86400, false) AS closed FROM ({WORK_SHIFTS_SQL}) w),
d AS (
  SELECT user_id, closed, CAST(start_at AS DATE) AS day,
         date_diff('second', start_at, least(end_at, date_trunc('day', start_at) + INTERVAL 1 DAY)) AS part
  FROM s
  UNION ALL
  SELECT user_id, closed, CAST(end_at AS DATE), date_diff('second', date_trunc('day', end_at), end_at)
  FROM s WHERE closed AND CAST(end_at AS DATE) > CAST(start_at AS DATE) AND end_at > date_trunc('day', end_at))
SELECT user_id, day, CAST(sum(CASE WHEN closed THEN part ELSE 0 END) AS BIGINT) AS seconds,
       CAST(count(CASE WHEN NOT closed THEN 1 END) AS BIGINT) AS unclosed_shifts
FROM d GROUP BY 1, 2
"""
