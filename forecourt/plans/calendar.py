"""Reporting calendar of the scheduled jobs.

Every operator takes explicit days and moments; the job entry points use
these defaults when none is given, so that a run is reproducible.
"""

from __future__ import annotations

import datetime as dt

AS_OF_DAY = dt.date(2025, 6, 18)
NOW = dt.datetime(2025, 6, 18, 14, 0, 0)
SINCE_DAY = dt.date(2025, 6, 16)
PERIOD_START = dt.date(2025, 6, 1)
PERIOD_END = dt.date(2025, 6, 18)
SHARE_WINDOW_DAYS = 30
DEFAULT_VIEWERS = (4, 1)
