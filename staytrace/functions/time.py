"""Time arithmetic on zone-less timestamps.

All times are ``timestamp_ntz`` wall-clock values.  Differences are taken on
day-time intervals, never through ``unix_*`` functions, so the session time
zone (and any daylight-saving change in it) cannot shift a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offsets are measured from this instant so that every real timestamp gives a
# positive interval; casting a positive interval to whole minutes floors it.
_ORIGIN = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_hours(ts: Column | str, hours: int) -> Column:
    """``ts`` plus a whole number of hours."""
    return _col(ts) + F.expr(f"INTERVAL '{int(hours)}' HOUR")


def subtract_hours(ts: Column | str, hours: int) -> Column:
    """``ts`` minus a whole number of hours."""
    return _col(ts) - F.expr(f"INTERVAL '{int(hours)}' HOUR")


def minute_index(ts: Column | str) -> Column:
    """Number of whole minutes from the origin to ``ts`` (a minute label)."""
    return (_col(ts) - F.expr(_ORIGIN)).cast("interval minute").cast("long")


def day_index(ts: Column | str) -> Column:
    """Calendar day of ``ts`` as a day number, used as a join bucket."""
    return F.unix_date(F.to_date(_col(ts))).cast("long")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed going from ``start`` to ``end``.

    10:00:59 to 10:01:00 is 1; 10:00:00 to 10:00:59 is 0.  Negative when
    ``end`` is earlier than ``start``.
    """
    return minute_index(end) - minute_index(start)
