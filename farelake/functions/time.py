"""Time expressions: Eastern snapshot stamps and leg-relative time windows.

Flight times are airport-local wall clock and stored as TIMESTAMP_NTZ; the
snapshot stamp is US Eastern wall clock.  Nothing here depends on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_ZONE = "America/New_York"


def instant_to_wall_clock(instant: Column, zone: str = SNAPSHOT_ZONE) -> Column:
    """A TIMESTAMP (an instant) as the naive wall clock of ``zone``, to the microsecond.

    ``from_utc_timestamp`` shifts the instant's UTC microseconds by the zone's offset
    at that instant (daylight saving included); the shifted count is then laid onto
    the NTZ epoch, which involves no session zone at all.
    """
    wall_micros = F.unix_micros(F.from_utc_timestamp(instant, zone))
    return F.timestamp_add("MICROSECOND", wall_micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def minutes_after(day: Column, minutes: Column) -> Column:
    """The NTZ moment ``minutes`` after midnight of ``day`` (minutes may exceed a day)."""
    return F.timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz"))


def within_window(window: Column, leg_date: Column, moment: Column) -> Column:
    """Inclusive window check relative to the leg date; a NULL window always holds.

    A set window fails a NULL moment.
    """
    low = minutes_after(leg_date, window.getField("start_min"))
    high = minutes_after(leg_date, window.getField("end_min"))
    inside = moment.isNotNull() & (moment >= low) & (moment <= high)
    return window.isNull() | F.coalesce(inside, F.lit(False))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` with both cut to the minute first (minute boundaries crossed)."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end))
