"""Strict parsing and zone-free arithmetic of wall-clock times.

Calendar times are stored as text.  Only the exact forms below are read;
anything else (``2024-1-5 9:30:00``, the ISO ``T`` form, trailing spaces,
``TBD``) becomes null, so the loaders can reject the row instead of guessing.

All arithmetic here works on ``TIMESTAMP_NTZ`` fields (date, hour, minute,
second) rather than on epoch conversions, which Spark performs in the session
time zone.  Results are therefore the same whatever zone a session uses and
never shift across daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact time text: yyyy-MM-dd HH:mm:ss with an optional '.' and 1-6 digits.
WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Exact day text: yyyy-MM-dd.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(c: Column | str) -> Column:
    """Text to ``TIMESTAMP_NTZ`` when it is exact and names a real instant.

    The pattern check rejects loose forms that a cast would accept; the cast
    then rejects impossible dates and times such as Feb 30 or 24:00.
    """
    c = _col(c)
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def parse_day(c: Column | str) -> Column:
    """Text to ``DATE`` when it is exact ``yyyy-MM-dd`` of a real day, else null."""
    c = _col(c)
    return F.when(c.rlike(DAY_PATTERN), c.try_cast("date"))


def day_start(day: Column | str) -> Column:
    """Midnight at the start of a date, as ``TIMESTAMP_NTZ``."""
    return _col(day).cast("timestamp_ntz")


def add_minutes(ts: Column | str, minutes: Column | int) -> Column:
    """Shift a wall-clock time by whole minutes, zone-free."""
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), m)


def micros_of_day(ts: Column | str) -> Column:
    """Microseconds since the midnight of the time's own date."""
    ts = _col(ts)
    seconds = F.extract(F.lit("SECOND"), ts)  # decimal(8,6), fraction kept
    return (
        F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * MICROS_PER_MINUTE
        + (seconds * 1_000_000).cast("long")
    )


def micros_between(day: Column | str, ts: Column | str) -> Column:
    """Microseconds from the midnight starting ``day`` to ``ts``; may be negative."""
    ts = _col(ts)
    days = F.date_diff(F.to_date(ts), _col(day)).cast("long")
    return days * MICROS_PER_DAY + micros_of_day(ts)


def epoch_millis(ts: Column | str) -> Column:
    """Whole milliseconds since 1970-01-01 00:00 of a wall-clock time read as UTC.

    Fractions below a millisecond are dropped (floor; times before 1970 are
    not expected in calendars).
    """
    ts = _col(ts)
    days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * MILLIS_PER_DAY + F.floor(micros_of_day(ts) / 1000).cast("long")


def wallclock_text(ts: Column | str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` with no fraction, zone-free."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def floor_div(x: Column, d: int) -> Column:
    """Integer division of a long by a positive constant, rounding down, exact."""
    return ((x - F.pmod(x, F.lit(d).cast("long"))) / F.lit(d)).cast("long")


def ceil_div(x: Column, d: int) -> Column:
    """Integer division of a long by a positive constant, rounding up, exact."""
    return -floor_div(-x, d)
