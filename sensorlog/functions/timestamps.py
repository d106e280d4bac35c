"""Wall-clock timestamp handling.

Station times are local wall-clock values stored as ``TIMESTAMP_NTZ``. Everything here
works on the written fields of the value, so no session time zone can shift a reading.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time text a station may write: date, 'T' or one space, hh:mm[:ss[.f{1,6}]],
# then optionally 'Z', +hh:mm or +hhmm (either sign). Nothing else, no surrounding spaces.
ISO_LOCAL_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)(?:Z|[+-]\d{2}:?\d{2})?\z"
)


def wall_clock_ts(text: Column) -> Column:
    """Parse station date-time text as wall-clock ``TIMESTAMP_NTZ``, discarding any offset.

    The offset is never applied: ``10:05:10-0500``, ``10:05:10-05:00``, ``10:05:10Z`` and
    ``10:05:10`` all give 10:05:10. Text of any other layout, and impossible calendar
    values, give NULL.
    """
    date_part = F.regexp_extract(text, ISO_LOCAL_PATTERN, 1)
    time_part = F.regexp_extract(text, ISO_LOCAL_PATTERN, 2)
    local = F.concat(date_part, F.lit("T"), time_part)
    return F.when(text.rlike(ISO_LOCAL_PATTERN), local.try_cast("timestamp_ntz"))


def floor_minutes(ts: Column, minutes: int) -> Column:
    """Floor a wall-clock timestamp to a bucket of ``minutes`` (1, 5, 15, 30 or 60).

    Buckets start at whole multiples of the width within the hour. Built from the
    written fields, so the result is ``TIMESTAMP_NTZ`` whatever the session zone.
    """
    if minutes <= 0 or 60 % minutes:
        raise ValueError(f"bucket width must divide an hour, got {minutes} minutes")
    minute = F.minute(ts)
    if minutes == 60:
        minute = F.lit(0)
    elif minutes > 1:
        minute = minute - minute % minutes
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), minute, F.lit(0))


def floor_hour(ts: Column) -> Column:
    """Floor a wall-clock timestamp to the whole hour."""
    return floor_minutes(ts, 60)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    delta = later - earlier
    return (
        F.extract(F.lit("DAY"), delta).cast("double") * 86400.0
        + F.extract(F.lit("HOUR"), delta).cast("double") * 3600.0
        + F.extract(F.lit("MINUTE"), delta).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), delta).cast("double")
    )


def yyyymmdd(ts: Column) -> Column:
    """``yyyyMMdd`` text of a wall-clock timestamp."""
    return F.translate(F.substring(ts.cast("string"), 1, 10), "-", "")


def wall_clock_literal(value: _dt.datetime) -> Column:
    """``value`` as a wall-clock timestamp, whatever the time zones of session and process."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
