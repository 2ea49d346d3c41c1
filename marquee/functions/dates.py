"""Calendar and duration expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tuesday_of_week(day: Column) -> Column:
    """The Tuesday of the Monday-to-Sunday week holding a date (a Monday gives the next day).

    ``dayofweek`` counts Sunday as 1, so ``(dayofweek + 5) % 7`` is the offset from Monday.
    """
    return F.date_add(F.date_sub(day, (F.dayofweek(day) + 5) % 7), 1)


def snapshot_date(instant: Column) -> Column:
    """Snapshot key of an all-time list fetch: the Tuesday of its UTC date's week."""
    return tuesday_of_week(F.to_date(instant))


ISO_DURATION = r"\AP(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?\z"


def _part(duration: Column, group: int) -> Column:
    digits = F.regexp_extract(duration, ISO_DURATION, group)
    return F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))


def duration_parts(duration: Column) -> dict[str, Column]:
    """Hours (days folded in), minutes, seconds, HH:MM:SS text and total seconds of an ISO-8601 duration.

    Missing parts are 0 and nothing carries over; a null or malformed duration gives nulls, and so
    does one whose parts or total exceed 64 bits.
    The text pads each part to two digits without ever cutting a longer one.
    """
    days, h, m, s = (_part(duration, g) for g in (1, 2, 3, 4))
    hours = F.try_add(F.try_multiply(days, F.lit(24)), h)
    total = F.try_add(F.try_add(F.try_multiply(hours, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    ok = duration.rlike(ISO_DURATION) & total.isNotNull()
    parts = {
        "hours": F.when(ok, hours),
        "minutes": F.when(ok, m),
        "seconds": F.when(ok, s),
        "overall_time": F.when(ok, F.format_string("%02d:%02d:%02d", hours, m, s)),
        "duration_seconds": F.when(ok, total),
    }
    return parts
