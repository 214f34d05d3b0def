"""Time-derived trip columns and clock-text parsing.

Trip times are wall-clock values without a zone (``timestamp_ntz``). All
fields are extracted from the timestamp itself rather than formatted through
the session time zone, so a pickup at 02:30 on a clock-change night keeps
hour 2 and durations across the change are plain wall-clock differences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a clock time typed as H:mm or H:mm:ss, one or two hour digits,
# with surrounding white space allowed.
CLOCK_TEXT_PATTERN = r"^\s*(\d{1,2}):(\d{2})(?::(\d{2}))?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_duration(pickup: Column | str, dropoff: Column | str) -> Column:
    """Minutes between pickup and dropoff, from whole epoch seconds.

    May be 0 or negative; the value is the difference of the two whole-second
    wall-clock readings divided by 60.
    """
    return (F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))) / F.lit(60)


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds of a wall-clock time since 1970, the same in every session time zone."""
    fraction = F.date_part(F.lit("SECOND"), _col(ts)) % 1
    return F.unix_timestamp(_col(ts)) * 1_000_000 + (fraction * 1_000_000).cast("long")


def average_speed(distance: Column | str, minutes: Column | str) -> Column:
    """Miles per hour: ``distance / (minutes / 60)``; NULL for a zero duration."""
    minutes = _col(minutes)
    return F.when(minutes != 0, _col(distance) / (minutes / F.lit(60)))


def clock_time(ts: Column | str) -> Column:
    """``HH:mm:ss`` text of a timestamp."""
    ts = _col(ts)
    return F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))


def clock_hour(ts: Column | str) -> Column:
    """Zero-padded two-digit hour text, ``'00'`` to ``'23'``."""
    return F.lpad(F.hour(_col(ts)).cast("string"), 2, "0")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """``year``, ``month`` and ``day_of_month`` of a timestamp."""
    ts = _col(ts)
    return {"year": F.year(ts), "month": F.month(ts), "day_of_month": F.dayofmonth(ts)}


def clock_strings(ts: Column | str) -> dict[str, Column]:
    """``time`` as ``HH:mm:ss`` and ``hour`` as zero-padded text."""
    return {"time": clock_time(ts), "hour": clock_hour(ts)}


def time_of_day(ts: Column | str) -> Column:
    """Morning for hours 0-11, Afternoon for 12-17, Evening otherwise (NULL included)."""
    h = F.hour(_col(ts))
    return F.when(h < 12, F.lit("Morning")).when(h < 18, F.lit("Afternoon")).otherwise(F.lit("Evening"))


def day_of_week(ts: Column | str) -> Column:
    """Three-letter day name, ``Mon`` to ``Sun``."""
    return F.dayname(_col(ts))


def is_weekend(ts: Column | str, legacy: bool = False) -> Column:
    """True exactly for Saturday and Sunday; never NULL.

    ``legacy=True`` reproduces the published tables, in which the flag compared
    a day name with day numbers and so was always false.
    """
    if legacy:
        return F.lit(False)
    return F.coalesce(F.dayofweek(_col(ts)).isin(1, 7), F.lit(False))


def crash_hour(text: Column | str) -> Column:
    """Hour 0-23 of a clock time typed as ``H:mm`` or ``H:mm:ss``.

    White space around the value is ignored. Minutes and seconds must be two
    digits in 0-59. Anything else - empty text, NULL, ``24:10``, ``12:61``,
    ``9.30`` or free text - gives NULL.
    """
    text = _col(text)
    hh = F.regexp_extract(text, CLOCK_TEXT_PATTERN, 1)
    mm = F.regexp_extract(text, CLOCK_TEXT_PATTERN, 2)
    ss = F.regexp_extract(text, CLOCK_TEXT_PATTERN, 3)
    matched = text.rlike(CLOCK_TEXT_PATTERN)
    # try_cast: a non-matching value extracts as '' and must not raise under ANSI casts.
    hour = hh.try_cast("int")
    valid = (
        matched
        & (hour <= 23)
        & (mm.try_cast("int") <= 59)
        & ((ss == "") | (ss.try_cast("int") <= 59))
    )
    return F.when(valid, hour)
