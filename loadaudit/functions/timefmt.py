"""Compact wall-clock times (``yyyyMMddHHmmss``) and ``HHmmss`` durations.

Logging calls carry their times as 14-digit text in local wall time.  Parsing
goes through ``try_make_timestamp_ntz`` on the digit fields, so the result never
depends on the session time zone (a daylight-saving gap in the session zone
cannot shift a wall time) and impossible dates such as 30 February give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _digits(c: Column, pos: int, n: int) -> Column:
    return F.substring(c, pos, n).try_cast("int")


def is_compact_time(c: Column) -> Column:
    """True when ``c`` is exactly 14 ASCII digits naming a real calendar second."""
    shaped = c.rlike(r"^[0-9]{14}\z")
    in_range = (
        (_digits(c, 9, 2) <= 23)
        & (_digits(c, 11, 2) <= 59)
        & (_digits(c, 13, 2) <= 59)
    )
    return F.coalesce(shaped & in_range & _make(c).isNotNull(), F.lit(False))


def _make(c: Column) -> Column:
    return F.try_make_timestamp_ntz(
        _digits(c, 1, 4),
        _digits(c, 5, 2),
        _digits(c, 7, 2),
        _digits(c, 9, 2),
        _digits(c, 11, 2),
        _digits(c, 13, 2),
    )


def parse_compact_time(c: Column) -> Column:
    """``yyyyMMddHHmmss`` text to ``timestamp_ntz``; NULL when not a valid time."""
    return F.when(is_compact_time(c), _make(c))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative if it ends first)."""
    return F.timestamp_diff("SECOND", start, end)


def hhmmss(seconds: Column, null_text: str | None = "xx") -> Column:
    """Seconds taken modulo a day and written ``HHmmss``; NULL gives ``null_text``."""
    s = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    text = F.format_string(
        "%02d%02d%02d",
        (s / 3600).cast("int"),
        ((s % 3600) / 60).cast("int"),
        (s % 60).cast("int"),
    )
    if null_text is None:
        return F.when(seconds.isNotNull(), text)
    return F.when(seconds.isNotNull(), text).otherwise(F.lit(null_text))


def seoul_date(instant: Column) -> Column:
    """Calendar date of an instant in Asia/Seoul, whatever the session zone."""
    return F.to_date(F.convert_timezone(None, F.lit("Asia/Seoul"), instant))


def hour_start(ts: Column) -> Column:
    """Start of the wall-clock hour of a ``timestamp_ntz``, free of any zone."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
