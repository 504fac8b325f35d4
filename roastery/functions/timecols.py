"""Event-time helpers in epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column | str = "ts") -> Column:
    """Epoch milliseconds of a timestamp (truncating sub-millisecond digits)."""
    return F.unix_millis(ts if isinstance(ts, Column) else F.col(ts))


def floor_to(ms: Column, size_ms: int) -> Column:
    """Largest multiple of ``size_ms`` not above ``ms`` (works for negative times)."""
    return ms - F.pmod(ms, F.lit(size_ms).cast("bigint"))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone.

    Days and seconds are counted from epoch milliseconds: no local time is
    formed, so hours that daylight saving skips or repeats come out right.
    """
    seconds = F.floor(epoch_ms(ts) / 1000)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86_400).cast("int"))
    left = F.pmod(seconds, F.lit(86_400))
    return F.format_string("%s %02d:%02d:%02d", day.cast("string"), F.floor(left / 3600), F.floor(left / 60) % 60, left % 60)


def iso_utc_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and a trailing Z."""
    return F.concat(F.replace(utc_text(ts), F.lit(" "), F.lit("T")), F.format_string(".%03dZ", F.pmod(epoch_ms(ts), F.lit(1000))))
