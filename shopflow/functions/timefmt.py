"""Timestamps as the shop's services write and read them.

Times are zone-less local wall times (``TIMESTAMP_NTZ``). The services print
them like Python's ``str(datetime)``: six fraction digits, or none at all when
the microseconds are zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def python_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff``, the fraction left out when it is zero."""
    short = ts.cast("string")  # the fraction without trailing zeros
    return F.when(F.length(short) > 19, F.rpad(short, 26, "0")).otherwise(short)


def parse_python_text(text: Column) -> Column:
    """Inverse of ``python_text``, accepting 0 to 6 fraction digits; null if unparseable."""
    return F.when(text.rlike(_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01, reading the wall time as UTC.

    Built from the fields of the wall time, since differences of zone-less times follow
    the clock changes of the session's time zone.
    """
    minutes = F.unix_date(ts.cast("date")).cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 (UTC reading), the fraction dropped."""
    us = epoch_micros(ts)
    return ((us - F.pmod(us, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def local_day(ts: Column) -> Column:
    return F.to_date(ts)


def as_utc_instant(ts: Column) -> Column:
    """The wall time read as UTC, as a ``TIMESTAMP`` (needed for watermarks)."""
    return F.timestamp_micros(epoch_micros(ts))


def from_utc_instant(instant: Column) -> Column:
    """Inverse of ``as_utc_instant``: back to a zone-less wall time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def truncate(ts: Column, seconds: int) -> Column:
    """Wall time truncated to a multiple of ``seconds`` (60: minute, 3600: hour),
    computed on the zone-less value, so no session time zone is involved."""
    step = seconds * 1_000_000
    us = epoch_micros(ts)
    return from_epoch_micros(us - F.pmod(us, F.lit(step)))


def from_epoch_micros(us: Column) -> Column:
    """Inverse of ``epoch_micros``."""
    return F.timestamp_add("MICROSECOND", us, F.expr(_EPOCH))


def monday(ts: Column) -> Column:
    """The Monday of the calendar week of ``ts``."""
    return F.date_sub(F.next_day(F.to_date(ts), "MON"), 7)
