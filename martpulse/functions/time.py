"""Time buckets.

Log times are epoch milliseconds. Their day and hour are computed by integer
arithmetic, so they are UTC whatever the session time zone, and stay inside
whole-stage code generation. Order times are the shop's wall clock, written as
``yyyy-MM-dd HH:mm:ss`` and read as written, with no zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# The one accepted layout of a shop wall-clock time.
SHOP_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_day(ts: Column | str, offset_hours: int = 0) -> Column:
    """The calendar date of epoch milliseconds, UTC unless shifted by ``offset_hours``."""
    shifted = _col(ts) + F.lit(offset_hours * MS_PER_HOUR)
    return F.date_from_unix_date(F.floor(shifted / MS_PER_DAY).cast("int"))


def epoch_ms_hour(ts: Column | str, offset_hours: int = 0) -> Column:
    """The two-digit hour ``00``..``23`` of epoch milliseconds."""
    shifted = _col(ts) + F.lit(offset_hours * MS_PER_HOUR)
    hour = F.floor(F.pmod(shifted, F.lit(MS_PER_DAY)) / MS_PER_HOUR)
    return F.lpad(hour.cast("string"), 2, "0")


def epoch_ms_local(ts: Column | str, tz: str) -> Column:
    """Epoch milliseconds as the wall-clock time (TIMESTAMP_NTZ) in zone ``tz``.

    The UTC wall clock is built from the epoch by interval arithmetic and then
    converted, so the result does not depend on the session time zone.
    """
    utc_wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=(_col(ts) / F.lit(1000)).cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def log_day(ts: Column | str, tz: str = "UTC") -> Column:
    """The calendar date of epoch milliseconds in zone ``tz`` (UTC by integer arithmetic)."""
    return epoch_ms_day(ts) if tz == "UTC" else epoch_ms_local(ts, tz).cast("date")


def log_hour(ts: Column | str, tz: str = "UTC") -> Column:
    """The two-digit hour of epoch milliseconds in zone ``tz``."""
    return epoch_ms_hour(ts) if tz == "UTC" else F.date_format(epoch_ms_local(ts, tz), "HH")


def timestamp_day(ts: Column | str) -> Column:
    """The UTC date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / (MS_PER_DAY * 1000)).cast("int"))


def timestamp_epoch_ms(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds, fraction truncated."""
    return F.unix_millis(_col(ts))


def shop_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a wall-clock TIMESTAMP_NTZ; NULL when malformed."""
    c = _col(text)
    return F.when(c.rlike(SHOP_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def shop_date(text: Column | str) -> Column:
    """The date of a shop wall-clock time; NULL when malformed."""
    return shop_time(text).cast("date")


def shop_hour(text: Column | str) -> Column:
    """The two-digit hour of a shop wall-clock time; NULL when malformed."""
    c = _col(text)
    return F.when(shop_time(c).isNotNull(), F.substring(c, 12, 2))


def whole_periods(start: Column, end: Column, days: int = 365) -> Column:
    """Whole ``days``-day periods from ``start`` to ``end`` (integer division)."""
    return F.floor(F.datediff(end, start) / F.lit(days)).cast("int")
