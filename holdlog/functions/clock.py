"""Conversions between timestamps, epoch seconds and local time."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_replace,
    right,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from holdlog.functions.numbers import integer_divide

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to the nearest epoch second, rounding half away from zero."""
    micros = unix_micros(timestamp)
    rounding_offset = when(micros < 0, -MICROS_PER_SECOND // 2).otherwise(
        MICROS_PER_SECOND // 2
    )
    return integer_divide(micros + rounding_offset, MICROS_PER_SECOND)


def micros_after(timestamp: Column, epoch: Column) -> Column:
    """Return the microseconds from `epoch` to `timestamp`, negative if `timestamp` is earlier."""
    return unix_micros(timestamp) - epoch.cast("bigint") * MICROS_PER_SECOND


def full_days_between(start_epoch: Column, end_epoch: Column) -> Column:
    """Return the number of full 24-hour days from start to end, truncated toward zero."""
    return integer_divide(end_epoch - start_epoch, SECONDS_PER_DAY)


def time_bucket(epoch_column: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that `epoch_column` falls in."""
    return floor(col(epoch_column) / bucket_seconds)


def format_timestamp_with_offset(timestamp: Column, zone: str) -> Column:
    """The local time and its offset, like '2025-01-01 22:04:05.25-05'.

    The fraction has no trailing zeros, and the offset has minutes and seconds only where it needs them.
    """
    micros = unix_micros(timestamp)
    if zone == "UTC":
        return concat(_format_wall_clock(micros), lit("+00"))
    local_micros = unix_micros(from_utc_timestamp(timestamp, zone))
    offset = right(
        _format_wall_clock(F.abs(local_micros - micros)), lit(len("HH:MM:SS"))
    )
    sign = when(local_micros < micros, "-").otherwise("+")
    return concat(
        _format_wall_clock(local_micros), sign, regexp_replace(offset, "(:00)+$", "")
    )


def format_local_time(epoch: Column, zone: str) -> Column:
    """Format epoch seconds as 'YYYY-MM-DD HH:MM:SS' in `zone`."""
    return _format_wall_clock(_wall_clock_seconds(epoch, zone) * MICROS_PER_SECOND)


def local_date(epoch: Column, zone: str) -> Column:
    """Return the calendar date in `zone`."""
    return date_from_unix_date(
        floor(_wall_clock_seconds(epoch, zone) / SECONDS_PER_DAY).cast("int")
    )


def local_hour(epoch: Column, zone: str) -> Column:
    """Return the hour of the day (0 to 23) in `zone`."""
    return integer_divide(
        pmod(_wall_clock_seconds(epoch, zone), lit(SECONDS_PER_DAY)), SECONDS_PER_HOUR
    ).cast("int")


def local_epoch_hour(epoch: Column, zone: str) -> Column:
    """Return the number of whole wall-clock hours since 1970-01-01 00:00 in `zone`."""
    return floor(_wall_clock_seconds(epoch, zone) / SECONDS_PER_HOUR)


def _wall_clock_seconds(epoch: Column, zone: str) -> Column:
    """Shift epoch seconds to wall-clock time in `zone`.

    Values outside Spark's timestamp range (about 290,000 years either side of 1970) fail the job.
    """
    return unix_seconds(from_utc_timestamp(timestamp_seconds(epoch), zone))


def _format_wall_clock(micros: Column) -> Column:
    # Use TIMESTAMP_NTZ so that the output is independent of the session time zone.
    origin = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", micros, origin).cast("string")
