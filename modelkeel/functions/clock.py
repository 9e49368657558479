"""UTC time window helpers, computed on epoch microseconds to be independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkeel.functions.numeric import integer_divide

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned window of length ``interval``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval // MICROSECOND)))


def shift_time(
    ts: Column | str, interval: timedelta, periods: Column | int = 1
) -> Column:
    """Shift ``ts`` by ``periods`` intervals of elapsed time."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(interval // MICROSECOND).cast("bigint") * periods
    )


def steps_between(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Return the number of whole intervals between two timestamps."""
    return integer_divide(
        F.unix_micros(end) - F.unix_micros(start), interval // MICROSECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def in_trailing_window(ts: Column, end: datetime, duration: timedelta) -> Column:
    """Check whether ``ts`` is in the half-open window ``(end - duration, end]``."""
    return (ts > F.lit(end - duration)) & (ts <= F.lit(end))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date."""
    days = integer_divide(F.unix_micros(floor_time(ts, DAY)), DAY // MICROSECOND)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return steps_between(floor_time(ts, DAY), ts, HOUR).cast("int")


def hour_partition_key(ts: Column | str) -> Column:
    """Return the UTC hour as a numeric partition key (e.g. 2025030402) that is readable in paths and fast to sort."""
    date = utc_date(ts)
    return (
        (F.year(date).cast("bigint") * 100 + F.month(date)) * 100 + F.day(date)
    ) * 100 + utc_hour(ts)
