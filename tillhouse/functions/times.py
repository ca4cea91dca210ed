"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    transform,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def as_utc(value: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates become midnight; naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min, UTC)
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a timestamp literal. Comparing a plain column with it allows predicate pushdown."""
    return lit(as_utc(value))


def is_before(timestamp: str, day: date) -> Column:
    return col(timestamp) < timestamp_literal(day)


def in_date_range(timestamp: str, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp falls between ``first_day`` and ``last_day``, inclusive."""
    return ~is_before(timestamp, first_day) & is_before(timestamp, last_day + DAY)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + offset // MICROSECOND)


def period_number(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, from the Unix epoch."""
    return floor(unix_seconds(timestamp) / length.total_seconds())


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * int(DAY.total_seconds()))


def is_midnight(timestamp: Column | str) -> Column:
    """Check whether a timestamp is exactly midnight UTC, as when a POS system sends only a date."""
    return unix_micros(timestamp) % (DAY // MICROSECOND) == 0


def explode_date_range(first_day: date, last_day: date) -> Column:
    """Generate one row per date from ``first_day`` to ``last_day``, inclusive."""
    epoch_days = sequence(unix_date(lit(first_day)), unix_date(lit(last_day)), lit(1))
    return explode(transform(epoch_days, lambda day: date_from_unix_date(day)))
