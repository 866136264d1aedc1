"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def slot(ts: Column | str, width: timedelta) -> Column:
    """Return the index, counted from the epoch, of the time bucket containing ``ts``."""
    return F.floor(F.unix_seconds(ts) / width.total_seconds())


def last_slot_before(end: Column | str, width: timedelta) -> Column:
    """Return the index of the last time bucket that starts strictly before ``end``."""
    return slot(F.timestamp_micros(F.unix_micros(end) - 1), width)


def floor_to(ts: Column | str, width: timedelta) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned time bucket."""
    return F.timestamp_seconds(slot(ts, width) * int(width.total_seconds()))


def day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot(ts, DAY).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(slot(ts, HOUR), F.lit(24)).cast("int")


def iso_weekday(ts: Column | str) -> Column:
    """Return the UTC weekday of a timestamp, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day(ts)) + 1


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp parameter, assuming UTC if it has no offset."""
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def parse_day(text: str) -> datetime:
    """Parse an ISO 8601 date parameter as midnight UTC."""
    return datetime.combine(date.fromisoformat(text), time.min, timezone.utc)


def get_max_timestamp(df: DataFrame, column: str) -> datetime:
    """Return the maximum timestamp in a column, or the epoch if there is none.

    Jobs derive the current time from their data so that reruns are deterministic. Collecting it
    as a literal enables predicate pushdown in later scans.
    """
    micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    return EPOCH + timedelta(microseconds=micros or 0)
