"""UTC timestamp and date helpers. All results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def parse_instant(text: Column) -> Column:
    """The instant written exactly like ``2010-01-31T08:05:09.123Z``; null for other forms and impossible dates."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def period_index(instant: Column, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the tumbling window of length ``seconds`` containing a timestamp."""
    return F.floor(F.unix_seconds(instant) / seconds)


def period_start(instant: Column, seconds: int) -> Column:
    """Truncate a timestamp to the start of its tumbling window of length ``seconds``."""
    return F.timestamp_seconds(period_index(instant, seconds) * seconds)


def utc_epoch_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp as days since the epoch."""
    return period_index(instant, SECONDS_PER_DAY).cast("int")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(utc_epoch_day(instant))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def age_in_years(birth_date: Column, as_of: date) -> Column:
    """Return the age in whole years on ``as_of``, or null if the birth date is later."""
    is_before_birthday = (
        F.month(birth_date) * 100 + F.dayofmonth(birth_date)
        > as_of.month * 100 + as_of.day
    )
    return F.when(
        birth_date <= F.lit(as_of),
        as_of.year - F.year(birth_date) - is_before_birthday.cast("int"),
    )
