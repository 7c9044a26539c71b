"""UTC date and timestamp expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def start_of_utc_day(day: date) -> Column:
    """Return midnight UTC on `day` as a literal, which allows predicate pushdown."""
    return lit(datetime.combine(day, time.min, UTC))


def period_number(timestamp: Column, micros: int) -> Column:
    """Count the whole periods of `micros` microseconds from the Unix epoch to `timestamp`."""
    elapsed = unix_micros(timestamp)
    return call_function("div", elapsed - pmod(elapsed, lit(micros)), lit(micros))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(period_number(timestamp, DAY_MICROS).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact duration from `start` to `end` in microseconds."""
    return unix_micros(end) - unix_micros(start)
