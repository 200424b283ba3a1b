"""Whole-second arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.functions import ColumnOrName, to_column

MINUTE = 60
HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

_SATURDAY = 5


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return F.unix_timestamp(timestamp)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``; the inverse of ``epoch_seconds``."""
    return add_seconds(
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), to_column(seconds)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return epoch_seconds(end) - epoch_seconds(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``seconds_between`` as a fractional number of hours."""
    return seconds_between(start, end) / HOUR


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return to_column(timestamp) + F.expr("INTERVAL '1' SECOND") * seconds


def period_index(timestamp: ColumnOrName, period_s: int) -> Column:
    """Return the index of the epoch-aligned period of ``period_s`` seconds that contains ``timestamp``."""
    return F.floor(epoch_seconds(timestamp) / period_s)


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Return whether a timestamp falls on a Saturday or a Sunday."""
    return F.weekday(to_column(timestamp).cast("date")) >= _SATURDAY
