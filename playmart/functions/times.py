"""Date and time arithmetic on epoch milliseconds (``ts``).

Everything is computed in UTC on timezone-naive types, so the session time zone has no effect.
Values outside the range of the result type yield null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofweek,
    expr,
    timestamp_add,
    timestamp_diff,
    trunc,
    try_multiply,
    unix_micros,
)

from playmart.functions.basics import as_column, integer_divide

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def period_number(ts: Column | str, period_ms: int) -> Column:
    """Return the index of the ``period_ms`` bucket containing ``ts``; 0 starts at the epoch."""
    return integer_divide(ts, period_ms) - (as_column(ts) % period_ms < 0).cast("int")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ``."""
    return _epoch() + try_multiply(expr("INTERVAL '1' SECOND"), seconds)


def units_since_epoch(unit: str, time: Column | str) -> Column:
    """Count whole units, such as 'SECOND', from the epoch to ``time``, a ``TIMESTAMP_NTZ``."""
    return timestamp_diff(unit, _epoch(), time)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def truncate_to_second(ts: Column | str) -> Column:
    """Convert ``ts`` to a timestamp, truncating milliseconds toward zero."""
    return from_epoch_seconds(integer_divide(ts, SECOND_MS))


def hour_start(ts: Column | str) -> Column:
    """Return the start of the hour containing ``ts``."""
    return from_epoch_seconds(period_number(ts, HOUR_MS) * (HOUR_MS // SECOND_MS))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(period_number(ts, DAY_MS).try_cast("int"))


def week_start(time: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(as_column(time).cast("date"), "week")


def month_start(time: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(time).cast("date"), "month")


def day_of_week(time: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(time) - 1
