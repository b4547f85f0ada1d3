"""Calendar arithmetic in UTC.

Spark's ``date_trunc``, ``to_date`` and ``timestampdiff`` use the session time zone. These
expressions use epoch time instead, so KPIs are consistent across sessions.
Columns are passed by name.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from repo_pulse.settings import as_utc

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def _timestamp_sql(timestamp: str | datetime) -> str:
    return (
        timestamp
        if isinstance(timestamp, str)
        else f"TIMESTAMP_LTZ '{as_utc(timestamp).isoformat()}'"
    )


def _date_sql(ts_col: str) -> str:
    return (
        f"date_from_unix_date(int(floor(unix_seconds({ts_col}) / {SECONDS_PER_DAY})))"
    )


def _midnight_sql(date_expr: str) -> str:
    return f"timestamp_seconds(unix_date({date_expr}) * {SECONDS_PER_DAY}L)"


def elapsed_sql(start: str | datetime, end: str | datetime, unit_seconds: int) -> str:
    """Build SQL for the whole units elapsed from ``start`` to ``end``, truncated toward zero."""
    micros = (
        f"unix_micros({_timestamp_sql(end)}) - unix_micros({_timestamp_sql(start)})"
    )
    return f"({micros}) div {unit_seconds * 1_000_000}"


def elapsed_hours(start: str | datetime, end: str | datetime) -> Column:
    """Return elapsed hours, truncated toward zero: 59 minutes gives 0, -90 minutes gives -1."""
    return expr(elapsed_sql(start, end, SECONDS_PER_HOUR))


def elapsed_days(start: str | datetime, end: str | datetime) -> Column:
    """Return elapsed days, truncated toward zero."""
    return expr(elapsed_sql(start, end, SECONDS_PER_DAY))


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(_date_sql(ts_col))


def utc_hour(ts_col: str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return expr(
        f"pmod(unix_seconds({ts_col}), {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR}"
    )


def midnight(date_col: str) -> Column:
    """Convert a date to a timestamp at the start of that UTC day."""
    return expr(_midnight_sql(date_col))


def period_start(ts_col: str, unit: str) -> Column:
    """Truncate a timestamp to the start of its ``month``, ``quarter`` or ``year``."""
    return expr(_midnight_sql(f"trunc({_date_sql(ts_col)}, '{unit}')"))


def month_index(ts_col: str) -> Column:
    """Return the number of months since January 1970, for month arithmetic."""
    return expr(
        f"(year({_date_sql(ts_col)}) - 1970) * 12 + month({_date_sql(ts_col)}) - 1"
    )


def month_from_index(index_col: str) -> Column:
    """Convert a ``month_index`` to a timestamp at the start of that month."""
    return expr(_midnight_sql(f"add_months(DATE '1970-01-01', int({index_col}))"))


def within(ts_col: str, start: datetime, end: datetime) -> Column:
    """Check ``start <= ts_col < end``.

    The column is compared directly to allow Parquet predicate pushdown.
    """
    return expr(
        f"{ts_col} >= {_timestamp_sql(start)} AND {ts_col} < {_timestamp_sql(end)}"
    )
