"""Calendar days in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql.types import DataType, TimestampNTZType, TimestampType


def utc_day_sql(x: str, dtype: DataType) -> str:
    """The UTC calendar day of a timestamp column as a ``DATE``.

    Timestamps without time zone already hold UTC wall-clock time. Timestamps
    with time zone are instants that Spark renders in the session time zone,
    so they are shifted to UTC wall-clock time first.
    """
    if isinstance(dtype, TimestampNTZType):
        return f"to_date({x})"
    if isinstance(dtype, TimestampType):
        return f"to_date(to_utc_timestamp({x}, current_timezone()))"
    return f"to_date({x})"
