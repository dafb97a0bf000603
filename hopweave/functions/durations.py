"""Helpers for computing durations and formatting them for job reports."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopweave.functions.columns import Expression, as_column


def micros_between(start: Expression, end: Expression) -> Column:
    """Return the whole microseconds between two timestamps, regardless of the session time zone."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(24, 6)")
    return (seconds * 1_000_000).cast("bigint")


def format_millis(nanos: int) -> str:
    """Format nanoseconds as milliseconds, rounded half up to two decimals: 1,005,000 is ``1.01``."""
    return str(Decimal(nanos).scaleb(-6).quantize(Decimal("0.01"), ROUND_HALF_UP))


def format_millis_column(nanos: Expression) -> Column:
    """Format a column of nanoseconds the same way as :func:`format_millis`."""
    return F.round(as_column(nanos).cast("decimal(26, 0)") / 1_000_000, 2).cast(
        "string"
    )
