"""Helpers for code that accepts either SQL strings or Columns."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Parse a SQL string into a Column, or return a Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def exprs(*expressions: Expression) -> list[Column]:
    """Convert expressions to Columns for methods such as ``agg`` that do not accept SQL strings."""
    return [as_column(expression) for expression in expressions]


def wording(expression: Expression | None) -> str | None:
    """Return a string form of the expression that is stable across calls and Spark applications."""
    if not isinstance(expression, Column):
        return expression
    # PySpark suffixes lambda variables with an application-wide counter, so strip the suffix.
    return re.sub(r"\b([xyz])_\d+\b", r"\1", str(expression))


def quoted(name: str) -> str:
    """Quote and escape a column name for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def min_id_by_rank(rank_expr: str, id_expr: str) -> str:
    """Build a SQL aggregate for the 64-bit id with the lowest 33-bit rank (smallest id on ties).

    ``min`` over a struct forces a sort. Packing both into one decimal allows hash aggregation.
    """
    packed = f"CAST({rank_expr} AS DECIMAL(10)) * {2**64} + {id_expr}"
    return f"bigint(pmod(min({packed}) + {2**63}, {2**64}) - {2**63})"
