"""Schema validation that fails fast, before any data is processed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

VERTEX_COLUMNS: Columns = {"id": "bigint"}
EDGE_COLUMNS: Columns = {"src": "bigint", "dst": "bigint"}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, required: Columns, table_name: str) -> DataFrame:
    """Return ``df`` if it has the required columns and types, or raise with all mismatches."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} must be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in required.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
