"""Pack passthrough columns into a struct to avoid name collisions with an operator's columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import Expression, as_column, quoted

ID_COLUMNS = ("doc_id",)

# Unique row id that distinguishes duplicate rows, with the input partition id above the low 33
# bits. It is nondeterministic until the rows are materialized.
ROW_ID_SQL = "monotonically_increasing_id()"


def pack(rows: DataFrame, keep: Sequence[str], /, **columns: Expression) -> DataFrame:
    """Select a ``row`` struct of the ``keep`` columns, followed by the computed ``columns``."""
    row_struct = F.struct(*(F.col(quoted(name)) for name in keep)).alias("row")
    return rows.select(
        row_struct, *(as_column(expr).alias(name) for name, expr in columns.items())
    )


def unpack(rows: DataFrame, /, *names: str, **computed: Expression) -> DataFrame:
    """Flatten the ``row`` struct and append result columns, dropping fields of the same name."""
    outputs = {name: name for name in names} | computed
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in outputs
    ]
    return rows.select(
        *(F.col("row").getField(name).alias(name) for name in fields),
        *(as_column(expr).alias(name) for name, expr in outputs.items()),
    )
