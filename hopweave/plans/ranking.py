"""Row numbers, running sums and lists that avoid processing a whole table or group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopweave.plans.checkpoints import materialize
from hopweave.plans.skew import HotKeys


def running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive running sums of SQL expressions; ``{"place": "1"}`` numbers rows from 1.

    ``order_by`` must be unique within each ``by`` group. The rows are range partitioned, and each
    partition is summed independently and then offset by the total of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_columns = {name: f"_before_{name}" for name in sum_exprs}
    # At most one group spans each partition boundary, so at most one row per partition remains.
    offsets_df = (
        partitioned_df.groupBy(*by, "_range")
        .agg(*(F.sum(F.expr(expr)).alias(name) for name, expr in sum_exprs.items()))
        .select(
            *by,
            "_range",
            *(
                F.sum(name).over(preceding_window).alias(offset_columns[name])
                for name in sum_exprs
            ),
        )
        .dropna(how="all", subset=list(offset_columns.values()))
    )
    return (
        _window_sums(partitioned_df, order_by, sum_exprs, [*by, "_range"])
        .join(F.broadcast(offsets_df), [*by, "_range"], "left")
        .selectExpr(
            *df.columns,
            *(
                f"{name} + nvl({offset_columns[name]}, 0) AS {name}"
                for name in sum_exprs
            ),
        )
    )


def running_sums_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Compute :func:`running_sums` per ``key``, range partitioning only the hot keys."""
    if not hot_keys:
        return _window_sums(df, order_by, sum_exprs, [key])
    non_hot_df = _window_sums(
        df.filter(f"NOT {hot_keys.contain(key)}"), order_by, sum_exprs, [key]
    )
    return non_hot_df.unionByName(
        running_sums(df.filter(hot_keys.contain(key)), order_by, sum_exprs, [key])
    )


def collect_paged_lists(
    entries: DataFrame, page_size: int, hot_keys: HotKeys
) -> DataFrame:
    """Collect ``entries (id, entry)`` into sorted lists: ``id``, ``page`` (from 0) and ``entries``.

    Each array has at most ``page_size`` elements, and the pages of a hot ``id`` are built across
    multiple tasks. Null entries are skipped, but their ``id`` gets at least an empty first page.
    """
    row_index_expr = "row_number() OVER (PARTITION BY id ORDER BY entry NULLS LAST) - 1"
    pages = (
        entries.filter(f"NOT {hot_keys.contain('id')}")
        .selectExpr("*", f"int(({row_index_expr}) DIV {page_size}) AS page")
        .filter("entry IS NOT NULL OR page = 0")
        .groupBy("id", "page")
        .agg(F.expr("sort_array(collect_list(entry)) AS entries"))
    )
    return (
        pages.union(
            _paginate_hot_keys(entries.filter(hot_keys.contain("id")), page_size)
        )
        if hot_keys
        else pages
    )


def _paginate_hot_keys(entries: DataFrame, page_size: int) -> DataFrame:
    """Paginate by run-length encoding duplicate entries and splitting runs at page boundaries."""
    run_lengths = entries.groupBy("id", "entry").agg(F.expr("count(entry) AS copies"))
    run_start_expr = "(stop - copies)"
    pages_expr = f"sequence(int({run_start_expr} DIV {page_size}), int((stop - 1) DIV {page_size}), 1)"
    count_on_page_expr = f"least(stop, (page + 1L) * {page_size}) - greatest({run_start_expr}, page * {page_size}L)"
    chunks_expr = f"collect_list(array_repeat(entry, int({count_on_page_expr})))"
    return (
        running_sums(run_lengths, ["entry"], {"stop": "copies"}, by=["id"])
        .selectExpr("*", f"explode(if(copies = 0, array(0), {pages_expr})) AS page")
        .groupBy("id", "page")
        .agg(F.expr(f"sort_array(flatten({chunks_expr})) AS entries"))
    )


def _window_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, str],
    by: Sequence[str],
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            name: F.sum(F.expr(expr)).over(cumulative_window)
            for name, expr in sum_exprs.items()
        }
    )
