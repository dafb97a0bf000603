"""Exact global ranking using parallel sorting by regular sampling (Shi and Schaeffer, 1992).

Each task sorts its partition into a run. Sampling the runs at regular intervals yields splitters
that range-partition the data into segments of at most about twice the average size, regardless of
skew. Each segment is shuffled to one task, which merges the rows from all runs. A row's global
rank is its row number within the segment plus the sizes of all preceding segments.
"""

import math
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.llm.rows import ROW_ID_SQL
from hopweave.plans.buckets import shuffle_partitions
from hopweave.plans.checkpoints import Checkpoint

# A single task sorts the samples, and there can be up to MAX_SEGMENTS ** 2 of them.
MAX_SEGMENTS = 2_048


def rank_top_n(keys: DataFrame, n: int, num_segments: int | None = None) -> DataFrame:
    """Return the first ``n`` rows of ``keys``, ordered by all columns, with a 1-based ``rank``.

    Columns must be non-null 64-bit integers and rows must be unique. Segments that start after
    rank ``n`` are counted but not shuffled. ``num_segments`` defaults to the number of shuffle
    partitions, capped at :data:`MAX_SEGMENTS`.
    """
    num_segments = num_segments or min(
        shuffle_partitions(keys.sparkSession), MAX_SEGMENTS
    )
    segmented = range_partition(keys, num_segments)
    sizes = dict(segmented.groupBy("segment").count().take(num_segments))
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(num_segments - 1)), initial=0)
    )
    num_needed = max(bisect_left(offsets, n), 1)
    local_rank = (
        f"row_number() OVER (PARTITION BY segment ORDER BY {', '.join(keys.columns)})"
    )
    return (
        segmented.filter(f"segment < {num_needed}")
        .repartitionById(num_needed, "segment")
        .selectExpr(
            *keys.columns,
            f"{_array_literal(offsets[:num_needed])}[segment] + {local_rank} AS rank",
        )
        .filter(f"rank <= {n}")
    )


def range_partition(keys: DataFrame, num_segments: int) -> DataFrame:
    """Checkpoint the rows as sorted runs and label each with the ``segment`` of its key range."""
    key = f"array({', '.join(keys.columns)})"
    sorted_keys = keys.coalesce(num_segments).sortWithinPartitions(*keys.columns)
    runs = Checkpoint(
        sorted_keys.selectExpr("*", f"{ROW_ID_SQL} % {2**33} AS place"), size="count(*)"
    )
    stride = max(math.ceil(runs.metrics["size"] / num_segments**2), 1)
    splitters = sorted(
        row.key
        for row in runs.rows.filter(f"place % {stride} = 0")
        .selectExpr(
            f"{key} AS key", f"ntile({num_segments}) OVER (ORDER BY {key}) AS tile"
        )
        .filter("tile > 1")
        .groupBy("tile")
        .agg(F.min("key").alias("key"))
        .take(num_segments)
    )
    if not splitters:
        return runs.rows.selectExpr(*keys.columns, "0 AS segment")
    # Binary search for the number of splitters less than or equal to the key.
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(splitters).bit_length()))
    )
    probe = f"get(array({', '.join(map(_array_literal, splitters))}), low + step - 1) <= {key}"
    segment_expr = (
        f"aggregate(array({steps}), 0, (low, step) -> if({probe}, low + step, low))"
    )
    return runs.rows.selectExpr(*keys.columns, f"{segment_expr} AS segment")


def _array_literal(values: list[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"
