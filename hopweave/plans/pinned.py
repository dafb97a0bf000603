"""Broadcast or cache a table that is joined in every iteration, so it is shuffled at most once."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave import jvm

# Each query in a loop rebuilds the broadcast, so it only pays off well below the usual threshold.
_SMALL_BYTES = 4 * 2**20


def is_small(stored: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast in a loop."""
    threshold_bytes = min(_SMALL_BYTES, jvm.broadcast_limit(stored.sparkSession))
    return jvm.estimated_bytes(stored) <= threshold_bytes


@contextmanager
def pinned(stored: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Prepare a materialized table as the right side of repeated joins on ``keys``.

    A small table is broadcast. A larger one is cached in sorted partitions until the context exits.
    Lost partitions are recomputed from storage.
    """
    if is_small(stored):
        yield F.broadcast(stored)
        return
    with cached(stored.repartition(*keys).sortWithinPartitions(*keys)) as cached_df:
        yield cached_df.hint("merge")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` with their current partitioning, and unpersist them on exit."""
    rows.persist()
    try:
        # The planner can only rely on the cache's partitioning once it is materialized.
        rows.count()
        yield rows
    finally:
        rows.unpersist(blocking=False)
