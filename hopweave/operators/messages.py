"""A single round of message passing along the edges."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import Expression, as_column


def aggregate_messages(
    triplets: DataFrame,
    merge: Mapping[str, Expression],
    *,
    to_src: Expression | None = None,
    to_dst: Expression | None = None,
) -> DataFrame:
    """Send a message from each ``Graph.triplets`` row to one or both endpoints, then aggregate.

    ``to_src`` and ``to_dst`` are expressions over the triplet; null messages are dropped. ``merge``
    maps each result column to an aggregate over ``message``. Messages are partially aggregated
    before the shuffle, so a hub receives one partial result per task. Returns one row per
    recipient ``id``.
    """
    messages = [
        F.struct(F.expr(f"{endpoint} AS id"), as_column(message).alias("message"))
        for endpoint, message in (("src", to_src), ("dst", to_dst))
        if message is not None
    ]
    if not messages:
        raise ValueError("give to_src, to_dst or both")
    return (
        triplets.select(F.inline(F.array(*messages)))
        .filter("message IS NOT NULL")
        .groupBy("id")
        .agg(*(as_column(aggregate).alias(name) for name, aggregate in merge.items()))
    )
