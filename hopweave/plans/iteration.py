"""Iteration helpers for vertex state, a DataFrame with a boolean ``active`` column."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hopweave.plans.checkpoints import Checkpoint

Step = Callable[[DataFrame], DataFrame]

# Supersteps batched into one query. Larger batches save writes, but lengthen the lineage to
# recompute after an executor is lost and run further past convergence.
STEPS_PER_CHECKPOINT = 5

HOPS_BY_LEVEL_SETTING = "spark.hopweave.hopsByLevel"
# Building regions costs about this many supersteps, and small-world graphs are shallower than that.
DEFAULT_HOPS_BY_LEVEL = 40


def hops_by_level(spark: SparkSession) -> int:
    """Return the number of hops to search level by level before switching to regions."""
    return int(spark.conf.get(HOPS_BY_LEVEL_SETTING, str(DEFAULT_HOPS_BY_LEVEL)))


def step_batches(
    limit: int | None = None, start: int = 0, length: int | None = None
) -> Iterator[range]:
    """Yield the step numbers from ``start`` up to ``limit`` in batches, one batch per query."""
    while limit is None or start < limit:
        stop = start + (length or STEPS_PER_CHECKPOINT)
        yield range(start, stop if limit is None else min(stop, limit))
        start = stop


def chain_steps(state: DataFrame, step: Step, num_steps: int) -> DataFrame:
    """Lazily apply ``step`` to the state ``num_steps`` times."""
    for _ in range(num_steps):
        state = step(state)
    return state


def run_and_checkpoint(state: DataFrame, step: Step, num_steps: int) -> Checkpoint:
    """Run ``num_steps`` steps and checkpoint the state with ``size`` and ``active`` row counts."""
    return Checkpoint(
        chain_steps(state, step, num_steps), size="count(*)", active="count_if(active)"
    )


def iterate(
    state: DataFrame, step: Step, max_steps: int | None = None
) -> Iterator[tuple[int, Checkpoint]]:
    """Apply ``step`` until no row is active or ``max_steps`` is reached.

    Yields the number of completed steps with each checkpoint, which is valid until the next one is
    written. ``step`` must be a no-op on a state with no active rows.
    """
    previous_checkpoint = None
    for batch in step_batches(max_steps):
        checkpoint = run_and_checkpoint(state, step, len(batch))
        if previous_checkpoint:
            previous_checkpoint.discard()
        yield batch.stop, checkpoint
        if not checkpoint.metrics["active"]:
            return
        state = checkpoint.rows
        previous_checkpoint = checkpoint


def converge(state: DataFrame, step: Step, max_steps: int | None = None) -> DataFrame:
    """Run :func:`iterate` to completion and return the final state."""
    return converge_with_status(state, step, max_steps)[0]


def converge_with_status(
    state: DataFrame, step: Step, max_steps: int | None
) -> tuple[DataFrame, bool]:
    """Return the result of :func:`converge` and whether it is known to have no active rows left."""
    has_converged = False
    for _, checkpoint in iterate(state, step, max_steps):
        state = checkpoint.rows
        has_converged = not checkpoint.metrics["active"]
    return state.drop("active"), has_converged


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the given DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
