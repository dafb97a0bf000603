"""Breadth-first search loop whose cost scales with the frontier rather than the whole graph."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hopweave.plans.adjacency import Adjacency
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.iteration import (
    STEPS_PER_CHECKPOINT,
    Step,
    run_and_checkpoint,
    step_batches,
    union_all,
)

# A search enters its tail phase once the ratio of discovered to frontier vertices exceeds this.
_TAIL_RATIO = 16


@dataclass(frozen=True)
class LevelSearch:
    """Level-synchronous BFS over undirected arcs, producing ``(id, dist, ...)`` rows.

    An edge spans at most two adjacent levels, so only the last two are kept in the working set.

    Attributes:
        make_step: Builds the superstep, which marks newly discovered rows as active.
        single_visit: Whether a vertex is finished after its first visit, which does not hold for
            concurrent searches. If so, its arcs can be pruned, making a long tail of small
            frontiers cheap.
        levels_per_query: Number of levels batched into one query when the adjacency is small.
    """

    make_step: Callable[[Adjacency], Step]
    single_visit: bool = False
    levels_per_query: int = STEPS_PER_CHECKPOINT

    def run(
        self, adjacency: Adjacency, roots: DataFrame, max_hops: int | None = None
    ) -> DataFrame:
        """Return the rows of all levels, starting with ``roots`` at ``dist`` 0."""
        return self.run_to(adjacency, roots, max_hops)[0]

    def run_to(
        self, adjacency: Adjacency, roots: DataFrame, max_hops: int | None
    ) -> tuple[DataFrame, int]:
        """Return the result of :meth:`run` and the last level searched."""
        initial_frontier = materialize(roots.selectExpr("*", "0L AS dist"))
        levels = {
            0: initial_frontier,
            **dict(
                self.levels(
                    adjacency, initial_frontier, initial_frontier.limit(0), 0, max_hops
                )
            ),
        }
        return union_all(list(levels.values())), max(levels)

    def levels(
        self,
        adjacency: Adjacency,
        frontier: DataFrame,
        previous_frontier: DataFrame,
        level: int,
        max_hops: int | None,
    ) -> Iterator[tuple[int, DataFrame]]:
        """Resume from ``frontier`` at ``level`` and yield each level reached with its new rows.

        While the adjacency is large, each level runs as a separate query: only new rows are
        written, and their measured size determines the next join strategy. With a small adjacency,
        per-query overhead dominates, so several levels are batched into one query.
        """
        step = self.make_step(adjacency)
        visited = []
        discovered_count = 0
        can_prune = self.single_visit
        while not adjacency.is_small and (max_hops is None or level < max_hops):
            next_frontier = (
                step(_frontier_to_state(frontier, previous_frontier))
                .filter("active")
                .drop("active")
            )
            checkpoint = Checkpoint(next_frontier, size="count(*)")
            visited.append(frontier)
            previous_frontier = frontier
            frontier = checkpoint.rows
            level = level + 1
            frontier_size = checkpoint.metrics["size"]
            yield level, frontier
            if not frontier_size:
                return
            if can_prune and frontier_size * _TAIL_RATIO < discovered_count:
                adjacency = adjacency.without(union_all(visited))
                can_prune = False
                step = self.make_step(adjacency)
                previous_frontier = previous_frontier.limit(0)
            discovered_count += frontier_size

        state = _frontier_to_state(frontier, previous_frontier)
        for batch in step_batches(max_hops, level, self.levels_per_query):
            checkpoint = run_and_checkpoint(state, step, len(batch))
            yield batch.stop, checkpoint.rows.filter(f"dist > {batch.start}").drop(
                "active"
            )
            if not checkpoint.metrics["active"]:
                return
            state = checkpoint.rows.filter(f"dist >= {batch.stop - 1}")


def _frontier_to_state(frontier: DataFrame, previous_frontier: DataFrame) -> DataFrame:
    active_df = frontier.selectExpr("*", "true AS active")
    return active_df.unionByName(previous_frontier.selectExpr("*", "false AS active"))
