"""Incrementally updated iteration state, stored as a base table plus delta layers."""

from collections.abc import Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.plans.checkpoints import Checkpoint
from hopweave.plans.iteration import union_all
from hopweave.plans.pinned import pinned

STEP = "_step"

# Layers are compacted into one when they would exceed this count, which keeps query plans small.
MAX_LAYERS = 12


class StepProgress(NamedTuple):
    """Number of rows ``changed`` and ``written`` by a ``step`` (numbered from 1)."""

    step: int
    changed: int
    written: int


class LayeredState(ExitStack):
    """Merge-on-read state with one row per ``id``. Each step writes its changes as a delta layer.

    Every step reads all layers. Once the cumulative rows read exceed half the base table, the
    layers are compacted into a new base, so rewrites never cost much more than the reads they save.
    Each row records the :data:`STEP` that last changed it. All data is stored in the shared
    checkpoint directory. Any ``scope`` columns form a composite key with ``id``. To resume from a
    nonzero ``step``, pass rows whose last column is :data:`STEP`.

    Use it in a single ``with`` block. Exiting releases the cached base; :attr:`rows` stays valid.
    """

    def __init__(self, rows: DataFrame, scope: Sequence[str] = (), step: int = 0):
        super().__init__()
        self.step = step
        self.scope = tuple(scope)
        versioned_df = rows if step else rows.withColumn(STEP, F.lit(0))
        self._tables = [Checkpoint(versioned_df, size="count(*)")]
        self._rows_reread = 0
        self._pinned_base: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The current snapshot, with all delta layers applied."""
        base = self._tables[0].rows
        if len(self._tables) > 1:
            changes = self._changes()
            unchanged = base.join(changes, ["id", *self.scope], "left_anti")
            base = unchanged.select(base["*"]).union(changes)
        return base.drop(STEP)

    @property
    def latest(self) -> DataFrame:
        """The rows changed by the last step, or all rows before the first step."""
        return self._tables[-1].rows.filter(f"{STEP} = {self.step}").drop(STEP)

    def attach(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Left join the current state row whose ``id`` equals ``key``, as the struct ``name``.

        The ``key`` column must not contain hot keys.
        """
        if self._pinned_base is None:
            self._pinned_base = self.enter_context(
                pinned(self._tables[0].rows, "id", *self.scope)
            )

        def join_as_struct(
            left_df: DataFrame, state_df: DataFrame, struct_name: str
        ) -> DataFrame:
            struct_df = state_df.select(
                F.col("id").alias(key), *self.scope, F.struct("*").alias(struct_name)
            )
            return left_df.join(struct_df, [key, *self.scope], "left")

        rows = join_as_struct(rows, self._pinned_base, name)
        if len(self._tables) == 1:
            return rows
        joined_df = join_as_struct(rows, self._changes(), "_changed")
        return joined_df.withColumn(name, F.coalesce("_changed", name)).drop("_changed")

    def apply(self, changed: DataFrame) -> StepProgress:
        """Advance one step, upserting the ``changed`` rows by key."""
        self.step += 1
        base, *layers = self._tables
        self._rows_reread += sum(layer.metrics["size"] for layer in layers)
        should_rewrite_base = 2 * self._rows_reread > base.metrics["size"]
        tables_to_compact = (
            self._tables
            if should_rewrite_base
            else layers if len(layers) >= MAX_LAYERS else []
        )
        changed = changed.withColumn(STEP, F.lit(self.step))
        checkpoint = Checkpoint(
            _get_latest_records(
                [*(table.rows for table in tables_to_compact), changed], self.scope
            ),
            size="count(*)",
            changed=f"count_if({STEP} = {self.step})",
        )
        if should_rewrite_base:
            self.close()
            self._pinned_base, self._rows_reread = None, 0
        for table in tables_to_compact:
            table.discard()
        self._tables = [
            *(table for table in self._tables if table not in tables_to_compact),
            checkpoint,
        ]
        return StepProgress(
            self.step, checkpoint.metrics["changed"], checkpoint.metrics["size"]
        )

    def _changes(self) -> DataFrame:
        return _get_latest_records(
            [layer.rows for layer in self._tables[1:]], self.scope
        )


def _get_latest_records(dfs: list[DataFrame], scope: Sequence[str]) -> DataFrame:
    if len(dfs) == 1:
        return dfs[0]
    key_columns = ", ".join(["id", *scope])
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {key_columns} ORDER BY {STEP} DESC) AS _age"
    )
    return (
        union_all(dfs).selectExpr("*", row_number_expr).filter("_age = 1").drop("_age")
    )
