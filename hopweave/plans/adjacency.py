"""Repeatedly join vertex state to arcs while shuffling the arcs at most once."""

from collections.abc import Callable, Hashable, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.plans.checkpoints import materialize
from hopweave.plans.pinned import is_small, pinned
from hopweave.plans.skew import HotKeys, is_broadcastable, skew_join


class Adjacency(ExitStack):
    """Arcs ``(src, dst, ...)`` for an iterative algorithm. The input should be materialized.

    The join strategy depends on measured sizes: the arcs or the senders are broadcast if small.
    When both sides are large, the arcs are cached in partitions sorted by ``src``. State that was
    just grouped by ``id`` is co-partitioned with them, so a superstep shuffles only its messages.
    A hub's arcs are salted by destination, and also by the ``spread_by`` columns if there are
    duplicate arcs. Only graphs with hubs need a second shuffle, which replicates the state for
    each salt value.

    Use it in a single ``with`` block. The cache is released on exit.
    """

    # Partitioning columns added by :meth:`place` and kept in the state between supersteps.
    address: tuple[str, ...] = ()

    def __init__(
        self,
        arcs: DataFrame,
        hubs: HotKeys | None = None,
        spread_by: Sequence[str] = (),
    ):
        super().__init__()
        self.arcs = arcs
        self._spread_by = spread_by
        self._hubs = HotKeys(arcs, "src", "dst") if hubs is None else hubs
        self.is_small = is_small(arcs)

    def scatter(self, state: DataFrame) -> DataFrame:
        """Join the vertices of ``state (id, active, ...)`` to their outgoing arcs.

        An active vertex gets one row per arc. Every vertex also keeps at least one row with a null
        ``dst``, which preserves its own state through the message shuffle. A computed state is
        read only once, so query plans grow linearly when supersteps are chained.
        """
        if not self.is_small and is_broadcastable(senders := state.filter("active")):
            messages = self.arcs.join(F.broadcast(senders), F.expr("id = src"))
            return messages.unionByName(state, allowMissingColumns=True)
        return self._pair_with_arcs(state)

    def place(self, state: DataFrame) -> DataFrame:
        """Prepare a new or checkpointed ``state`` for chained steps that use :meth:`inboxes`."""
        return state

    def inboxes(self, state: DataFrame) -> GroupedData:
        """Group the output of :meth:`scatter` by the receiver's ``id`` and :attr:`address`."""
        return self.scatter(state).groupBy(F.expr("coalesce(dst, id) AS id"))

    def reconcile(self, messages: DataFrame, *aggregates: Column) -> DataFrame:
        """Sync a vertex's replicas, if any, by merging their ``messages`` with ``aggregates``."""
        return messages

    def originals(self, state: DataFrame) -> DataFrame:
        """Return one row per vertex of ``state``, dropping any replicas added by :meth:`place`."""
        return state

    def gather(self, messages: DataFrame) -> DataFrame:
        """Prepare ``messages (id, ...)`` for aggregations by ``id`` and additional columns.

        Without hubs, all aggregations and the next superstep reuse one shuffle by ``id``. With
        hubs, messages are not repartitioned, so they are partially aggregated before the shuffle.
        """
        return messages if self._hubs else messages.repartition(F.expr("id"))

    def with_targets(
        self,
        arcs: DataFrame,
        enrich: Callable[[DataFrame], DataFrame],
        few: bool = False,
    ) -> DataFrame:
        """Add destination vertex columns to the ``arcs`` produced by :meth:`scatter`.

        ``enrich`` adds those columns to any DataFrame with a ``dst``. Each hub is looked up once
        and broadcast, so arcs to hubs are not shuffled and the others are shuffled once. This scans
        the arcs twice. Set ``few`` when there are few senders: a scan then costs more than a
        shuffle, so arcs to hubs are shuffled too, salted by source.
        """
        if not self._hubs:
            return enrich(arcs)
        hub_ids = F.array(*map(F.lit, self._hubs.slices)).cast("array<bigint>")
        hubs = enrich(
            arcs.sparkSession.range(1).select(F.explode(hub_ids).alias("dst"))
        )
        to_hub = F.expr(self._hubs.contain("dst"))
        if few:
            dst_cols = [name for name in hubs.columns if name != "dst"]
            hubs = hubs.select(
                F.col("dst").alias("_target"), F.struct(*dst_cols).alias("_hub")
            )
            salted_key = F.when(to_hub, F.xxhash64("src", *self._spread_by)).otherwise(
                F.col("dst")
            )
            enriched = enrich(
                arcs.withColumns({"_target": F.col("dst"), "dst": salted_key})
            )
            joined = enriched.join(F.broadcast(hubs), "_target", "left").drop("dst")
            resolved = {
                n: F.when(to_hub, F.col("_hub")[n]).otherwise(F.col(n))
                for n in dst_cols
            }
            return (
                joined.withColumnRenamed("_target", "dst")
                .withColumns(resolved)
                .drop("_hub")
            )
        hub_arcs = arcs.filter(to_hub).join(F.broadcast(hubs), "dst")
        return enrich(arcs.filter(~to_hub)).unionByName(hub_arcs)

    def without(self, vertices: DataFrame) -> "Adjacency":
        """Return a copy of this undirected adjacency without the arcs incident to ``vertices``."""
        ids = vertices.selectExpr("id")
        if is_broadcastable(ids):
            src_filtered = self.arcs.join(ids.toDF("src"), "src", "left_anti")
        else:
            arcs, state_cols, condition = self._layout
            sources = ids.selectExpr("id", "true AS active").select(*state_cols)
            src_filtered = arcs.join(sources, condition, "left_anti").drop("_slice")
        remaining = skew_join(
            src_filtered, ids.toDF("dst"), "dst", "left_anti", hot=self._hubs
        )
        return self.enter_context(Adjacency(materialize(remaining)))

    def _pair_with_arcs(self, state: DataFrame) -> DataFrame:
        arcs, state_cols, condition = self._layout
        return state.select(*state_cols).join(arcs, condition, "left").drop("_slice")

    @cached_property
    def _layout(self) -> tuple[DataFrame, list[Column], Column]:
        """The arcs, the projection that replicates state per salt value, and the join condition.

        Every vertex also gets a row with ``_slot = -1``, which matches no arc.
        """
        if self.is_small or not self._hubs:
            arcs = pinned(self.arcs, "src")
            salts = "array(0)"
            salt_condition = "_slot >= 0"
        else:
            salt = self._hubs.one_slice("src", ["dst", *self._spread_by])
            arcs = pinned(
                self.arcs.selectExpr("*", f"{salt} AS _slice"), "src", "_slice"
            )
            salts = self._hubs.all_slices("id")
            salt_condition = "_slot = _slice"
        cols = exprs(
            "*", f"explode(if(active, concat(array(-1), {salts}), array(-1))) AS _slot"
        )
        return self.enter_context(arcs), cols, F.expr(f"id = src AND {salt_condition}")


class SharedLayouts(ExitStack):
    """Caches adjacencies for reuse across algorithms until its ``with`` block exits."""

    def __init__(self) -> None:
        super().__init__()
        self._kept: dict[Hashable, Adjacency] | None = None

    def __enter__(self) -> "SharedLayouts":
        self._kept = {}
        self.callback(setattr, self, "_kept", None)
        return self

    def get(
        self, name: Hashable, build: Callable[[], Adjacency]
    ) -> AbstractContextManager:
        """Return a context manager for the adjacency ``name``, building it if it is not cached."""
        if self._kept is None:
            return build()
        if name not in self._kept:
            self._kept[name] = self.enter_context(build())
        return nullcontext(self._kept[name])
