"""Replicate hub state across partitions, for iterative algorithms with large, similar messages."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hopweave.plans.adjacency import Adjacency
from hopweave.plans.clusters import choose_partition_count
from hopweave.plans.pinned import cached
from hopweave.plans.skew import HotKeys


class MirroredAdjacency(Adjacency):
    """Adjacency in which each hub has one mirror per salt bucket to send and receive its messages.

    This avoids skewed inboxes, so messages need no map-side combine and can be shuffled in any
    order. They are sorted by ``order_expr``, a SQL expression that clusters similar values of the
    state column named by ``message``, so the compressed shuffle data is little larger than their
    differences.
    """

    address = ("_mirror",)

    def __init__(self, arcs: DataFrame, hubs: HotKeys, message: str, order_expr: str):
        super().__init__(arcs, hubs)
        self._parts = choose_partition_count(arcs)
        self._message = message
        self._order = order_expr
        endpoint_pairs = (("src", "dst"), ("dst", "src"))
        salt_exprs = (
            f"{hubs.one_slice(endpoint, [opposite])} AS {endpoint}_mirror"
            for endpoint, opposite in endpoint_pairs
        )
        partitioned_arcs = arcs.selectExpr("*", *salt_exprs).repartition(
            self._parts, "src", "src_mirror"
        )
        sorted_arcs = partitioned_arcs.sortWithinPartitions("src", "src_mirror")
        self._placed = self.enter_context(cached(sorted_arcs)).hint("merge")

    def place(self, state: DataFrame) -> DataFrame:
        return self._delivered(
            state if "_mirror" in state.columns else self._mirrored(state)
        )

    def inboxes(self, state: DataFrame) -> GroupedData:
        # Slot -1 matches no arc and carries the vertex's own state.
        exploded_state = state.selectExpr(
            "*", "explode(if(active, array(-1, 0), array(-1))) AS _slot"
        )
        join_condition = F.expr("id = src AND _mirror = src_mirror AND _slot = 0")
        state_only_columns = (
            name
            for name in state.columns
            if name not in ("id", "_mirror", self._message)
        )
        messages = self._sorted(
            exploded_state.join(self._placed, join_condition, "left")
        ).select(
            *(
                F.when(F.isnull("dst"), F.col(name)).alias(name)
                for name in state_only_columns
            ),
            F.when(F.isnotnull("dst"), 0).alias("dst"),
            F.coalesce("dst_mirror", "_mirror").alias("_mirror"),
            self._message,
            F.coalesce("dst", "id").alias("id"),
        )
        return self._delivered(messages).groupBy("id", "_mirror")

    def reconcile(self, partial_state: DataFrame, *agg_exprs: Column) -> DataFrame:
        replicas = self._sorted(self._mirrored(partial_state))
        return self._delivered(replicas).groupBy("id", "_mirror").agg(*agg_exprs)

    def originals(self, state: DataFrame) -> DataFrame:
        return state.filter("_mirror = 0") if "_mirror" in state.columns else state

    def _mirrored(self, state: DataFrame) -> DataFrame:
        return state.withColumn(
            "_mirror", F.expr(f"explode({self._hubs.all_slices('id')})")
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_order", F.expr(self._order)).sortWithinPartitions(
            "_order", "id"
        )

    def _delivered(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._parts, "id", "_mirror")
