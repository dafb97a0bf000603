"""Vertex-cut partitioning: edges stay in place and vertices are replicated to their partitions."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.plans.adjacency import Adjacency
from hopweave.plans.checkpoints import materialize
from hopweave.plans.pinned import cached, is_small, pinned

PARTITION_COLUMN = "_part"


def join_endpoints_by_partition(
    edges: DataFrame, vertices: DataFrame, partition_expr: str, parts: int
) -> DataFrame:
    """Partition edges by the SQL ``partition_expr`` and add ``src_*`` and ``dst_*`` attributes.

    A regular join per endpoint would shuffle the edges twice. This shuffles them once and
    replicates each vertex's attributes to the partitions with its edges, so hubs need no salting.
    """
    assigned_edges = edges.selectExpr("*", f"{partition_expr} AS {PARTITION_COLUMN}")
    vertex_partitions = assigned_edges.selectExpr(
        "explode(array(src, dst)) AS id", PARTITION_COLUMN
    )
    routed_vertices = vertices.join(
        vertex_partitions.groupBy("id").agg(
            F.collect_set(PARTITION_COLUMN).alias(PARTITION_COLUMN)
        ),
        "id",
    )
    replicas = routed_vertices.withColumn(
        PARTITION_COLUMN, F.explode(PARTITION_COLUMN)
    ).repartitionById(parts, PARTITION_COLUMN)
    partitioned_edges = assigned_edges.repartitionById(parts, PARTITION_COLUMN)
    for endpoint in ("src", "dst"):
        column_names = (
            {"id": endpoint, PARTITION_COLUMN: PARTITION_COLUMN}.get(
                name, f"{endpoint}_{name}"
            )
            for name in replicas.columns
        )
        partitioned_edges = partitioned_edges.join(
            replicas.toDF(*column_names).hint("merge"),
            [PARTITION_COLUMN, endpoint],
            "left",
        )
    return partitioned_edges.drop(PARTITION_COLUMN)


class CutAdjacency(Adjacency):
    """Adjacency over arcs that are partitioned by a vertex cut.

    ``repartitionById`` must already have split the arcs into ``parts`` partitions on
    :data:`PARTITION_COLUMN`. They are cached in place and never shuffled again. An active vertex is
    replicated once to each partition with its arcs, and each partition combines its messages before
    the shuffle. Shuffle volume per superstep therefore scales with the number of replicas, which
    grid partitioning keeps low even for hubs.
    """

    def __init__(self, arcs: DataFrame, parts: int):
        super().__init__(arcs)
        self._parts = parts
        self.arcs = self.enter_context(
            cached(arcs.sortWithinPartitions(PARTITION_COLUMN, "src"))
        )
        self.is_small = is_small(self.arcs.select("*"))

    def gather(self, messages: DataFrame) -> DataFrame:
        return messages

    def with_targets(
        self,
        messages: DataFrame,
        attach: Callable[[DataFrame], DataFrame],
        few: bool = False,
    ) -> DataFrame:
        targets = attach(messages.select(PARTITION_COLUMN, "dst").distinct())
        return messages.join(
            targets.repartitionById(self._parts, PARTITION_COLUMN).hint("merge"),
            [PARTITION_COLUMN, "dst"],
        )

    def without(self, finished_vertices: DataFrame) -> "CutAdjacency":
        removed_ids = finished_vertices.select("id").join(self._routes, "id")
        removed_ids = removed_ids.selectExpr(
            "id", "explode(_parts) AS _to"
        ).repartitionById(self._parts, "_to")
        remaining_arcs = self.arcs
        for endpoint in ("src", "dst"):
            remaining_arcs = remaining_arcs.join(
                removed_ids,
                F.expr(f"{PARTITION_COLUMN} = _to AND {endpoint} = id"),
                "left_anti",
            )
        return self.enter_context(CutAdjacency(remaining_arcs, self._parts))

    def _pair_with_arcs(self, state: DataFrame) -> DataFrame:
        # The replica in slot 0 matches no arc, so it can go to any partition.
        hash_partition_expr = f"array(int(pmod(xxhash64(id), {self._parts})))"
        target_partitions_expr = f"if(active AND _parts IS NOT NULL, concat({hash_partition_expr}, _parts), {hash_partition_expr})"
        routed_state = state.join(self._routes, "id", "left")
        replicas = routed_state.selectExpr(
            "*", f"posexplode({target_partitions_expr}) AS (_slot, _to)"
        ).drop("_parts")
        arcs = self.arcs.hint("merge")
        join_condition = F.expr(f"_to = {PARTITION_COLUMN} AND id = src AND _slot > 0")
        return replicas.repartitionById(self._parts, "_to").join(
            arcs, join_condition, "left"
        )

    @cached_property
    def _routes(self) -> DataFrame:
        """Routing table that maps each ``id`` to the partitions (``_parts``) with its arcs."""
        vertex_partitions = self.arcs.selectExpr(
            PARTITION_COLUMN, "src AS id"
        ).distinct()
        routing_table = materialize(
            vertex_partitions.groupBy("id").agg(
                F.collect_list(PARTITION_COLUMN).alias("_parts")
            )
        )
        return self.enter_context(pinned(routing_table, "id"))
