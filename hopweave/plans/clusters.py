"""Co-locate densely connected vertices in one partition, for algorithms with large messages."""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hopweave.plans.adjacency import Adjacency
from hopweave.plans.checkpoints import materialize
from hopweave.plans.pinned import cached

# Each task sorts its partition's messages: about 120 MB at 600 bytes per message.
ARCS_PER_PART = 200_000
# Larger clusters are hashed into subclusters of about this size, so that none fills a partition.
_VERTICES_PER_HOME = 500


def choose_partition_count(arcs: DataFrame) -> int:
    """Return a partition count that uses all cores, with at most :data:`ARCS_PER_PART` in each."""
    cores = arcs.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(arcs.count() / ARCS_PER_PART / cores), 1)


class ClusteredAdjacency(Adjacency):
    """Arcs without hubs, partitioned by ``clusters (id, label, community_size)`` and cached.

    Most copies of a message then go to the sender's own partition. They are adjacent in the shuffle
    output, where compression deduplicates them, so a superstep's shuffle volume scales with the
    number of vertices and inter-cluster arcs. Clusters affect only the layout, never the results.
    """

    address = ("_part", "_home")

    def __init__(self, arcs: DataFrame, clusters: DataFrame):
        super().__init__(arcs)
        self._parts = choose_partition_count(arcs)
        key = f"hash(label, pmod(xxhash64(id), ceil(community_size / {_VERTICES_PER_HOME})))"
        part = f"pmod({key}, {self._parts})"
        self._homes = materialize(
            clusters.selectExpr("id", f"{part} AS _part", f"{key} AS _home")
        )
        for end in ("src", "dst"):
            arcs = arcs.join(self._homes.toDF(end, f"{end}_part", f"{end}_home"), end)
        partitioned = materialize(arcs).repartitionById(self._parts, "src_part")
        sorted_arcs = partitioned.sortWithinPartitions("src_part", "src_home", "src")
        self._placed = self.enter_context(cached(sorted_arcs)).hint("merge")

    def place(self, state: DataFrame) -> DataFrame:
        keyed_state = (
            state if "_part" in state.columns else state.join(self._homes, "id")
        )
        return keyed_state.repartitionById(self._parts, "_part")

    def inboxes(self, state: DataFrame) -> GroupedData:
        # The row with _slot = -1 matches no arc and preserves the vertex's own state.
        exploded = state.selectExpr(
            "*", "explode(if(active, array(-1, 0), array(-1))) AS _slot"
        )
        condition = F.expr(
            "_part = src_part AND _home = src_home AND id = src AND _slot = 0"
        )
        receiver_cols = {name: F.coalesce(f"dst{name}", name) for name in self.address}
        messages = exploded.join(self._placed, condition, "left")
        routed = messages.withColumns({**receiver_cols, "id": F.coalesce("dst", "id")})
        return routed.repartitionById(self._parts, "_part").groupBy(*self.address, "id")
