"""Jobs that incrementally update per-vertex results as a feed adds edges to a stored graph."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import Graph, SimpleGraph, aggregate_links
from hopweave.operators.changes import added_edges
from hopweave.operators.neighbors import shared_neighbors
from hopweave.operators.traversal import choose_root, deep_search
from hopweave.operators.triangles import local_clustering
from hopweave.plans.checkpoints import Checkpoint, materialize, scratch_scope
from hopweave.plans.iteration import union_all
from hopweave.plans.layers import MAX_LAYERS
from hopweave.plans.skew import (
    CountedHotKeys,
    HotKeys,
    get_hot_key_threshold,
    is_broadcastable,
    skew_join,
)
from hopweave.sources.versioned import BYTES_PER_LOOKUP
from hopweave.streaming.base import StreamJob

# Planning one key's filter and evaluating it against every file's page index takes about as long
# as scanning this many bytes. A search incurs this cost at every hop.
_SEARCH_LOOKUP_COST = 2**18


class GrowingGraphJob(StreamJob):
    """Maintains the ``arcs`` and ``vertices`` tables, initialized from ``graph``.

    Both are bucketed by vertex, so a batch reads only the buckets of the vertices that it affects.
    The initial state is computed only if the folder does not already contain it. Vertex rows are
    upserted: a new row replaces the stored one, unless the ``vertex_totals`` aggregates merge them.
    """

    vertex_schema: str
    vertex_totals: Sequence[str] = ()

    def __init__(self, graph: Graph, folder: str):
        super().__init__(graph.spark, folder)
        self.arcs = self.table("arcs", "src bigint, dst bigint", bucket_by=["src"])
        self.vertices = self.table(
            "vertices",
            self.vertex_schema,
            key=["id"],
            bucket_by=["id"],
            totals=self.vertex_totals,
        )
        if self.vertices.version is None:
            with scratch_scope(self.spark):
                simple_graph = SimpleGraph.from_edges(graph.edges)
                self.arcs.add(simple_graph.arcs, version=0)
                self.vertices.add(self.initial(graph, simple_graph), version=0)

    @abstractmethod
    def initial(self, graph: Graph, simple_graph: SimpleGraph) -> DataFrame:
        """Compute the vertex table for the initial graph."""

    @abstractmethod
    def changes(
        self,
        affected: DataFrame,
        neighborhood: DataFrame,
        fresh: SimpleGraph,
        version: int,
    ) -> DataFrame:
        """Return the rows to upsert into the vertex table, given its state before ``version``.

        ``affected`` holds the batch's vertices with their stored columns (null for new vertices),
        ``neighborhood`` holds their :meth:`nearby_links`, and ``fresh`` holds the new links.
        """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return added_edges(stream).selectExpr("src", "dst")

    def absorb(self, batch: DataFrame, version: int) -> None:
        incoming = aggregate_links(batch)
        ids = Graph.from_edges(batch).ids
        affected = materialize(
            self.vertices.matching(ids, before=version, keep_missing=True)
        )
        neighborhood = self.nearby_links(affected, version)
        # Prefiltering with a semi join only helps if it avoids shuffling the other stored links.
        existing = (
            neighborhood.join(incoming, ["a", "b"], "left_semi")
            if is_broadcastable(incoming)
            else neighborhood
        )
        fresh = SimpleGraph(
            materialize(incoming.join(existing, ["a", "b"], "left_anti"))
        )
        self.vertices.add(self.changes(affected, neighborhood, fresh, version), version)
        self.arcs.add(fresh.arcs, version)

    def nearby_links(self, affected: DataFrame, before: int) -> DataFrame:
        """Return a superset of the stored links incident to the ``affected`` vertices."""
        return self.links_around(affected, before)

    def links_around(
        self, ids: DataFrame, before: int, lookup_cost: int = BYTES_PER_LOOKUP
    ) -> DataFrame:
        """Return the distinct stored links with an endpoint in the bucket of any of the ``ids``."""
        buckets = self.arcs.buckets_of(ids.selectExpr("id AS src"), lookup_cost)
        dedup_filter = "src < dst"
        if buckets:
            dedup_filter += (
                f" OR {self.arcs.bucket('dst')} NOT IN ({', '.join(map(str, buckets))})"
            )
        arcs = self.arcs.read(before, buckets).filter(dedup_filter)
        return arcs.selectExpr("least(src, dst) AS a", "greatest(src, dst) AS b")


class LiveTriangles(GrowingGraphJob):
    """Maintains each vertex's ``triangles`` count and the number ``gained`` from the feed.

    A batch does not read those two counts. It writes a ``closed`` delta, which is added to both
    on read. The other columns hold non-decreasing totals, so the maximum is the current value.
    """

    vertex_schema = (
        "id bigint, degree bigint, triangles bigint, gained bigint, closed bigint"
    )
    vertex_totals = (
        *(f"max({name}) AS {name}" for name in ("degree", "triangles", "gained")),
        "sum(closed) AS closed",
    )

    def initial(self, graph: Graph, simple_graph: SimpleGraph) -> DataFrame:
        clustering = local_clustering(simple_graph.with_counted_hubs())
        all_vertices = clustering.join(graph.possible_loners.distinct(), "id", "full")
        return all_vertices.selectExpr(
            "id",
            "nvl(degree, 0) AS degree",
            "nvl(triangles, 0) AS triangles",
            "0L AS gained",
        )

    def nearby_links(self, affected: DataFrame, before: int) -> DataFrame:
        """Materialize the links around the ``affected`` vertices, which a batch reads repeatedly.

        The arcs table stores every link twice, in small pages that are slow to scan. Unrelated
        links are filtered out when that requires no shuffle.
        """
        links = super().nearby_links(affected, before)
        if is_broadcastable(endpoints := affected.selectExpr("id", "true AS touched")):
            links = (
                SimpleGraph(links).with_ends(endpoints).filter("a_touched OR b_touched")
            )
        return materialize(links.select("a", "b"))

    def changes(
        self,
        affected: DataFrame,
        neighborhood: DataFrame,
        fresh: SimpleGraph,
        version: int,
    ) -> DataFrame:
        degrees = materialize(
            affected.selectExpr("id", "nvl(degree, 0) AS degree")
            .union(fresh.arcs.selectExpr("src", "1"))
            .groupBy("id")
            .agg(F.expr("sum(degree) AS degree"))
        )
        subgraph = SimpleGraph(neighborhood.union(fresh.links))
        if not is_broadcastable(degrees):
            subgraph.hubs = self._hubs(subgraph.links, degrees, version)
        common_neighbors = shared_neighbors(subgraph, fresh.links, degrees)
        # Deduplicate, because a triangle is found once for each of its new links.
        triangles = common_neighbors.selectExpr(
            "sort_array(array(a, b, via)) AS corners"
        ).distinct()
        return (
            degrees.selectExpr("id", "degree", "0 AS closed")
            .union(triangles.selectExpr("explode(corners)", "0", "1"))
            .groupBy("id")
            .agg(*exprs("max(degree) AS degree", "sum(closed) AS closed"))
            .selectExpr("id", "degree", "0L AS triangles", "0L AS gained", "closed")
        )

    def result(self) -> DataFrame:
        counts = (
            f"{name} + nvl(closed, 0) AS {name}" for name in ("triangles", "gained")
        )
        return self.vertices.read().selectExpr("id", *counts)

    def _hubs(self, links: DataFrame, degrees: DataFrame, before: int) -> HotKeys:
        """Find hot keys from the stored degrees and a batch's ``degrees`` without reading ``links``.

        Predicate pushdown lets Parquet skip vertex table pages that have no high-degree vertex.
        """
        all_degrees = (
            self.vertices.uncombined(before).select("id", "degree").union(degrees)
        )
        hub_degrees = (
            all_degrees.filter(f"degree >= {get_hot_key_threshold(self.spark)}")
            .groupBy("id")
            .max("degree")
        )
        return CountedHotKeys(links, "a", "b", counts=hub_degrees)


class LiveDistances(GrowingGraphJob):
    """Maintains hop distances from a fixed root: current (``dist``) and initial (``start_dist``)."""

    vertex_schema = "id bigint, start_dist bigint, dist bigint"

    def __init__(self, graph: Graph, folder: str, root: int | None = None):
        self._root = root
        super().__init__(graph, folder)

    def initial(self, graph: Graph, simple_graph: SimpleGraph) -> DataFrame:
        with simple_graph.adjacency() as adjacency:
            reached = deep_search(adjacency, choose_root(graph, self._root))
        return graph.ids.join(reached, "id", "left").selectExpr(
            "id", "dist AS start_dist", "dist"
        )

    def changes(
        self,
        affected: DataFrame,
        neighborhood: DataFrame,
        fresh: SimpleGraph,
        version: int,
    ) -> DataFrame:
        """Relax the new links, then propagate shorter distances until convergence.

        Each iteration checkpoints only the vertices it updates. Accurate size statistics then let
        the next iteration broadcast a small frontier and avoid shuffling the stored arcs.
        """
        updates, frontier, subgraph = [], affected, fresh
        state_aggs = exprs("max(start_dist) AS start_dist", "min(dist) AS dist")
        min_candidate = F.expr("min(offer) AS offer")
        while True:
            next_dists = frontier.selectExpr("id AS src", "dist + 1 AS offer").dropna()
            messages = skew_join(
                subgraph.arcs, next_dists, "src", "inner", hot=subgraph.hubs
            )
            candidates = materialize(
                messages.groupBy(F.expr("dst AS id")).agg(min_candidate)
            )
            state = self.vertices.matching(candidates, version, _SEARCH_LOOKUP_COST)
            if updates:
                state = state.unionByName(
                    union_all(updates).join(candidates, "id", "left_semi")
                )
            checkpoint = Checkpoint(
                state.unionByName(candidates, allowMissingColumns=True)
                .groupBy("id")
                .agg(*state_aggs, min_candidate)
                .filter("least(dist, offer) IS DISTINCT FROM dist")
                .selectExpr("id", "start_dist", "offer AS dist"),
                size="count(*)",
            )
            if not checkpoint.metrics["size"]:
                return materialize(
                    union_all([affected, *updates]).groupBy("id").agg(*state_aggs)
                )
            if len(updates) >= MAX_LAYERS:
                updates = [
                    materialize(union_all(updates).groupBy("id").agg(*state_aggs))
                ]
            frontier = checkpoint.rows
            updates.append(frontier)
            stored_links = self.links_around(frontier, version, _SEARCH_LOOKUP_COST)
            subgraph = SimpleGraph(stored_links.union(fresh.links))

    def result(self) -> DataFrame:
        return self.vertices.read()
