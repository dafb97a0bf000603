"""Graph representations used by operators: a directed multigraph and a simple undirected graph."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from copy import copy
from functools import cached_property, partial
from typing import Any, Literal, Self

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.functions.columns import Expression, as_column, exprs, quoted
from hopweave.operators.layout import VertexCut
from hopweave.plans.adjacency import Adjacency, SharedLayouts
from hopweave.plans.checkpoints import materialize
from hopweave.plans.cuts import (
    PARTITION_COLUMN,
    CutAdjacency,
    join_endpoints_by_partition,
)
from hopweave.plans.skew import (
    CountedHotKeys,
    HotKeys,
    is_broadcastable,
    join_endpoints,
    materialize_for_broadcast,
)
from hopweave.schema import EDGE_COLUMNS, VERTEX_COLUMNS, require_columns

Direction = Literal["out", "in", "either"]
DIRECTIONS: tuple[Direction, ...] = ("out", "in", "either")


def orient_edges(
    edges: DataFrame, direction: Direction, ends: tuple[str, str] = ("src", "dst")
) -> DataFrame:
    """Return the edges as arcs ``(src, dst, ...)`` directed forwards, backwards or both ways."""
    src, dst = ends
    forward = [f"{src} AS src", f"{dst} AS dst"]
    backward = [f"{dst} AS src", f"{src} AS dst"]
    bidirectional = [f"stack(2, {src}, {dst}, {dst}, {src}) AS (src, dst)"]
    attributes = [quoted(name) for name in edges.columns if name not in ends]
    endpoint_exprs = {"out": forward, "in": backward, "either": bidirectional}[
        _validate_direction(direction)
    ]
    return edges.selectExpr(*endpoint_exprs, *attributes)


def when_direction(direction: Direction, value: str) -> str:
    """Build SQL returning ``value`` for two-way adjacency arcs matching ``direction``, else null."""
    condition = {"out": "forward", "in": "backward", "either": "true"}[
        _validate_direction(direction)
    ]
    return f"if({condition}, {value}, NULL)"


def aggregate_links(
    edges: DataFrame, *aggregates: Expression, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per adjacent pair ``a < b``, with ``aggregates`` over the pair's edges."""
    group_keys = exprs("least(src, dst) AS a", "greatest(src, dst) AS b", *scope)
    non_loop_edges = edges.filter("src <> dst")
    if not aggregates:
        return non_loop_edges.select(*group_keys).distinct()
    return non_loop_edges.groupBy(*group_keys).agg(*exprs(*aggregates))


def _validate_direction(direction: Direction) -> Direction:
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}, not {direction!r}")
    return direction


class SimpleGraph:
    """An undirected graph without self-loops or parallel edges.

    ``links`` holds each pair once, as ``a < b``. It is read many times and should be
    materialized. Each distinct value of the ``scope`` columns, if any, is a separate graph.
    """

    def __init__(self, links: DataFrame, scope: Sequence[str] = ()):
        self.links = links
        self.scope = tuple(scope)
        self.hubs = HotKeys(links, "a", "b")

    @classmethod
    def from_edges(
        cls, edges: DataFrame, *aggregates: Expression, scope: Sequence[str] = ()
    ) -> Self:
        """Collapse a multigraph's edges with :func:`aggregate_links` and materialize the links."""
        return cls(materialize(aggregate_links(edges, *aggregates, scope=scope)), scope)

    @cached_property
    def arcs(self) -> DataFrame:
        """Every link in both directions: ``src``, ``dst`` and the link's other columns."""
        return orient_edges(self.links, "either", ends=("a", "b"))

    @cached_property
    def degrees(self) -> DataFrame:
        """The ``id`` and ``degree`` (neighbour count) of each non-isolated vertex."""
        endpoints = self.links.selectExpr("explode(array(a, b)) AS id", *self.scope)
        return materialize_for_broadcast(
            endpoints.groupBy("id", *self.scope).agg(F.expr("count(*) AS degree"))
        )

    def with_counted_hubs(self) -> Self:
        """Return a copy with hubs derived from :attr:`degrees`, for operators that need both."""
        degrees = self.degrees.select("id", "degree")
        graph = copy(self)
        graph.hubs = CountedHotKeys(self.links, "a", "b", counts=degrees)
        return graph

    def with_ends(self, vertices: DataFrame, how: str = "left") -> DataFrame:
        """Join ``vertices`` to both endpoints of each link, as ``a_...`` and ``b_...`` columns."""
        return join_endpoints(
            self.links, vertices, how, ends=("a", "b"), scope=self.scope, hot=self.hubs
        )

    def adjacency(self) -> Adjacency:
        """Build the adjacency structure used by iterative algorithms."""
        return Adjacency(self.arcs, self.hubs)


class Graph:
    """A directed property multigraph.

    ``edges`` has non-null ``src`` and ``dst``; parallel edges and self-loops are kept. ``listed`` is
    the vertex table, with one row per ``id``. Endpoints missing from it are treated as vertices
    with null attributes. Build graphs with the ``from_...`` methods, which validate their input.

    ``cut`` is the vertex cut set by :meth:`partition_edges`. If unset, operators choose a layout.
    """

    def __init__(
        self,
        vertices: DataFrame,
        edges: DataFrame,
        hubs: HotKeys | None = None,
        cut: VertexCut | None = None,
    ):
        self.listed = vertices
        self.edges = edges
        self.hubs = HotKeys(edges, "src", "dst") if hubs is None else hubs
        self.cut = cut
        self.layouts = SharedLayouts()

    @classmethod
    def from_tables(
        cls, vertices: DataFrame, edges: DataFrame, *, unique_ids: bool = False
    ) -> Self:
        """Validate both schemas and build the graph.

        Vertices are deduplicated by id, keeping the row whose attributes sort first. Pass
        ``unique_ids`` to skip that shuffle when the ids are known to be unique.
        """
        require_columns(vertices, VERTEX_COLUMNS, "vertex table")
        require_columns(edges, EDGE_COLUMNS, "edge table")
        if not unique_ids:
            attributes = [quoted(name) for name in vertices.columns if name != "id"]
            first_row = F.expr(
                f"min(struct({', '.join(['id', *attributes])})) AS first"
            )
            attribute_exprs = (f"first.{name} AS {name}" for name in attributes)
            vertices = (
                vertices.groupBy("id").agg(first_row).selectExpr("id", *attribute_exprs)
            )
        return cls(vertices, edges)

    @classmethod
    def from_edges(cls, edges: DataFrame) -> Self:
        """Build a graph whose vertices are the edge endpoints, with no vertex attributes."""
        require_columns(edges, EDGE_COLUMNS, "edge table")
        return cls(edges.selectExpr("src AS id").limit(0), edges)

    @classmethod
    def from_rows(
        cls,
        spark: SparkSession,
        vertices: Iterable[tuple],
        edges: Iterable[tuple],
        vertex_schema: str = "id bigint",
        edge_schema: str = "src bigint, dst bigint, attr int",
    ) -> Self:
        """Build a small graph from Python tuples."""
        return cls.from_tables(
            spark.createDataFrame(list(vertices), vertex_schema),
            spark.createDataFrame(list(edges), edge_schema),
        )

    @property
    def spark(self) -> SparkSession:
        """The session that the graph's tables belong to."""
        return self.edges.sparkSession

    @cached_property
    def ends(self) -> DataFrame:
        """One ``id`` row for each endpoint of each edge."""
        return self.edges.selectExpr("explode(array(src, dst)) AS id")

    @cached_property
    def mentions(self) -> DataFrame:
        """Every vertex ``id``, possibly duplicated; unlike :attr:`ids`, this needs no shuffle."""
        return self.ends.union(self.listed.selectExpr("id"))

    @cached_property
    def ids(self) -> DataFrame:
        """Every distinct vertex ``id``."""
        return self.mentions.distinct()

    @cached_property
    def possible_loners(self) -> DataFrame:
        """Ids of potentially isolated vertices (listed or with a self-loop), not deduplicated."""
        return self.listed.selectExpr("id").union(
            self.edges.filter("src = dst").selectExpr("src")
        )

    @cached_property
    def smallest_id(self) -> DataFrame:
        """The default search root: one row with the smallest ``id``, or none for an empty graph."""
        return self.mentions.selectExpr("min(id) AS id").filter("id IS NOT NULL")

    @cached_property
    def vertices(self) -> DataFrame:
        """Every vertex with its attributes."""
        # Use a union so a filter that requires a non-null attribute can skip the edge scan.
        unlisted = self.ends.distinct().join(self.listed, "id", "left_anti")
        return self.listed.unionByName(unlisted, allowMissingColumns=True)

    @cached_property
    def triplets(self) -> DataFrame:
        """Every edge with its endpoint attributes, as ``src_...`` and ``dst_...`` columns.

        With a vertex cut, the join runs per partition unless the vertex table can be broadcast.
        """
        if self.cut and not is_broadcastable(self.listed):
            joined = join_endpoints_by_partition(
                self.edges, self.listed, self.cut.part(), self.cut.parts
            )
        else:
            joined = join_endpoints(self.edges, self.listed, hot=self.hubs)
        added_columns = [
            name for name in joined.columns if name not in self.edges.columns
        ]
        return joined.selectExpr(*map(quoted, [*self.edges.columns, *added_columns]))

    @cached_property
    def simple(self) -> SimpleGraph:
        """The underlying simple undirected graph. Its links are materialized on first access."""
        if self.cut:
            return SimpleGraph(materialize(self.placed_links().drop(PARTITION_COLUMN)))
        return SimpleGraph.from_edges(self.edges)

    @cached_property
    def arcs(self) -> DataFrame:
        """Distinct ``(src, dst)`` pairs, excluding self-loops. Materialized on first access."""
        return materialize(
            self.edges.select("src", "dst").filter("src <> dst").distinct()
        )

    def partition_edges(
        self, strategy: str | None, num_partitions: int | None = None
    ) -> Self:
        """Return a copy with a :class:`VertexCut`, defaulting to the edges' partition count.

        This is lazy: links, triplets, components, searches and vertex programs later shuffle the
        edges once into those partitions and process them there. Derived graphs inherit the cut.
        Without a ``strategy``, each operator chooses its own partitioning.
        """
        cut = (
            None
            if strategy is None
            else VertexCut.of(self.edges, strategy, num_partitions)
        )
        return type(self)(self.listed, self.edges, self.hubs, cut)

    @property
    def placed_edges(self) -> DataFrame:
        """The edges repartitioned by the vertex cut, or unchanged if there is none."""
        return (
            self.cut.place(self.edges).drop(PARTITION_COLUMN)
            if self.cut
            else self.edges
        )

    def placed_links(self, *aggregates: str) -> DataFrame:
        """Aggregate edges into links within each partition. Requires a vertex cut.

        ``aggregates`` are computed over ``src`` and ``dst`` and must be duplicate-insensitive.
        """
        return aggregate_links(
            self.cut.place(self._pairs(), undirected=True),
            *aggregates,
            scope=[PARTITION_COLUMN],
        )

    @contextmanager
    def keeping_layouts(self) -> Iterator[Self]:
        """Yield a copy that caches its edge layouts for reuse across consecutive programs.

        Derived graphs with other vertex attributes share the layouts, which are released on exit.
        """
        graph = copy(self)
        with SharedLayouts() as graph.layouts:
            yield graph

    def adjacency(
        self, direction: Direction = "either"
    ) -> AbstractContextManager[Adjacency]:
        """Return an adjacency of distinct arcs, excluding self-loops, for iterative algorithms."""
        return self.layouts.get(
            _validate_direction(direction), partial(self._one_way_adjacency, direction)
        )

    def two_way_adjacency(self) -> AbstractContextManager[Adjacency]:
        """Return a bidirectional adjacency, with two arcs per link, for traversal in any direction.

        An arc is ``forward`` if an edge has the same direction, ``backward`` if one has the reverse.
        """
        return self.layouts.get("two ways", self._two_way_adjacency)

    def adjacency_of(self, arcs: DataFrame) -> Adjacency:
        """Build an adjacency from distinct, materialized ``arcs`` using this graph's partitioning."""
        return (
            CutAdjacency(self.cut.place(arcs), self.cut.parts)
            if self.cut
            else Adjacency(arcs)
        )

    def with_vertices(self, vertices: DataFrame) -> Self:
        """Return a graph with the same edges and a new vertex table, such as an operator's result.

        ``vertices`` must have exactly one row for every vertex. The new graph has the same cut and
        reuses any links, arcs and layouts already computed.
        """
        require_columns(vertices, VERTEX_COLUMNS, "vertex table")
        graph = type(self)(vertices, self.edges, self.hubs, self.cut)
        graph.layouts, graph.vertices = self.layouts, vertices
        if "simple" in vars(self):
            graph.simple = self.simple
        if "arcs" in vars(self):
            graph.arcs = self.arcs
        return graph

    def map_vertices(self, **attributes: Expression) -> Self:
        """Add or replace vertex attributes using expressions over ``id`` and existing attributes."""
        columns = {
            name: as_column(expression) for name, expression in attributes.items()
        }
        return self.with_vertices(self.vertices.withColumns(columns))

    def join_vertices(
        self, table: DataFrame, defaults: Mapping[str, Any] | None = None
    ) -> Self:
        """Add the columns of ``table``, which has one row per ``id``, as vertex attributes.

        Unmatched vertices get ``defaults`` or nulls. Ids that are not in the graph are ignored.
        """
        joined = self.vertices.join(table, "id", "left")
        return self.with_vertices(joined.fillna(dict(defaults or {})))

    def subgraph(
        self, vertex_condition: Expression = "true", edge_condition: Expression = "true"
    ) -> Self:
        """Filter vertices and edges by their conditions, dropping edges that lose an endpoint.

        Every vertex of the result has a row in its vertex table.
        """
        vertices = materialize_for_broadcast(self.vertices.filter(vertex_condition))
        edges = join_endpoints(
            self.edges.filter(edge_condition), vertices.select("id"), "left_semi"
        )
        edges = edges.selectExpr(*map(quoted, self.edges.columns))
        return type(self)(vertices, edges, self.hubs, self.cut)

    def persist(
        self, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK
    ) -> Self:
        """Cache the vertex and edge tables for reuse across queries."""
        self.listed.persist(storage_level)
        self.edges.persist(storage_level)
        return self

    def unpersist(self, blocking: bool = False) -> Self:
        """Release the tables cached by :meth:`persist`."""
        self.listed.unpersist(blocking)
        self.edges.unpersist(blocking)
        return self

    def _one_way_adjacency(self, direction: Direction) -> Adjacency:
        if self.cut and direction == "either":
            return CutAdjacency(SimpleGraph(self.placed_links()).arcs, self.cut.parts)
        if self.cut:
            distinct_pairs = self.cut.place(self._pairs()).distinct()
            return CutAdjacency(orient_edges(distinct_pairs, direction), self.cut.parts)
        if direction == "either":
            return self.simple.adjacency()
        arcs = orient_edges(
            self.edges.selectExpr("src", "dst").filter("src <> dst"), direction
        )
        return Adjacency(materialize(arcs.distinct()))

    def _two_way_adjacency(self) -> Adjacency:
        flags = "bool_or(src < dst) AS up", "bool_or(src > dst) AS down"
        links = (
            self.placed_links(*flags)
            if self.cut
            else materialize(aggregate_links(self.edges, *flags))
        )
        simple = SimpleGraph(links)
        direction_exprs = (
            "if(src < dst, up, down) AS forward",
            "if(src < dst, down, up) AS backward",
        )
        arcs = simple.arcs.selectExpr("*", *direction_exprs).drop("up", "down")
        return (
            CutAdjacency(arcs, self.cut.parts)
            if self.cut
            else Adjacency(arcs, simple.hubs)
        )

    def _pairs(self) -> DataFrame:
        """Return non-loop endpoint pairs, deduplicating hub-to-hub edges to avoid partition skew."""
        pairs = self.edges.select("src", "dst").filter("src <> dst")
        if not self.hubs:
            return pairs
        is_hub_pair = f"({self.hubs.contain('src')} AND {self.hubs.contain('dst')})"
        return pairs.filter(f"NOT {is_hub_pair}").union(
            pairs.filter(is_hub_pair).distinct()
        )
