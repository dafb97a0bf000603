"""Whole-graph summaries: data quality, a table of vertex metrics and condensed views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import Expression, as_column, exprs, quoted
from hopweave.graph import Graph, aggregate_links
from hopweave.operators.traversal import search_forest
from hopweave.operators.triangles import local_clustering
from hopweave.plans.skew import skew_join, join_endpoints, materialize_for_broadcast
from hopweave.schema import EDGE_COLUMNS, VERTEX_COLUMNS, require_columns

_QUALITY_COLUMNS = (
    "vertices",
    "edges",
    "unlisted_vertices",
    "isolated_vertices",
    "self_loops",
    "null_attr_edges",
    "parallel_edges",
    "reciprocal_pairs",
    "simple_edges",
)


def vertex_provenance(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every vertex in the raw vertex and edge tables, showing where it appears.

    Each id has one row with the attributes of one of its vertex rows (null if it has none), its
    vertex row count (``listed_rows``) and a ``has_edges`` flag.
    """
    require_columns(vertices, VERTEX_COLUMNS, "vertex table")
    require_columns(edges, EDGE_COLUMNS, "edge table")
    attributes = [quoted(name) for name in vertices.columns if name != "id"]
    deduplicated_vertices = vertices.groupBy("id").agg(
        *exprs("min(struct(*)) AS first", "count(*) AS n")
    )
    endpoints = Graph.from_edges(edges).ids.selectExpr("id", "true AS is_end")
    return deduplicated_vertices.join(endpoints, "id", "full").selectExpr(
        "id",
        *(f"first.{name} AS {name}" for name in attributes),
        "nvl(n, 0) AS listed_rows",
        "is_end IS NOT NULL AS has_edges",
    )


def quality_profile(graph: Graph) -> DataFrame:
    """Return one row of data quality counts: unlisted vertices, self-loops, parallel edges, etc."""
    edge_counts = graph.edges.selectExpr(
        "count(*) AS edges",
        "count_if(src = dst) AS self_loops",
        "count_if(attr IS NULL) AS null_attr_edges",
    )
    direction_count_expr = "max(int(src < dst)) + max(int(src > dst)) AS directions"
    link_counts = aggregate_links(
        graph.edges, "count(*) AS copies", direction_count_expr
    ).selectExpr(
        "nvl(sum(copies - directions), 0) AS parallel_edges",
        "count_if(directions = 2) AS reciprocal_pairs",
        "count(*) AS simple_edges",
    )
    vertex_counts = (
        graph.ends.selectExpr("id", "false AS listed")
        .union(graph.listed.selectExpr("id", "true"))
        .groupBy("id")
        .agg(*exprs("NOT bool_or(listed) AS unlisted", "bool_and(listed) AS isolated"))
        .selectExpr(
            "count(*) AS vertices",
            "count_if(unlisted) AS unlisted_vertices",
            "count_if(isolated) AS isolated_vertices",
        )
    )
    return (
        edge_counts.unionByName(link_counts, allowMissingColumns=True)
        .unionByName(vertex_counts, allowMissingColumns=True)
        .selectExpr(*(f"max({name}) AS {name}" for name in _QUALITY_COLUMNS))
    )


def collapse_edges(edges: DataFrame) -> DataFrame:
    """Collapse edges into a simple undirected graph, with per-direction counts and ``attr_sum``."""
    return aggregate_links(
        edges,
        "count_if(src < dst) AS forward_edges",
        "count_if(src > dst) AS backward_edges",
        "sum(attr) AS attr_sum",
    )


def condense(graph: Graph, group: Expression, default: int | str) -> DataFrame:
    """Aggregate edges between vertex groups, with one row per ``src_group`` and ``dst_group``.

    ``group`` is an expression over vertex attributes; ``default`` is used where it is null or the
    vertex is unlisted. Returns the count of ``edges``, distinct counts of ``sources`` and
    ``targets``, and ``mean_attr``.
    """
    groups = graph.listed.select("id", as_column(group).alias("group"))
    return (
        join_endpoints(graph.edges, groups, hot=graph.hubs)
        .fillna(default, ["src_group", "dst_group"])
        .groupBy("src_group", "dst_group")
        .agg(
            *exprs(
                "count(*) AS edges",
                "count(DISTINCT src) AS sources",
                "count(DISTINCT dst) AS targets",
                "avg(attr) AS mean_attr",
            )
        )
    )


def vertex_metrics(graph: Graph) -> DataFrame:
    """Return each vertex's neighbor and triangle counts, clustering, component and depth in it."""
    forest = search_forest(graph)
    component_sizes = materialize_for_broadcast(
        forest.groupBy("root").agg(F.expr("count(*) AS component_size"))
    )
    return (
        skew_join(forest, component_sizes, "root")
        .join(local_clustering(graph.simple), "id", "left")
        .selectExpr(
            "id",
            "nvl(degree, 0) AS neighbors",
            "nvl(triangles, 0) AS triangles",
            "nvl(clustering, 0) AS clustering",
            "root AS component",
            "component_size",
            "dist AS depth",
        )
    )
