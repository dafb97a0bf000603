"""Vertex degrees and neighbour counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import Graph, aggregate_links
from hopweave.plans.checkpoints import materialize
from hopweave.plans.skew import skew_join


def in_degrees(graph: Graph) -> DataFrame:
    """Return ``id`` and ``in_degree`` for each destination vertex, counting duplicate edges."""
    return graph.edges.groupBy(F.expr("dst AS id")).agg(F.expr("count(*) AS in_degree"))


def out_degrees(graph: Graph) -> DataFrame:
    """Return ``id`` and ``out_degree`` for each source vertex, counting duplicate edges."""
    return graph.edges.groupBy(F.expr("src AS id")).agg(
        F.expr("count(*) AS out_degree")
    )


def edge_degrees(edges: DataFrame) -> DataFrame:
    """Compute ``in_degree`` and ``out_degree`` per endpoint ``id`` in one pass and one shuffle."""
    return (
        edges.selectExpr("stack(2, dst, true, src, false) AS (id, incoming)")
        .groupBy("id")
        .agg(
            *exprs(
                "count_if(incoming) AS in_degree",
                "count_if(NOT incoming) AS out_degree",
            )
        )
    )


def with_degrees(graph: Graph) -> DataFrame:
    """Return all vertices with their attributes and in- and out-degrees, which default to 0."""
    joined = graph.listed.join(edge_degrees(graph.edges), "id", "full")
    return joined.fillna(0, ["in_degree", "out_degree"])


def neighbor_counts(graph: Graph) -> DataFrame:
    """Return each vertex's ``id`` and ``degree`` (distinct neighbours, excluding itself)."""
    degrees = graph.simple.degrees.union(graph.possible_loners.selectExpr("id", "0"))
    return degrees.groupBy("id").agg(F.expr("max(degree) AS degree"))


def degree_distribution(graph: Graph) -> DataFrame:
    """Return the ``in``, ``out`` and ``neighbors`` degree histograms and complementary CDFs."""
    endpoints = graph.edges.selectExpr("stack(2, dst, 'in', src, 'out') AS (id, kind)")
    neighbors = aggregate_links(graph.edges).selectExpr(
        "explode(array(a, b)) AS id", "'neighbors' AS kind"
    )
    listed_vertices = graph.listed.selectExpr("id", "'listed' AS kind")
    histogram = (
        endpoints.union(neighbors)
        .union(listed_vertices)
        .groupBy("id")
        .agg(
            *exprs(
                *(
                    f"count_if(kind = '{k}') AS n_{k}"
                    for k in ("in", "out", "neighbors")
                )
            )
        )
        .selectExpr(
            "stack(3, 'in', n_in, 'out', n_out, 'neighbors', n_neighbors) (kind, degree)"
        )
        .groupBy("kind", "degree")
        .agg(F.expr("count(*) AS vertices"))
    )
    # E edges yield at most about 2 * sqrt(E) distinct degrees, so these windows stay small.
    return histogram.selectExpr(
        "*",
        """sum(vertices) OVER (PARTITION BY kind ORDER BY degree DESC)
           / sum(vertices) OVER (PARTITION BY kind) AS share_at_least""",
    )


def top_hubs(graph: Graph, count: int = 100) -> DataFrame:
    """Return the ``count`` vertices with the most neighbours, breaking ties by smallest id.

    Each row has the rank (``place``), attributes, ``neighbors`` and ``mean_neighbor_degree``.
    """
    simple_graph = graph.simple
    order = [F.desc("degree"), "id"]
    top_vertices = simple_graph.degrees.orderBy(*order).limit(count)
    ranked_hubs = materialize(
        top_vertices.withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )
    hub_arcs = skew_join(
        simple_graph.arcs,
        ranked_hubs.selectExpr("id AS src", "place"),
        "src",
        "inner",
        hot=simple_graph.hubs,
    )
    return (
        hub_arcs.join(simple_graph.degrees.selectExpr("id AS dst", "degree"), "dst")
        .groupBy(*exprs("src AS id", "place"))
        .agg(*exprs("count(*) AS neighbors", "avg(degree) AS mean_neighbor_degree"))
        .join(graph.listed, "id", "left")
    )
