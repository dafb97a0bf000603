"""Jobs that profile a property graph."""

from pyspark.sql import SparkSession

from hopweave.graph import Graph
from hopweave.jobs.base import JobResult, publish_result
from hopweave.operators import profiles
from hopweave.operators.report import count_vertices, describe_people
from hopweave.schema import require_columns
from hopweave.sources.edge_list import EdgeList
from hopweave.sources.tables import PEOPLE, VALUED_EDGES, GraphTables


def explore(
    spark: SparkSession, tables: GraphTables, source: EdgeList, output: str
) -> JobResult:
    """Write a report on a people graph, with one row per line, partitioned by section.

    The ``file_count`` section holds the number of vertices in the ``source`` edge list.
    """
    graph = tables.load(spark)
    require_columns(graph.listed, PEOPLE, tables.vertices)
    require_columns(graph.edges, VALUED_EDGES, tables.edges)
    vertex_count = count_vertices(Graph.from_edges(source.edges(spark)))
    lines = describe_people(graph).union(
        vertex_count.selectExpr("'file_count'", "string(vertices)")
    )
    return publish_result(lines, output, ["section"], lines="count(*)")


def vertex_metrics(spark: SparkSession, tables: GraphTables, output: str) -> JobResult:
    """Write one table with every vertex's degree, triangles, clustering, component and depth."""
    return publish_result(
        profiles.vertex_metrics(tables.load(spark)), output, vertices="count(*)"
    )
