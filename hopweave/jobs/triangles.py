"""Triangle-counting jobs."""

from pyspark.sql import SparkSession

from hopweave.graph import SimpleGraph
from hopweave.jobs.base import JobResult, Stopwatch, publish_result
from hopweave.operators import triangles
from hopweave.plans.checkpoints import Checkpoint
from hopweave.sources.edge_list import EdgeList
from hopweave.sources.tables import GraphTables


def count_triangles(spark: SparkSession, source: EdgeList) -> JobResult:
    """Count triangles in an edge list, ignoring direction, self-loops and duplicate edges."""
    stopwatch = Stopwatch()
    if source.edge_strategy:
        graph = source.load(spark).simple
    else:
        graph = SimpleGraph.from_edges(source.edges(spark))
    count = Checkpoint(triangles.count_triangles(graph), triangles="max(triangles)")
    return JobResult(count.rows, count.metrics).reporting(elapsed_ms=stopwatch.lap())


def count_triangles_by_lists(spark: SparkSession, source: EdgeList) -> JobResult:
    """Count triangles using adjacency lists that keep duplicates, so parallel edges contribute."""
    stopwatch = Stopwatch()
    multigraph = triangles.with_multiplicity(source.edges(spark))
    load_ms = stopwatch.lap()
    counts = Checkpoint(
        triangles.neighbor_list_counts(multigraph).selectExpr(
            "raw_count", "list_triangles triangles"
        ),
        triangles="max(triangles)",
    )
    return JobResult(counts.rows, counts.metrics).reporting(
        load_ms=load_ms, count_ms=stopwatch.lap()
    )


def vertex_triangles(
    spark: SparkSession, tables: GraphTables, output: str
) -> JobResult:
    """Count triangles per vertex and report the total for the graph."""
    counts = triangles.triangles_per_vertex(tables.load(spark))
    return publish_result(counts, output, triangles="nvl(sum(triangles), 0) DIV 3")
