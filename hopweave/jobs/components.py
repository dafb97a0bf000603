"""Connected-component jobs."""

from pyspark.sql import SparkSession

from hopweave.jobs.base import JobResult, Stopwatch, publish_result
from hopweave.operators import components
from hopweave.operators.changes import added_edges
from hopweave.operators.component_reports import reindex_largest_component
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.skew import join_endpoints
from hopweave.sources.edge_list import EdgeList, write_edge_list
from hopweave.sources.tables import GraphTables, read_table
from hopweave.sources.versioned import VersionedTable


def list_components(spark: SparkSession, tables: GraphTables, output: str) -> JobResult:
    """Label every vertex with its component and write the members, grouped by component.

    The output is sorted by component and id, so a giant component spans several files.
    """
    members = components.connected_components(tables.load(spark)).orderBy(
        "component", "id"
    )
    return publish_result(members, output, components="count_if(id = component)")


def count_components(spark: SparkSession, source: EdgeList) -> JobResult:
    """Count the vertices and connected components of an edge list."""
    stopwatch = Stopwatch()
    counts = Checkpoint(
        components.count_components(source.load(spark)),
        vertices="max(vertices)",
        components="max(components)",
    )
    return JobResult(counts.rows, counts.metrics).reporting(elapsed_ms=stopwatch.lap())


def extract_largest_component(
    spark: SparkSession, source: EdgeList, output: str
) -> JobResult:
    """Reindex the largest component from 0 and write it as a new edge list.

    The edge list is written to ``output/edges`` and the old-to-new id mapping to ``output/ids``.
    """
    graph = source.load(spark)
    id_mapping = publish_result(
        reindex_largest_component(graph), f"{output}/ids", vertices="count(*)"
    )
    pairs = graph.edges.selectExpr("src", "dst").distinct()
    edges = materialize(
        join_endpoints(pairs, id_mapping.rows, "inner", hot=graph.hubs).selectExpr(
            "src", "dst", "src_new_id AS new_src", "dst_new_id AS new_dst"
        )
    )
    path = write_edge_list(
        edges.selectExpr("new_src AS src", "new_dst AS dst"), f"{output}/edges"
    )
    return JobResult(edges, id_mapping.report).reporting(edge_list=path)


def store_labels(spark: SparkSession, tables: GraphTables, output: str) -> JobResult:
    """Write each vertex's component label to a table that :func:`update_labels` maintains."""
    table = _label_table(spark, output)
    table.replace(components.connected_components(tables.load(spark)).drop("size"))
    return JobResult(table.read(), {"version": table.version})


def update_labels(spark: SparkSession, events: str, output: str) -> JobResult:
    """Update labels incrementally, using only the stored labels and edges added by ``events``."""
    table = _label_table(spark, output)
    table.add(
        components.changed_labels(table.read(), added_edges(read_table(spark, events)))
    )
    return JobResult(table.read(), {"version": table.version})


def _label_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, "id bigint, component bigint", key=["id"])
