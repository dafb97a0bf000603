"""Jobs that load, export, partition and update stored graphs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hopweave.functions.columns import quoted
from hopweave.jobs.base import JobResult, publish_result
from hopweave.operators.changes import EDGE_FEED, VERTEX_FEED, ChangeFeedSpec
from hopweave.operators.layout import (
    STRATEGIES,
    VertexCut,
    assign_partitions,
    compare_cuts,
)
from hopweave.plans.checkpoints import Checkpoint
from hopweave.schema import EDGE_COLUMNS
from hopweave.sources import edge_list
from hopweave.sources.edge_list import EdgeList, classify_lines, write_edge_list
from hopweave.sources.tables import read_table

# Write up to this many partitions without a shuffle. Above that, rebalance to avoid small files.
_MAX_FILES_PER_TASK = 16


def load_edge_list(spark: SparkSession, source: EdgeList, output: str) -> JobResult:
    """Load edge-list text into the table ``output/edges``, replacing it on a rerun.

    Malformed lines fail the job or, if the source drops them, are written to ``output/quarantine``.
    """
    if not source.drop_malformed:
        return publish_result(source.edges(spark), f"{output}/edges", edges="count(*)")
    lines = source.lines(spark).drop("split_start")
    rejected = F.when(
        F.col("kind") == "malformed", F.struct(*map(quoted, lines.columns))
    )
    data_lines = classify_lines(lines).filter("kind <> 'skipped'")
    parsed = Checkpoint(
        data_lines.select("src", "dst", "kind", rejected.alias("rejected"))
    )
    edges = source.as_edges(parsed.rows.filter("kind = 'edge'"))
    malformed = parsed.rows.filter("kind = 'malformed'").select("rejected.*")
    result = publish_result(edges, f"{output}/edges", edges="count(*)")
    quarantine = publish_result(malformed, f"{output}/quarantine", malformed="count(*)")
    parsed.discard()
    return result.reporting(**quarantine.report)


def validate_files(spark: SparkSession, source: EdgeList, output: str) -> JobResult:
    """Report whether each edge-list file is loadable, and its first malformed line number."""
    validation_df = edge_list.validate_files(source.lines(spark))
    return publish_result(
        validation_df, output, files="count(*)", unloadable="count_if(NOT loadable)"
    )


def locate_malformed_lines(
    spark: SparkSession, source: EdgeList, output: str
) -> JobResult:
    """List every line that a strict load would reject, with its file, line number and error."""
    malformed = edge_list.malformed_lines(source.lines(spark))
    return publish_result(malformed, output, malformed="count(*)")


def export_edge_list(spark: SparkSession, edges: str, output: str) -> JobResult:
    """Write an edge table as edge-list text and read it back with the smaller id first."""
    path = write_edge_list(read_table(spark, edges, EDGE_COLUMNS), output)
    return JobResult(EdgeList(path, canonical=True).edges(spark), {"edge_list": path})


def partition_edges(
    spark: SparkSession,
    edges: str,
    output: str,
    strategy: str,
    parts: int,
    column: str = "part",
) -> JobResult:
    """Write an edge table with one directory per partition, using the named vertex-cut strategy."""
    partitioned = assign_partitions(
        read_table(spark, edges, EDGE_COLUMNS), strategy, parts, column
    )
    if parts > _MAX_FILES_PER_TASK:
        partitioned = partitioned.hint("rebalance", column)
    return publish_result(partitioned, output, [column], edges="count(*)")


def compare_strategies(spark: SparkSession, edges: str, parts: int) -> JobResult:
    """Report each vertex-cut strategy's largest partition and vertex replication factor."""
    cuts = [VertexCut(strategy, parts) for strategy in STRATEGIES]
    costs = Checkpoint(compare_cuts(read_table(spark, edges, EDGE_COLUMNS), cuts)).rows
    return JobResult(
        costs, {"cuts": [row.asDict() for row in sorted(costs.take(len(cuts)))]}
    )


def merge_edge_changes(
    spark: SparkSession, edges: str, events: str, output: str
) -> JobResult:
    """Merge a change feed of edge inserts and deletes into an edge table.

    The result is written to ``output/merged``, which may be the same path as ``edges``. Invalid
    events are written to ``output/rejected``.
    """
    return _merge_feed(spark, EDGE_FEED, edges, events, output)


def upsert_vertices(
    spark: SparkSession, vertices: str, updates: str, output: str
) -> JobResult:
    """Apply a change feed of inserts, updates and deletes to a vertex table.

    The result is written to ``output/merged``, which may be the same path as ``vertices``. Invalid
    updates are written to ``output/rejected``.
    """
    return _merge_feed(spark, VERTEX_FEED, vertices, updates, output)


def _merge_feed(
    spark: SparkSession,
    feed: ChangeFeedSpec,
    target_path: str,
    changes_path: str,
    output: str,
) -> JobResult:
    target_df = read_table(spark, target_path)
    changes_df = read_table(spark, changes_path, dict(target_df.dtypes))
    invalid_df = changes_df.filter(f"NOT {feed.is_valid}")
    rejected = publish_result(invalid_df, f"{output}/rejected", rejected="count(*)")
    merged = publish_result(
        feed.apply(target_df, changes_df), f"{output}/merged", stored="count(*)"
    )
    return merged.reporting(**rejected.report)
