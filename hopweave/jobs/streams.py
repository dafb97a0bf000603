"""Structured Streaming jobs that read from file sources.

By default, each job processes the files added since its last run with the same ``output`` and then
stops, which suits scheduled runs. With ``follow``, it runs continuously.
"""

from pyspark.sql import DataFrame, SparkSession

from hopweave.jobs.base import JobResult
from hopweave.sources.edge_list import stream_lines
from hopweave.sources.tables import EDGE_EVENTS, GraphTables, read_table, stream_table
from hopweave.streaming import edge_feed, edge_files, growth
from hopweave.streaming.base import StreamJob


def ingest_files(
    spark: SparkSession, files: str, output: str, follow: bool = False
) -> JobResult:
    """Ingest incoming edge-list files into a deduplicated edge table."""
    return _run(
        edge_files.EdgeIngest(spark, output), stream_lines(spark, files), follow
    )


def track_components(
    spark: SparkSession, files: str, output: str, follow: bool = False
) -> JobResult:
    """Update connected components as edge-list files arrive."""
    return _run(
        edge_files.LiveComponents(spark, output), stream_lines(spark, files), follow
    )


def track_degrees(
    spark: SparkSession, events: str, output: str, follow: bool = False
) -> JobResult:
    """Update in- and out-degrees as edges are added and removed."""
    return _run_on_events(edge_feed.LiveDegrees(spark, output), events, follow)


def track_hours(
    spark: SparkSession, events: str, output: str, follow: bool = False
) -> JobResult:
    """Maintain a table of hourly activity aggregates for an edge feed."""
    return _run_on_events(edge_feed.HourlyActivity(spark, output), events, follow)


def track_answers(
    spark: SparkSession, events: str, output: str, follow: bool = False
) -> JobResult:
    """Append added edges that are reciprocated by a reverse edge within one day."""
    return _run_on_events(edge_feed.ReciprocatedEdges(spark, output), events, follow)


def track_strong_edges(
    spark: SparkSession, vertices: str, events: str, output: str, follow: bool = False
) -> JobResult:
    """Append every added edge with a value above 5, enriched with its endpoint names."""
    people = read_table(spark, vertices, {"id": "bigint", "name": "string"})
    return _run_on_events(
        edge_feed.StrongTriplets(spark, output, people), events, follow
    )


def track_triangles(
    spark: SparkSession,
    tables: GraphTables,
    events: str,
    output: str,
    follow: bool = False,
) -> JobResult:
    """Update per-vertex triangle counts as edges are added to a stored graph."""
    return _run_on_events(
        growth.LiveTriangles(tables.load(spark), output), events, follow
    )


def track_distances(
    spark: SparkSession,
    tables: GraphTables,
    events: str,
    output: str,
    root: int | None = None,
    follow: bool = False,
) -> JobResult:
    """Update hop distances from a root as edges are added to a stored graph."""
    return _run_on_events(
        growth.LiveDistances(tables.load(spark), output, root), events, follow
    )


def _run_on_events(job: StreamJob, events: str, follow: bool) -> JobResult:
    return _run(job, stream_table(job.spark, events, EDGE_EVENTS), follow)


def _run(job: StreamJob, stream: DataFrame, follow: bool) -> JobResult:
    query = job.start(stream) if follow else job.start(stream, availableNow=True)
    query.awaitTermination()
    return JobResult(job.result(), {"rows_read": job.count_rows_read()})
