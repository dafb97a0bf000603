"""Queries that load, validate, export, partition and update stored graphs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hopweave.functions.durations import micros_between, format_millis_column
from hopweave.jobs import storage, structure
from hopweave.queries.dataset import Dataset
from hopweave.queries.graph_sql import CLASSIFIED_LINES, MERGED_EDGES
from hopweave.sources.edge_list import validate_files


def scan_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the edges in the crawl files without materializing them."""
    return Dataset(spark, data_dir).peers.edges(spark)


SCAN_EDGE_LIST_SQL = (
    f"SELECT src, dst, 1 AS attr FROM {CLASSIFIED_LINES} WHERE kind = 'edge'"
)


def scan_edge_list_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the crawl files into canonical edges (smaller id first), keeping duplicates."""
    return replace(Dataset(spark, data_dir).peers, canonical=True).edges(spark)


SCAN_EDGE_LIST_CANONICAL_SQL = f"""
SELECT least(e.src, e.dst) AS src, greatest(e.src, e.dst) AS dst, attr FROM ({SCAN_EDGE_LIST_SQL}) e
"""


def load_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawl files into a stored edge table, quarantining malformed lines."""
    dataset = Dataset(spark, data_dir)
    return storage.load_edge_list(spark, dataset.peers, dataset.output()).rows


LOAD_EDGE_LIST_SQL = SCAN_EDGE_LIST_SQL


def validate_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl file's first malformed line and whether it would pass a strict load."""
    return validate_files(Dataset(spark, data_dir).table("edge_lines"))


VALIDATE_EDGE_FILES_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (kind = 'edge') AS edges,
    count(*) FILTER (kind = 'skipped') AS skipped,
    count(*) FILTER (kind = 'malformed') AS malformed,
    min(line_no) FILTER (kind = 'malformed') AS first_malformed, malformed = 0 AS loadable
FROM {CLASSIFIED_LINES} GROUP BY file_name
"""


def export_canonical_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the contact edges as edge-list text and reload them with the smaller id first."""
    dataset = Dataset(spark, data_dir)
    return storage.export_edge_list(spark, dataset.people.edges, dataset.output()).rows


EXPORT_CANONICAL_EDGE_LIST_SQL = """
SELECT least(e.src, e.dst) AS src, greatest(e.src, e.dst) AS dst, 1 AS attr FROM people_edges e
"""


def partition_edges_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contact edges to a 4x4 partition grid, so each vertex spans at most 7 cells."""
    dataset = Dataset(spark, data_dir)
    return storage.partition_edges(
        spark, dataset.people.edges, dataset.output(), "grid", 16, "cell"
    ).rows


def partition_edges_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contact edges to 16 balanced buckets, co-locating parallel edges."""
    dataset = Dataset(spark, data_dir)
    edges_path = dataset.people.edges
    return storage.partition_edges(
        spark, edges_path, dataset.output(), "random", 16, "bucket"
    ).rows


def vertex_cut_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each strategy's balance and vertex replication over 16 contact edge partitions."""
    return storage.compare_strategies(
        spark, Dataset(spark, data_dir).people.edges, 16
    ).rows


def balanced_graph_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the mesh into 16 partitions with a small edge cut, none over 110% of the mean size."""
    dataset = Dataset(spark, data_dir)
    return structure.cut_graph(
        spark, dataset.mesh, dataset.output(), parts=16, imbalance=0.1
    ).rows


def merge_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed of edge additions and removals into the stored contact edges."""
    dataset = Dataset(spark, data_dir)
    events_path = dataset.path("edge_events")
    return storage.merge_edge_changes(
        spark, dataset.people.edges, events_path, dataset.output()
    ).rows


MERGE_EDGE_CHANGES_SQL = f"SELECT src, dst, attr FROM {MERGED_EDGES}"


def upsert_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed of inserts, updates and deletes to the stored people table."""
    dataset = Dataset(spark, data_dir)
    updates_path = dataset.path("people_updates")
    return storage.upsert_vertices(
        spark, dataset.people.vertices, updates_path, dataset.output()
    ).rows


UPSERT_PEOPLE_SQL = """
WITH deciding AS (
    FROM people_updates
    WHERE id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT id, name, surname, age FROM people ANTI JOIN deciding USING (id)
UNION ALL SELECT id, name, surname, age FROM deciding WHERE op = 'upsert'
"""


def elapsed_ms_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each edge event's ingestion latency as milliseconds with two decimal places."""
    events = Dataset(spark, data_dir).table("edge_events")
    nanos = micros_between("event_time", "logged_at").cast("decimal(19)") * 1_000
    return events.select(
        "event_id", format_millis_column(nanos).alias("elapsed_ms")
    ).distinct()


ELAPSED_MS_TEXT_SQL = """
SELECT DISTINCT event_id,
    round(date_diff('microsecond', event_time, logged_at) * 0.001, 2)::TEXT AS elapsed_ms
FROM edge_events
"""
