"""Schemas and batch and streaming readers for a graph dataset's Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hopweave.graph import Graph
from hopweave.schema import Columns, to_ddl, require_columns
from hopweave.sources.versioned import resolve_current_path

PEOPLE: Columns = {"id": "bigint", "name": "string", "surname": "string", "age": "int"}
VALUED_VERTICES: Columns = {"id": "bigint", "value": "double"}
VALUED_EDGES: Columns = {"src": "bigint", "dst": "bigint", "attr": "int"}
SEARCH_ROOTS: Columns = {"root_id": "bigint"}
EDGE_LINES: Columns = {
    "file_name": "string",
    "line_no": "bigint",
    "crawl_date": "date",
    "line": "string",
}
EDGE_EVENTS: Columns = {
    "event_id": "bigint",
    **VALUED_EDGES,
    "op": "string",
    "event_time": "timestamp_ntz",
    "logged_at": "timestamp_ntz",
}
PEOPLE_UPDATES: Columns = {
    "update_id": "bigint",
    **PEOPLE,
    "op": "string",
    "changed_at": "timestamp_ntz",
}
PAIR_REQUESTS: Columns = {
    "request_id": "bigint",
    "src": "bigint",
    "dst": "bigint",
    "requested_at": "timestamp_ntz",
    "accepted": "int",
}


@dataclass(frozen=True)
class GraphTables:
    """Paths to a graph's vertex and edge tables. ``unique_ids`` assumes no duplicate vertex ids.

    ``edge_strategy`` and ``edge_parts`` are passed to :meth:`Graph.partition_edges`.
    """

    vertices: str
    edges: str
    unique_ids: bool = False
    edge_strategy: str | None = None
    edge_parts: int | None = None

    def load(self, spark: SparkSession) -> Graph:
        """Validate both schemas and build the graph."""
        tables = read_table(spark, self.vertices), read_table(spark, self.edges)
        graph = Graph.from_tables(*tables, unique_ids=self.unique_ids)
        return graph.partition_edges(self.edge_strategy, self.edge_parts)


def read_table(
    spark: SparkSession, path: str, required: Columns | None = None
) -> DataFrame:
    """Read a Parquet file, directory or versioned job output and validate its columns."""
    return require_columns(
        spark.read.parquet(resolve_current_path(spark, path)), required or {}, path
    )


def stream_table(
    spark: SparkSession, path: str, columns: Columns, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` with an explicit schema."""
    reader = spark.readStream.schema(to_ddl(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")
