"""Access to the Parquet tables for the people graph, mesh graph and peer network crawls."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.graph import Graph
from hopweave.operators.spanning import minimum_spanning_forest
from hopweave.plans.checkpoints import scratch_path
from hopweave.schema import Columns
from hopweave.sources import tables
from hopweave.sources.edge_list import EdgeList, parse_edges

TABLES: dict[str, Columns] = {
    "people": tables.PEOPLE,
    "people_edges": tables.VALUED_EDGES,
    "people_updates": tables.PEOPLE_UPDATES,
    "edge_events": tables.EDGE_EVENTS,
    "pair_requests": tables.PAIR_REQUESTS,
    "search_roots": tables.SEARCH_ROOTS,
    "mesh_vertices": tables.VALUED_VERTICES,
    "mesh_edges": tables.VALUED_EDGES,
    "edge_lines": tables.EDGE_LINES,
}


class Dataset:
    """Reader for the :data:`TABLES` in ``folder``, each a ``<name>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.people = tables.GraphTables(
            self.path("people"), self.path("people_edges"), unique_ids=True
        )
        self.mesh = tables.GraphTables(
            self.path("mesh_vertices"), self.path("mesh_edges")
        )
        self.peers = EdgeList(
            self.path("edge_lines"), layout="table", drop_malformed=True
        )

    def path(self, name: str) -> str:
        """Return the path to a table."""
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table and validate its schema."""
        return tables.read_table(self._spark, self.path(name), TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        return tables.stream_table(self._spark, self.path(name), TABLES[name])

    def people_graph(self) -> Graph:
        """Load the graph of people (name, surname, age); edge ``attr`` is the contact strength."""
        return self.people.load(self._spark)

    def mesh_graph(self) -> Graph:
        """Load the mesh graph: one numeric value per vertex; edge ``attr`` is traversal cost."""
        return self.mesh.load(self._spark)

    def backbone(self) -> Graph:
        """Return the mesh's minimum spanning forest, a high-diameter graph recomputed per call."""
        forest_edges = minimum_spanning_forest(self.table("mesh_edges"))
        return Graph.from_edges(forest_edges.selectExpr("a AS src", "b AS dst"))

    def peer_graph(self) -> Graph:
        """Load the edges of all crawls as one graph, dropping malformed lines."""
        return self.peers.load(self._spark)

    def crawled_edges(self) -> DataFrame:
        """Return ``src``, ``dst`` and ``crawl_date`` for each valid edge line."""
        edges = parse_edges(self.table("edge_lines"), drop_malformed=True)
        return edges.selectExpr("src", "dst", "crawl_date")

    def roots(self) -> DataFrame:
        """Return the requested search roots as ``id``, without filtering or deduplication."""
        return self.table("search_roots").selectExpr("root_id AS id")

    def output(self) -> str:
        """Return a new scratch path in shared storage for query output."""
        return scratch_path(self._spark, "output")
