"""Streaming jobs over edge-list lines, with columns ``file_name``, ``crawl_date`` and ``line``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hopweave.functions.columns import exprs
from hopweave.graph import Graph
from hopweave.operators.components import changed_labels
from hopweave.plans.checkpoints import materialize
from hopweave.sources.edge_list import classify_lines, parse_edges
from hopweave.streaming.base import StreamJob

_SIGHTING_AGGREGATES = (
    "sum(sightings) sightings",
    "min(first_seen) first_seen",
    "max(last_seen) last_seen",
)


class EdgeIngest(StreamJob):
    """Maintains each distinct edge's occurrence count (``sightings``) and first/last seen dates.

    Each batch appends partial aggregates without reading existing state. Malformed lines go to
    the ``quarantine`` table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "src bigint, dst bigint, sightings bigint, first_seen date, last_seen date"
        )
        self.edges = self.table(
            "edges", schema, key=["src", "dst"], totals=_SIGHTING_AGGREGATES
        )
        self.quarantine = self.table("quarantine", "file_name string, line string")

    def prepare(self, stream: DataFrame) -> DataFrame:
        rejected_expr = (
            "if(kind = 'malformed', struct(file_name, line), NULL) AS rejected"
        )
        lines = classify_lines(stream).filter("kind <> 'skipped'")
        return lines.selectExpr("src", "dst", "crawl_date", rejected_expr)

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.quarantine.add(
            batch.filter("rejected IS NOT NULL").select("rejected.*"), version
        )
        valid_edges = batch.filter("rejected IS NULL").selectExpr(
            "src",
            "dst",
            "1L AS sightings",
            "crawl_date AS first_seen",
            "crawl_date AS last_seen",
        )
        self.edges.add(
            valid_edges.groupBy("src", "dst").agg(*exprs(*_SIGHTING_AGGREGATES)),
            version,
        )

    def result(self) -> DataFrame:
        return self.edges.read()


class LiveComponents(StreamJob):
    """Maintains each vertex's connected ``component`` label without storing the edges.

    Labels are stored twice: bucketed by vertex, to look up a batch's endpoints, and by component,
    to find the members of components that merge.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "id bigint, component bigint"
        self.labels = self.table("labels", schema, key=["id"], bucket_by=["id"])
        self.members = self.table(
            "members", schema, key=["id"], bucket_by=["component"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_edges(stream, drop_malformed=True).selectExpr("src", "dst")

    def absorb(self, batch: DataFrame, version: int) -> None:
        endpoint_labels = self.labels.matching(
            Graph.from_edges(batch).ends, before=version
        )
        lookup_members = partial(self.members.matching, before=version)
        updates = materialize(
            changed_labels(materialize(endpoint_labels), batch, lookup_members)
        )
        self.labels.add(updates, version)
        self.members.add(updates, version)

    def result(self) -> DataFrame:
        return self.labels.read()
