"""Sampling and approximate queries for metrics that are too expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.graph import Graph, SimpleGraph
from hopweave.operators import sampling, sketches
from hopweave.queries.dataset import Dataset


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the people graph's triangle count by sampling vertices."""
    edges = Dataset(spark, data_dir).table("people_edges")
    return sampling.estimate_triangles(Graph.from_edges(edges))


def approx_hop_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of peer pairs within 1 to 10 hops and the effective diameter."""
    return sketches.hop_plot(Dataset(spark, data_dir).peer_graph(), 10)


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of other people within two hops of each person."""
    return sketches.estimate_two_hop_reach(Dataset(spark, data_dir).people_graph())


def approx_harmonic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each mesh vertex's harmonic centrality without running a BFS per vertex."""
    return sketches.harmonic_centrality(Dataset(spark, data_dir).mesh_graph())


def approx_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each requested pair is connected and an upper bound on its distance."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.table("pair_requests").selectExpr("request_id", "src", "dst")
    return sampling.estimate_distances(dataset.people_graph(), requests).drop(
        "src", "dst"
    )


def random_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate two uniform random walks of eight steps from each person who has a neighbor."""
    simple_graph = SimpleGraph.from_edges(
        Dataset(spark, data_dir).table("people_edges")
    )
    return sampling.random_walks(simple_graph, walks=2, steps=8)
