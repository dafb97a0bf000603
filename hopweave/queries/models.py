"""Queries that train and apply machine learning models on the graphs."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.jobs import learning
from hopweave.queries.dataset import Dataset

# Requests before this cutoff are used for training; later ones are scored.
SCORING_STARTS = "2024-03-25 00:00:00"


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier requests and predict the acceptance probability of each recent request."""
    dataset = Dataset(spark, data_dir)
    path = dataset.path("pair_requests")
    return learning.predict_links(
        spark, dataset.people, path, SCORING_STARTS, dataset.output()
    ).rows


def age_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's age from their neighbors, including the known age if plausible."""
    dataset = Dataset(spark, data_dir)
    return learning.infer_ages(spark, dataset.people, dataset.output()).rows.drop(
        "held_out"
    )


def vertex_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people into five structural roles using degree and triangle features."""
    dataset = Dataset(spark, data_dir)
    return learning.assign_roles(spark, dataset.people, dataset.output(), count=5).rows


def vertex_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16-dimensional mesh vertex embeddings that place adjacent vertices close together."""
    dataset = Dataset(spark, data_dir)
    return learning.embed_vertices(
        spark, dataset.mesh.edges, dataset.output(), dimensions=16
    ).rows
