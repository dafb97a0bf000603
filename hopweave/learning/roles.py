"""Structural roles: clusters of vertices with similar degrees and triangle counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import Graph
from hopweave.operators.degrees import edge_degrees
from hopweave.operators.triangles import triangles_per_vertex
from hopweave.plans.checkpoints import Checkpoint

COUNTS = ("in_degree", "out_degree", "triangles")


def assign_roles(graph: Graph, num_roles: int = 5, seed: int = 0) -> DataFrame:
    """Return each vertex's ``id``, :data:`COUNTS` and ``role``, using k-means on the log counts."""
    counts = Checkpoint(
        triangles_per_vertex(graph)
        .join(edge_degrees(graph.edges), "id", "left")
        .fillna(0),
        vertices="count(*)",
    )
    if not counts.metrics["vertices"]:
        return counts.rows.selectExpr("id", *COUNTS, "0 AS role")
    feature_vector = array_to_vector(F.array(*(F.log1p(name) for name in COUNTS)))
    features_df = counts.rows.withColumn("features", feature_vector)
    kmeans = KMeans(k=num_roles, seed=seed, maxIter=50, tol=0.01, predictionCol="role")
    return kmeans.fit(features_df).transform(features_df).select("id", *COUNTS, "role")


def summarize_roles(assignments: DataFrame) -> DataFrame:
    """Return each ``role`` with its ``size`` and ``centre``, the mean ln(1 + x) of each count."""
    centroid_sql = ", ".join(f"avg(log1p({name}))" for name in COUNTS)
    return assignments.groupBy("role").agg(
        *exprs("count(*) AS size", f"array({centroid_sql}) AS centre")
    )
