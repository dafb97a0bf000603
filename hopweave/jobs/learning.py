"""Jobs that train a model on a graph and publish its predictions."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hopweave.graph import SimpleGraph
from hopweave.jobs.base import JobResult, publish_result
from hopweave.learning import ages, embeddings, links, roles
from hopweave.plans.checkpoints import materialize
from hopweave.schema import EDGE_COLUMNS
from hopweave.sources.tables import PAIR_REQUESTS, GraphTables, read_table
from hopweave.sources.versioned import publish_model


def predict_links(
    spark: SparkSession, tables: GraphTables, requests: str, cutoff: str, output: str
) -> JobResult:
    """Train a link acceptance model on requests before ``cutoff`` and score the later ones.

    The model is saved to ``output/model`` and reloaded to compute the scores, which are written to
    ``output/scores``. Labels of the later requests are used only for the reported ``auc``.
    """
    requests_df = read_table(spark, requests, PAIR_REQUESTS)
    features_df = materialize(links.add_link_features(tables.load(spark), requests_df))
    is_train = F.col("requested_at") < F.lit(cutoff).cast("timestamp_ntz")
    path = publish_model(
        spark, links.train(features_df.filter(is_train)), f"{output}/model"
    )
    predictions = PipelineModel.load(path).transform(features_df.filter(~is_train))
    scores = predictions.select("request_id", "probability")
    result = publish_result(scores, f"{output}/scores", scored="count(*)")
    return result.reporting(auc=links.area_under_roc(predictions), model=path)


def infer_ages(spark: SparkSession, tables: GraphTables, output: str) -> JobResult:
    """Predict each person's age from their neighbours and report the MAE on the held-out set."""
    mae_sql = "avg(if(held_out, abs(predicted_age - known_age), NULL))"
    return publish_result(
        ages.infer_ages(tables.load(spark)), output, held_out_mae=mae_sql
    )


def assign_roles(
    spark: SparkSession, tables: GraphTables, output: str, count: int = 5
) -> JobResult:
    """Cluster vertices into ``count`` structural roles and report each role's centroid and size."""
    assignments = roles.assign_roles(tables.load(spark), count)
    result = publish_result(assignments, output, vertices="count(*)")
    summary = sorted(roles.summarize_roles(result.rows).take(count))
    return result.reporting(roles=[role.asDict() for role in summary])


def embed_vertices(
    spark: SparkSession, edges: str, output: str, dimensions: int = 16
) -> JobResult:
    """Write a low-dimensional embedding per vertex, with similar vectors for adjacent vertices."""
    graph = SimpleGraph.from_edges(read_table(spark, edges, EDGE_COLUMNS))
    return publish_result(
        embeddings.compute_embeddings(graph, dimensions), output, vertices="count(*)"
    )
