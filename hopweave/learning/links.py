"""Predict whether a request to link two people will be accepted."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from hopweave.graph import Graph
from hopweave.learning.ages import PLAUSIBLE_AGE
from hopweave.operators.neighbors import common_neighbors
from hopweave.plans.skew import HotKeys, join_endpoints

# Missing feature values are imputed with 0; indicator features encode why they are missing.
FEATURES = {
    "is_self": "src = dst",
    "is_linked": "adjacent",
    "both_have_links": "src_degree > 0 AND dst_degree > 0",
    "share_a_neighbor": "common > 0",
    "log_common": "log1p(common)",
    "log_adamic_adar": "log1p(adamic_adar)",
    "log_src_degree": "log1p(src_degree)",
    "log_dst_degree": "log1p(dst_degree)",
    "both_ages_known": "src_age + dst_age IS NOT NULL",
    "log_age_gap": "log1p(abs(src_age - dst_age))",
    "same_surname": "src_surname = dst_surname",
}


def add_link_features(graph: Graph, requests: DataFrame) -> DataFrame:
    """Add the :data:`FEATURES` columns to ``requests (src, dst, ...)`` without using labels."""
    people = graph.listed.join(graph.simple.degrees, "id", "full").selectExpr(
        "id",
        "degree",
        f"{PLAUSIBLE_AGE} AS age",
        "nullif(lower(trim(surname)), '') AS surname",
    )
    overlaps = common_neighbors(graph.simple, requests)
    enriched = join_endpoints(overlaps, people, hot=HotKeys(requests, "src", "dst"))
    feature_exprs = (
        f"nvl(double({sql}), 0) AS {name}" for name, sql in FEATURES.items()
    )
    return enriched.selectExpr(*requests.columns, *feature_exprs)


def train(features_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the rows whose ``accepted`` is 0 or 1.

    The model adds a ``probability`` column. The solver, iteratively reweighted least squares, needs
    only a few passes.
    """
    train_df = features_df.filter("accepted IN (0, 1)").selectExpr(
        "accepted", *FEATURES
    )
    # One all-zero example per class acts as a 50/50 prior, so empty or single-class data can be fit.
    prior_df = features_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id", *["0D"] * len(FEATURES)
    )
    regressor = GeneralizedLinearRegression(
        family="binomial",
        labelCol="accepted",
        predictionCol="probability",
        regParam=1e-3,
        tol=1e-3,
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, regressor]).fit(train_df.union(prior_df))


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of ``probability`` on labelled rows, or None if either class is absent."""
    labelled = predictions.filter("accepted IN (0, 1)")
    if not labelled.selectExpr("min(accepted) < max(accepted)").first()[0]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="accepted"
    )
    return evaluator.evaluate(labelled)
