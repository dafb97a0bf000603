"""Infer a person's age from the ages of their neighbours."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import Graph, aggregate_links, orient_edges
from hopweave.plans.checkpoints import Checkpoint
from hopweave.plans.skew import skew_join

YOUNGEST, OLDEST = 1, 120
PLAUSIBLE_AGE = f"if(age BETWEEN {YOUNGEST} AND {OLDEST}, age, NULL)"

# Aggregates over the neighbours' known ages. Skewness captures how far outliers, such as relatives
# from another generation, shift the mean. Unlike a median, it needs only running sums.
_FEATURES = {
    "informed": "count({0}) > 0",
    "mean_age": "avg({0})",
    "skew_in_years": "if(var_pop({0}) > 0.01, skewness({0}) * stddev_pop({0}), 0)",
}


def infer_ages(graph: Graph, held_out_percent: int = 20, seed: int = 0) -> DataFrame:
    """Return ``known_age``, ``predicted_age`` and ``held_out`` for each person in the vertex table.

    ``known_age`` is null if implausible. Held-out ages are excluded from both the labels and the
    features used to train the linear model. A person's own age never leaks into their features,
    even through a self-loop.
    """
    people = graph.listed.selectExpr(
        "id",
        f"{PLAUSIBLE_AGE} AS known_age",
        f"pmod(xxhash64({seed}, id), 100) < {held_out_percent} AS held_out",
    )
    src_ages = people.filter("known_age IS NOT NULL").withColumnRenamed("id", "src")
    edges = orient_edges(aggregate_links(graph.edges), "either", ("a", "b"))
    aggregates = {
        f"{prefix}{name}": template.format(age_sql)
        for prefix, age_sql in (
            ("", "known_age"),
            ("training_", "if(held_out, NULL, known_age)"),
        )
        for name, template in _FEATURES.items()
    }
    # An age is much smaller than the aggregation buffers, so shuffle before aggregating. Each task
    # then holds buffers only for its own keys. Hub keys are salted to spread their aggregation.
    partition_keys = (
        ["dst", graph.hubs.one_slice("dst", ["src"])] if graph.hubs else ["dst"]
    )
    neighbor_stats = (
        skew_join(edges, src_ages, "src", "inner", hot=graph.hubs)
        .repartition(*exprs(*partition_keys))
        .groupBy(F.expr("dst AS id"))
        .agg(*exprs(*(f"double({sql}) AS {name}" for name, sql in aggregates.items())))
    )
    is_train = "known_age IS NOT NULL AND NOT held_out"
    features = Checkpoint(
        people.join(neighbor_stats, "id", "left").fillna(0, list(aggregates)),
        youngest=f"min(if({is_train}, known_age, NULL))",
        oldest=f"max(if({is_train}, known_age, NULL))",
    )
    if features.metrics["youngest"] == features.metrics["oldest"]:
        fallback_age = features.metrics["oldest"] or (YOUNGEST + OLDEST) / 2
        predictions = features.rows.withColumn("prediction", F.lit(float(fallback_age)))
    else:
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        train_df = features.rows.filter(is_train).selectExpr(
            "known_age", *(f"training_{name} AS {name}" for name in _FEATURES)
        )
        regressor = GeneralizedLinearRegression(labelCol="known_age", regParam=1e-3)
        predictions = (
            Pipeline(stages=[assembler, regressor])
            .fit(train_df)
            .transform(features.rows)
        )
    clamped_age = f"least(greatest(prediction, {YOUNGEST}), {OLDEST}) AS predicted_age"
    return predictions.selectExpr("id", "known_age", clamped_age, "held_out")
