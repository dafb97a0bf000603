"""Select a canonical document for each connected component of the near-duplicate graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.operators.components import label_components
from hopweave.plans.checkpoints import materialize
from hopweave.plans.skew import skew_join


def min_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign ``nodes (id, least)`` the minimum ``least`` of their ``edges (src, dst)`` component."""
    labels = materialize(label_components(edges))
    labeled_nodes = materialize(
        nodes.join(labels, "id", "left").selectExpr(
            "id", "least", "nvl(label, id) AS label"
        )
    )
    minimums = materialize(
        labeled_nodes.groupBy("label").agg(F.min("least").alias("least"))
    )
    return materialize(
        skew_join(labeled_nodes.drop("least"), minimums, "label").select("id", "least")
    )
