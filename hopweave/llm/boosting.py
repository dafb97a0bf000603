"""Gradient-boosted trees for binary classification, trained by aggregation and scored in SQL.

Features are binned, and rows with identical bins are merged. Each tree level then takes one
aggregation, which produces a gradient histogram per leaf, feature and bin: a few thousand rows
regardless of the training set size. Splits and leaf values are Newton steps on the logistic loss
(Chen and Guestrin, 2016).
"""

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hopweave.plans.checkpoints import Checkpoint


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for model size and regularization."""

    trees: int = 10
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    l2_penalty: float = 1.0
    min_gain: float = 0.01


@dataclass
class Tree:
    """A decision tree. Node ``n`` routes to ``2n`` if bin <= its threshold, else to ``2n + 1``."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def leaf_sql(self) -> str:
        """Return SQL that computes a row's leaf index from its ``bins`` array."""
        return self._descend(1, str)

    def value_sql(self) -> str:
        """Return SQL that computes a row's leaf value from its ``bins`` array."""
        return self._descend(1, lambda leaf: f"{self.values[leaf]!r}D")

    def _descend(self, node: int, render_leaf: Callable[[int], str]) -> str:
        if node not in self.splits:
            return render_leaf(node)
        feature, threshold = self.splits[node]
        left = self._descend(2 * node, render_leaf)
        right = self._descend(2 * node + 1, render_leaf)
        return f"if(bins[{feature}] <= {threshold}, {left}, {right})"


@dataclass
class BoostedTrees:
    """A tree ensemble with its initial log-odds and each feature's first bin edge and bin width."""

    scales: list[tuple[float, float]]
    prior: float = 0.0
    trees: list[Tree] = field(default_factory=list)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1, computed from the ``features`` array column."""
        binned = df.withColumn("bins", self.bins())
        return binned.withColumn("probability", F.expr(self.probability_sql())).drop(
            "bins"
        )

    def bins(self) -> Column:
        """Map ``features`` to equal-width bins on an asinh scale, limiting outliers' effect."""
        bin_indices = [
            F.floor((F.asinh(F.col("features")[index]) - start) / width)
            for index, (start, width) in enumerate(self.scales)
        ]
        return F.array(*bin_indices)

    def probability_sql(self) -> str:
        """Return SQL that computes the probability of label 1 from the ``bins`` array."""
        margin = " + ".join(
            [f"{self.prior!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return f"1 / (1 + exp(-({margin})))"


def fit_trees(
    train_df: DataFrame, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit a model to all of ``train_df (features, label)``. With no rows, it predicts 0.5."""
    ranges = (
        train_df.select(F.posexplode("features"))
        .groupBy("pos")
        .agg(F.min(F.asinh("col")), F.max(F.asinh("col")))
        .collect()
    )
    scales = [(low, (high - low or 1) / params.bins) for _, low, high in sorted(ranges)]
    model = BoostedTrees(scales)
    if not scales:
        return model
    bin_counts = Checkpoint(
        train_df.groupBy(model.bins().alias("bins"))
        .agg(F.count("*").alias("n"), F.sum("label").alias("ones"))
        .hint("rebalance"),
        n="sum(n)",
        ones="sum(ones)",
    )
    num_rows = bin_counts.metrics["n"]
    num_positives = bin_counts.metrics["ones"]
    model.prior = math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5))
    for _ in range(params.trees):
        tree = _grow_tree(
            bin_counts.rows.withColumn("p", F.expr(model.probability_sql())), params
        )
        if not tree.splits:
            break
        model.trees.append(tree)
    bin_counts.discard()
    return model


def _grow_tree(predictions: DataFrame, params: BoostingParams) -> Tree:
    tree = Tree()
    for level in range(params.depth):
        # Decimal sums do not depend on row order, so reruns choose the same splits.
        histograms = (
            predictions.selectExpr(
                f"{tree.leaf_sql()} AS leaf",
                "CAST(n * p - ones AS DECIMAL(28, 10)) AS gradient",
                "CAST(n * p * (1 - p) AS DECIMAL(28, 10)) AS hessian",
                "bins",
            )
            .filter(f"leaf >= {2**level}")
            .select(
                "leaf",
                "gradient",
                "hessian",
                F.posexplode("bins").alias("feature", "bin"),
            )
            .groupBy("leaf", "feature", "bin")
            .agg(
                *(
                    F.sum(name).cast("double").alias(name)
                    for name in ("gradient", "hessian")
                )
            )
            .collect()
        )
        if not _split_leaves(tree, sorted(histograms), params):
            break
    return tree


def _split_leaves(tree: Tree, histograms: list[Row], params: BoostingParams) -> bool:
    """Apply each leaf's best split if its gain exceeds ``min_gain``. Return whether any did."""
    rows_by_leaf_feature = defaultdict(list)
    for row in histograms:
        rows_by_leaf_feature[row.leaf, row.feature].append(row)
    best_gains: dict[int, float] = {}
    for (leaf, feature), rows in rows_by_leaf_feature.items():
        *left_gradients, total_gradient = accumulate(row.gradient for row in rows)
        *left_hessians, total_hessian = accumulate(row.hessian for row in rows)
        parent_score = total_gradient**2 / (total_hessian + params.l2_penalty)
        for row, *left in zip(rows, left_gradients, left_hessians):
            child_stats = [left, (total_gradient - left[0], total_hessian - left[1])]
            gain = (
                sum(g**2 / (h + params.l2_penalty) for g, h in child_stats)
                - parent_score
            )
            if gain > best_gains.get(leaf, params.min_gain):
                best_gains[leaf], tree.splits[leaf] = gain, (feature, row.bin)
                for child, (g, h) in enumerate(child_stats, start=2 * leaf):
                    tree.values[child] = (
                        -params.learning_rate * g / (h + params.l2_penalty)
                    )
    return bool(best_gains)
