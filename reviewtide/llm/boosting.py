"""Gradient-boosted trees for binary labels, trained with Spark SQL aggregations and scored as one SQL expression."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    percentile_approx,
    posexplode,
)

from reviewtide.operators.layout import cached

_L2_PENALTY = 1.0
_MIN_GAIN = 1.0


@dataclass
class Node:
    """A leaf with a ``value``, or a split that routes rows with ``feature <= cut`` to its first child."""

    value: float = 0.0
    feature: str | None = None
    cut: float = 0.0
    children: list[Node] = field(default_factory=list)

    def sql(
        self, leaf_value_fn: Callable[[Node], float] = lambda node: node.value
    ) -> str:
        if not self.children:
            return f"{float(leaf_value_fn(self))!r}D"
        left_sql, right_sql = (child.sql(leaf_value_fn) for child in self.children)
        return f"IF(`{self.feature}` <= {self.cut!r}D, {left_sql}, {right_sql})"


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Node]

    def probability(self) -> Column:
        """Return the positive-class probability. Input column names must match the feature names."""
        return 1 / (1 + exp(-expr(" + ".join(tree.sql() for tree in self.trees))))


def fit_boosted_trees(
    sample_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    trees: int = 20,
    depth: int = 3,
    num_bins: int = 32,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit boosted trees with logistic loss. The sample must fit in a single task and contain no nulls.

    Features are binned by rounding up to quantiles, and identical rows are aggregated. Each tree level then takes
    one aggregation of gradients by leaf, feature and value. Boosting stops early if no split reaches the minimum gain.
    """
    quantile_levels = [i / num_bins for i in range(num_bins + 1)]
    quantiles = [
        percentile_approx(col(name).cast("double"), quantile_levels)
        for name in features
    ]
    num_rows, num_positives, *bin_edges = sample_df.agg(
        count("*"), F.sum(label_col), *quantiles
    ).first()
    model = BoostedTrees(
        [
            Node(
                math.log(
                    ((num_positives or 0) + 0.5) / (num_rows - (num_positives or 0) + 1)
                )
            )
        ]
    )
    if not num_rows:
        return model

    def bin_feature(name: str, edges: list[float]) -> Column:
        edges_sql = ", ".join(f"{edge!r}D" for edge in sorted(set(edges)))
        return expr(
            f"coalesce(array_min(filter(array({edges_sql}), cut -> cut >= `{name}`)), `{name}`)"
        ).alias(name)

    binned_df = sample_df.groupBy(*map(bin_feature, features, bin_edges)).agg(
        count("*").alias("_rows"), F.sum(label_col).alias("_ones")
    )
    with cached(binned_df.repartition(1)) as training_df:
        for _ in range(trees):
            tree = _grow_tree(
                training_df.coalesce(1),
                features,
                model.probability(),
                depth,
                learning_rate,
            )
            if not tree.children:
                break
            model.trees.append(tree)
    return model


def _grow_tree(
    df: DataFrame,
    features: Sequence[str],
    probability: Column,
    depth: int,
    learning_rate: float,
) -> Node:
    neg_gradient = (col("_ones") - col("_rows") * col("_p")).alias("slope")
    hessian = (col("_rows") * col("_p") * (1 - col("_p"))).alias("curve")
    root = Node()
    frontier = [root]
    for _ in range(depth):
        leaf_indices = {
            id(node): leaf_index for leaf_index, node in enumerate(frontier)
        }
        leaf_col = (
            expr(root.sql(lambda node: leaf_indices.get(id(node), -1)))
            .cast("int")
            .alias("leaf")
        )
        histogram_df = (
            df.withColumn("_p", probability)
            .select(leaf_col, neg_gradient, hessian, array(*features).alias("values"))
            .filter(col("leaf") >= 0)
            .select(
                "leaf", "slope", "curve", posexplode("values").alias("feature", "value")
            )
            .groupBy("leaf", "feature", "value")
            .agg(F.sum("slope"), F.sum("curve"))
        )
        leaf_histograms = defaultdict(lambda: defaultdict(list))
        for leaf_index, feature_index, *bin_stats in sorted(histogram_df.collect()):
            leaf_histograms[leaf_index][features[feature_index]].append(bin_stats)

        next_frontier = []
        for leaf_index, feature_histograms in leaf_histograms.items():
            splits = (
                split
                for name, histogram in feature_histograms.items()
                for split in _iter_candidate_splits(name, histogram)
            )
            gain, name, threshold, newton_steps = max(
                splits, key=lambda split: split[0], default=(0, None, 0, ())
            )
            if gain >= _MIN_GAIN:
                node = frontier[leaf_index]
                node.feature, node.cut, node.children = (
                    name,
                    threshold,
                    [Node(learning_rate * step) for step in newton_steps],
                )
                next_frontier += node.children
        if not (frontier := next_frontier):
            break
    return root


def _iter_candidate_splits(
    feature: str, histogram: list[list[float]]
) -> Iterator[tuple[float, str, float, tuple[float, float]]]:
    """Yield each split's gain, feature, threshold and left/right Newton steps. ``histogram`` must be sorted by value."""
    total_neg_grad = sum(stats[1] for stats in histogram)
    total_hess = sum(stats[2] for stats in histogram)
    left_neg_grad = left_hess = 0.0
    for threshold, bin_neg_grad, bin_hess in histogram[:-1]:
        left_neg_grad = left_neg_grad + bin_neg_grad
        left_hess = left_hess + bin_hess
        left_step = left_neg_grad / (left_hess + _L2_PENALTY)
        right_step = (total_neg_grad - left_neg_grad) / (
            total_hess - left_hess + _L2_PENALTY
        )
        gain = (
            left_step * left_neg_grad
            + right_step * (total_neg_grad - left_neg_grad)
            - total_neg_grad**2 / (total_hess + _L2_PENALTY)
        )
        yield round(gain, 6), feature, threshold, (left_step, right_step)
