"""Gradient-boosted trees for binary classification, trained and scored using only DataFrame functions.

Trees are grown level-wise from gradient histograms of the logistic loss, with one aggregation per level. Histogram
size depends on the depth, features and bins, not on the row count. A fitted model is a single SQL expression.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    lit,
    log2,
    posexplode,
)

from airshed.session import materialize

# Bins use a fixed log scale, so values up to 2^31 need fewer than 2,000 bins.
_BINS_PER_DOUBLING = 64
# Sum gradients as fixed-point integers so that splits do not depend on row order.
_FIXED_POINT_SCALE = 2**20
_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: number of trees, maximum depth, learning rate and L2 penalty on leaf values."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    penalty: float = 1.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node n routes a row to 2n if its bin is <= the threshold, else to 2n + 1."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, leaf_exprs: Mapping[int, str], node: int = 1) -> str:
        """Build a SQL expression over the ``bins`` array that selects the ``leaf_exprs`` entry for a row's leaf."""
        if node not in self.splits:
            return leaf_exprs[node]
        feature, threshold = self.splits[node]
        return f"if(bins[{feature}] <= {threshold}, {self.sql(leaf_exprs, 2 * node)}, {self.sql(leaf_exprs, 2 * node + 1)})"


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model. Expects a ``bins`` column built by ``bin_features`` from the same features used in training."""

    base: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        terms = (
            tree.sql({node: f"{value!r}D" for node, value in tree.values.items()})
            for tree in self.trees
        )
        return 1 / (1 + exp(-expr(" + ".join([f"{self.base!r}D", *terms]))))

    def as_json(self) -> dict:
        """Serialize the base score and the trees, storing splits and values as (node, entry) pairs."""
        trees = [
            {"splits": list(tree.splits.items()), "values": list(tree.values.items())}
            for tree in self.trees
        ]
        return {"base": self.base, "trees": trees}

    @classmethod
    def from_json(cls, data: dict) -> "BoostedTrees":
        """Deserialize a model from the output of ``as_json``."""
        trees = [
            Tree(
                {node: tuple(split) for node, split in tree["splits"]},
                dict(tree["values"]),
            )
            for tree in data["trees"]
        ]
        return cls(data["base"], tuple(trees))


class _Split(NamedTuple):
    gain: float
    feature: int
    threshold: int
    steps: tuple[float, float]


def bin_features(features: Sequence[Column]) -> Column:
    """Discretize non-negative features into an array of bin indices. Nulls get their own bin, below all others."""
    bins = (
        floor(_BINS_PER_DOUBLING * log2(feature + 1.0)).cast("int")
        for feature in features
    )
    return array(*(coalesce(bin_index, lit(-1)) for bin_index in bins))


def fit_boosted_trees(
    examples: DataFrame, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit a model on ``bins`` and a boolean ``label``. Empty input yields a model that always predicts 0.5."""
    bin_counts = materialize(
        examples.groupBy("bins").agg(
            count("label").alias("n"), count_if("label").alias("n_true")
        )
    )
    n_groups, n, n_true = (
        value or 0
        for value in bin_counts.select(count("*"), F.sum("n"), F.sum("n_true")).first()
    )
    model = BoostedTrees(math.log((n_true + 1) / (n - n_true + 1)))
    if n_true in (0, n):
        return model

    bin_counts = materialize(
        bin_counts.repartition(math.ceil(n_groups / _ROWS_PER_TASK))
    )
    for _ in range(params.trees):
        gradients = bin_counts.withColumn("p", model.probability()).selectExpr(
            "bins",
            f"bigint((n * p - n_true) * {_FIXED_POINT_SCALE}) AS slope",
            f"bigint(n * p * (1 - p) * {_FIXED_POINT_SCALE}) AS curvature",
        )
        tree = _grow_tree(gradients, params)
        if not tree.splits:
            break
        model = BoostedTrees(model.base, (*model.trees, tree))
    return model


def _grow_tree(gradients: DataFrame, params: BoostingParams) -> Tree:
    tree = Tree()
    for level in range(params.depth):
        best_splits: dict[int, _Split] = {}
        for (node, feature), histogram in _build_histograms(
            gradients, tree, first_node=2**level
        ).items():
            split = _find_best_split(feature, histogram, params.penalty)
            if split and (
                node not in best_splits or split.gain > best_splits[node].gain
            ):
                best_splits[node] = split
        if not best_splits:
            break
        for node, split in best_splits.items():
            tree.splits[node] = split.feature, split.threshold
            tree.values |= {
                2 * node + side: params.learning_rate * step
                for side, step in enumerate(split.steps)
            }
    return tree


def _build_histograms(
    gradients: DataFrame, tree: Tree, first_node: int
) -> dict[tuple[int, int], list[tuple]]:
    """Return sorted (bin, gradient sum, Hessian sum) tuples per (leaf, feature), for leaves >= ``first_node``."""
    sums = (
        gradients.withColumn(
            "node", expr(tree.sql({node: str(node) for node in tree.values}))
        )
        .filter(col("node") >= first_node)
        .select(
            "node", posexplode("bins").alias("feature", "bin"), "slope", "curvature"
        )
        .groupBy("node", "feature", "bin")
        .sum("slope", "curvature")
    )
    histograms = defaultdict(list)
    for node, feature, bin_index, grad, hess in sorted(sums.collect()):
        histograms[node, feature].append(
            (bin_index, grad / _FIXED_POINT_SCALE, hess / _FIXED_POINT_SCALE)
        )
    return histograms


def _find_best_split(
    feature: int, histogram: list[tuple], penalty: float
) -> _Split | None:
    """Return the split with the highest gain from a Newton step on each side, or None if no split reduces the loss."""
    total_grad = sum(entry[1] for entry in histogram)
    total_hess = sum(entry[2] for entry in histogram)
    parent_score = total_grad**2 / (total_hess + penalty)
    best_split, left_grad, left_hess = None, 0.0, 0.0
    for (bin_index, grad, hess), (next_bin_index, _, _) in zip(
        histogram, histogram[1:]
    ):
        left_grad = left_grad + grad
        left_hess = left_hess + hess
        child_stats = (left_grad, left_hess + penalty), (
            total_grad - left_grad,
            total_hess - left_hess + penalty,
        )
        gain = (
            sum(child_grad**2 / child_hess for child_grad, child_hess in child_stats)
            - parent_score
        )
        if gain > (best_split.gain if best_split else 0):
            steps = tuple(
                -child_grad / child_hess for child_grad, child_hess in child_stats
            )
            best_split = _Split(gain, feature, (bin_index + next_bin_index) // 2, steps)
    return best_split
