"""A random forest stored in flat arrays, so inference can run inside scan tasks without a shuffle."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shoptrail.llm.batches import Columns, map_groups

MAX_DEPTH = 12
_NODES_SCHEMA = "tree long, node long, feature long, threshold double, low long, high long, share double"


@dataclass(frozen=True)
class RandomForest:
    """Node arrays for all trees. A leaf points to itself, and ``share`` is its fraction of positive examples."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each row, averaged over the trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(MAX_DEPTH):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.low[nodes], self.high[nodes]
            )
        return self.share[nodes].mean(axis=1)


def fit_forest(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray, n_trees: int
) -> RandomForest:
    """Fit each tree in a Spark task, on a bootstrap sample seeded by the tree id."""

    def fit_tree_group(group: pa.Table) -> Columns:
        tree_id = group["id"][0].as_py()
        nodes = _fit_tree(features, labels, np.random.default_rng(tree_id))
        return [tree_id] * len(nodes), np.arange(len(nodes)), *map(list, zip(*nodes))

    nodes = map_groups(
        spark.range(n_trees), ["id"], fit_tree_group, _NODES_SCHEMA
    ).toArrow()
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    _, node, feature, threshold, left_child, right_child, positive_rate = (
        column.to_numpy() for column in nodes.columns
    )
    root = np.arange(len(node)) - node
    return RandomForest(
        np.unique(root),
        feature,
        threshold,
        root + left_child,
        root + right_child,
        positive_rate,
    )


def _fit_tree(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> list[tuple]:
    nodes = []
    queue = [(rng.integers(len(labels), size=len(labels)), 0)]
    for node, (rows, depth) in enumerate(queue):
        positive_rate, split = labels[rows].mean(), None
        if depth < MAX_DEPTH and 0 < positive_rate < 1:
            split = _find_best_split(features[rows], labels[rows], rng)
        if split is None:
            nodes.append((0, 0.0, node, node, positive_rate))
            continue
        feature, threshold = split
        nodes.append((feature, threshold, len(queue), len(queue) + 1, positive_rate))
        is_left = features[rows, feature] <= threshold
        queue += [(rows[is_left], depth + 1), (rows[~is_left], depth + 1)]
    return nodes


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[int, float] | None:
    """Return the split with the lowest Gini impurity among a random subset of the non-constant features."""
    candidate_features = rng.permutation(np.flatnonzero(np.ptp(features, axis=0)))[
        : int(np.sqrt(features.shape[1])) + 1
    ]
    if not len(candidate_features):
        return None
    order = np.argsort(features[:, candidate_features], axis=0)
    values = np.take_along_axis(features[:, candidate_features], order, axis=0)
    left_positives = np.cumsum(labels[order], axis=0)[:-1]
    left_counts = np.arange(1, len(labels))[:, None]
    purity = left_positives**2 / left_counts + (
        labels.sum() - left_positives
    ) ** 2 / (len(labels) - left_counts)
    split_index, column = np.unravel_index(
        np.argmax(np.where(values[1:] > values[:-1], purity, -1)), purity.shape
    )
    return int(candidate_features[column]), float(
        values[split_index : split_index + 2, column].mean()
    )
