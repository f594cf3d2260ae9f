"""Gradient-boosted trees for binary classification, grown level-wise from gradient histograms.

The training data only has to supply those histograms, whose size is fixed by the hyperparameters.
`ArrayExamples` computes them with numpy and `DataFrameExamples` with Spark aggregations. The trained
forest can score numpy rows or be compiled into a single SQL expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, percentile, posexplode

from wattledger.sources.scratch import Saved


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `ridge` is the L2 penalty, which shrinks leaves with few examples."""

    trees: int
    depth: int
    learning_rate: float
    bins: int = 64
    ridge: float = 1.0
    min_gain: float = 1e-3


@dataclass(frozen=True)
class Forest:
    """Complete binary trees stored as flat arrays, with one row per tree and one column per node.

    Node `i` has children `2i + 1` and `2i + 2`, and a row goes to the right child if its feature value
    exceeds the threshold. A node that does not split has an infinite threshold.
    """

    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def nodes(self, rows: np.ndarray, trees: Sequence[int], level: int) -> np.ndarray:
        """Return the node each row reaches at `level` in each tree. Vectorised over rows and trees."""
        trees, nodes = np.asarray(trees, np.int64), np.zeros(
            (len(rows), len(trees)), np.int64
        )
        for _ in range(level):
            feature_values = np.take_along_axis(
                rows, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return nodes

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted probability that each row's label is 1."""
        trees = np.arange(len(self.values))
        return sigmoid(
            self.values[trees, self.nodes(rows, trees, self.depth)].sum(axis=1)
        )

    def probability_column(self, feature_names: Sequence[str]) -> Column:
        """Return the predicted probability as a Spark expression over the feature columns."""
        tree_exprs = [
            self.case_sql(feature_names, tree, values)
            for tree, values in enumerate(self.values)
        ]
        return expr(f"1 / (1 + exp(-({' + '.join(['0D', *tree_exprs])})))")

    def case_sql(
        self,
        feature_names: Sequence[str],
        tree: int,
        node_values: np.ndarray,
        node: int = 0,
    ) -> str:
        """Compile a tree to nested SQL IFs, down to the last level covered by `node_values` (one value per node)."""
        if 2 * node + 1 >= len(node_values):
            return f"{float(node_values[node])!r}D"
        left, right = (
            self.case_sql(feature_names, tree, node_values, 2 * node + side)
            for side in (1, 2)
        )
        name = feature_names[self.features[tree, node]]
        threshold = float(self.thresholds[tree, node])
        return (
            left
            if threshold == np.inf
            else f"IF({name} > {threshold!r}D, {right}, {left})"
        )


class ArrayExamples:
    """In-memory training examples, held as a feature matrix and a label vector."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, bins: int):
        self._rows, self._labels = rows, labels
        self._margins = np.zeros(len(rows))
        self.edges = _bin_edges(
            [
                np.quantile(values, _quantile_probabilities(bins)) if len(rows) else []
                for values in rows.T
            ],
            bins,
        )
        self._bins = [
            np.searchsorted(edges, values) for edges, values in zip(self.edges, rows.T)
        ]

    def histograms(self, forest: Forest, tree: int, level: int) -> np.ndarray:
        """Return the gradient and Hessian sums, indexed by feature, node within the level and bin."""
        probs = sigmoid(self._margins)
        bins = self.edges.shape[1]
        offsets = (
            forest.nodes(self._rows, [tree], level)[:, 0] - (2**level - 1)
        ) * bins
        sums = [
            [
                np.bincount(offsets + bin_indices, weights, 2**level * bins)
                for bin_indices in self._bins
            ]
            for weights in (probs - self._labels, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, len(self.edges), 2**level, bins))

    def learn(self, forest: Forest, tree: int) -> None:
        """Update the predictions with a newly trained tree."""
        self._margins += forest.values[
            tree, forest.nodes(self._rows, [tree], forest.depth)[:, 0]
        ]


class DataFrameExamples:
    """Training examples in a DataFrame of feature columns and `label`. Each histogram takes one aggregation."""

    def __init__(self, rows: DataFrame, feature_names: Sequence[str], bins: int):
        self._names = list(feature_names)
        self._chance = lit(0.5)
        unbinned = Saved(rows.select(*feature_names, "label"))
        quantiles = unbinned.rows.agg(
            *(percentile(name, _quantile_probabilities(bins)) for name in feature_names)
        ).first()
        self.edges = _bin_edges([values or [] for values in quantiles], bins)
        bin_cols = [
            _bin_index(name, edges) for name, edges in zip(feature_names, self.edges)
        ]
        self._rows = Saved(unbinned.rows.withColumn("bins", array(*bin_cols))).rows
        unbinned.release()

    def histograms(self, forest: Forest, tree: int, level: int) -> np.ndarray:
        """Return the gradient and Hessian sums, indexed by feature, node within the level and bin."""
        node_col = expr(
            forest.case_sql(self._names, tree, np.arange(1 - 2**level, 2**level))
        ).cast("int")
        scored_df = self._rows.select(
            "bins", "label", node_col.alias("node"), self._chance.alias("chance")
        )
        exploded_df = scored_df.select(
            "node", "label", "chance", posexplode("bins").alias("feature", "bin")
        )
        sums_df = exploded_df.groupBy("feature", "node", "bin").agg(
            expr("sum(chance - label)"), expr("sum(chance * (1 - chance))")
        )
        histograms = np.zeros((2, len(self.edges), 2**level, self.edges.shape[1]))
        for feature, node_idx, bin_idx, *totals in sums_df.collect():
            histograms[:, feature, node_idx, bin_idx] = totals
        return histograms

    def learn(self, forest: Forest, tree: int) -> None:
        """Update the predictions with a newly trained tree. Trees not yet trained contribute zero."""
        self._chance = forest.probability_column(self._names)


def train_forest(
    examples: ArrayExamples | DataFrameExamples, params: BoostingParams
) -> Forest:
    """Fit trees sequentially to minimise logistic loss. With no examples, the forest always predicts 0.5."""
    shape = (params.trees, 2 ** (params.depth + 1) - 1)
    forest = Forest(
        params.depth, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
    )
    for tree in range(params.trees):
        for level in range(params.depth):
            histograms = examples.histograms(forest, tree, level)
            for level_offset, node in enumerate(
                range(2**level - 1, 2 ** (level + 1) - 1)
            ):
                feature, split_bin, child_values = _find_best_split(
                    histograms[:, :, level_offset], params
                )
                forest.features[tree, node] = feature
                forest.thresholds[tree, node] = examples.edges[feature, split_bin]
                forest.values[tree, 2 * node + 1 : 2 * node + 3] = child_values
        examples.learn(forest, tree)
    return forest


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _find_best_split(
    histograms: np.ndarray, params: BoostingParams
) -> tuple[int, int, np.ndarray]:
    """Return the split feature, the last bin that goes left, and the Newton steps of both children.

    If no split gains more than `min_gain`, all rows go left.
    """
    left_sums = histograms.cumsum(axis=-1)
    gradients, hessians = np.stack(
        (left_sums, left_sums[..., -1:] - left_sums), axis=-1
    )
    newton_steps = -gradients / (hessians + params.ridge)
    scores = -(newton_steps * gradients).sum(axis=-1)
    gains = np.round(scores - scores[:, -1:], 9)
    feature, split_bin = (
        np.unravel_index(gains.argmax(), gains.shape)
        if gains.max() > params.min_gain
        else (0, -1)
    )
    return feature, split_bin, params.learning_rate * newton_steps[feature, split_bin]


def _quantile_probabilities(bins: int) -> list[float]:
    return [i / bins for i in range(1, bins)]


def _bin_edges(quantiles: Sequence[Sequence[float]], bins: int) -> np.ndarray:
    """Return the upper bin edges for each feature. The last edge is infinite."""
    edges = np.full((len(quantiles), bins), np.inf)
    for feature, values in enumerate(map(np.unique, quantiles)):
        edges[feature, : len(values)] = values
    return edges


def _bin_index(feature_name: str, edges: np.ndarray) -> Column:
    finite_edges_sql = ", ".join(
        f"{edge!r}D" for edge in edges[np.isfinite(edges)].tolist()
    )
    return expr(
        f"size(filter(array({finite_edges_sql}), edge -> edge < {feature_name}))"
    )
