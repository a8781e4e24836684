"""A small classification tree, which tasks can apply to rows that never leave them."""

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Rows whose `feature` is at most `threshold` go to `low`. A leaf is just its answer."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, leaf_rows: int = 2
) -> Tree:
    """Grow a tree by taking, at each node, the split that leaves the least Gini impurity."""
    majority = bool(2 * labels.sum() >= len(labels))
    best = None
    least = _impurity(labels.sum(), max(len(labels), 1))
    for feature in range(features.shape[1] if depth else 0):
        order = np.argsort(features[:, feature])
        values = features[order, feature]
        positives = np.cumsum(labels[order])
        cuts = np.flatnonzero(values[1:] > values[:-1]) + 1
        cuts = cuts[(cuts >= leaf_rows) & (cuts <= len(labels) - leaf_rows)]
        below = positives[cuts - 1]
        impurity = _impurity(below, cuts) + _impurity(
            labels.sum() - below, len(labels) - cuts
        )
        if len(cuts) and impurity.min() < least:
            cut = cuts[impurity.argmin()]
            least = impurity.min()
            best = feature, float(values[cut - 1] + values[cut]) / 2
    if best is None:
        return majority

    is_low = features[:, best[0]] <= best[1]
    low, high = (
        fit_tree(features[s], labels[s], depth - 1, leaf_rows)
        for s in (is_low, ~is_low)
    )
    return low if low == high else Split(*best, low, high)


def predict(tree: Tree, row: tuple[float, ...]) -> bool:
    """The answer of the leaf that the row of features reaches."""
    while not isinstance(tree, bool):
        tree = tree.low if row[tree.feature] <= tree.threshold else tree.high
    return tree


def _impurity(positives, rows):
    return positives * (rows - positives) / rows
