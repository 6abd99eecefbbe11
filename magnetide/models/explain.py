"""Model explainability: global feature importances and per-row Shapley values."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from magnetide.models.ensemble import TreeModel
from magnetide.models.trees import as_matrix, leaf_indices


def feature_importances(model: TreeModel) -> dict[str, float]:
    """Return the percentage of tree output variance explained by each feature's splits."""
    explained = np.zeros(len(model.features))
    values = model.leaf_values
    cover = model.leaf_cover
    # Traverse the levels bottom-up, merging each pair of sibling nodes into its parent.
    for features in model.split_features.T[::-1]:
        left = cover[:, ::2]
        right = cover[:, 1::2]
        delta = values[:, 1::2] - values[:, ::2]
        right_fraction = np.divide(
            right, left + right, out=np.zeros_like(right), where=right > 0
        )
        np.add.at(explained, features, (left * right_fraction * delta**2).sum(axis=1))
        values = values[:, ::2] + right_fraction * delta
        cover = left + right
    return dict(
        zip(
            model.features,
            (100 * explained / (explained.sum() or 1)).tolist(),
            strict=True,
        )
    )


def baseline_log_odds(model: TreeModel) -> float:
    """Return the model's expected log-odds, the base value for Shapley contributions."""
    return float(
        (
            (model.leaf_values * model.leaf_cover).sum(axis=1)
            / model.leaf_cover.sum(axis=1)
        ).sum()
    )


def shapley_contributions(model: TreeModel, df: DataFrame) -> Column:
    """Return an array of per-feature Shapley values. Their sum plus ``baseline_log_odds`` is the row's log-odds."""
    shapes = list(zip(model.split_features, model.split_thresholds, strict=True))
    trees = zip(model.split_features, model.leaf_values, model.leaf_cover, strict=True)
    tables = [shapley_table(*tree) for tree in trees]

    @arrow_udf("array<double>")
    def feature_contributions(*columns: pa.Array) -> pa.Array:
        matrix = as_matrix(columns)
        contributions = np.zeros_like(matrix)
        for shape, table in zip(shapes, tables, strict=True):
            leaves = leaf_indices(matrix, *shape)
            for feature, leaf_contributions in table.items():
                contributions[feature] += leaf_contributions.take(leaves)
        return pa.array(list(contributions.T), pa.list_(pa.float64()))

    return feature_contributions(*model.inputs(df))


def shapley_table(
    features: np.ndarray, values: np.ndarray, cover: np.ndarray
) -> dict[int, np.ndarray]:
    """Compute per-leaf Shapley values for each feature used by one tree.

    A coalition's value is the cover-weighted mean of the leaves consistent with the splits on its features.
    Each leaf's contributions sum to the leaf value minus the tree's mean.
    """
    grid_shape = (2,) * len(features)
    values = values.reshape(grid_shape)
    cover = (cover + 1e-12).reshape(grid_shape)
    feature_ids = sorted(set(features.tolist()))

    coalition_values = {}
    for size in range(len(feature_ids) + 1):
        for coalition in combinations(feature_ids, size):
            sum_axes = tuple(
                level
                for level, feature in enumerate(features.tolist())
                if feature not in coalition
            )
            coalition_values[frozenset(coalition)] = (values * cover).sum(
                sum_axes, keepdims=True
            ) / cover.sum(sum_axes, keepdims=True)

    def compute_shapley_values(feature: int) -> np.ndarray:
        return sum(
            (coalition_values[coalition | {feature}] - value)
            / (len(feature_ids) * math.comb(len(feature_ids) - 1, len(coalition)))
            for coalition, value in coalition_values.items()
            if feature not in coalition
        ).ravel()

    return {feature: compute_shapley_values(feature) for feature in feature_ids}
