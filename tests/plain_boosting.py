"""Reference gradient boosting that fits trees sequentially on all rows. Shares no numerical code with the library."""

from collections.abc import Sequence

import numpy as np

from magnetide.models.ensemble import BoostingSettings, TreeModel


def compute_bin_thresholds(values: np.ndarray, num_bins: int) -> list[float]:
    """Return quantile bin thresholds, capped at the second-largest distinct value to avoid an empty top bin."""
    sorted_values = sorted(values)
    distinct_values = sorted(set(values))
    return sorted(
        {
            min(
                sorted_values[i * len(sorted_values) // num_bins],
                distinct_values[-2:][0],
            )
            for i in range(1, num_bins)
        }
    )


def fit_arrays(
    columns: np.ndarray,
    labels: np.ndarray,
    train_rows: int,
    features: Sequence[str],
    settings: BoostingSettings,
) -> TreeModel:
    """Fit on the first ``train_rows`` samples of a (features, samples) matrix, using the rest for early stopping."""
    train_mask = np.arange(len(labels)) < train_rows
    class_counts = np.bincount(labels[:train_rows])
    weights = (class_counts.max() / class_counts)[labels]
    log_odds = np.zeros(len(labels))
    splits = [
        (n, threshold)
        for n, column in enumerate(columns)
        for threshold in compute_bin_thresholds(column[train_mask], settings.bins)
    ]

    def sum_leaf_derivatives(leaf_ids: np.ndarray) -> list[np.ndarray]:
        return [
            np.bincount(leaf_ids, train_mask * weights * derivative, 2**settings.depth)
            for derivative in derivatives
        ]

    def score_split(leaf_ids: np.ndarray) -> float:
        gradients, hessians = sum_leaf_derivatives(leaf_ids)
        return round((gradients**2 / (hessians + settings.l2)).sum(), 8)

    trees, losses, best_round = [], [], 0
    while len(trees) < min(settings.max_rounds, best_round + settings.patience):
        probabilities = 1 / (1 + np.exp(-log_odds))
        derivatives, leaf_ids, tree_splits = (
            (probabilities - labels, probabilities * (1 - probabilities)),
            np.zeros(len(labels), int),
            [],
        )
        for _ in range(settings.depth):
            candidates = {
                split: 2 * leaf_ids + (columns[split[0]] > split[1])
                for split in [(0, np.inf), *splits]
            }
            tree_splits.append(
                max(candidates, key=lambda split: score_split(candidates[split]))
            )
            leaf_ids = candidates[tree_splits[-1]]
        gradients, hessians = sum_leaf_derivatives(leaf_ids)
        leaf_values = -settings.learning_rate * gradients / (hessians + settings.l2)
        trees.append((*zip(*tree_splits, strict=True), leaf_values, hessians))
        log_odds += leaf_values[leaf_ids]
        loss = np.log1p(np.exp(np.where(labels, -log_odds, log_odds)))
        losses.append(
            [
                np.average(loss[mask], weights=weights[mask])
                for mask in (train_mask, ~train_mask)
            ]
        )
        best_round = 1 + np.argmin([holdout_loss for _, holdout_loss in losses])
    return TreeModel(
        tuple(features),
        settings,
        *map(np.array, zip(*trees[:best_round], strict=True)),
        np.array(losses)
    )
