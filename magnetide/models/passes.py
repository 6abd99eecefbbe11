"""Distributed gradient boosting in passes over row blocks. Blocks return only sums, tree shapes and losses.

With ``split_rows=0``, each pass aggregates one tree level's histograms across all blocks (exact boosting).

Otherwise, each block is a random sample of ``split_rows`` rows, and batches of trees are pipelined in three stages:

1. *Propose.* Trees are assigned to blocks round-robin, and each block chooses splits from its local rows.
   This is stochastic gradient boosting (Friedman, 2002).
2. *Fit.* In the next pass, every block sums gradients and Hessians per leaf, and the totals determine the
   leaf values. Between trees in the same pass, a block updates its predictions with local estimates of those values.
3. *Apply.* In the third pass, every block applies the fitted trees and reports the exact loss after each.

Models trained on the same rows share blocks and passes. Per-model dictionaries are keyed by model ID.
"""

from collections.abc import Callable, Generator, Sequence
from typing import NamedTuple

import numpy as np

from magnetide.models.ensemble import BoostingSettings, EnsembleBuilder, TreeModel
from magnetide.models.trees import (
    FEW_ROWS,
    NO_SPLIT,
    Rows,
    SparseSearch,
    find_best_split,
    newton_steps,
)

TREES_PER_PASS = 16

# Odds for a block's train and holdout rows. This is the only block state that changes between passes.
Odds = tuple[np.ndarray, np.ndarray]


class BlockLayout(NamedTuple):
    """Mapping from a block's columns to one model's features and label.

    Attributes:
        places: Indices of ``features`` within the block's features.
        label: Index of the model's label within the block's labels.
        counts: Row counts across all blocks, indexed by split (train or holdout) and then by label.
    """

    features: Sequence[str]
    places: list[int]
    label: int
    counts: np.ndarray
    settings: BoostingSettings

    @property
    def class_weights(self) -> np.ndarray:
        """Weights for labels 0 and 1 that balance the classes in the training set."""
        return self.counts[0].max() / self.counts[0]


class Block(NamedTuple):
    """Binned features and labels for the train and holdout rows of block ``number`` out of ``total``."""

    number: int
    total: int
    bins: tuple[np.ndarray, np.ndarray]
    labels: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(
        cls, number: int, total: int, encoded: np.ndarray, feature_count: int
    ) -> "Block":
        """Build a block from a byte matrix whose rows are the holdout flag (0 for train), labels, then bins."""
        splits = [
            np.ascontiguousarray(encoded[:, encoded[0] == is_holdout])
            for is_holdout in (0, 1)
        ]
        bins = tuple(split[-feature_count:] for split in splits)
        return cls(
            number, total, bins, tuple(split[1:-feature_count] for split in splits)
        )

    def rows(self, layout: BlockLayout, odds: Odds | None) -> list[Rows]:
        """Return a model's train and holdout rows. Odds are initialized to 1 before the first tree."""
        splits = zip(
            self.bins,
            self.labels,
            odds or [np.ones(bins.shape[1]) for bins in self.bins],
            strict=True,
        )
        weights = layout.class_weights
        return [
            Rows(bins[layout.places], labels[layout.label], row_odds, weights)
            for bins, labels, row_odds in splits
        ]


class PassPlan(NamedTuple):
    """The steps to run for one model in one pass.

    A pass applies fitted trees, fits proposed shapes, proposes shapes for the given tree indices, and computes
    the histograms used to choose the next level of each partial shape.
    """

    layout: BlockLayout
    apply: Sequence[tuple[np.ndarray, np.ndarray]] = ()
    fit: Sequence[np.ndarray] = ()
    propose: range = range(0)
    extend: Sequence[np.ndarray] = ()


class PassResult(NamedTuple):
    """Outputs of the four ``PassPlan`` steps for one or more blocks."""

    losses: np.ndarray
    leaf_sums: np.ndarray
    proposals: dict[int, np.ndarray]
    histograms: np.ndarray


RunPass = Callable[[dict[int, PassPlan]], dict[int, PassResult]]
Schedule = Generator[PassPlan, PassResult, None]


def train_models(
    layouts: dict[int, BlockLayout], edges: np.ndarray, run_pass: RunPass
) -> dict[int, TreeModel]:
    """Run passes until all models finish training, and return each model at its best round."""
    ensembles, schedules = {}, {}
    for model_id, layout in layouts.items():
        ensembles[model_id] = EnsembleBuilder(
            layout.features, layout.settings, edges[layout.places]
        )
        schedules[model_id] = (
            _pipelined_schedule if layout.settings.split_rows else _levelwise_schedule
        )(layout, ensembles[model_id])
    plans = {model_id: next(schedule) for model_id, schedule in schedules.items()}
    while plans:
        results = run_pass(plans)
        for model_id, result in results.items():
            _record_losses(result, layouts[model_id], ensembles[model_id])
        plans = {
            model_id: schedules[model_id].send(results[model_id])
            for model_id in plans
            if not ensembles[model_id].finished
        }
    return {model_id: ensemble.best_model() for model_id, ensemble in ensembles.items()}


def advance(
    block: Block, odds: dict[int, Odds], work: dict[int, PassPlan]
) -> tuple[dict[int, Odds], dict[int, PassResult]]:
    """Run one pass on a block and return its updated odds and results. Finished models are dropped."""
    updated_odds, results = {}, {}
    for model_id, plan in work.items():
        updated_odds[model_id], results[model_id] = _run_steps(
            block, *block.rows(plan.layout, odds.get(model_id)), plan
        )
    return updated_odds, results


def add_reports(
    left: dict[int, PassResult], right: dict[int, PassResult]
) -> dict[int, PassResult]:
    """Merge the per-model pass results from two sets of blocks."""

    def merge_results(first: PassResult, second: PassResult) -> PassResult:
        return PassResult(
            *(
                a | b if isinstance(a, dict) else a + b
                for a, b in zip(first, second, strict=True)
            )
        )

    return {
        model_id: merge_results(left[model_id], right[model_id]) for model_id in left
    }


def _pipelined_schedule(layout: BlockLayout, ensemble: EnsembleBuilder) -> Schedule:
    """Yield plans that advance each tree by one pipeline stage per pass."""
    fitted, proposed, tree_ids = [], [], range(0)
    while True:
        tree_ids = range(
            tree_ids.stop, min(tree_ids.stop + TREES_PER_PASS, ensemble.last_round)
        )
        result = yield PassPlan(layout, apply=fitted, fit=proposed, propose=tree_ids)
        shapes_with_sums = zip(proposed, result.leaf_sums, strict=True)
        fitted = [
            (shape, ensemble.add_tree(shape, leaf_sums))
            for shape, leaf_sums in shapes_with_sums
        ]
        proposed = [result.proposals[tree_id] for tree_id in tree_ids]


def _levelwise_schedule(layout: BlockLayout, ensemble: EnsembleBuilder) -> Schedule:
    """Yield plans that grow one tree by one level per pass. Leaf sums come from the last level's histograms."""
    fitted, settings = [], layout.settings
    while True:
        shape = np.empty((2, 0), int)
        for _ in range(settings.depth):
            (histograms,) = (
                yield PassPlan(layout, apply=fitted, extend=[shape])
            ).histograms
            feature, threshold = find_best_split(histograms, settings.l2) or (
                0,
                NO_SPLIT,
            )
            fitted = []
            shape = np.column_stack([shape, (feature, threshold)])
        left = histograms[:, feature, :, min(threshold, settings.bins - 1)]
        totals = histograms[:, feature, :, -1]
        fitted = [
            (
                shape,
                ensemble.add_tree(
                    shape, np.stack([left, totals - left], axis=2).reshape(2, -1)
                ),
            )
        ]


def _record_losses(
    result: PassResult, layout: BlockLayout, ensemble: EnsembleBuilder
) -> None:
    train_weight, holdout_weight = layout.counts @ layout.class_weights
    for train_loss, holdout_loss in result.losses:
        mean_train_loss = train_loss / train_weight
        ensemble.add_losses(
            mean_train_loss,
            holdout_loss / holdout_weight if holdout_weight else mean_train_loss,
        )


def _run_steps(
    block: Block, train: Rows, holdout: Rows, work: PassPlan
) -> tuple[Odds, PassResult]:
    settings = work.layout.settings
    losses = []
    leaf_sums = []
    proposals = {}

    def fit_local_tree(rows: Rows, shape: np.ndarray) -> tuple[Rows, np.ndarray]:
        """Fit and apply leaf values on this block only, dividing the L2 penalty by the block count."""
        leaves = rows.leaves(shape)
        sums = rows.leaf_sums(leaves, settings.depth)
        return (
            rows.plus(
                leaves,
                newton_steps(sums, settings.learning_rate, settings.l2 / block.total),
            ),
            sums,
        )

    for shape, values in work.apply:
        train, holdout = train.plus(train.leaves(shape), values), holdout.plus(
            holdout.leaves(shape), values
        )
        losses.append((train.loss(), holdout.loss()))

    local_train = train
    for shape in work.fit:
        local_train, sums = fit_local_tree(local_train, shape)
        leaf_sums.append(sums)

    assigned_ids = [
        tree_id for tree_id in work.propose if tree_id % block.total == block.number
    ]
    sparse_search = (
        SparseSearch(train.bins, settings.bins)
        if assigned_ids and 0 < len(train.labels) <= FEW_ROWS
        else None
    )
    for tree_id in assigned_ids:
        if sparse_search:
            proposals[tree_id] = sparse_search.best_shape(
                local_train, settings.depth, settings.l2
            )
        else:
            proposals[tree_id] = local_train.best_shape(
                settings.depth, settings.bins, settings.l2
            )
        local_train, _ = fit_local_tree(local_train, proposals[tree_id])

    histograms = [train.histograms_below(shape, settings.bins) for shape in work.extend]
    return (train.odds, holdout.odds), PassResult(
        np.array(losses), np.array(leaf_sums), proposals, np.array(histograms)
    )
