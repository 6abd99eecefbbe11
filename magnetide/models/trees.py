"""NumPy routines for gradient boosting that run inside Spark tasks.

Trees are *oblivious* (Kohavi and Li, 1995): all nodes at a level share the same split. A tree's *shape* is
therefore one (feature, threshold) pair per level, and the split outcomes form the bits of the leaf index.
Feature matrices store one feature per row so that each feature is contiguous in memory.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sentinel threshold for a level with no split; no bin index exceeds it.
NO_SPLIT = 255
# Maximum number of ranges in a feature's quantile sketch.
_SUMMARY_RANGES = 8192
# Features are batched up to this many values per bincount, to reduce call overhead while fitting in the CPU cache.
_VALUES_PER_COUNT = 12_000
_MIN_GAIN = 1e-9
# At or below this row count, histograms are sparse: most nodes and bins are empty.
FEW_ROWS = 4096
_FACTORS_PER_LOGARITHM = 16
# Sign of the change in the odds against labels 0 and 1 when the storm log-odds increase.
_DIRECTION = np.array([1.0, -1.0])


def as_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns as the rows of a float64 matrix, replacing missing values with ``-inf``."""
    matrix = np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], float
    )
    matrix[np.isnan(matrix)] = -np.inf
    return matrix


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class _Ranges(NamedTuple):
    """Value counts for one feature, grouped into ranges by ignoring the ``dropped`` least significant bits."""

    tops: np.ndarray
    counts: np.ndarray
    dropped: int

    def coarsened(self) -> "_Ranges":
        """Sort and merge the ranges, dropping the fewest additional bits needed to fit ``_SUMMARY_RANGES``."""
        order = np.argsort(self.tops, kind="stable")
        upper_bounds = self.tops[order]
        dropped_bits = self.dropped
        bit_diffs = upper_bounds.view(np.uint64)[1:] ^ upper_bounds.view(np.uint64)[:-1]
        if len(upper_bounds) > _SUMMARY_RANGES:
            dropped_bits = max(
                dropped_bits,
                int(
                    np.partition(bit_diffs, -_SUMMARY_RANGES)[-_SUMMARY_RANGES]
                ).bit_length(),
            )
        is_boundary = np.append(bit_diffs >> np.uint64(dropped_bits) != 0, True)[
            : len(upper_bounds)
        ]
        return _Ranges(
            upper_bounds[is_boundary],
            np.diff(self.counts[order].cumsum()[is_boundary], prepend=0),
            dropped_bits,
        )


class Quantiles(NamedTuple):
    """A mergeable per-feature quantile sketch that is independent of partitioning and merge order."""

    features: list[_Ranges]

    @classmethod
    def of(cls, columns: np.ndarray) -> "Quantiles":
        """Build a sketch from a feature matrix."""
        # Adding 0.0 normalizes -0.0 so that both zeros have the same bit pattern.
        return cls(
            [
                _Ranges(*np.unique(values + 0.0, return_counts=True), 0).coarsened()
                for values in columns
            ]
        )

    def merge(self, other: "Quantiles") -> "Quantiles":
        """Return the combined sketch of both sets of rows."""
        merged = (
            _Ranges(
                np.append(a.tops, b.tops),
                np.append(a.counts, b.counts),
                max(a.dropped, b.dropped),
            )
            for a, b in zip(self.features, other.features, strict=True)
        )
        return Quantiles([ranges.coarsened() for ranges in merged])

    def edges(self, bins: int) -> np.ndarray:
        """Return candidate split thresholds: each feature's sorted distinct quantiles, padded with infinity."""
        edges = np.full((len(self.features), NO_SPLIT + 1), np.inf)
        for feature_edges, (upper_bounds, counts, _) in zip(
            edges, self.features, strict=True
        ):
            indices = np.searchsorted(
                counts.cumsum(), np.arange(1, bins) * counts.sum() // bins, side="right"
            )
            quantiles = np.unique(
                upper_bounds[np.minimum(indices, max(len(upper_bounds) - 2, 0))]
            )
            feature_edges[: len(quantiles)] = quantiles
        return edges


def to_bins(columns: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to its bin index, the number of its feature's thresholds below it."""
    return np.array(
        [np.searchsorted(*pair) for pair in zip(edges, columns, strict=True)], np.uint8
    )


def find_best_split(left: np.ndarray, l2: float) -> tuple[int, int] | None:
    """Return the (feature, threshold) that most reduces the regularized second-order loss, or None if none does.

    Args:
        left: Cumulative histograms (left-child sums), indexed by derivative, feature, node and bin.
    """
    right = left[..., -1:] - left
    scores = (left[0] ** 2 / (left[1] + l2) + right[0] ** 2 / (right[1] + l2)).sum(
        axis=1
    )
    gains = scores - scores[:, -1:]
    if gains.max() <= _MIN_GAIN:
        return None
    # Break ties within floating-point tolerance by taking the first split.
    return divmod(int((gains >= gains.max() - _MIN_GAIN).argmax()), left.shape[-1])


def leaf_indices(
    columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index from binned or raw values. The first level is the most significant bit."""
    leaves = np.zeros(columns.shape[1], np.min_scalar_type((1 << len(features)) - 1))
    for feature, threshold in zip(features.tolist(), thresholds.tolist(), strict=True):
        leaves += leaves
        leaves += (columns[feature] > threshold).view(np.uint8)
    return leaves


def newton_steps(leaf_sums: np.ndarray, learning_rate: float, l2: float) -> np.ndarray:
    """Compute leaf values from per-leaf gradient and Hessian sums."""
    gradients, hessians = leaf_sums
    return -learning_rate * gradients / (hessians + l2)


@dataclass(frozen=True)
class Rows:
    """Binned rows with the current ensemble's predicted ``odds`` against each row's true label."""

    bins: np.ndarray
    labels: np.ndarray
    odds: np.ndarray
    class_weights: np.ndarray

    def leaves(self, shape: np.ndarray) -> np.ndarray:
        """Pack each row's leaf index and label into one integer, with the label as the least significant bit."""
        if len(self.labels) <= FEW_ROWS:
            is_right = self.bins[shape[0]] > shape[1, :, None].astype(np.uint8)
            return (np.ldexp(1.0, np.arange(len(is_right), 0, -1)) @ is_right).astype(
                np.intp
            ) + self.labels
        leaves = leaf_indices(self.bins, *shape).astype(
            np.min_scalar_type((2 << shape.shape[1]) - 1), copy=False
        )
        return (leaves + leaves + self.labels).astype(np.intp)

    def plus(self, leaves: np.ndarray, leaf_values: np.ndarray) -> "Rows":
        """Return the rows with their odds updated by one tree's leaf values."""
        odds = np.exp(leaf_values[:, None] * _DIRECTION).take(leaves, mode="wrap")
        odds *= self.odds
        return Rows(self.bins, self.labels, odds, self.class_weights)

    def loss(self) -> float:
        """Return the class-weighted sum of log losses."""
        calm_weight, storm_weight = self.class_weights
        total_loss = _sum_log_losses(self.odds)
        storm_loss = _sum_log_losses(self.odds.compress(self.labels != 0))
        return float(
            calm_weight * (total_loss - storm_loss) + storm_weight * storm_loss
        )

    def leaf_sums(self, leaves: np.ndarray, depth: int) -> np.ndarray:
        """Sum the gradients and Hessians of the weighted log loss per leaf."""
        errors, variances = (
            np.bincount(leaves, values, 2 << depth).reshape(-1, 2)
            for values in self._errors()
        )
        return np.array(
            [errors @ (_DIRECTION * self.class_weights), variances @ self.class_weights]
        )

    def histograms_below(self, shape: np.ndarray, bins: int) -> np.ndarray:
        """Build the histograms ``find_best_split`` needs to extend a partial shape. They are additive across blocks."""
        nodes = leaf_indices(self.bins, *shape).astype(np.intp)
        return _sums_up_to_each_bin(
            self.bins, nodes, self.derivatives(), 1 << shape.shape[1], bins
        )

    def best_shape(self, depth: int, bins: int, l2: float) -> np.ndarray:
        """Grow a tree shape greedily by calling ``find_best_split`` at each level."""
        derivatives = self.derivatives()
        nodes = np.zeros(len(self.labels), np.intp)
        shape = np.array([[0] * depth, [NO_SPLIT] * depth])
        histograms = _sums_up_to_each_bin(self.bins, nodes, derivatives, 1, bins)
        for level in range(depth):
            if not (split := find_best_split(histograms, l2)):
                break
            feature, threshold = shape[:, level] = split
            if level + 1 < depth:
                # Histogram subtraction: scan only the smaller side and derive the other side from the parent.
                is_right = self.bins[feature] > threshold
                smaller_side = np.flatnonzero(
                    is_right
                    if 2 * np.count_nonzero(is_right) < len(is_right)
                    else ~is_right
                )
                child_arrays = (
                    values.take(smaller_side, axis=-1)
                    for values in (self.bins, nodes, derivatives)
                )
                child_histograms = _sums_up_to_each_bin(*child_arrays, 1 << level, bins)
                histograms = np.concatenate(
                    [histograms - child_histograms, child_histograms], axis=2
                )
                nodes[smaller_side] += 1 << level
        return shape

    def derivatives(self) -> np.ndarray:
        """Return the gradient and Hessian of each row's weighted log loss."""
        weights = np.array([_DIRECTION * self.class_weights, self.class_weights])
        return self._errors() * weights.take(self.labels, axis=1)

    def _errors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted probability of the wrong label and its Bernoulli variance."""
        errors = self.odds / (1 + self.odds)
        return errors, errors * (1 - errors)


class SparseSearch:
    """Sparse variant of ``Rows.best_shape`` for at most ``FEW_ROWS`` rows, storing only non-empty bins and nodes.

    A *cell* is a non-empty bin, indexed consecutively across all features.
    """

    def __init__(self, columns: np.ndarray, bins: int):
        global_bins = columns.T + np.arange(len(columns)) * bins
        is_occupied = np.bincount(global_bins.ravel()) > 0
        self._cells = (is_occupied.cumsum() - 1).take(global_bins)
        self._features, self._thresholds = np.divmod(np.flatnonzero(is_occupied), bins)
        self._lasts = np.flatnonzero(np.diff(self._features, append=len(columns)))

    def best_shape(self, rows: Rows, depth: int, l2: float) -> np.ndarray:
        """Choose the best split at each level. ``rows.bins`` must match the columns passed to the constructor."""
        derivatives = rows.derivatives()
        row_count = len(rows.labels)
        nodes = np.zeros(row_count, np.intp)
        shape = np.array([[0] * depth, [NO_SPLIT] * depth])
        histograms = np.empty((2, min(row_count, 1 << depth - 1), len(self._features)))
        totals = np.empty((*histograms.shape[:2], 1))
        node_count = 1
        histograms[:, :1], totals[:, :1] = self._sums(
            np.arange(row_count), nodes, derivatives, 1
        )
        for level in range(depth):
            gains = self._gains(histograms[:, :node_count], totals[:, :node_count], l2)
            if (best_gain := gains.max()) <= _MIN_GAIN:
                break
            best_cell = (gains >= best_gain - _MIN_GAIN).argmax()
            feature, threshold = shape[:, level] = int(self._features[best_cell]), int(
                self._thresholds[best_cell]
            )
            if level + 1 == depth:
                break
            # When both children are non-empty, the larger reuses the parent's index and the smaller gets a new one.
            branches = 2 * nodes + (rows.bins[feature] > threshold)
            branch_sizes = np.bincount(branches, minlength=2 * node_count)
            (parents,) = (branch_sizes[::2] * branch_sizes[1::2]).nonzero()
            child_by_branch = np.full(2 * node_count, -1)
            child_by_branch[
                2 * parents + (branch_sizes[1::2] < branch_sizes[::2])[parents]
            ] = np.arange(len(parents))
            child_ids = child_by_branch[branches]
            (moved_rows,), new_nodes = (child_ids >= 0).nonzero(), slice(
                node_count, node_count + len(parents)
            )
            histograms[:, new_nodes], totals[:, new_nodes] = self._sums(
                moved_rows, child_ids[moved_rows], derivatives, len(parents)
            )
            histograms[:, parents] -= histograms[:, new_nodes]
            totals[:, parents] -= totals[:, new_nodes]
            nodes[moved_rows], node_count = (
                child_ids[moved_rows] + node_count,
                new_nodes.stop,
            )
        return shape

    def _sums(
        self,
        row_indices: np.ndarray,
        nodes: np.ndarray,
        derivatives: np.ndarray,
        node_count: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected rows' cumulative histograms (by derivative, node and cell) and per-node totals."""
        cells = (
            self._cells.take(row_indices, axis=0)
            + (nodes * len(self._features))[:, None]
        ).ravel()
        sums = np.empty((node_count, len(self._features), 2))
        totals = np.empty((node_count, 1, 2))
        for i, values in enumerate(derivatives.take(row_indices, axis=1)):
            sums.reshape(-1, 2)[:, i] = np.bincount(
                cells, values.repeat(len(self._lasts)), sums.size // 2
            )
            totals[:, 0, i] = np.bincount(nodes, values, node_count)
        # Subtract the totals at each feature's last cell to reset the running sum. That cell is never a valid split.
        sums[:, self._lasts] -= totals
        # View gradient/Hessian pairs as complex numbers to accumulate both in a single cumsum.
        sums.view(complex).cumsum(axis=1, out=sums.view(complex))
        return sums.transpose(2, 0, 1), totals.transpose(2, 0, 1)

    def _gains(self, left: np.ndarray, totals: np.ndarray, l2: float) -> np.ndarray:
        right_gradients = totals[0] - left[0]
        scores = np.einsum("nc,nc->c", left[0], left[0] / (left[1] + l2))
        scores += np.einsum(
            "nc,nc->c", right_gradients, right_gradients / (totals[1] + l2 - left[1])
        )
        return scores - scores[self._lasts[0]]


def _sum_log_losses(odds: np.ndarray) -> float:
    """Sum ``log(1 + odds)``. Large inputs are multiplied in batches to take fewer logs, unless a product overflows."""
    if len(odds) > FEW_ROWS // 4:
        remainder = len(odds) % _FACTORS_PER_LOGARITHM
        with np.errstate(over="ignore"):
            products = (
                (1 + odds[remainder:]).reshape(_FACTORS_PER_LOGARITHM, -1).prod(axis=0)
            )
        if np.isfinite(total := np.log(products).sum()):
            return total + np.log1p(odds[:remainder]).sum()
    return np.log1p(odds).sum()


def _sums_up_to_each_bin(
    columns: np.ndarray,
    nodes: np.ndarray,
    derivatives: np.ndarray,
    node_count: int,
    bins: int,
) -> np.ndarray:
    """Build cumulative gradient and Hessian histograms, indexed by derivative, feature, node and bin."""
    batch_size = min(len(columns), 1 + _VALUES_PER_COUNT // (1 + len(nodes)))
    offsets = (np.arange(batch_size)[:, None] * node_count + nodes) * bins
    tiled_derivatives = np.tile(derivatives, batch_size)
    histograms = np.empty((2, len(columns), node_count, bins))
    for start in range(0, len(columns), batch_size):
        batch = slice(start, start + batch_size)
        flat_indices = (offsets[: len(columns) - start] + columns[batch]).ravel()
        for sums, values in zip(histograms[:, batch], tiled_derivatives, strict=True):
            sums[:] = np.bincount(
                flat_indices, values[: len(flat_indices)], sums.size
            ).reshape(sums.shape)
    return histograms.cumsum(axis=3, out=histograms)
