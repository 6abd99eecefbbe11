"""Construction, scoring and serialization of boosted tree ensembles."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from magnetide.domain import ALERT_THRESHOLD
from magnetide.functions.columns import quoted
from magnetide.models.trees import (
    NO_SPLIT,
    as_matrix,
    leaf_indices,
    newton_steps,
    sigmoid,
)

log = logging.getLogger(__name__)

ROUNDS_PER_LOG_LINE = 100
# Rows are assigned to blocks at random, so much smaller blocks could end up empty.
_MIN_SPLIT_ROWS = 100

# A saved model is one row of plain values, so loading it executes no code and any tool can read it.
MODEL_SCHEMA = (
    "features array<string>, settings string, constant double, threshold double,"
    " split_features array<int>, split_thresholds array<double>, leaf_values array<double>,"
    " leaf_cover array<double>, losses array<double>"
)


@dataclass(frozen=True)
class BoostingSettings:
    """Settings for class-balanced log-loss boosting, which stops after ``patience`` rounds with no better holdout loss.

    Attributes:
        bins: Number of quantile bins per feature, computed over all training rows.
        split_rows: Limit on the rows used to choose one tree's splits. Training rows are randomly partitioned into
            the fewest samples of roughly this size or less, and successive trees use successive samples. 0 uses all
            rows, which costs one Spark job per level of every tree instead of one per 16 trees. Bins, class weights,
            leaf values, losses and early stopping always use all rows.
    """

    max_rounds: int = 500
    learning_rate: float = 0.05
    depth: int = 6
    l2: float = 3.0
    patience: int = 50
    seed: int = 42
    bins: int = 64
    split_rows: int = 20_000

    def __post_init__(self):
        if not (1 <= self.depth <= 16 and 2 <= self.bins <= NO_SPLIT):
            raise ValueError(
                f"Need a depth of 1 to 16 and 2 to {NO_SPLIT} bins, not {self}."
            )
        if min(self.max_rounds, self.patience, self.learning_rate, self.l2) <= 0:
            raise ValueError(
                f"The rounds, patience, learning rate and L2 penalty must be positive, not {self}."
            )
        if self.split_rows and self.split_rows < _MIN_SPLIT_ROWS:
            raise ValueError(
                f"Splits need at least {_MIN_SPLIT_ROWS} rows, or 0 for all, not {self.split_rows}."
            )


DEFAULT_SETTINGS = BoostingSettings()


@dataclass(frozen=True)
class TreeModel:
    """An ensemble of oblivious trees, one per array row, whose leaf values sum to the log-odds of a storm.

    Attributes:
        leaf_cover: Sum of the training rows' Hessians in each leaf.
        losses: Mean training and holdout loss after each round, including rounds after the best one.
        constant: Probability predicted for every row if the training data had fewer than two classes.
        threshold: Alert threshold associated with the model.
    """

    features: tuple[str, ...]
    settings: BoostingSettings
    split_features: np.ndarray
    split_thresholds: np.ndarray
    leaf_values: np.ndarray
    leaf_cover: np.ndarray
    losses: np.ndarray
    constant: float | None = None
    threshold: float = ALERT_THRESHOLD

    @classmethod
    def of_one_class(
        cls, features: Sequence[str], settings: BoostingSettings, storms: int
    ) -> "TreeModel":
        """Create a constant model for single-class training data (all storms or none)."""
        empty = np.empty((0, 0))
        return cls(
            tuple(features),
            settings,
            empty.astype(int),
            *[empty] * 4,
            constant=float(storms > 0),
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> "TreeModel":
        """Load a model from a ``MODEL_SCHEMA`` table; raise ``ValueError`` unless it has exactly one complete row."""
        if len(table) != 1 or any(
            column.null_count for column in table.drop_columns("constant").columns
        ):
            raise ValueError("The table does not hold exactly one complete model.")
        settings = BoostingSettings(**json.loads(table["settings"][0].as_py()))

        def read_matrix(name: str, width: int) -> np.ndarray:
            return table[name][0].values.to_numpy().reshape(-1, width)

        return cls(
            tuple(table["features"][0].as_py()),
            settings,
            read_matrix("split_features", settings.depth),
            read_matrix("split_thresholds", settings.depth),
            read_matrix("leaf_values", 2**settings.depth),
            read_matrix("leaf_cover", 2**settings.depth),
            read_matrix("losses", 2),
            table["constant"][0].as_py(),
            table["threshold"][0].as_py(),
        )

    def to_record(self) -> dict:
        """Serialize the model to a record matching ``MODEL_SCHEMA``."""
        record = {
            name: value.ravel() if isinstance(value, np.ndarray) else value
            for name, value in vars(self).items()
        }
        return record | {
            "features": list(self.features),
            "settings": json.dumps(asdict(self.settings)),
        }

    @property
    def best_round(self) -> int:
        """The number of trees in the final model."""
        return len(self.leaf_values)

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Predict storm probabilities from a matrix with one row per feature."""
        if self.constant is not None:
            return np.full(columns.shape[1], self.constant)
        log_odds = np.zeros(columns.shape[1])
        for *splits, values in zip(
            self.split_features, self.split_thresholds, self.leaf_values, strict=True
        ):
            log_odds += values.take(leaf_indices(columns, *splits))
        return sigmoid(log_odds)

    def probability(self, df: DataFrame) -> Column:
        """Return a column with the storm probability of each row of ``df``, computed in Arrow batches."""

        @arrow_udf("double")
        def storm_probability(*columns: pa.Array) -> pa.Array:
            return pa.array(self.predict(as_matrix(columns)))

        return storm_probability(*self.inputs(df))

    def score(self, df: DataFrame, output_column: str = "prob") -> DataFrame:
        """Add a storm probability column to ``df``."""
        return df.withColumn(output_column, self.probability(df))

    def inputs(self, df: DataFrame) -> list[str]:
        """Return the quoted feature column names; raise ``ValueError`` if any are missing from ``df``."""
        if missing := [name for name in self.features if name not in df.columns]:
            raise ValueError(
                f"The model needs features that the table lacks: {', '.join(missing)}"
            )
        return list(map(quoted, self.features))


@dataclass
class EnsembleBuilder:
    """Accumulates one model's trees and losses during training and tracks early stopping."""

    features: Sequence[str]
    settings: BoostingSettings
    edges: np.ndarray
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    losses: list[tuple[float, float]] = field(default_factory=list)
    best_round: int = 0

    @property
    def last_round(self) -> int:
        """The round after which training stops, unless the holdout loss improves first."""
        return min(self.settings.max_rounds, self.best_round + self.settings.patience)

    @property
    def finished(self) -> bool:
        """Whether training has reached ``max_rounds`` or stopped early."""
        return len(self.losses) >= self.last_round

    def add_tree(self, splits: np.ndarray, leaf_sums: np.ndarray) -> np.ndarray:
        """Add a tree fitted to the per-leaf gradient and Hessian sums, and return its leaf values."""
        values = newton_steps(leaf_sums, self.settings.learning_rate, self.settings.l2)
        self.trees.append((splits, values, leaf_sums[1]))
        return values

    def add_losses(self, train_loss: float, holdout_loss: float) -> None:
        """Record the next round's mean losses, unless training has already finished."""
        if self.finished:
            return
        self.losses.append((train_loss, holdout_loss))
        if self.best_round == 0 or holdout_loss < self.losses[self.best_round - 1][1]:
            self.best_round = len(self.losses)
        if len(self.losses) % ROUNDS_PER_LOG_LINE == 0:
            log.info(
                "Boosting round %d: train loss %.5f, holdout loss %.5f.",
                len(self.losses),
                *self.losses[-1],
            )

    def best_model(self) -> TreeModel:
        """Return the model as of the earliest round with the lowest holdout loss."""
        splits, values, cover = (
            np.array(part) for part in zip(*self.trees[: self.best_round], strict=True)
        )
        split_features = splits[:, 0]
        thresholds = self.edges[splits[:, 0], splits[:, 1]]
        return TreeModel(
            tuple(self.features),
            self.settings,
            split_features,
            thresholds,
            values,
            cover,
            np.array(self.losses),
        )
