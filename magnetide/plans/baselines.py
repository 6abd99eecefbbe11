"""Naive baseline forecasts that a trained model should outperform."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from magnetide.domain import SOLAR_ROTATION_HOURS, TARGETS
from magnetide.functions.solar import is_storm
from magnetide.operators.rows import fill_constant
from magnetide.plans.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    precision_and_recall,
)
from magnetide.plans.readings import horizon_labels
from magnetide.session import create_local_dataframe

RECURRENCE_HORIZONS = (
    SOLAR_ROTATION_HOURS - 24,
    SOLAR_ROTATION_HOURS,
    SOLAR_ROTATION_HOURS + 24,
)


def evaluate_persistence_baseline(split_df: DataFrame) -> DataFrame:
    """Evaluate the persistence forecast (a storm now predicts a storm later) on the test set at each horizon."""
    return _compute_baseline_confusion_counts(
        split_df.filter("split = 'test'"), list(TARGETS)
    )


def evaluate_recurrence_baseline(
    readings: DataFrame, horizons: Sequence[int] = RECURRENCE_HORIZONS
) -> DataFrame:
    """Evaluate how well a storm predicts another about one solar rotation later, when its source faces Earth again.

    Only pairs of hours that both have an observed Kp are counted.
    """
    return _compute_baseline_confusion_counts(
        horizon_labels(readings.dropna(subset="kp"), horizons), horizons
    )


def _compute_baseline_confusion_counts(
    labelled_df: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute confusion counts, precision and recall per horizon, using the current storm state as the prediction."""

    def build_target_struct(hours: int) -> Column:
        return struct(
            lit(hours).alias("horizon_hours"), col(f"target_{hours}h").alias("label")
        )

    targets = labelled_df.select(
        "kp", inline(array(*map(build_target_struct, horizons)))
    )
    counts = targets.groupBy("horizon_hours").agg(*confusion_counts(is_storm()))
    horizons_df = create_local_dataframe(
        labelled_df.sparkSession,
        [{"horizon_hours": hours} for hours in horizons],
        "horizon_hours int",
    )
    return fill_constant(
        horizons_df.join(counts, "horizon_hours", "left"), CONFUSION_COLUMNS
    ).withColumns(precision_and_recall())
