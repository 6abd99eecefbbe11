"""Rules that derive published risk levels, alerts and per-horizon forecasts from a storm probability."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from magnetide.domain import (
    ALERT_THRESHOLD,
    GRID_EDGES,
    GRID_LEVELS,
    HORIZON_OFFSETS,
    MITIGATION_THRESHOLD,
    RISK_EDGES,
    RISK_LEVELS,
)
from magnetide.functions.columns import ColumnOrName, as_column, clip


def bucketize(value: ColumnOrName, edges: Sequence[float], labels: Sequence) -> Column:
    """Map ``value`` to a bucket label using ascending ``edges``. Lower bounds are inclusive; nulls are preserved."""
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}."
        )
    value = as_column(value)
    result = when(value >= edges[-1], labels[-1])
    for edge, label in zip(edges, labels[:-1], strict=True):
        result = result.when(value < edge, label)
    return result


def risk_level(prob: ColumnOrName) -> Column:
    """Map a storm probability to its public risk level."""
    return bucketize(prob, RISK_EDGES, RISK_LEVELS)


def grid_level(prob: ColumnOrName) -> Column:
    """Map a storm probability to the expected level of geomagnetically induced current in a power grid."""
    return bucketize(prob, GRID_EDGES, GRID_LEVELS)


def needs_mitigation(prob: ColumnOrName) -> Column:
    """Return whether the probability exceeds the mitigation threshold, or false if it is null."""
    return coalesce(as_column(prob) > MITIGATION_THRESHOLD, lit(False))


def is_auto_mitigation(mode: ColumnOrName) -> Column:
    """Return whether a site's mode is exactly ``auto``, using a null-safe comparison."""
    return as_column(mode).eqNullSafe("auto")


def should_alert(
    prob: ColumnOrName = "prob", threshold: Column | float | None = ALERT_THRESHOLD
) -> Column:
    """Return whether the probability is at or above the threshold, or null if there is no threshold."""
    return as_column(prob) >= lit(threshold)


def probability_column(hours: int) -> str:
    """Return the output column name for a horizon's probability."""
    return f"kp_probability_{hours}h"


def horizon_probabilities(
    prob: ColumnOrName, offsets: Mapping[int, float] = HORIZON_OFFSETS
) -> dict[str, Column]:
    """Add each horizon's offset to the probability, clip to [0, 1] and round to four decimal places."""
    prob = as_column(prob)
    return {
        probability_column(hours): F.round(clip(prob + offset, 0.0, 1.0), 4)
        for hours, offset in offsets.items()
    }
