"""Exact isotonic regression on binary outcomes, fitted for many keys in parallel.

The pool adjacent violators algorithm (PAVA) gives the same fit in any merge order, so each score bucket
is pooled independently and adjacent buckets are then merged in a tree reduction. The remaining pools have
distinct rates, and ``n`` outcomes allow only about ``n ** (2/3)`` of those, so the upper levels stay small.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    floor,
    last,
    sequence,
)

from magnetide.functions.columns import cumulative_window
from magnetide.operators.ordering import QuantileBuckets

# Number of score ranges merged per group at each level of the tree reduction.
FAN_IN = 64


def fit_isotonic_rates(
    points: DataFrame,
    buckets: QuantileBuckets,
    *,
    hits: str,
    trials: str,
    keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``rate``: the non-decreasing function of the score that best fits ``hits / trials``.

    Args:
        points: One row per key and score.
        buckets: Quantile buckets of the score column.
    """
    score, bucket = buckets.column, col("_bucket")
    points = buckets.assign(points, "_bucket")
    pools = points.select(
        *keys,
        score,
        bucket,
        bucket.alias("_last_bucket"),
        col(hits).alias("_hits"),
        col(trials).alias("_trials")
    )
    buckets_per_group = 1
    while buckets_per_group < len(buckets) * FAN_IN:
        grouped = pools.groupBy(
            *keys, floor(bucket / buckets_per_group).alias("_together")
        )
        pools = grouped.applyInArrow(
            lambda group: _pool_adjacent_violators(group, score), pools.schema
        )
        buckets_per_group *= FAN_IN

    # Emit a marker row at each pool's lowest score in every bucket it spans, then forward-fill the rate.
    markers = pools.select(
        *keys,
        score,
        explode(sequence(bucket, "_last_bucket")).alias("_bucket"),
        expr("_hits / _trials AS _rate")
    )
    fill_window = cumulative_window([*keys, "_bucket"], score, asc_nulls_last("_rate"))
    return (
        points.unionByName(markers, allowMissingColumns=True)
        .withColumn("rate", last("_rate", ignorenulls=True).over(fill_window))
        .filter("_rate IS NULL")
        .drop("_rate", "_bucket")
    )


def _pool_adjacent_violators(group: pa.Table, score: str) -> pa.Table:
    """Run PAVA on a group's points or pools, returning one row per merged pool at its lowest score."""
    group = group.sort_by(score)
    start_indices = _find_pool_starts(
        group["_hits"].to_numpy(), group["_trials"].to_numpy()
    )
    pools = group.take(start_indices)
    for name, ufunc in (
        ("_last_bucket", np.maximum),
        ("_hits", np.add),
        ("_trials", np.add),
    ):
        merged = pa.array(
            ufunc.reduceat(group[name].to_numpy(), start_indices), group[name].type
        )
        pools = pools.set_column(pools.column_names.index(name), name, merged)
    return pools


def _find_pool_starts(hits: np.ndarray, trials: np.ndarray) -> list[int]:
    """Return the start index of each pool.

    A pool can only start where the rate increases, so the loop checks only those indices.
    """
    candidates = np.flatnonzero(np.diff(hits / trials, prepend=-1.0) > 0)
    segments = np.column_stack(
        [
            candidates,
            np.add.reduceat(hits, candidates),
            np.add.reduceat(trials, candidates),
        ]
    )
    pools: list[tuple[int, int, int]] = []
    for start, pool_hits, pool_trials in segments.tolist():
        while pools and pools[-1][1] * pool_trials >= pool_hits * pools[-1][2]:
            start, prev_hits, prev_trials = pools.pop()
            pool_hits = pool_hits + prev_hits
            pool_trials = pool_trials + prev_trials
        pools.append((start, pool_hits, pool_trials))
    return [start for start, _, _ in pools]
