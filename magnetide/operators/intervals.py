"""Range joins between timestamps and intervals, without materializing the matching pairs.

The cost of a naive range join is the product of the two sides' densities. These operators aggregate
the intervals on a fixed grid before any shuffle, so their cost scales with the number of rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    min_by,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from magnetide.functions.columns import as_column, quoted, cumulative_window
from magnetide.functions.time import (
    ceil_hour_number,
    hour_number,
    hour_start,
    hours_between,
)
from magnetide.operators.aggregates import MergeableAggregate

HOURS_PER_DAY = 24


def filter_valid_intervals(
    df: DataFrame, start: str, end: str, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and both interval bounds, dropping rows where either bound is null."""
    return df.select(*keep, start, end).dropna(subset=[start, end])


def compute_time_until_end(
    intervals: DataFrame,
    start: str,
    end: str,
    *,
    below: float,
    name: str,
    keys: Sequence[str] = (),
    ts: str = "datetime",
) -> DataFrame:
    """For each whole hour, compute the hours until the earliest end of any open interval ``[start, end)``.

    Only hours with a value less than ``below`` are returned. Supports batch and streaming DataFrames.
    """
    hourly_ends = _find_earliest_ends(intervals, start, end, below, keys, ts)
    return hourly_ends.select(*keys, ts, hours_between(ts, "_end").alias(name)).filter(
        col(name) < below
    )


def find_earliest_end_changes(
    intervals: DataFrame,
    start: str,
    end: str,
    *,
    within_hours: int,
    keys: Sequence[str] = (),
    ts: str = "datetime",
) -> DataFrame:
    """Return the earliest ``end`` of any open interval, only at midnight and at hours where it changes.

    This is a sparse form of ``compute_time_until_end``. For other hours, the previous row applies
    unless its end has passed.
    """
    changed = ~col("_end").eqNullSafe(get("_ends", col("_at") - 1))
    hourly_ends = _find_earliest_ends(intervals, start, end, within_hours, keys, ts)
    return hourly_ends.filter(isnotnull("_end") & changed).select(
        *keys, ts, col("_end").alias(end)
    )


def match_nearest_interval_end(
    hourly_df: DataFrame,
    intervals: DataFrame,
    start: str,
    end: str,
    *,
    within_hours: int,
    carry: Sequence[str],
    keys: Sequence[str] = (),
    ts: str = "datetime",
) -> DataFrame:
    """Match each distinct whole hour to the interval that starts before it and ends nearest to it.

    Returns the keys, the hour, ``candidate_count`` (candidates ending within ``within_hours``), and the
    matched interval's ``carry`` columns and ``end``. Ties are broken by the smallest ``carry``. Intervals
    that are candidates for the same hours are pre-aggregated to their earliest and latest end, because
    one of those two is nearest to any whole hour. This bounds the join fan-out per hour.
    """
    candidate_range = {
        "_first": greatest(
            hour_number(start) + 1, ceil_hour_number(end) - within_hours
        ),
        "_last": hour_number(end) + within_hours,
    }
    interval = struct(*carry, end)
    end_micros = unix_micros(end)
    candidate_groups = (
        filter_valid_intervals(intervals, start, end, keep=[*keys, *carry])
        .withColumns(candidate_range)
        .groupBy(*keys, *candidate_range)
        .agg(
            count("*").alias("_count"),
            min_by(interval, struct(end_micros, *carry)).alias("_earliest"),
            min_by(interval, struct(-end_micros, *carry)).alias("_latest"),
        )
    )
    hour = hour_number(ts)
    in_range = hour.between(col("_first"), col("_last"))
    nearest = when(hour <= col("_last") - within_hours, col("_earliest")).otherwise(
        col("_latest")
    )
    distance = F.abs(unix_micros(nearest[end]) - unix_micros(ts))
    return (
        hourly_df.select(*keys, ts, floor(hour / HOURS_PER_DAY).alias("_day"))
        .join(_explode_by_day(candidate_groups), [*keys, "_day"], "left")
        .groupBy(*keys, "_day", ts)
        .agg(
            F.sum(when(in_range, col("_count")).otherwise(0)).alias("candidate_count"),
            min_by(nearest, when(in_range, struct(distance, nearest))).alias("_chosen"),
        )
        .select(*keys, ts, "candidate_count", "_chosen.*")
    )


def aggregate_preceding_events(
    probes: DataFrame,
    events: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    *,
    seconds: int,
    keys: Sequence[str] = (),
    ts: str = "datetime",
) -> DataFrame:
    """Add aggregates of the events in the inclusive window ``[ts - seconds, ts]`` to each probe row.

    Time is split into buckets as long as the window. An event counts from the second it enters the
    window to the end of that bucket, and from the start of the next bucket to the second it exits.
    Two running aggregates then cover every probe, over at most one row per second in each bucket.

    Args:
        probes: Rows with whole-second timestamps. Events may have sub-second precision.
        aggregates: Aggregates to compute over ``events``. Each is null for a probe with no matching events.
    """

    def get_bucket(second: Column) -> Column:
        return floor(second / seconds)

    second = col("_second")
    is_exit = col("_leaving") == 1
    entry_sec = unix_seconds(timestamp_micros(unix_micros(ts) + 999_999))
    exit_sec = unix_seconds(ts) + seconds
    boundaries = events.select(
        *keys,
        (get_bucket(exit_sec) > get_bucket(entry_sec)).alias("_reaches_next_bucket"),
        posexplode(array(entry_sec, exit_sec)).alias("_leaving", "_second"),
        *(
            as_column(aggregate.source).alias(name)
            for name, aggregate in aggregates.items()
        ),
    ).filter(~is_exit | col("_reaches_next_bucket"))
    keyed_probes = probes.withColumn("_second", unix_seconds(ts))

    asc_window, desc_window = (
        cumulative_window([*keys, "_bucket"], order)
        for order in (second, second.desc())
    )
    per_second_aggs, window_aggs = [], []
    for name, aggregate in aggregates.items():
        per_second_aggs.append(
            aggregate.of(when(~is_exit, col(name))).alias(f"{name}_entering")
        )
        per_second_aggs.append(
            aggregate.of(when(is_exit, col(name))).alias(f"{name}_leaving")
        )
        entry_agg = aggregate.of(f"{name}_entering").over(asc_window)
        exit_agg = aggregate.of(f"{name}_leaving").over(desc_window)
        window_aggs.append(aggregate.of_both(entry_agg, exit_agg).alias(name))

    probe_results = (
        boundaries.unionByName(
            keyed_probes.select(*keys, second), allowMissingColumns=True
        )
        .groupBy(*keys, second)
        .agg(bool_or(is_exit.isNull()).alias("_probed"), *per_second_aggs)
        .withColumn("_bucket", get_bucket(second))
        .select(*keys, second, "_probed", *window_aggs)
        .filter("_probed")
    )
    return keyed_probes.join(probe_results, [*keys, "_second"], "left").select(
        *probes.columns, *aggregates
    )


def _find_earliest_ends(
    intervals: DataFrame,
    start: str,
    end: str,
    within_hours: float,
    keys: Sequence[str],
    ts: str,
) -> DataFrame:
    """For each hour of day ``_at``, find the earliest ``_end`` of any open interval, up to ``within_hours`` ahead.

    Intervals are exploded by day, and a single aggregation computes the ``_ends`` for all hours of each day.
    """
    last = ceil_hour_number(end) - 1
    first = greatest(ceil_hour_number(start), last - (math.ceil(within_hours) - 1))
    midnight = col("_day") * HOURS_PER_DAY
    earliest_ends = (
        expr(f"min(if({hour} BETWEEN _from AND _to, {quoted(end)}, NULL))")
        for hour in range(HOURS_PER_DAY)
    )
    return (
        _explode_by_day(
            filter_valid_intervals(intervals, start, end, keep=keys).withColumns(
                {"_first": first, "_last": last}
            )
        )
        .withColumns(
            {"_from": col("_first") - midnight, "_to": col("_last") - midnight}
        )
        .groupBy(*keys, "_day")
        .agg(array(*earliest_ends).alias("_ends"))
        .select("*", posexplode("_ends").alias("_at", "_end"))
        .withColumn(ts, hour_start(midnight + col("_at")))
    )


def _explode_by_day(intervals: DataFrame) -> DataFrame:
    """Explode each row into one row per ``_day`` that overlaps the hours ``_first`` to ``_last``."""
    first_day, last_day = (
        floor(col(name) / HOURS_PER_DAY) for name in ("_first", "_last")
    )
    return intervals.withColumn("_day", explode(sequence(first_day, last_day)))
