"""Resampling of irregular events to hourly aggregates."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame

from magnetide.functions.time import ceil_hour, floor_hour


def resample(
    events: DataFrame,
    aggregates: Mapping[str, Column],
    *,
    keys: Sequence[str] = (),
    ts: str = "datetime",
    label: Literal["start", "end"] = "start",
) -> DataFrame:
    """Aggregate batch or streaming events by hour. Hours without events are omitted.

    With ``label="start"``, the row for 10:00 covers ``[10:00, 11:00)``. With ``label="end"``,
    it covers ``(09:00, 10:00]``, so it includes no data from after 10:00.
    """
    hour = floor_hour(ts) if label == "start" else ceil_hour(ts)
    return events.groupBy(*keys, hour.alias(ts)).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def attach_rollup(
    series: DataFrame,
    rollup: DataFrame,
    *,
    keys: Sequence[str] = (),
    ts: str = "datetime",
) -> DataFrame:
    """Left-join hourly values to a series. The join key includes the hour, so a long series does not cause skew."""
    # Force a sort-merge join: a rollup grows with the series and can be far larger than Spark's size
    # estimate, which is based on the source text.
    return series.join(rollup.hint("merge"), [*keys, ts], "left")
