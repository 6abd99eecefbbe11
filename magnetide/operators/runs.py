"""Aggregation of consecutive hours into runs (gaps and islands)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from magnetide.functions.columns import as_column, cumulative_window
from magnetide.functions.time import hour_number, hour_start
from magnetide.operators.aggregates import MergeableAggregate
from magnetide.operators.blocks import BLOCK_HOURS, block_number


def aggregate_consecutive_hours(
    df: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    *,
    keys: Sequence[str] = (),
    ts: str = "datetime",
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Return ``first_hour``, ``last_hour``, ``hours`` and ``aggregates`` for each run of consecutive hours.

    Runs are first found within blocks. Only segments that touch a block boundary, at most two per block,
    are then merged per series, so a run can span an entire series.

    Args:
        df: At most one row per series and hour.
    """
    first = col("_first")
    last = col("_last")
    block_keys = [*keys, "_block"]
    length = last - first + 1

    def merge_adjacent(segments: DataFrame) -> DataFrame:
        # The last hour minus the cumulative hour count is constant within a run.
        run_id = last - F.sum(length).over(cumulative_window(block_keys, first))
        agg_exprs = (
            aggregate.of(name).alias(name) for name, aggregate in aggregates.items()
        )
        return (
            segments.withColumn("_run", run_id)
            .groupBy(*block_keys, "_run")
            .agg(F.min(first).alias("_first"), F.max(last).alias("_last"), *agg_exprs)
        )

    hour = hour_number(ts)
    hourly_df = df.select(
        *keys,
        block_number(hour, block_hours).alias("_block"),
        hour.alias("_first"),
        hour.alias("_last"),
        *(
            as_column(aggregate.source).alias(name)
            for name, aggregate in aggregates.items()
        ),
    )
    inside_block = (first % block_hours != 0) & ((last + 1) % block_hours != 0)
    segments = merge_adjacent(hourly_df).withColumn(
        "_block", when(inside_block, col("_block"))
    )
    return merge_adjacent(segments).select(
        *keys,
        hour_start(first).alias("first_hour"),
        hour_start(last).alias("last_hour"),
        length.alias("hours"),
        *aggregates,
    )
