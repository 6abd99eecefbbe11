"""Detect and fill gaps between the first and last timestamps of hourly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, raise_error, when

from magnetide.functions.time import hour_number, hour_start
from magnetide.operators.blocks import BLOCK_HOURS, repartition_by_block
from magnetide.operators.rows import repartition_for_parallelism


def fill_missing_hours(
    df: DataFrame,
    *,
    keys: Sequence[str] = (),
    ts: str = "datetime",
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Insert a row of nulls for each missing hour. Duplicate hours within a series raise an error."""
    hour = col("_hour")
    next_hour = col("_next_hour")
    duplicate_error = raise_error("A series has two rows for one hour.")
    end_hour = when(next_hour == hour, duplicate_error).otherwise(
        coalesce(next_hour - 1, hour)
    )
    value_columns = {
        name: when(col("_grid") == hour, col(name))
        for name in df.columns
        if name not in (*keys, ts)
    }
    return (
        _with_next_hour(df, keys, ts, block_hours)
        .withColumn("_last", end_hour)
        # Explode gaps in block-sized chunks to avoid building one large array for a long gap.
        .selectExpr("*", f"explode(sequence(_hour, _last, {block_hours})) AS _from")
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {block_hours - 1}, _last))) AS _grid",
        )
        .withColumns({ts: hour_start("_grid"), **value_columns})
        .select(df.columns)
    )


def build_hourly_grid(
    df: DataFrame,
    *,
    keys: Sequence[str] = (),
    ts: str = "datetime",
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Return the keys and timestamp for every hour in each series' time range. Only one row per block is shuffled."""
    bounds_df = df.groupBy(*keys).agg(
        hour_number(F.min(ts)).alias("_first"), hour_number(F.max(ts)).alias("_last")
    )
    blocks_df = bounds_df.selectExpr(
        "*", f"explode(sequence(_first, _last, {block_hours})) AS _from"
    )
    hour = expr(
        f"explode(sequence(_from, least(_from + {block_hours - 1}, _last))) AS _hour"
    )
    return (
        repartition_for_parallelism(blocks_df, *keys, "_from")
        .select(*keys, hour)
        .select(*keys, hour_start("_hour").alias(ts))
    )


def find_gaps(
    df: DataFrame,
    *,
    keys: Sequence[str] = (),
    ts: str = "datetime",
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Return one row per gap in each series, with ``gap_start``, ``gap_end`` and ``missing_hours``."""
    gap_start = col("_hour") + 1
    gap_end = col("_next_hour") - 1
    hours_df = _with_next_hour(df.select(*keys, ts).distinct(), keys, ts, block_hours)
    return hours_df.filter(gap_start <= gap_end).select(
        *keys,
        hour_start(gap_start).alias("gap_start"),
        hour_start(gap_end).alias("gap_end"),
        (gap_end - gap_start + 1).alias("missing_hours"),
    )


def _with_next_hour(
    df: DataFrame, keys: Sequence[str], ts: str, block_hours: int
) -> DataFrame:
    """Add ``_next_hour`` using a per-block window. Only each block's first and last rows are shuffled again."""
    block_window = Window.partitionBy(*keys, "_block").orderBy("_hour")
    prev_hour = lag("_hour").over(block_window)
    next_hour = lead("_hour").over(block_window)
    partitioned_df = repartition_by_block(df, keys, ts, block_hours).withColumns(
        {"_next_hour": next_hour, "_at_edge": prev_hour.isNull() | next_hour.isNull()}
    )
    next_boundary_hour = lead("_hour").over(Window.partitionBy(*keys).orderBy("_hour"))
    boundaries_df = partitioned_df.filter("_at_edge").withColumn(
        "_next_hour", coalesce("_next_hour", next_boundary_hour)
    )
    return partitioned_df.filter("NOT _at_edge").union(boundaries_df)
