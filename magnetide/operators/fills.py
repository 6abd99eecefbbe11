"""Impute missing values in hourly time series.

Each block of a series is aggregated to its first and last non-missing values. Windows over these aggregates
find the nearest values outside each block, so blocks can be filled independently. This gives exact results
for gaps of any length, and no task needs more than one block of a series at a time.

The final step uses NumPy. Interpolating with window functions needs four frames per column, which
takes more than twice as long for a dozen columns.
"""

from collections.abc import Iterable, Mapping, Sequence
from enum import Enum, auto
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    last,
    lit,
    posexplode,
    row_number,
    zeroifnull,
)

from magnetide.functions.columns import quoted, preceding_window
from magnetide.functions.time import hour_start
from magnetide.operators.blocks import BLOCK_HOURS, repartition_by_block

_NEIGHBOUR_COLUMNS = ("before_at", "before_value", "after_at", "after_value")


class FillStrategy(Enum):
    """Strategy for imputing a column's missing values."""

    FORWARD = auto()
    """Forward fill with the last known value."""
    BACKWARD = auto()
    """Backward fill with the next known value."""
    CARRY = auto()
    """Forward fill, then backward fill any leading missing values."""
    LINEAR = auto()
    """Interpolate linearly, using the nearest known value for leading and trailing gaps."""


def fill_series(
    df: DataFrame,
    strategies: Mapping[str, FillStrategy],
    *,
    keys: Sequence[str] = (),
    ts: str = "datetime",
    by_position: bool = False,
    absent_hours: Literal["omit", "blank", "fill"] = "omit",
    age: str | None = None,
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Return the keys, the timestamp and the columns in ``strategies``, imputed and cast to double.

    Args:
        df: Input with at most one row per series and hour.
        by_position: Interpolate by row position instead of elapsed time.
        absent_hours: How to handle missing hours between a series' first and last rows: skip them
            (``omit``), insert null rows (``blank``), or insert and impute them (``fill``).
        age: Name of an optional output column with the hours since the last input row (0 for input rows).
    """
    if by_position and absent_hours == "fill":
        raise ValueError(
            "Absent hours have no row position, so they can only be filled by time."
        )

    def fill_block(rows: pa.Table, neighbour_table: pa.Table) -> pa.Table:
        rows, neighbour_table = rows.sort_by("_hour"), neighbour_table.sort_by("slot")
        (*_, next_block_start), *neighbours = np.column_stack(
            [neighbour_table[name].to_numpy() for name in _NEIGHBOUR_COLUMNS]
        )
        hours = rows["_hour"].to_numpy()
        end_hour = (
            hours[-1] + 1 if np.isnan(next_block_start) else int(next_block_start)
        )
        grid = hours if absent_hours == "omit" else np.arange(hours[0], end_hour)
        last_row_indices = np.searchsorted(hours, grid, "right") - 1
        ages = grid - hours[last_row_indices]
        positions, target_positions = (
            (np.arange(len(hours)), last_row_indices) if by_position else (hours, grid)
        )
        null_mask = (ages > 0) & (absent_hours == "blank")

        output = {key: pa.repeat(rows[key][0], len(grid)) for key in keys} | {
            "_hour": grid,
            "_age": ages,
        }
        for (name, strategy), (prev_pos, prev_value, next_pos, next_value) in zip(
            strategies.items(), neighbours, strict=True
        ):
            source_positions = np.concatenate([[prev_pos], positions, [next_pos]])
            imputed = _impute_values(
                strategy,
                target_positions,
                source_positions,
                np.concatenate([[prev_value], rows[name].to_numpy(), [next_value]]),
            )
            output[name] = pa.array(imputed, mask=np.isnan(imputed) | null_mask)
        return pa.table(output)

    block_keys = [*keys, "_block"]
    partitioned_df = repartition_by_block(
        df.select(*keys, ts, *strategies), keys, ts, block_hours
    )
    neighbours_df = _find_cross_block_neighbours(
        partitioned_df, ["_hour", *strategies], keys, by_position
    )
    dtypes = (
        dict(df.select(*keys).dtypes)
        | {"_hour": "bigint", "_age": "bigint"}
        | dict.fromkeys(strategies, "double")
    )
    schema = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in dtypes.items())
    filled_df = (
        partitioned_df.groupBy(block_keys)
        .cogroup(neighbours_df.groupBy(block_keys))
        .applyInArrow(fill_block, schema)
    )
    return filled_df.select(
        *keys,
        hour_start("_hour").alias(ts),
        *strategies,
        *([col("_age").alias(age)] if age else []),
    )


def forward_fill(df: DataFrame, columns: Iterable[str], **options) -> DataFrame:
    """Forward fill missing values with no limit on gap length. Accepts ``fill_series`` options."""
    return fill_series(df, dict.fromkeys(columns, FillStrategy.FORWARD), **options)


def backward_fill(df: DataFrame, columns: Iterable[str], **options) -> DataFrame:
    """Backward fill missing values. Accepts ``fill_series`` options."""
    return fill_series(df, dict.fromkeys(columns, FillStrategy.BACKWARD), **options)


def interpolate(df: DataFrame, columns: Iterable[str], **options) -> DataFrame:
    """Interpolate linearly; leading and trailing gaps use the nearest value. Accepts ``fill_series`` options."""
    return fill_series(df, dict.fromkeys(columns, FillStrategy.LINEAR), **options)


def _find_cross_block_neighbours(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], by_position: bool
) -> DataFrame:
    """For each block and column index (``slot``), find the series' nearest known values before and after the block.

    Positions are hour numbers, or row offsets from the block's first row when ``by_position`` is set.
    """
    block_keys = [*keys, "_block"]
    window_keys = [*keys, "slot"]
    position = (
        row_number().over(Window.partitionBy(block_keys).orderBy("_hour")) - 1
        if by_position
        else col("_hour")
    )

    def build_boundary_expr(name: str) -> str:
        valid_pos = f"if({name} IS NULL OR isnan({name}), NULL, _at)"
        return (
            f"struct(count(*) AS rows, min({valid_pos}) AS first_at, double(min_by({name}, {valid_pos})) AS first_value,"
            f" max({valid_pos}) AS last_at, double(max_by({name}, {valid_pos})) AS last_value)"
        )

    boundaries_df = (
        df.withColumn("_at", position)
        .groupBy(*block_keys)
        .agg(
            expr(
                f"array({', '.join(build_boundary_expr(quoted(name)) for name in columns)}) AS ends"
            )
        )
        .select(*block_keys, posexplode("ends").alias("slot", "end"))
        .select(*block_keys, "slot", "end.*")
    )
    prev_window = preceding_window(window_keys, "_block")
    next_window = preceding_window(window_keys, desc("_block"))
    offset = col("origin")
    return boundaries_df.withColumn(
        "origin", zeroifnull(F.sum("rows").over(prev_window)) if by_position else lit(0)
    ).select(
        # Re-alias the keys to avoid ambiguous column references when cogrouping with the source DataFrame.
        *(col(name).alias(name) for name in block_keys),
        "slot",
        (
            last(offset + col("last_at"), ignorenulls=True).over(prev_window) - offset
        ).alias("before_at"),
        last("last_value", ignorenulls=True).over(prev_window).alias("before_value"),
        (
            last(offset + col("first_at"), ignorenulls=True).over(next_window) - offset
        ).alias("after_at"),
        last("first_value", ignorenulls=True).over(next_window).alias("after_value"),
    )


def _impute_values(
    strategy: FillStrategy,
    target_positions: np.ndarray,
    source_positions: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Impute values at ``target_positions``. ``source_positions`` must be ascending; NaN marks a missing value."""
    is_valid = ~np.isnan(values)
    source_positions = source_positions[is_valid]
    values = values[is_valid]
    if not len(source_positions):
        return np.full(len(target_positions), np.nan)
    if strategy is FillStrategy.LINEAR:
        return np.interp(target_positions, source_positions, values)
    if strategy is FillStrategy.BACKWARD:
        return np.append(values, np.nan)[
            np.searchsorted(source_positions, target_positions)
        ]
    leading_value = values[0] if strategy is FillStrategy.CARRY else np.nan
    return np.append(leading_value, values)[
        np.searchsorted(source_positions, target_positions, "right")
    ]
