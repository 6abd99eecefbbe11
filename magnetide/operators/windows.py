"""Bounded windows over hourly series: rolling aggregates, lags and leads.

A row near the edge of its block is copied into the neighbouring blocks that can see it, the windows
run within blocks, and the copies are dropped. Frames are measured in hours, not rows, so series may
have absent hours.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    expr,
    isnotnull,
    last,
    lead,
    lit,
    sequence,
    when,
)

from magnetide.functions.columns import quoted, cumulative_window
from magnetide.functions.time import hour_number
from magnetide.operators.blocks import block_number
from magnetide.operators.rows import union_all

# With borrowed hours and attached rows, a block usually fits the 4,096 rows that a window keeps in memory.
WINDOW_BLOCK_HOURS = 2000


class WindowFrame(NamedTuple):
    """A SQL ``aggregate`` over the hours ``start`` to ``end``, counted from the current one."""

    aggregate: str
    start: int
    end: int


class ForwardFilledTable(NamedTuple):
    """A table to attach whose values hold until they are replaced, for at most this many ``hours``."""

    table: DataFrame
    hours: int


def trailing_frame(function: str, column: str, hours: int) -> WindowFrame:
    """``function`` of ``column`` over the ``hours`` hours that end with the current one."""
    return WindowFrame(f"{function}({quoted(column)})", 1 - hours, 0)


def offset_frame(column: str, hours: int) -> WindowFrame:
    """``column`` exactly ``hours`` later, or earlier if negative; null if that hour has no row."""
    return WindowFrame(f"max({quoted(column)})", hours, hours)


def with_rolling_windows(
    df: DataFrame,
    *steps: Mapping[str, WindowFrame],
    attach: Sequence[DataFrame | ForwardFilledTable] = (),
    see_unmatched: bool = False,
    complete: bool = False,
    keys: Sequence[str] = (),
    ts: str = "datetime",
    block_hours: int = WINDOW_BLOCK_HOURS,
) -> DataFrame:
    """Add a column for each frame of each step, in one shuffle. A step can use the ones before it.

    Args:
        attach: Tables with at most one row per series and hour, left-joined to ``df`` before the
            first step. They travel in the same shuffle, which saves the ones that joins would need.
        see_unmatched: Let the frames also see attached hours for which ``df`` has no row.
        complete: The frames will see every hour exactly once, so they can count rows, which is faster.
    """
    hour, own = col("_hour"), col("_own")
    attached = [
        table if isinstance(table, ForwardFilledTable) else ForwardFilledTable(table, 1)
        for table in attach
    ]
    looks_ahead = sum(max(0, *(frame.end for frame in step.values())) for step in steps)
    looks_back = sum(
        max(0, *(-frame.start for frame in step.values())) for step in steps
    )
    looks_back += max((held.hours - 1 for held in attached), default=0)
    seen_from = sequence(
        block_number(hour - looks_ahead, block_hours),
        block_number(hour + looks_back, block_hours),
    )
    rows = (
        union_all(
            [df.withColumn("_own", lit(True)), *(held.table for held in attached)]
        )
        .withColumn("_hour", hour_number(ts))
        .withColumn("_block", explode(seen_from))
    )
    if attached:
        rows = _merge_attached_by_hour(rows, attached, keys, ts).filter(
            "_last_of_hour" if see_unmatched else "_own"
        )

    in_block = Window.partitionBy(*keys, "_block").orderBy("_hour")
    between = in_block.rowsBetween if complete else in_block.rangeBetween
    for step in steps:
        rows = rows.withColumns(
            {
                name: expr(sql).over(between(*hours))
                for name, (sql, *hours) in step.items()
            }
        )
    at_home = own & (col("_block") == block_number(hour, block_hours))
    return rows.filter(at_home).drop("_own", "_last_of_hour", "_hour", "_block")


def _merge_attached_by_hour(
    rows: DataFrame,
    attached: Sequence[ForwardFilledTable],
    keys: Sequence[str],
    ts: str,
) -> DataFrame:
    """Carry attached values on to the ``_last_of_hour`` row, which is the series' own if it has one."""
    block = [*keys, "_block"]
    order = ["_hour", asc_nulls_first("_own")]
    hour = col("_hour")
    so_far = cumulative_window(block, *order)
    gathered = {
        "_last_of_hour": ~lead(hour)
        .over(Window.partitionBy(block).orderBy(order))
        .eqNullSafe(hour)
    }
    for table, hours in attached:
        for name in table.drop(*keys, ts).columns:
            age = hour - last(when(isnotnull(name), hour), ignorenulls=True).over(
                so_far
            )
            gathered[name] = when(
                age < hours, last(name, ignorenulls=True).over(so_far)
            )
    return rows.withColumns(gathered)
