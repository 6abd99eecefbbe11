"""Connected components of intervals that overtake each other, computed without enumerating the pairs.

Sort the intervals by start, then end. If one overtakes another, every interval between the two
overtakes the first or is overtaken by the second. Groups are therefore contiguous in that order,
and a new group starts exactly where no overtaking pair spans the boundary between two consecutive
intervals. Running minima and maxima detect this, so no self-join or iteration is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    unix_micros,
    when,
)

from magnetide.functions.columns import preceding_window, cumulative_window
from magnetide.functions.time import HOUR_MICROS
from magnetide.operators.ordering import with_running_totals
from magnetide.session import materialize

# Period offsets for replicating an interval, named for where the copy comes from relative to the target period.
_FROM_NEXT, _OWN, _FROM_PREVIOUS = -1, 0, 1


def with_overtaking_groups(
    intervals: DataFrame,
    start: str,
    end: str,
    *,
    id_column: str,
    within_hours: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``group_id`` (the minimum ID), ``group_size`` and ``group_first_end`` to every interval.

    Two intervals are linked if one starts strictly later, by at most ``within_hours``, and ends
    strictly earlier. A group is a connected component of these links. Both bounds must be non-null.
    """
    deduplicated = intervals.groupBy(*keys, start, end).agg(
        count("*").alias("_size"), F.min(id_column).alias("_id")
    )
    numbered = materialize(
        _number_groups_within_periods(deduplicated, start, end, within_hours, keys),
        "overtaking",
    )

    segment_keys = [*keys, "_period", "_piece"]
    segments = numbered.groupBy(segment_keys).agg(
        count("*").alias("_distinct"),
        F.sum("_size").alias("_size"),
        F.min("_id").alias("_id"),
        F.min(end).alias("_end"),
        (col("_piece") > 0).cast("int").alias("_opens"),
    )
    # A group has at most one segment per period, so this window stays small even for a very large group.
    group_window = Window.partitionBy(*keys, col("_opens_before") + col("_opens"))
    totals = with_running_totals(
        segments, ["_opens"], keys=keys, bucket="_period", order=["_piece"]
    ).select(
        *segment_keys,
        (F.sum("_distinct").over(group_window) > 1).alias("_linked"),
        F.min("_id").over(group_window).alias("_id"),
        F.sum("_size").over(group_window).alias("_size"),
        F.min("_end").over(group_window).alias("group_first_end"),
    )
    # Duplicate intervals are not linked to each other, so they share a group only through another interval.
    return intervals.join(
        numbered.drop("_id", "_size").join(totals, segment_keys), [*keys, start, end]
    ).select(
        *intervals.columns,
        when(col("_linked"), col("_id")).otherwise(col(id_column)).alias("group_id"),
        when(col("_linked"), col("_size")).otherwise(1).alias("group_size"),
        "group_first_end",
    )


def _number_groups_within_periods(
    deduplicated: DataFrame,
    start: str,
    end: str,
    within_hours: int,
    keys: Sequence[str],
) -> DataFrame:
    """Add ``_period`` and ``_piece``, the running count of groups started in that period.

    Each period is ``within_hours`` long. Every interval is replicated to both adjacent periods at the
    same offset. It is then within range of exactly the intervals that sort after it in the previous
    period, and those that sort before it in the next period.
    """

    def end_for(origin: int) -> Column:
        return when(col("_origin") == origin, col(end))

    period_micros = within_hours * HOUR_MICROS
    period_keys = [*keys, "_period"]
    order = ["_offset", "_origin", end]
    preceding_rows = preceding_window(period_keys, *order)
    remaining_rows = cumulative_window(period_keys, *map(desc, order))
    overtaking_flags = {
        "_overtaken_later": F.min(end_for(_FROM_NEXT)).over(preceding_rows) < col(end),
        "_overtakes_earlier": F.max(end_for(_FROM_PREVIOUS)).over(remaining_rows)
        > col(end),
        "_spanned_within": F.max(end_for(_OWN)).over(preceding_rows)
        > F.min(end_for(_OWN)).over(remaining_rows),
    }
    continues_group = (
        col("_spanned_within")
        | bool_or("_overtakes_earlier").over(remaining_rows)
        | bool_or("_overtaken_later").over(preceding_rows)
    )
    return (
        deduplicated.withColumn("_start", unix_micros(start))
        .withColumn("_offset", pmod("_start", period_micros))
        .withColumn("_origin", explode(lit([_FROM_NEXT, _OWN, _FROM_PREVIOUS])))
        .withColumn(
            "_period", expr(f"(_start - _offset) DIV {period_micros} + _origin")
        )
        .withColumns(overtaking_flags)
        .filter(col("_origin") == _OWN)
        .withColumn("_begins", when(continues_group, 0).otherwise(1))
        .select(
            *deduplicated.columns,
            "_period",
            F.sum("_begins")
            .over(cumulative_window(period_keys, *order))
            .alias("_piece"),
        )
    )
