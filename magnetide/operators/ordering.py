"""Running totals, row numbers and exact split points for data too large to sort in one task."""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from magnetide.functions.columns import preceding_window
from magnetide.session import create_local_dataframe, materialize, run_concurrently

MIN_BUCKET_ROWS = 500
_SAMPLES_PER_BUCKET = 100

# Each search pass counts rows in 2 ** 12 histogram bins, until the target row is among the first FEW_ROWS.
_RANGE_BITS = 12
FEW_ROWS = 1000


def with_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    *,
    bucket: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """For each column ``c``, add ``c_before`` (the sum over preceding rows) and ``c_total``, both per key.

    Rows are ordered by ascending ``bucket``, then by ``order``. Each bucket is summed independently,
    so only the bucket totals, one row each, are sorted together.
    """
    preceding_buckets = preceding_window(keys, bucket)
    all_buckets = Window.partitionBy(*keys)
    offsets = df.groupBy(*keys, bucket).agg(
        *(
            zeroifnull(F.sum(F.sum(name)).over(preceding_buckets)).alias(
                f"{name}_before"
            )
            for name in columns
        ),
        *(
            F.sum(F.sum(name)).over(all_buckets).alias(f"{name}_total")
            for name in columns
        ),
    )
    preceding_rows = preceding_window([*keys, bucket], *order)
    # Without the hint, Spark gets the size of df first and may broadcast it into the few tasks that hold the offsets.
    return df.join(offsets.hint("shuffle_hash"), [*keys, bucket]).withColumns(
        {
            f"{name}_before": col(f"{name}_before")
            + zeroifnull(F.sum(name).over(preceding_rows))
            for name in columns
        }
    )


class QuantileBuckets:
    """Approximately equal-frequency buckets of a numeric column, even when its distribution is skewed.

    As in range partitioning, the boundaries are quantiles of a sample. They only balance the work and never
    affect results. They are computed once, so every use sees the same buckets.

    Args:
        count: Number of buckets. Defaults to two per shuffle partition, or fewer for a small table. The sample
            size per bucket is fixed, so the amount of data collected does not grow with the table.
    """

    def __init__(self, df: DataFrame, column: str, count: int | None = None):
        rows = max(df.count(), 1)
        if count is None:
            shuffle_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            count = min(2 * shuffle_partitions, math.ceil(rows / MIN_BUCKET_ROWS))
        sample_df = df.sample(min(1.0, count * _SAMPLES_PER_BUCKET / rows), seed=0)
        boundaries = sample_df.approxQuantile(
            column, [i / count for i in range(count)], 0.25 / count
        )
        self._splits = sorted({float("-inf"), 0.0, *boundaries, float("inf")})
        self.column = column

    def __len__(self) -> int:
        return len(self._splits) - 1

    def assign(self, df: DataFrame, name: str) -> DataFrame:
        """Add the zero-based bucket index, in ascending value order, as column ``name``."""
        bucketed = Bucketizer(
            splits=self._splits, inputCol=self.column, outputCol=name
        ).transform(df)
        return bucketed.withColumn(name, coalesce(col(name).cast("int"), lit(0)))


def with_time_index(
    df: DataFrame, *, tiebreak: Sequence[str] = (), ts: str = "datetime"
) -> DataFrame:
    """Add a zero-based ``row_index``, ordered by time and ``tiebreak``, and the row count ``row_total``.

    The table is range-partitioned on the full sort key, so even a heavily skewed timestamp is spread across
    tasks. Rows are numbered within each partition, then offset by the sizes of the preceding partitions.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_number": monotonically_increasing_id(),
    }
    numbered = materialize(df.orderBy(ts, *tiebreak).withColumns(id_columns), "sorted")
    offsets, total = [], 0
    for partition_id, first_id, size in sorted(
        numbered.groupBy("_range").agg(F.min("_number"), F.count("*")).collect()
    ):
        offsets.append({"_range": partition_id, "_shift": total - first_id})
        total += size
    # Small enough to broadcast: one row per shuffle partition.
    offsets_df = broadcast(
        create_local_dataframe(df.sparkSession, offsets, "_range int, _shift bigint")
    )
    return numbered.join(offsets_df, "_range").select(
        *df.columns,
        expr("_number + _shift AS row_index"),
        lit(total).cast("long").alias("row_total"),
    )


class SplitPoint(NamedTuple):
    """A boundary in the sort order of ``with_time_index``.

    ``ahead`` is true for rows before the boundary, and ``time`` is the timestamp of the first row after it.
    """

    ahead: Column
    time: Column


def find_split_points(
    df: DataFrame,
    positions: Sequence[int],
    *,
    tiebreak: Sequence[str] = (),
    ts: str = "datetime",
) -> list[SplitPoint]:
    """Find the split points just before the rows at ``positions``, using counts instead of a full sort or shuffle.

    For a position past the last row, ``ahead`` is always true and ``time`` is null. The ``tiebreak``
    columns must be integers.
    """
    keys = df.select(unix_micros(ts).alias(ts), *tiebreak)

    def build_split_point(key: Row | None) -> SplitPoint:
        if key is None:
            return SplitPoint(lit(True), lit(None).cast("timestamp"))
        split_time = timestamp_micros(lit(key[ts]))
        is_before = lit(False)
        for name, value in reversed((key.asDict() | {ts: split_time}).items()):
            is_before = (col(name) < value) | ((col(name) == value) & is_before)
        return SplitPoint(is_before, split_time)

    searches = (
        partial(_find_row_at_position, keys, position) for position in positions
    )
    return [
        build_split_point(key) for key in run_concurrently(df.sparkSession, *searches)
    ]


def _find_row_at_position(rows: DataFrame, position: int) -> Row | None:
    """Find the row at ``position`` in sort order by narrowing each integer column's range with histograms."""
    for name in rows.columns:
        if position < FEW_ROWS:
            break
        low, high = rows.select(F.min(name), F.max(name)).first()
        while position >= FEW_ROWS and low != high:
            bin_id = shiftright(name, max(0, (high - low).bit_length() - _RANGE_BITS))
            for _, low, high, size in sorted(
                rows.groupBy(bin_id)
                .agg(F.min(name), F.max(name), F.count("*"))
                .collect()
            ):
                if position < size:
                    rows = rows.filter(col(name).between(low, high))
                    break
                position -= size
            else:
                return None
    return rows.orderBy(rows.columns).offset(position).first()
