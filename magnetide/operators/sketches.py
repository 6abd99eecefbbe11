"""Weighted quantile sketches that approximate large distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    inline_outer,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

# Each key is salted so that its sketches are merged in up to this many tasks instead of one.
MERGE_TASKS = 64
# Number of consecutive input partitions assigned to each merge task, in round-robin order.
PARTITIONS_PER_ROUND = 64


def build_quantile_sketch(
    df: DataFrame,
    columns: Sequence[str],
    *,
    keys: Sequence[str] = (),
    points: int = 500,
) -> DataFrame:
    """Summarize each key's ``columns``, in one pass, as ``measure``, ``value``, ``weight`` and ``mass``.

    Sketch values come from the data, so ties are preserved. Their weighted CDF is within
    ``0.75 / points`` of the true CDF at every point. Weights add up to the number of non-null
    values, and masses add up to their sum.
    """
    percentiles = expr(
        f"array({', '.join(f'{(step + 0.5) / points!r}D' for step in range(points))})"
    )

    def build_column_sketch(name: str) -> Column:
        value = col(name).cast("double")
        return struct(
            lit(name).alias("measure"),
            percentile_approx(value, percentiles, 4 * points).alias("_values"),
            (count(value) / points).alias("weight"),
            (F.sum(value) / points).alias("mass"),
        )

    return (
        df.withColumn(
            "_task", floor(spark_partition_id() / PARTITIONS_PER_ROUND) % MERGE_TASKS
        )
        .groupBy(*keys, "_task")
        .agg(array(*map(build_column_sketch, columns)).alias("_sketches"))
        .select(*keys, inline_outer("_sketches"))
        .select(*keys, "measure", explode("_values").alias("value"), "weight", "mass")
    )
