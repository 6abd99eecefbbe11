"""Blocks of time, the unit in which series are spread over tasks.

A window over a whole series runs in one task, however long the series is. The operators in this
package partition by series *and* block, and pass between blocks only what is needed at their edges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit

from magnetide.functions.time import hour_number

# A block fits the 4,096 rows that a window keeps in memory.
BLOCK_HOURS = 4000


def block_number(hour: Column, block_hours: int) -> Column:
    """The block that the numbered hour falls in."""
    # Being visibly non-null, the block adds no filter to the branches of a plan that join on it,
    # so that they stay identical and share one shuffle.
    return coalesce(floor(hour / block_hours), lit(0))


def repartition_by_block(
    df: DataFrame, keys: Sequence[str], ts: str, block_hours: int
) -> DataFrame:
    """Shuffle by series and ``_block``, with ``ts`` replaced by its hour number ``_hour``."""
    hours = df.withColumn("_hour", hour_number(ts)).drop(ts)
    return hours.withColumn(
        "_block", block_number(col("_hour"), block_hours)
    ).repartition(*keys, "_block")
