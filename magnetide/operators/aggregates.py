"""Aggregates whose partial results can be merged using the same aggregate function."""

from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from magnetide.functions.columns import ColumnOrName


class MergeableAggregate(NamedTuple):
    """The minimum, maximum or sum of ``source``."""

    function: Literal["min", "max", "sum"]
    source: ColumnOrName

    def of(self, column: ColumnOrName) -> Column:
        """Aggregate a column of source values or partial results."""
        return {"min": F.min, "max": F.max, "sum": F.sum}[self.function](column)

    def of_both(self, left: Column, right: Column) -> Column:
        """Merge two partial results row-wise; either may be null."""
        if self.function == "sum":
            return coalesce(left + right, left, right)
        return least(left, right) if self.function == "min" else greatest(left, right)
