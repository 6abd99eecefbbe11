"""General-purpose column and window helpers."""

from collections.abc import Iterable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name for use in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to the bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def preceding_window(
    partition_by: Iterable[str], *order_by: ColumnOrName
) -> WindowSpec:
    """Return a window over all rows in the partition before the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def cumulative_window(
    partition_by: Iterable[str], *order_by: ColumnOrName
) -> WindowSpec:
    """Return a window over all rows in the partition up to and including the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
