"""Row-level operators: filtering, masking, selecting the latest record and unioning DataFrames."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from magnetide.functions.columns import ColumnOrName, quoted


def filter_time_range(
    df: DataFrame, start: datetime, end: datetime, *, ts: str = "datetime"
) -> DataFrame:
    """Keep the rows with a timestamp between ``start`` and ``end``, inclusive."""
    return df.filter(col(ts).between(start, end))


def mask_above(
    df: DataFrame, limits: Mapping[str, float], *, absolute: Collection[str] = ()
) -> DataFrame:
    """Replace NaN, infinities and values above each column's limit with null.

    Values equal to the limit are kept. Columns listed in ``absolute`` are compared by absolute value.
    """

    def build_mask_sql(name: str, limit: float) -> str:
        value = quoted(name)
        lower_bound_check = (
            f">= {-limit!r}D" if name in absolute else "> double('-inf')"
        )
        return (
            f"if({value} <= {limit!r}D AND {value} {lower_bound_check}, {value}, NULL)"
        )

    return df.withColumns(
        {name: expr(build_mask_sql(name, limit)) for name, limit in limits.items()}
    )


def fill_constant(df: DataFrame, columns: Iterable[str], value: int = 0) -> DataFrame:
    """Replace nulls in numeric ``columns`` with ``value``, keeping their types."""
    return df.fillna(value, list(columns))


def get_latest_records(
    df: DataFrame,
    *,
    keys: Sequence[str] = (),
    order: Sequence[str] = ("datetime",),
    count: str | None = None,
) -> DataFrame:
    """Return the latest record for each key, ranked by ``order``. Supports batch and streaming DataFrames.

    This uses an aggregation, so skewed keys are partially aggregated before the shuffle.

    Args:
        count: Name of an optional output column holding the number of input rows per key.
    """
    fields = [name for name in dict.fromkeys([*order, *df.columns]) if name not in keys]
    count_columns = [count] if count else []
    latest = df.groupBy(*keys).agg(
        F.max(struct(*fields)).alias("_row"), *map(F.count("*").alias, count_columns)
    )
    if not keys:
        latest = latest.filter("_row IS NOT NULL")
    return latest.select(*keys, *count_columns, "_row.*").select(
        *df.columns, *count_columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_parallelism(
    df: DataFrame, *partition_columns: ColumnOrName, tasks_per_core: int = 1
) -> DataFrame:
    """Repartition before compute-heavy work, using an explicit partition count that AQE will not coalesce."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, tasks_per_core * spark.sparkContext.defaultParallelism),
        *partition_columns,
    )


def computed_once(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent predicate pushdown on ``columns`` past the projection that computes them.

    Catalyst pushes a filter down by inlining the expressions it references. For a column parsed from
    text, this prunes nothing and repeats the parsing for every reference. Filters on a generator's output
    cannot be pushed down, so the columns are passed through a generator that yields exactly one row.
    """
    other_columns = [quoted(name) for name in df.columns if name not in columns]
    generated = df.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(map(quoted, columns))})))"
    )
    return generated.selectExpr(*map(quoted, df.columns))
