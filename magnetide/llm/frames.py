"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from magnetide.functions.columns import ColumnOrName, as_column
from magnetide.session import arrow_schema, materialize

# Limits a broadcast table of ids to about 50 MB.
MAX_BROADCAST_IDS = 1_000_000
# Limits a broadcast table of narrow rows to about 10 MB.
BROADCAST_ROWS = 100_000
ROWS_PER_SALT = 1 << 18
_SAMPLED_PER_SALT = 64
_HASH_RANGE = 1 << 40
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Columns = Sequence[object]
T = TypeVar("T")


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the session's Arrow batch size, unless it has been set explicitly.

    With long texts every batch reaches Spark's default of 64 MB, and both the executor and each of its Python
    workers then use several times that much off-heap memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns. Empty input batches are skipped."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=output_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns plain columns. The caller must bound the group size."""
    output_schema = arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(work(group)), schema=output_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames and process only the keys present in both."""
    output_schema = arrow_schema(schema)

    def process_cogroup(left_group, right_group):
        has_both_sides = left_group.num_rows and right_group.num_rows
        return (
            pa.table(list(work(left_group, right_group)), schema=output_schema)
            if has_both_sides
            else output_schema.empty_table()
        )

    # Re-alias the columns, since Spark rejects two sides that share any as an ambiguous self-join.
    left, right = (side.toDF(*side.columns).groupBy(*keys) for side in (left, right))
    return left.cogroup(right).applyInArrow(process_cogroup, schema)


def batch_by_size(
    items: Iterable[T], size: Callable[[T], float], target_size: float
) -> Iterator[list[T]]:
    """Group items into batches, yielding each once its total size reaches ``target_size``. The last may be smaller."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        if (total := total + size(item)) >= target_size:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of ids if it has at most ``MAX_BROADCAST_IDS`` rows."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def join_lookup(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join distinct rows with possibly skewed keys to a narrow, materialized lookup table with one row per key.

    A lookup table of at most ``BROADCAST_ROWS`` rows is broadcast. Otherwise the join is salted: each hot key's rows
    are spread over as many salts as needed, and its lookup row is replicated for each. The result is the same.
    """
    keys = list(keys)
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), keys, how)
    hot_keys = broadcast(_find_hot_keys(rows, keys))
    salt_count = coalesce("_salts", lit(1))
    salted_rows = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", salt_for_key(struct(*rows.columns), salt_count)
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode_salts(salt_count)
    )
    return (
        salted_rows.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate from a sample which keys need multiple ``_salts``. Any key past the limit has a tiny share of the rows."""
    sample = rows.select(*keys).sample(_SAMPLED_PER_SALT / ROWS_PER_SALT, seed=0)
    salt_counts = sample.groupBy(*keys).agg(
        num_salts(count("*"), _SAMPLED_PER_SALT).alias("_salts")
    )
    return materialize(
        salt_counts.filter("_salts > 1").orderBy(desc("_salts")).limit(BROADCAST_ROWS),
        "hot-keys",
    )


def sample_by_hash(df: DataFrame, key: str, size: int, rows: int) -> DataFrame:
    """Sample up to ``size`` rows with the smallest hashes of the unique ``key``. ``rows`` is the input row count."""
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    # Pre-filter so that the input to the final sort stays close to the sample size.
    return (
        df.filter(key_hash < (1.1 * size + 100) / max(rows, 1) * _HASH_RANGE)
        .orderBy(key_hash, key)
        .limit(size)
    )


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash of the columns and their null flags."""
    parts = [
        part for column in map(as_column, columns) for part in (column.isNull(), column)
    ]
    return struct(
        xxhash64(lit(0), *parts).alias("high"), xxhash64(lit(1), *parts).alias("low")
    )


def num_salts(group_size: Column, size_per_salt: int) -> Column:
    """Return the number of salts needed to split a group into buckets of at most about ``size_per_salt``."""
    return greatest(ceil(group_size / size_per_salt), lit(1)).cast("long")


def salt_for_key(key: ColumnOrName, salt_count: ColumnOrName) -> Column:
    """Hash ``key`` to a salt in ``[0, salt_count)``."""
    return pmod(xxhash64(key), as_column(salt_count))


def explode_salts(salt_count: ColumnOrName) -> Column:
    """Replicate a row once per salt in ``[0, salt_count)``."""
    return explode(sequence(lit(0).cast("long"), as_column(salt_count) - 1))
