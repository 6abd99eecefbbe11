"""Validation of embedding tables and conversion of their vectors to matrices."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, exists, forall, lit, struct, when

from magnetide.llm.arrays import flatten
from magnetide.llm.frames import sample_by_hash
from magnetide.session import materialize


class VectorTable(NamedTuple):
    """Materialized ``rows`` (``id``, ``label``, ``vector``), with ``count`` valid vectors of length ``dimension``."""

    rows: DataFrame
    dimension: int
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, id_column: str, vector: str, label: str | None = None
    ) -> "VectorTable":
        """Build a table from ``df``, dropping null ids and deduplicating by id (keeping the minimum row).

        A vector is invalid if it is null or all zeros, contains a null or non-finite value, or does not have the
        most common dimension.
        """
        values = (
            col(vector)
            if dict(df.dtypes)[vector] == "array<float>"
            else col(vector).cast("array<double>")
        )
        is_finite = forall(
            values, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
        )
        row = struct(
            (col(label) if label else lit(None)).cast("string").alias("label"),
            when(is_finite & exists(values, lambda value: value != 0), values).alias(
                "vector"
            ),
        )
        vectors_df = df.select(
            col(id_column).cast("long").alias("id"), row.alias("row")
        ).dropna(subset="id")
        # Checking for duplicates shuffles only the ids, and usually avoids shuffling the vectors.
        if not vectors_df.groupBy("id").count().filter("count > 1").isEmpty():
            vectors_df = vectors_df.groupBy("id").agg(F.min("row").alias("row"))
        vectors_df = materialize(vectors_df.select("id", "row.*"), "vectors")
        dimension_counts_df = (
            vectors_df.dropna(subset="vector")
            .groupBy(F.size("vector").alias("dimension"))
            .count()
        )
        return cls(
            vectors_df,
            *(dimension_counts_df.orderBy(desc("count"), "dimension").first() or (0, 0))
        )

    def is_usable(self) -> Column:
        """Return a predicate that is true for rows with a valid vector."""
        return col("vector").isNotNull() & (F.size("vector") == self.dimension)

    def usable(self) -> DataFrame:
        """Return the rows with a valid vector."""
        return self.rows.filter(self.is_usable())

    def sample(self, size: int) -> DataFrame:
        """Sample at most ``size`` valid rows by id hash."""
        return sample_by_hash(self.usable(), "id", size, self.count)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return flatten(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
