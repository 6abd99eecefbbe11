"""Readers for the Parquet input tables, each a ``NAME.parquet`` file or directory under one input directory."""

from pyspark.sql import DataFrame, SparkSession

from magnetide.sources.filesystem import Location
from magnetide.sources.schemas import INPUTS

# Split a large backlog into micro-batches so that an interruption loses at most one batch of work.
BYTES_PER_BATCH = 256 << 30


def table_path(directory: str, name: str) -> str:
    """Return the path to the named table."""
    return f"{str(directory).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(table_path(directory, name))


def stream_table(
    spark: SparkSession,
    directory: str,
    name: str,
    *,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream an input table's files as they arrive. Each micro-batch reads at least one file, regardless of size."""
    path = table_path(directory, name)
    if Location(spark, path).is_file():
        # The file source treats a plain path as a directory, but a glob pattern can match a single file.
        path = table_path(directory, f"{{{name}}}")
    reader = spark.readStream.schema(INPUTS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default Spark ignores files over a week older than the newest one, which could skip a copied backfill.
    return reader.option("maxFileAge", "36500d").parquet(path)
