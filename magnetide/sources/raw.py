"""Read the three raw sources as text: one row per line for the wind archive and CMEs, one per file for flares.

A source is either a Parquet table (its path ends in ``.parquet``) or raw text files. Files are partitioned into
one directory per series, named ``7`` or ``series_id=7``. A single file, or files directly under the source root,
belong to series 0. Files in any other directory are skipped with a warning.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from magnetide.operators.ordering import with_running_totals
from magnetide.session import create_local_dataframe, materialize
from magnetide.sources import schemas
from magnetide.sources.filesystem import Location
from magnetide.sources.tables import table_path

log = logging.getLogger(__name__)

DEFAULT_SERIES_ID = 0
# At this many file splits (32 TB of text), the broadcast table of offsets is about 60 MB.
_MAX_BROADCAST_SPLITS = 250_000


@dataclass(frozen=True)
class RawSources:
    """Paths to the raw sources. The wind archive is required; a missing catalog is treated as empty."""

    spark: SparkSession
    wind: str
    cmes: str
    flares: str

    @classmethod
    def in_folder(cls, spark: SparkSession, directory: str) -> "RawSources":
        """Locate ``wind_lines``, ``cme_lines`` and ``flare_files`` in a directory, preferring Parquet to text files."""

        def resolve_path(name: str) -> str:
            parquet_path = table_path(directory, name)
            return (
                parquet_path
                if Location(spark, parquet_path).exists()
                else parquet_path.removesuffix(".parquet")
            )

        return cls(
            spark,
            resolve_path("wind_lines"),
            resolve_path("cme_lines"),
            resolve_path("flare_files"),
        )

    def wind_lines(self) -> DataFrame:
        """Read the wind archive lines, raising ``FileNotFoundError`` if the archive is missing."""
        return read_lines(self.spark, self.wind)

    def cme_lines(self) -> DataFrame:
        """Read the CME catalog lines."""
        return read_lines(self.spark, self.cmes, missing_ok=True)

    def flare_files(self) -> DataFrame:
        """Read the flare files, one row per file."""
        return read_files(self.spark, self.flares, missing_ok=True)


def read_lines(
    spark: SparkSession, path: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read ``line_id``, ``series_id`` and ``line``.

    For text files, line IDs within a series are ordered by file path and then by position in the file,
    so corrections in a later file take precedence over an earlier file.
    """
    if not _check_path_exists(spark, path, missing_ok):
        return create_local_dataframe(spark, [], schemas.LINES)
    if _is_parquet_path(path):
        return spark.read.schema(schemas.LINES).parquet(path)

    _warn_about_misplaced_files(spark, path)
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        _series_id_from_path(spark, path),
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_start"),
        monotonically_increasing_id().alias("_row"),
        col("value").alias("line"),
    )
    # Spark recomputes file splits on each scan based on the available cores, so materialize to scan only once.
    lines = materialize(lines.dropna(subset="series_id"), "lines")
    splits = (
        lines.groupBy("series_id", "_file", "_start")
        .agg(F.count("*").alias("_lines"), F.min("_row").alias("_first_row"))
        .withColumn("_bucket", pmod("series_id", 4096))
    )
    split_totals = with_running_totals(
        splits, ["_lines"], bucket="_bucket", order=["series_id", "_file", "_start"]
    )
    offsets = materialize(
        split_totals.selectExpr(
            "_file", "_start", "_lines_before + 1 - _first_row AS _shift"
        ),
        "splits",
    )
    offsets = (
        broadcast(offsets) if offsets.count() <= _MAX_BROADCAST_SPLITS else offsets
    )
    return lines.join(offsets, ["_file", "_start"]).selectExpr(
        "_row + _shift AS line_id", "series_id", "line"
    )


def read_files(
    spark: SparkSession, path: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read ``file_id``, ``series_id``, ``file_name`` and ``csv_text``, skipping unreadable files.

    A text file's ID is a hash of its series ID and file name, so it is deterministic across runs.
    """
    if not _check_path_exists(spark, path, missing_ok):
        return create_local_dataframe(spark, [], schemas.FILES)
    if _is_parquet_path(path):
        return spark.read.schema(schemas.FILES).parquet(path)
    _warn_about_misplaced_files(spark, path)
    return (
        spark.read.option("ignoreCorruptFiles", True)
        .text(path, wholetext=True, recursiveFileLookup=True)
        .select(
            _series_id_from_path(spark, path),
            "_metadata.file_name",
            col("value").alias("csv_text"),
        )
        .dropna(subset="series_id")
        .select(xxhash64("series_id", "file_name").alias("file_id"), "*")
    )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _check_path_exists(spark: SparkSession, path: str, missing_ok: bool) -> bool:
    exists = Location(spark, path).exists()
    if not exists and not missing_ok:
        raise FileNotFoundError(f"No source at {path}")
    return exists


def _series_id_from_path(spark: SparkSession, root: str) -> Column:
    """Extract the series ID from each row's file path; null if the directory name is not a valid series ID."""
    series_dir_pattern = rf"\A[^/]*(?://[^/]*)?+(?:/[^/]+){{{Location(spark, root).depth()}}}/(?:series_id=)?([^/]+)/"
    series_dir = regexp_extract("_metadata.file_path", series_dir_pattern, 1)
    return (
        when(series_dir == "", DEFAULT_SERIES_ID)
        .otherwise(series_dir.try_cast("long"))
        .alias("series_id")
    )


def _warn_about_misplaced_files(spark: SparkSession, root: str) -> None:
    """Warn about files in directories with no valid series ID. Files are only listed, not opened."""
    files = spark.read.load(root, "binaryFile", recursiveFileLookup=True).select(
        "path", _series_id_from_path(spark, root)
    )
    count, example_path = (
        files.filter("series_id IS NULL").agg(F.count("*"), F.min("path")).first()
    )
    if count:
        log.warning(
            "Skipping %d file(s) in folders that name no series, such as %s",
            count,
            example_path,
        )
