"""Reader for externally produced master tables in CSV format, with arbitrary feature columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace, trim, when

from magnetide.domain import SERIES_HOUR_KEY, TARGETS
from magnetide.functions.columns import quoted
from magnetide.sources.filesystem import Location
from magnetide.sources.raw import DEFAULT_SERIES_ID


def read_master_csv(
    spark: SparkSession, path: str, required: tuple[str, ...] = ()
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, and lowercase the column names.

    ``datetime`` and the ``required`` columns must be present. Timestamps without a time zone are treated as UTC, and
    if ``series_id`` is missing, all rows belong to the default series. All other columns are numeric. Empty fields
    become null; an unparseable field or a mismatched header fails the job that reads it.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"No master CSV at {path}")
    raw = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    raw = raw.toDF(*(name.strip().lower() for name in raw.columns))
    if missing_cols := [
        name for name in ("datetime", *required) if name not in raw.columns
    ]:
        raise ValueError(
            f"The master CSV at {path} has no column {' or '.join(missing_cols)}."
        )

    typed_cols = {name: col(quoted(name)).cast("double") for name in raw.columns}
    typed_cols |= {
        name: typed_cols[name].cast("int")
        for name in TARGETS.values()
        if name in typed_cols
    }
    timestamp = trim("datetime")
    timestamp = when(timestamp.contains(":"), timestamp).otherwise(
        concat(timestamp, lit(" 00:00"))
    )
    timestamp = regexp_replace(timestamp, r"([T ]\d\d?:\d\d)(?![:\d])", "$1:00")
    typed_cols["datetime"] = regexp_replace(timestamp, r"([T ][\d:.]+)\z", "$1Z").cast(
        "timestamp"
    )
    series_id = (
        col("series_id").cast("decimal(19)")
        if "series_id" in typed_cols
        else lit(DEFAULT_SERIES_ID)
    )
    typed_cols["series_id"] = series_id.cast("long")
    return raw.select(*(column.alias(name) for name, column in typed_cols.items()))


def get_feature_names(master: DataFrame) -> list[str]:
    """Return all column names except the key columns, Kp and the targets."""
    return [
        name
        for name in master.columns
        if name not in (*SERIES_HOUR_KEY, "kp", *TARGETS.values())
    ]
