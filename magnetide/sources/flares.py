"""Parse flares from the yearly CSV files and from their upstream event catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    explode_outer,
    get,
    isnotnull,
    lit,
    nullif,
    size,
    when,
    year,
)

from magnetide.domain import FIRST_TIME, LAST_TIME
from magnetide.functions import csv_text
from magnetide.functions.solar import class_to_flux
from magnetide.functions.time import from_iso, utc_date
from magnetide.operators.rows import filter_time_range, computed_once


def parse_flare_records(files: DataFrame) -> DataFrame:
    """Return one row per CSV record, with its file's ``status``. A file with no records yields a single
    placeholder row where ``is_record`` is false.

    The status is ``ignored`` if the name does not match ``flares_*.csv``, ``empty`` if there is no header,
    ``malformed`` for an unclosed quote or an overlong record, and ``read`` otherwise. Only ``read`` files
    yield records. Columns are resolved by name, so their order may vary between files. Each file is
    parsed within its input partition, so no text is shuffled.
    """
    status = (
        when(~_is_flare_file(), "ignored")
        .when(csv_text.has_no_records("_text"), "empty")
        .when(csv_text.is_well_formed("_text", size("_header")), "read")
        .otherwise("malformed")
    )
    files_with_status = (
        files.withColumn("_text", csv_text.strip_byte_order_mark("csv_text"))
        .withColumn("_header", csv_text.header_names("_text"))
        .withColumns(
            {
                "status": status,
                "_time_at": array_position("_header", "event_starttime").cast("int")
                - 1,
                "_class_at": array_position("_header", "fl_goeschcls").cast("int") - 1,
            }
        )
        .transform(computed_once, "status", "_time_at", "_class_at")
    )
    records = when(col("status") == "read", csv_text.data_records("_text"))
    return (
        files_with_status.select("*", explode_outer(records).alias("_record"))
        .withColumn("_fields", csv_text.split_raw_fields("_record"))
        .select(
            "file_id",
            "series_id",
            "file_name",
            "status",
            isnotnull("_record").alias("is_record"),
            csv_text.field_value(get("_fields", "_time_at")).alias("_time"),
            csv_text.field_value(get("_fields", "_class_at")).alias("flare_class"),
        )
        .withColumns(
            {
                "datetime": from_iso("_time"),
                "flare_energy": class_to_flux("flare_class"),
            }
        )
        .transform(computed_once, "datetime")
        .drop("_time")
    )


def build_typed_flares(files: DataFrame) -> DataFrame:
    """Build the typed flare table from records that start in the supported time range. Duplicates are retained."""
    flares = filter_time_range(
        parse_flare_records(files.filter(_is_flare_file())), FIRST_TIME, LAST_TIME
    )
    return flares.select(
        "file_id", "series_id", "datetime", "flare_class", "flare_energy"
    )


def with_time_and_flux(events: DataFrame) -> DataFrame:
    """Add ``datetime``, ``flare_class`` (null if empty) and ``flare_energy`` to catalog events."""
    return events.withColumns(
        {
            "datetime": from_iso("event_starttime"),
            "flare_class": nullif("fl_goeschcls", lit("")),
            "flare_energy": class_to_flux("fl_goeschcls"),
        }
    )


def select_events(
    events: DataFrame,
    first_year: int = FIRST_TIME.year,
    last_year: int = LAST_TIME.year,
    *,
    event_type: str = "FL",
    observatory: str = "GOES",
) -> DataFrame:
    """Filter events by type, observatory and year range, adding the start ``year``. Supports batch and streaming."""
    filtered = events.filter(
        (col("event_type") == event_type) & (col("observatory") == observatory)
    )
    parsed = computed_once(with_time_and_flux(filtered), "datetime").withColumn(
        "year", year(utc_date("datetime"))
    )
    return parsed.filter(col("year").between(first_year, last_year))


def _is_flare_file() -> Column:
    return col("file_name").startswith("flares_") & col("file_name").endswith(".csv")
