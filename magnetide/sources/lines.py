"""Parsers for the two line-based sources: the hourly wind archive and the CME catalog.

The ``parse_*`` functions assign each line a ``status``: ``kept``, ``rejected`` with a ``reason``, or ``ignored``
for blank lines and comments. The ``build_typed_*`` functions return only valid lines. All support batch and
streaming DataFrames, and none fail on malformed lines.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    substring_index,
    when,
)

from magnetide.domain import FIRST_TIME, LAST_TIME
from magnetide.functions.solar import halo_flag
from magnetide.functions.text import has_fields, split_leading_fields, unsigned_number
from magnetide.functions.time import from_date_time, from_year_doy_hour
from magnetide.operators.fields import Field, select_positional
from magnetide.operators.rows import filter_time_range, computed_once

# Positions of the timestamp fields and the measurement fields in an archive line.
WIND_TIME_LAYOUT = {
    "year": Field(0, r"\d+"),
    "doy": Field(1, r"\d+"),
    "hour": Field(2, r"\d+"),
}
WIND_LAYOUT = {
    "b_mag": Field(8),
    "bx_gse": Field(9),
    "by_gse": Field(10),
    "bz_gse": Field(11),
    "proton_temp": Field(23),
    "proton_density": Field(24),
    "flow_speed": Field(25),
    "flow_pressure": Field(28),
    "plasma_beta": Field(32),
    "alfven_mach": Field(33),
    "e_field": Field(37),
    "kp_code": Field(38, r"\d\d?"),
}
CME_MIN_FIELDS = 6

_ID_COLUMNS = ("line_id", "series_id")


def build_typed_wind(
    lines: DataFrame, layout: Mapping[str, Field] = WIND_LAYOUT
) -> DataFrame:
    """Return the IDs, timestamp and values of valid archive lines. Pass a smaller ``layout`` to parse fewer fields.

    Fill values are preserved, and non-numeric values become null.
    """
    return filter_time_range(
        _extract_wind_values(lines, layout, _ID_COLUMNS), FIRST_TIME, LAST_TIME
    )


def parse_wind_lines(
    lines: DataFrame, layout: Mapping[str, Field] = WIND_LAYOUT
) -> DataFrame:
    """Parse every archive line into the columns of ``build_typed_wind`` plus its validation status."""
    too_short = ~has_fields(substring_index("line", "#", 1), len(WIND_TIME_LAYOUT))
    parse_error = when(
        isnull("datetime"), when(too_short, "too_short").otherwise("bad_time")
    )
    return _with_validation_status(
        _extract_wind_values(lines, layout, (*_ID_COLUMNS, "line")),
        list(layout),
        parse_error,
    )


def build_typed_cmes(lines: DataFrame) -> DataFrame:
    """Return the IDs, launch time, speed and halo flag of valid catalog lines."""
    return select_valid_rows(parse_cme_lines(lines))


def parse_cme_lines(lines: DataFrame) -> DataFrame:
    """Parse every catalog line into the columns of ``build_typed_cmes`` plus its validation status."""
    date, time, position_angle, _width, speed, remainder = (
        get("_fields", index) for index in range(CME_MIN_FIELDS)
    )
    columns = {
        "_complete": coalesce(remainder, lit("")) != "",
        "datetime": from_date_time(date, time),
        "cme_speed": unsigned_number(speed),
        "cme_halo": halo_flag(position_angle),
    }
    typed = lines.withColumn(
        "_fields", split_leading_fields("line", CME_MIN_FIELDS - 1)
    ).withColumns(columns)
    parse_error = (
        when(~col("_complete"), "too_short")
        .when(isnull("datetime"), "bad_time")
        .when(isnull("cme_speed"), "bad_speed")
    )
    return _with_validation_status(
        computed_once(typed, *columns), ["cme_speed", "cme_halo"], parse_error
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the IDs and typed values of lines that passed validation."""
    return parsed.filter("status = 'kept'").drop("status", "reason", "line")


def select_rejected_rows(parsed: DataFrame, source: str) -> DataFrame:
    """Return rejected lines for quarantine, each with its raw text and first applicable rejection reason."""
    return parsed.filter("status = 'rejected'").select(
        lit(source).alias("source"), *_ID_COLUMNS, "reason", "line"
    )


def select_storable_rows(parsed: DataFrame) -> DataFrame:
    """Drop ignored lines and retain the raw text only for rejected ones.

    Partitioning the result by ``status`` stores the typed table and its quarantine in a single write.
    """
    return parsed.filter("status != 'ignored'").withColumn(
        "line", expr("if(status = 'rejected', line, NULL)")
    )


def _extract_wind_values(
    lines: DataFrame, layout: Mapping[str, Field], passthrough_cols: Sequence[str]
) -> DataFrame:
    timestamp = from_year_doy_hour(
        *(col(part).try_cast("int") for part in WIND_TIME_LAYOUT)
    )
    value_cols = (
        col(name).cast("int") if name == "kp_code" else name for name in layout
    )
    extracted = select_positional(
        lines, "line", {**WIND_TIME_LAYOUT, **layout}, keep=passthrough_cols
    )
    return extracted.select(
        *passthrough_cols, timestamp.alias("datetime"), *value_cols
    ).transform(computed_once, "datetime")


def _with_validation_status(
    df: DataFrame, value_cols: Sequence[str], parse_error: Column
) -> DataFrame:
    reason = parse_error.when(
        ~col("datetime").between(FIRST_TIME, LAST_TIME), "out_of_range"
    )
    blank_or_comment = col("line").rlike(r"\A\s*+(?:#|\z)")
    status = (
        when(reason.isNull(), "kept")
        .when(blank_or_comment, "ignored")
        .otherwise("rejected")
    )
    return df.select(
        *_ID_COLUMNS,
        "datetime",
        *value_cols,
        reason.alias("reason"),
        "line",
        status.alias("status")
    )
