from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import array, col

from magnetide.functions import csv_text, risk, solar, text, time
from magnetide.operators.fields import Field, select_positional
from tests.support import at, make_df, collect_sorted_rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to rows of the given types and collects the results in order."""

    def apply(column_fn, types: str, inputs) -> list:
        names = [f"c{index}" for index in range(len(types.split()))]
        schema = ", ".join(map(" ".join, zip(names, types.split(), strict=True)))
        df = make_df(
            spark, schema, [row if isinstance(row, tuple) else (row,) for row in inputs]
        )
        return df.select(column_fn(*map(col, names))).toArrow().column(0).to_pylist()

    return apply


def test_positional_fields_accept_only_plain_finite_numbers(spark):
    valid = {"1": 1, "-2.": -2, "+.5": 0.5, "1e-2": 0.01, "7#8": 7}
    invalid = dict.fromkeys(
        [
            "NaN",
            "Infinity",
            "1e999",
            "4,7",
            "1.5D",
            "1F",
            "\u00a01",
            "1\x1c",
            ".",
            "",
            "٣",
            "#1",
        ]
    )
    lines = [(field, f"\t0  {field}\r\n") for field in valid | invalid] + [(None, None)]
    df = make_df(spark, "field string, line string", lines)
    parsed_df = select_positional(df, "line", {"second": Field(1)}, keep=["field"])
    assert dict(collect_sorted_rows(parsed_df)) == valid | invalid | {None: None}


def test_unsigned_number_rejects_signs_and_exponents(evaluate):
    values = ["450.", "0", "-400", "4e2", "450*", "----", "1.2.3"]
    assert evaluate(text.unsigned_number, "string", values) == [
        450,
        0,
        None,
        None,
        None,
        None,
        None,
    ]


def test_day_of_year_respects_leap_years(evaluate):
    inputs = [
        (2024, 60, 23),
        (2024, 366, 0),
        (2023, 366, 0),
        (2024, 0, 0),
        (2024, 1, 24),
        (0, 1, 0),
        (None, 1, 0),
    ]
    assert evaluate(time.from_year_doy_hour, "int int int", inputs) == [
        at(23, days=59),
        at(days=365),
        *[None] * 5,
    ]


def test_catalog_timestamps_may_be_unpadded_but_must_be_valid(evaluate):
    inputs = [
        ("2024/1/1", "0:45:0"),
        ("2024/02/30", "03:00:00"),
        ("2024/01/01", "03:00:60"),
        ("99999999/1/1", "0:0:0"),
    ]
    assert evaluate(time.from_date_time, "string string", inputs) == [
        at(0.75),
        None,
        None,
        None,
    ]


def test_iso_timestamps_are_parsed_as_utc(evaluate):
    inputs = [
        "2024-01-01T05:06:00",
        "2024-01-01 05:06:00.25",
        "2024-01-01",
        "2024-01-01T05:06:00+01:00",
    ]
    assert evaluate(time.from_iso, "string", inputs) == [
        at(5.1),
        at(5.1, seconds=0.25),
        None,
        None,
    ]


def test_floor_and_ceil_hour_handle_pre_epoch_timestamps(evaluate):
    pre_epoch = datetime(1969, 12, 31, 22, 30, tzinfo=timezone.utc)
    assert evaluate(time.floor_hour, "timestamp", [pre_epoch, at(1)]) == [
        pre_epoch.replace(minute=0),
        at(1),
    ]
    ceilings = evaluate(
        time.ceil_hour, "timestamp", [pre_epoch, at(1), at(1, microseconds=1)]
    )
    assert ceilings == [pre_epoch.replace(hour=23, minute=0), at(1), at(2)]


def test_arrival_time_is_computed_from_speed(evaluate):
    def compute_arrival_time(launch_time, speed):
        return time.add_hours(launch_time, solar.travel_hours(speed))

    inputs = [(at(0.5), speed) for speed in (1000.0, 0.0, 1e-4, 1e-300)]
    assert evaluate(compute_arrival_time, "timestamp double", inputs) == [
        at(42, minutes=3, seconds=20),
        None,
        None,
        None,
    ]


def test_flare_class_converts_to_flux_or_zero_if_invalid(evaluate):
    fluxes = evaluate(solar.class_to_flux, "string", ["A1", "b2", "C3.5", "M1", "X10"])
    assert fluxes == pytest.approx([1e-8, 2e-7, 3.5e-6, 1e-5, 1e-3], rel=1e-12)
    assert (
        evaluate(solar.class_to_flux, "string", [None, "", "M", "Z1", "C1F", " C1"])
        == [0] * 6
    )


def test_kp_code_and_halo_flag(evaluate):
    assert evaluate(solar.decode_scaled, "int", [37, 40, 99, None]) == [
        3.7,
        4.0,
        None,
        None,
    ]
    assert evaluate(solar.halo_flag, "string", ["Halo", "Halo?", "halo", "120"]) == [
        1,
        1,
        0,
        0,
    ]


def test_horizon_probabilities_are_clamped_and_propagate_nulls(evaluate):
    probs = evaluate(
        lambda p: array(*risk.horizon_probabilities(p).values()),
        "double",
        [0.02, 0.95, None],
    )
    assert probs == [[0, 0.02, 0.12], [0.9, 0.95, 1], [None] * 3]


def test_boundary_values_fall_in_higher_bucket(evaluate):
    assert evaluate(risk.risk_level, "double", [0.29, 0.3, 0.6, None]) == [
        "Low",
        "Moderate",
        "High",
        None,
    ]
    assert evaluate(risk.grid_level, "double", [0.395, 0.4, 0.7]) == [
        "Low",
        "Moderate",
        "Severe",
    ]
    assert evaluate(risk.needs_mitigation, "double", [0.39, 0.395, None]) == [
        False,
        True,
        False,
    ]
    with pytest.raises(ValueError, match="need 3 labels"):
        risk.bucketize("prob", (0.1, 0.2), ("low", "high"))


def test_csv_fields_may_contain_commas_quotes_and_line_breaks(evaluate):
    assert evaluate(
        csv_text.header_names, "string", ['\n"a,""b""\r\n"c,,d"e\r\nf']
    ) == [['a,"b"\r\nc', None, 'd"e']]
    assert evaluate(csv_text.data_records, "string", ['h\n\n"1\n2"\r\n3', "h"]) == [
        ['"1\n2"', "3"],
        [],
    ]
    inputs = [("a,b\n1\n1,2", 2), ("a,b\n1,2,", 2), ('a,b\n"1""', 2)]
    assert evaluate(csv_text.is_well_formed, "string int", inputs) == [
        True,
        False,
        False,
    ]
