"""Compare the block-partitioned operators with pure Python, using small blocks so gaps and windows cross boundaries."""

import itertools
import random
from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from magnetide.operators import fills, grid, rows
from magnetide.operators.aggregates import MergeableAggregate
from magnetide.operators.fills import FillStrategy
from magnetide.operators.resample import resample
from magnetide.operators.runs import aggregate_consecutive_hours
from magnetide.operators.windows import (
    WindowFrame,
    ForwardFilledTable,
    with_rolling_windows,
    offset_frame,
    trailing_frame,
)
from tests.support import (
    assert_tables_equal,
    make_arrow_table,
    at,
    make_df,
    collect_sorted_rows,
)

SCHEMA = "key int, datetime timestamp, x double"


def make_random_series(
    seed: int, count: int = 40
) -> dict[int, dict[int, float | None]]:
    """Generate series of widely varying length and density, some of them entirely null."""
    rng, series = random.Random(seed), {}
    for key in range(count):
        density, non_null_rate = rng.choice([0.1, 0.6, 1]), rng.choice([0, 0.1, 0.7, 1])
        hours = [
            hour
            for hour in range(-20, rng.choice([-19, 0, 60]))
            if rng.random() < density
        ] or [0]
        series[key] = {
            hour: float(rng.randint(-9, 9)) if rng.random() < non_null_rate else None
            for hour in hours
        }
    return series


def make_series_df(spark, series):
    return make_df(
        spark,
        SCHEMA,
        [
            (key, at(hour), x)
            for key, values in series.items()
            for hour, x in values.items()
        ],
    )


def make_single_series_df(spark, values: dict[int, float | None]):
    return make_series_df(spark, {0: values}).drop("key")


def collect_values(df) -> list:
    return [x for _, x in collect_sorted_rows(df, "datetime", "x")]


def fill_gaps_reference(values, by_position: bool, absent_hours: str):
    coords = {
        hour: index if by_position else hour
        for index, hour in enumerate(sorted(values))
    }
    non_null_hours = [hour for hour in sorted(values) if values[hour] is not None]
    for hour in (
        sorted(values)
        if absent_hours == "omit"
        else range(min(values), max(values) + 1)
    ):
        if not non_null_hours or (hour not in values and absent_hours == "blank"):
            yield at(hour), None, None, None, None
            continue
        prev_value = next(
            (values[h] for h in reversed(non_null_hours) if h <= hour), None
        )
        next_value = next((values[h] for h in non_null_hours if h >= hour), None)
        interpolated = np.interp(
            coords.get(hour, hour),
            [coords[h] for h in non_null_hours],
            [values[h] for h in non_null_hours],
        )
        yield at(hour), prev_value, next_value, (
            next_value if prev_value is None else prev_value
        ), interpolated


def assert_fills_match_reference(
    spark, series, by_position: bool, absent_hours: str, block_hours: int
) -> None:
    strategies = {strategy.name: strategy for strategy in FillStrategy}
    series_df = (
        make_series_df(spark, series)
        .withColumns(dict.fromkeys(strategies, col("x")))
        .drop("x")
    )
    result = fills.fill_series(
        series_df,
        strategies,
        keys=["key"],
        by_position=by_position,
        absent_hours=absent_hours,
        block_hours=block_hours,
    )
    expected = [
        (key, *row)
        for key in series
        for row in fill_gaps_reference(series[key], by_position, absent_hours)
    ]
    assert_tables_equal(result, make_arrow_table(series_df.schema.toDDL(), expected))


@pytest.mark.parametrize(
    ("by_position", "absent_hours"),
    [
        (False, "omit"),
        (False, "blank"),
        (False, "fill"),
        (True, "omit"),
        (True, "blank"),
    ],
)
def test_fills_match_reference_across_block_boundaries(
    spark, by_position, absent_hours
):
    assert_fills_match_reference(
        spark, make_random_series(1), by_position, absent_hours, block_hours=5
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(
            st.integers(-30, 30), st.none() | st.floats(-99, 99), min_size=1
        ),
        min_size=1,
        max_size=6,
    ),
    st.sampled_from([1, 7, 4096]),
)
def test_fills_are_independent_of_block_size(spark, series, block_hours):
    assert_fills_match_reference(
        spark, dict(enumerate(series)), True, "blank", block_hours
    )


def test_fills_support_single_series_without_keys(spark):
    series_df = make_single_series_df(
        spark, dict(enumerate([None, 10.0, None, None, 40.0, None]))
    )
    assert collect_values(fills.forward_fill(series_df, ["x"], block_hours=2)) == [
        None,
        10,
        10,
        10,
        40,
        40,
    ]
    assert collect_values(fills.backward_fill(series_df, ["x"], block_hours=2)) == [
        10,
        10,
        40,
        40,
        40,
        None,
    ]
    assert collect_values(fills.interpolate(series_df, ["x"], block_hours=2)) == [
        10,
        10,
        20,
        30,
        40,
        40,
    ]


def test_interpolation_by_position_ignores_elapsed_time(spark):
    series_df = make_single_series_df(spark, {0: 10.0, 1: None, 4: 40.0})
    assert collect_values(fills.interpolate(series_df, ["x"], by_position=True)) == [
        10,
        25,
        40,
    ]
    assert collect_values(fills.interpolate(series_df, ["x"])) == [10, 17.5, 40]
    assert collect_values(grid.fill_missing_hours(series_df)) == [
        10,
        None,
        None,
        None,
        40,
    ]
    assert collect_sorted_rows(grid.find_gaps(series_df)) == [(at(2), at(3), 2)]


def test_fill_missing_hours_raises_on_duplicate_hour(spark):
    series_df = make_single_series_df(spark, {0: 1.0})
    with pytest.raises(PySparkException, match="two rows for one hour"):
        grid.fill_missing_hours(series_df.union(series_df)).collect()


@pytest.mark.parametrize("block_hours", [3, 50])
def test_rolling_windows_span_block_boundaries(spark, block_hours):
    series = make_random_series(2)
    steps = {"total": trailing_frame("sum", "x", 8), "later": offset_frame("x", 3)}, {
        "peak": WindowFrame("max(total)", -2, 4)
    }
    result = with_rolling_windows(
        make_series_df(spark, series), *steps, keys=["key"], block_hours=block_hours
    )

    def aggregate_window(agg_func, values, start, end):
        window_values = [
            values[hour]
            for hour in range(start, end + 1)
            if values.get(hour) is not None
        ]
        return agg_func(window_values) if window_values else None

    expected = []
    for key, values in series.items():
        totals = {
            hour: aggregate_window(sum, values, hour - 7, hour) for hour in values
        }
        for hour, x in values.items():
            expected.append(
                (
                    key,
                    at(hour),
                    x,
                    totals[hour],
                    values.get(hour + 3),
                    aggregate_window(max, totals, hour - 2, hour + 4),
                )
            )
    assert collect_sorted_rows(result) == expected


@pytest.mark.parametrize(
    ("see_unmatched", "totals"), [(False, [2, 2, 10]), (True, [3, 3, 14])]
)
def test_windows_include_unmatched_attached_rows_only_when_enabled(
    spark, see_unmatched, totals
):
    events_df = make_single_series_df(
        spark, {-1: 1.0, 0: 2.0, 2: 4.0, 3: 8.0}
    ).withColumnRenamed("x", "events")
    series_df = make_single_series_df(spark, {0: 5.0, 1: None, 3: 7.0})
    frames = {"total": trailing_frame("sum", "events", 4)}
    result = with_rolling_windows(
        series_df,
        frames,
        attach=[events_df],
        see_unmatched=see_unmatched,
        block_hours=2,
    )
    assert collect_sorted_rows(result) == list(
        zip([at(0), at(1), at(3)], [5, None, 7], [2, None, 8], totals, strict=True)
    )


def test_forward_filled_value_persists_until_replaced_or_expired(spark):
    changes_df = make_single_series_df(
        spark, {-2: 1.0, 2: 2.0, 3: 4.0}
    ).withColumnRenamed("x", "held")
    series_df = make_single_series_df(spark, dict.fromkeys(range(8)))
    frames = {"total": trailing_frame("sum", "held", 2)}
    result = with_rolling_windows(
        series_df,
        frames,
        attach=[ForwardFilledTable(changes_df, 3)],
        complete=True,
        block_hours=1,
    )
    assert [
        row[1:] for row in collect_sorted_rows(result, "datetime", "held", "total")
    ] == list(
        zip([1, None, 2, 4, 4, 4, None, None], [1, 1, 2, 6, 8, 8, 4, None], strict=True)
    )


@pytest.mark.parametrize("block_hours", [1, 6])
def test_consecutive_hours_are_aggregated_across_blocks(spark, block_hours):
    series, expected = make_random_series(3), []
    for key, values in series.items():
        for _, run in itertools.groupby(
            enumerate(values), lambda item: item[1] - item[0]
        ):
            hours = [hour for _, hour in run]
            max_value = max(
                (values[hour] for hour in hours if values[hour] is not None),
                default=None,
            )
            expected.append((key, at(hours[0]), at(hours[-1]), len(hours), max_value))
    result = aggregate_consecutive_hours(
        make_series_df(spark, series),
        {"top": MergeableAggregate("max", "x")},
        keys=["key"],
        block_hours=block_hours,
    )
    assert collect_sorted_rows(result) == expected


def test_resample_keeps_boundary_event_in_same_hour_for_either_label(spark):
    events_df = make_single_series_df(spark, {1: 1.0, 1.5: 1.0, 2: 1.0})
    aggregations = {"events": F.count("*")}
    assert collect_sorted_rows(resample(events_df, aggregations)) == [
        (at(1), 2),
        (at(2), 1),
    ]
    assert collect_sorted_rows(resample(events_df, aggregations, label="end")) == [
        (at(1), 1),
        (at(2), 2),
    ]


def test_mask_above_keeps_values_equal_to_limit(spark):
    series_df = make_single_series_df(
        spark, dict(enumerate([900.0, 999.9, -999.9, nan, inf, -inf]))
    )
    assert collect_values(rows.mask_above(series_df, {"x": 900})) == [
        900,
        None,
        -999.9,
        None,
        None,
        None,
    ]
    assert collect_values(rows.mask_above(series_df, {"x": 900}, absolute=["x"])) == [
        900,
        *[None] * 5,
    ]


@pytest.mark.parametrize("order", [["datetime"], ["datetime", "key"]])
def test_get_latest_records_returns_full_row_including_nulls(spark, order):
    series_df = make_series_df(spark, {1: {0: 1.0, 1: None}, 2: {0: 2.0}})
    assert collect_sorted_rows(
        rows.get_latest_records(series_df, keys=["key"], order=order)
    ) == [(1, at(1), None), (2, at(0), 2)]
    assert collect_sorted_rows(rows.get_latest_records(series_df, order=order)) == [
        (1, at(1), None)
    ]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    row_by_schema = {"a int, b int": (1, 2), "b int, a int": (2, 1), "b int": (3,)}
    dfs = [make_df(spark, schema, [row]) for schema, row in row_by_schema.items()]
    assert collect_sorted_rows(rows.union_all(dfs)) == [(1, 2), (1, 2), (None, 3)]
