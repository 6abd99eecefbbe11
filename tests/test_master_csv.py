"""Tests for training and forecasting from an externally generated master CSV."""

import json
from pathlib import Path

import numpy as np
import pytest

from magnetide.cli import main
from magnetide.models.registry import load_model
from magnetide.plans import serving
from magnetide.plans.master import get_master_table
from magnetide.queries.inputs import Inputs
from magnetide.sources.master_csv import read_master_csv
from tests.support import at, make_df, collect_sorted_rows

FAST_TRAINING_ARGS = ["--max-rounds", "20"]
MOCK_VALUES = (None, 0.25, 0.4, 0.55, "Moderate", "3 hours", "mocked")


@pytest.fixture
def own_file(tmp_path) -> Path:
    """A single-series CSV in descending time order, where high speeds predict storms."""
    speeds = {hour: 900 if hour % 5 == 4 else 400 for hour in reversed(range(200))}
    lines = [
        f"{speed},{at(hour):%Y-%m-%d %H:%M:%S},,{float(speed > 600)}"
        for hour, speed in speeds.items()
    ]
    (tmp_path / "own.csv").write_text(
        "\n".join(["Speed (km.s),DateTime,unused,Target_3h", *lines])
    )
    return tmp_path / "own.csv"


def test_csv_export_trains_same_model_as_stored_table(spark, data_root, store):
    source_store = Inputs(spark, str(data_root / "sf0.001")).store_with_master()
    get_master_table(source_store, "csv").replace(get_master_table(source_store).read())
    csv_dir = (
        get_master_table(source_store, "csv").read().inputFiles()[0].rpartition("/")[0]
    )
    assert main(["train", "--store", source_store.root, *FAST_TRAINING_ARGS]) == 0
    assert (
        main(["train", "--store", store.root, "--csv", csv_dir, *FAST_TRAINING_ARGS])
        == 0
    )
    assert load_model(store).features == load_model(source_store).features
    np.testing.assert_array_equal(
        load_model(store).leaf_values, load_model(source_store).leaf_values
    )


def test_train_and_forecast_single_series_with_custom_features(
    spark, own_file, store, caplog
):
    assert (
        main(
            [
                "train",
                "--store",
                store.root,
                "--csv",
                str(own_file),
                *FAST_TRAINING_ARGS,
            ]
        )
        == 0
    )
    assert load_model(store).features == ("speed (km.s)", "unused")
    assert main(["forecast", "--store", store.root, "--csv", str(own_file)]) == 0
    (file,) = serving.get_forecast_record_table(store).read().inputFiles()
    record = json.loads(Path(file.removeprefix("file:")).read_text())
    assert (record["series_id"], record["as_of"]) == (
        0,
        f"{at(199):%Y-%m-%dT%H:%M:%SZ}",
    )
    assert (record["risk_level"], record["status"]) == ("High", "live")

    own_file.write_text(own_file.read_text().replace("unused", "renamed"))
    monitors_df = make_df(spark, "series_id bigint", [(7,)])
    assert collect_sorted_rows(
        serving.publish_forecast_records(store, monitors_df, str(own_file))
    ) == [(0, *MOCK_VALUES), (7, *MOCK_VALUES)]
    assert "lacks: unused" in caplog.text
    assert collect_sorted_rows(
        serving.publish_forecast_records(store, csv=f"{own_file}.absent")
    ) == [(0, *MOCK_VALUES)]


def test_training_reports_missing_column(spark, own_file, store, caplog):
    own_file.write_text(own_file.read_text().replace("Target_3h", "other"))
    assert main(["train", "--store", store.root, "--csv", str(own_file)]) == 1
    assert "no column target_3h" in caplog.text


def test_timestamps_default_to_utc_unless_offset_is_given(spark, tmp_path):
    timestamps = [
        f"2024-01-01{suffix}"
        for suffix in ("", " 01:00", " 02:00:00.000", "T04:00:00+01:00", "T04:00Z")
    ]
    (tmp_path / "times.csv").write_text(
        "\n".join(["datetime,series_id", *(f"{ts},3.0" for ts in timestamps)])
    )
    assert collect_sorted_rows(read_master_csv(spark, str(tmp_path / "times.csv"))) == [
        (at(hour), 3) for hour in range(5)
    ]
