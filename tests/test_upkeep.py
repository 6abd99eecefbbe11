"""Tests for model promotion after retraining and recalibration of published forecasts."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from magnetide.models.ensemble import BoostingSettings, TreeModel
from magnetide.models.registry import save_model
from magnetide.plans import promotion, recalibration, refresh, training
from magnetide.plans.master import get_master_table
from magnetide.plans.promotion import retrain_and_promote
from magnetide.queries.forecasts import recalibrate_forecasts
from magnetide.queries.inputs import Inputs
from magnetide.sources import schemas
from tests.support import at, make_df, collect_sorted_rows

KEY_COLUMNS = ["datetime", "series_id"]


def test_promotes_candidate_only_if_it_outperforms_current_model(
    spark, sample_dir, store
):
    inputs = Inputs(spark, sample_dir)
    catalogs = store.keep("cmes", inputs.cmes()), store.keep("flares", inputs.flares())
    refresh.initialize_master(store, inputs.archive_readings(), *catalogs)
    archive_keys = set(
        collect_sorted_rows(get_master_table(store).read(), *KEY_COLUMNS)
    )
    inverted_labels_df = (
        training.load_timeline(store)
        .split()
        .withColumn("target_3h", 1 - col("target_3h"))
    )
    training.train_classifier(
        store, inverted_labels_df, BoostingSettings(max_rounds=16)
    )
    assert (
        retrain_and_promote(store).isEmpty()
        and not store.report("promotion").read().first().promoted
    )

    refresh.refresh_master(store, inputs.feed_readings(), *catalogs)
    keys = collect_sorted_rows(get_master_table(store).read(), *KEY_COLUMNS)
    new_keys = [key for key in keys if key not in archive_keys]
    holdout_keys = new_keys[4 * len(new_keys) // 5 :]
    available_rows = sum(
        timestamp < holdout_keys[0][0] - pd.Timedelta(hours=3) for timestamp, _ in keys
    )
    first_run_df = retrain_and_promote(store)
    assert collect_sorted_rows(
        first_run_df, *KEY_COLUMNS, "available_rows", "promoted"
    ) == [(*key, available_rows, True) for key in holdout_keys]
    assert first_run_df.where("served_prob != candidate_prob").isEmpty()
    # Retraining yields the same candidate, which ties with the current model and is not promoted.
    assert (
        retrain_and_promote(store)
        .where("promoted OR served_prob != current_prob")
        .isEmpty()
    )
    assert store.table("models/storm").version() == 2


def test_retraining_scans_do_not_remerge_pending_upserts(spark, store, monkeypatch):
    for hours in (range(20), range(15, 30)):
        rows = [(1, at(hour), *[0] * (schemas.MASTER.count(",") - 1)) for hour in hours]
        get_master_table(store).upsert(make_df(spark, schemas.MASTER, rows))
    readings_table = refresh.StoredReadings(store).table
    readings_table.replace(readings_table.read(missing_ok=True))
    save_model(TreeModel.of_one_class(["b_mag"], BoostingSettings(), storms=0), store)

    def assert_no_join_and_abort(train_df, *_, **__):
        assert (
            train_df.count() == 21
            and "Join" not in train_df._jdf.queryExecution().optimizedPlan().toString()
        )
        raise InterruptedError

    monkeypatch.setattr(promotion, "fit_boosted_trees", assert_no_join_and_abort)
    with pytest.raises(InterruptedError):
        retrain_and_promote(store)


@pytest.mark.parametrize(
    ("history", "wanted"),
    [
        ([], [0, 0.375, 1]),
        ([(1, 0.5)], [1, 1, 1]),
        ([(0, 0.25), (1, 0.5), (1, 0.75), (0, 0.75)], [0, 1 / 3, 2 / 3]),
    ],
)
def test_calibration_clips_out_of_range_and_is_identity_without_history(
    spark, history, wanted
):
    calibration_segments = recalibration.fit_calibration(
        make_df(spark, "label int, prob double", history)
    )
    calibrated_df = recalibration.with_calibration(
        make_df(spark, "prob double", [(0.0,), (0.375,), (1.0,)]), calibration_segments
    )
    assert [row[1] for row in collect_sorted_rows(calibrated_df)] == pytest.approx(
        wanted
    )
