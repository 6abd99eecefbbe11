"""Test the training and scoring jobs for held-out accuracy and consistency between their outputs."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from magnetide.domain import FEATURES, TARGETS
from magnetide.models.ensemble import BoostingSettings, TreeModel
from magnetide.models.linear import fit_logistic_regression
from magnetide.models.registry import load_model
from magnetide.plans import datasets, serving, training
from magnetide.plans.master import get_master_table
from magnetide.queries.inputs import Inputs
from magnetide.session import JOB_ERRORS
from magnetide.sources import schemas
from magnetide.sources.store import Store, StoredTable
from tests.support import (
    at,
    run_reference_query,
    make_df,
    collect_sorted_rows,
    strip_timezones,
)

KEY_COLUMNS = ["datetime", "series_id"]
FAST_TRAINING_SETTINGS = BoostingSettings(max_rounds=32)


def to_pandas(df) -> pd.DataFrame:
    pdf = strip_timezones(df.toArrow()).to_pandas()
    return pdf.sort_values(
        [name for name in KEY_COLUMNS if name in pdf], ignore_index=True
    )


def auc(scores: pd.DataFrame) -> float:
    num_positives = scores.label.sum()
    return (scores.prob.rank()[scores.label == 1].mean() - (num_positives + 1) / 2) / (
        len(scores) - num_positives
    )


def assert_scores_match_rows(
    scores: pd.DataFrame, expected_rows: pd.DataFrame, label_column: str = "target_3h"
) -> None:
    assert (
        scores[[*KEY_COLUMNS, "label"]].to_numpy().tolist()
        == expected_rows[[*KEY_COLUMNS, label_column]].to_numpy().tolist()
    )
    assert scores.prob.between(0, 1).all()


@pytest.fixture(scope="module")
def master(sample_dir) -> pd.DataFrame:
    return (
        run_reference_query("split_master", sample_dir)
        .to_pandas()
        .sort_values(KEY_COLUMNS, ignore_index=True)
    )


@pytest.fixture(scope="module")
def built(spark, sample_dir):
    return Inputs(spark, sample_dir).store_with_master()


@pytest.fixture(scope="module")
def test_scores(built) -> pd.DataFrame:
    return to_pandas(training.train_and_evaluate(built))


@pytest.fixture(scope="module")
def trained(built, test_scores):
    return built


@pytest.fixture(scope="module")
def all_scores(trained) -> pd.DataFrame:
    return to_pandas(
        serving.score_master(trained, training.load_timeline(trained).split())
    )


def test_evaluation_reports_match_test_scores(trained, test_scores, sample_dir):
    reports = trained.reports()
    assert reports["roc_auc"].first().auc == pytest.approx(auc(test_scores))
    assert (
        reports["confusion_matrix"].first().tp
        == (test_scores.label & test_scores.predicted).sum()
    )
    assert (
        reports["tuned_threshold"].first().fp
        == test_scores.predicted_tuned[test_scores.label == 0].sum()
    )
    expected_counts = {
        "dataset_summary": 3,
        "classification_report": 5,
        "threshold_sweep": 5,
        "top_features": 10,
    }
    assert {name: reports[name].count() for name in expected_counts} == expected_counts


def test_loss_curve_and_feature_importance_match_saved_model(spark, trained):
    model = load_model(trained)
    curve = to_pandas(training.get_loss_curve(spark, model))
    assert curve.boost_round.tolist() == list(range(1, model.best_round + 51))
    assert (
        curve.index[curve.is_best].tolist() == [curve.test_loss.idxmin()]
        and curve.test_loss.min() < 0.5
    )
    ranking = to_pandas(training.get_feature_importance(spark, model))
    assert sorted(ranking.feature) == sorted(FEATURES) and ranking.feature[0] in (
        "e_field",
        "bz_gse",
        "flow_speed",
    )
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(100)
    )


def test_forecast_uses_latest_score_or_mocked_defaults(
    spark, trained, all_scores, sample_dir
):
    monitors_df = Inputs(spark, sample_dir).table("monitors").where("series_id != 1")
    published_df = serving.publish_latest_forecast(trained, monitors_df)
    forecasts = to_pandas(published_df).set_index("series_id")
    latest_scores = all_scores.groupby("series_id").last().drop(1)
    live = forecasts[forecasts.status == "live"]
    mocked = forecasts[forecasts.status == "mocked"]
    assert len(forecasts) == monitors_df.count() and live.as_of.equals(
        latest_scores.datetime
    )
    np.testing.assert_allclose(live.kp_probability_3h, latest_scores.prob, atol=5e-5)
    assert mocked.as_of.isna().all() and mocked.filter(like="kp_").to_numpy().tolist()[
        0
    ] == [0.25, 0.4, 0.55]
    record = (
        Path(published_df.inputFiles()[0].removeprefix("file:"))
        .read_text()
        .splitlines()[0]
    )
    assert list(json.loads(record)) == published_df.columns


def test_missing_model_falls_back_to_mocked_forecasts_and_logs_error(
    spark, store, sample_dir, caplog
):
    published_df = serving.publish_latest_forecast(
        store, Inputs(spark, sample_dir).table("monitors")
    )
    assert collect_sorted_rows(published_df.drop("series_id").distinct()) == [
        (None, 0.25, 0.4, 0.55, "mocked")
    ]
    assert "No finished table" in caplog.text


def test_write_or_scoring_failure_preserves_previous_forecasts(
    spark, trained, monkeypatch
):
    monitors_df = make_df(spark, "series_id bigint", [(1,)])
    original_replace = StoredTable.replace
    errors = [OSError("disk full")]
    previous_forecasts = collect_sorted_rows(
        serving.publish_latest_forecast(trained, monitors_df)
    )

    def fail_once(table, df):
        if errors:
            raise errors.pop()
        original_replace(table, df)

    monkeypatch.setattr(StoredTable, "replace", fail_once)
    with pytest.raises(OSError, match="disk full"):
        serving.publish_latest_forecast(trained, monitors_df)
    monkeypatch.setattr(
        TreeModel, "probability", lambda *_: expr("double(raise_error('worker lost'))")
    )
    with pytest.raises(JOB_ERRORS, match="worker lost"):
        serving.publish_latest_forecast(trained, monitors_df)
    assert (
        collect_sorted_rows(serving.get_forecast_table(trained).read())
        == previous_forecasts
        and previous_forecasts[0][-1] == "live"
    )


def test_feature_contributions_and_baseline_sum_to_forecast_log_odds(
    trained, all_scores
):
    explanations = to_pandas(
        serving.explain_latest_scores(
            get_master_table(trained).read(), load_model(trained)
        )
    )
    for series_id, prob in all_scores.groupby("series_id").prob.last().items():
        rows = explanations[explanations.series_id == series_id].sort_values(
            "influence_rank"
        )
        assert (
            sorted(rows.feature) == sorted(FEATURES)
            and rows.contribution.abs().is_monotonic_decreasing
        )
        assert rows.contribution.sum() + rows.baseline_log_odds.iat[0] == pytest.approx(
            np.log(prob / (1 - prob))
        )
        assert ((rows.direction == "raises") == (rows.contribution > 0)).all()


def test_logistic_regression_converges_to_reference_solution(built):
    training_df = datasets.build_training_matrix(
        training.load_timeline(built).split()
    ).withColumn("cme_halo", lit(0.1))
    pdf = to_pandas(training_df)
    varying_features = [name for name in FEATURES if name != "cme_halo"]
    design_matrix = (
        (pdf[varying_features] - pdf[varying_features].mean())
        / pdf[varying_features].std(ddof=0)
    ).assign(intercept=1.0)
    x = design_matrix.to_numpy()
    weights = (pdf.weight / pdf.weight.sum()).to_numpy()
    penalty = np.diag([0.01] * len(varying_features) + [0])
    coefficients = np.zeros(x.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ coefficients))
        hessian = x.T @ (x * (weights * probs * (1 - probs))[:, None]) + penalty
        coefficients -= np.linalg.solve(
            hessian,
            x.T @ (weights * (probs - pdf.label.to_numpy())) + penalty @ coefficients,
        )
    expected = dict(zip(design_matrix.columns, coefficients, strict=True)) | {
        "cme_halo": 0
    }
    assert dict(
        collect_sorted_rows(fit_logistic_regression(training_df, FEATURES))
    ) == pytest.approx(expected, abs=2e-5)
    assert fit_logistic_regression(training_df.where("label = 0"), FEATURES).isEmpty()


@pytest.fixture(scope="module")
def odd_store(spark, tmp_path_factory):
    """Build a store where speed alone determines storm labels, with typical, single-row, all-storm and all-zero series."""
    rng = np.random.default_rng(14)
    speeds = {
        1: rng.choice([300, 400, 500, 900], 400),
        2: [900],
        -3: [900] * 10,
        4: [0] * 10,
    }
    rows = [
        (series_id, at(hour), speed)
        for series_id in speeds
        for hour, speed in enumerate(speeds[series_id])
    ]
    speeds_df = make_df(spark, f"{schemas.SERIES_HOUR}, flow_speed double", rows)
    constant_columns = {
        name: lit(0) for name in ("kp", *FEATURES) if name != "flow_speed"
    } | {"e_field": lit(-1e300)}
    target_columns = dict.fromkeys(TARGETS.values(), expr("int(flow_speed > 600)"))
    store = Store(spark, str(tmp_path_factory.mktemp("odd")))
    get_master_table(store).replace(
        speeds_df.withColumns(constant_columns | target_columns)
    )
    return store
