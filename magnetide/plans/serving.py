"""Batch inference with the saved classifier: score all hours or each series' latest hour, and explain the scores."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, inline, lit, row_number, when

from magnetide.domain import FORECAST_HORIZON, LABEL, SERIES_HOUR_KEY
from magnetide.functions.risk import probability_column, risk_level
from magnetide.models import explain
from magnetide.models.ensemble import TreeModel
from magnetide.models.registry import load_model
from magnetide.plans.master import LatestFeatureCache, get_latest_features
from magnetide.plans.metrics import classify
from magnetide.plans.publishing import with_fallback
from magnetide.session import JOB_ERRORS, create_local_dataframe, materialize
from magnetide.sources import schemas
from magnetide.sources.master_csv import get_feature_names, read_master_csv
from magnetide.sources.raw import DEFAULT_SERIES_ID
from magnetide.sources.store import Store, StoredTable

log = logging.getLogger(__name__)


def score_master(store: Store, split_master: DataFrame) -> DataFrame:
    """Score every row of the split master table with the saved model, and write the scored table."""
    model = load_model(store)
    scored = model.score(split_master).selectExpr(
        *SERIES_HOUR_KEY, "split", f"{LABEL} AS label", "prob"
    )
    table = store.table(
        "scores",
        f"{schemas.SERIES_HOUR}, split string, label int, prob double, predicted int",
    )
    table.replace(classify(scored, model.threshold))
    return table.read()


def score_latest_hours(master: DataFrame, model: TreeModel) -> DataFrame:
    """Return the storm probability for each series' latest hour (``as_of``)."""
    return _score_features(get_latest_features(master, model.features), model)


def get_forecast_table(store: Store) -> StoredTable:
    """Return the JSON table of published forecasts."""
    return store.table("forecasts", schemas.FORECASTS, file_format="json")


def publish_latest_forecast(store: Store, monitors: DataFrame) -> DataFrame:
    """Publish a forecast for every registered series.

    Consumers must always receive a forecast. If the model or the master table cannot be read, the error is
    logged and every series falls back to the defaults with status ``mocked``. Scoring and write failures
    are raised, and leave the previous forecasts in place.
    """
    table = get_forecast_table(store)
    table.replace(
        with_fallback(monitors, _get_live_scores(store, LatestFeatureCache(store).read))
    )
    return table.read()


def get_forecast_record_table(store: Store) -> StoredTable:
    """Return the JSON table of published forecasts with their risk levels."""
    return store.table("forecast_records", schemas.FORECAST_RECORDS, file_format="json")


def publish_forecast_records(
    store: Store, monitors: DataFrame | None = None, csv: str | None = None
) -> DataFrame:
    """Publish a forecast with a risk level for every series that is registered or in the master table.

    Failures are handled as in ``publish_latest_forecast``. If ``csv`` is set, the master table is read from that
    file or directory. If ``monitors`` is omitted and no series are found, the default series is published.
    """

    def read_master() -> DataFrame:
        return (
            read_master_csv(store.spark, csv)
            if csv
            else LatestFeatureCache(store).read()
        )

    scores = _get_live_scores(store, read_master)
    series_ids = scores.select("series_id")
    series_ids = (
        series_ids
        if monitors is None
        else series_ids.union(monitors.select("series_id")).distinct()
    )
    if monitors is None and series_ids.isEmpty():
        series_ids = create_local_dataframe(
            store.spark, [{"series_id": DEFAULT_SERIES_ID}], "series_id bigint"
        )
    level = risk_level(probability_column(FORECAST_HORIZON))
    horizon = lit(f"{FORECAST_HORIZON} hours")
    table = get_forecast_record_table(store)
    table.replace(
        with_fallback(series_ids, scores).withColumns(
            {"risk_level": level, "prediction_horizon": horizon}
        )
    )
    return table.read()


def explain_latest_scores(master: DataFrame, model: TreeModel) -> DataFrame:
    """Compute feature attributions for each series' latest score, with one row per series and feature.

    ``contribution`` is the feature's Shapley value in log-odds. A series' contributions and
    ``baseline_log_odds`` sum to the log-odds of ``prob``. ``influence_rank`` is 1 for the largest absolute
    contribution, and ``direction`` gives the effect on the score: ``raises``, ``lowers`` or ``neutral``.
    """
    latest_features = get_latest_features(master, model.features)
    attributions = latest_features.select(
        "series_id",
        col("datetime").alias("as_of"),
        model.probability(latest_features).alias("prob"),
        lit(list(model.features)).alias("feature"),
        array(*model.features).cast("array<double>").alias("feature_value"),
        explain.shapley_contributions(model, latest_features).alias("contribution"),
    )
    contribution = col("contribution")
    rank_window = Window.partitionBy("series_id").orderBy(
        F.abs(contribution).desc(), "feature"
    )
    direction = (
        when(contribution > 0, "raises")
        .when(contribution < 0, "lowers")
        .otherwise("neutral")
    )
    return attributions.select(
        "series_id",
        "as_of",
        "prob",
        risk_level("prob").alias("risk_level"),
        lit(explain.baseline_log_odds(model)).alias("baseline_log_odds"),
        inline(arrays_zip("feature", "feature_value", "contribution")),
    ).withColumns(
        {"influence_rank": row_number().over(rank_window), "direction": direction}
    )


def _score_features(latest_features: DataFrame, model: TreeModel) -> DataFrame:
    return model.score(latest_features).selectExpr(
        "series_id", "datetime AS as_of", "prob"
    )


def _get_live_scores(store: Store, read_master: Callable[[], DataFrame]) -> DataFrame:
    """Return ``as_of`` and ``prob`` for each readable series, or nulls if it cannot be scored. Scoring is lazy."""
    latest_features = create_local_dataframe(store.spark, [], "series_id bigint")
    try:
        master = read_master()
        latest_features = materialize(
            get_latest_features(master, get_feature_names(master)), "newest"
        )
        return _score_features(latest_features, load_model(store))
    except (*JOB_ERRORS, ValueError) as error:
        log.error("No live forecast is possible, so defaults are published: %s", error)
        return latest_features.selectExpr(
            "series_id", "timestamp(NULL) AS as_of", "double(NULL) AS prob"
        )
