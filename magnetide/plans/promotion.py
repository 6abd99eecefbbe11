"""Retraining on the refreshed master table, with promotion only if the candidate outperforms the serving model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from magnetide.domain import FORECAST_HORIZON, LABEL, SERIES_HOUR_KEY
from magnetide.functions.time import shift_hours
from magnetide.models.boosting import fit_boosted_trees
from magnetide.models.registry import load_model, save_model
from magnetide.plans import metrics
from magnetide.plans.datasets import Timeline
from magnetide.plans.master import get_master_table
from magnetide.plans.refresh import StoredReadings
from magnetide.plans.training import build_model_spec
from magnetide.session import create_local_dataframe, materialize, materialize_summary
from magnetide.sources.store import Store

_DECISION_SCHEMA = (
    "available_rows bigint, current_auc double, candidate_auc double, promoted boolean"
)


def retrain_and_promote(store: Store) -> DataFrame:
    """Train a candidate model and promote it if its holdout ROC AUC exceeds the current model's.

    The holdout set is the latest 20% of the rows that the feed added outside the archive's time range. The candidate
    reuses the current model's features and settings, and trains only on rows whose label window ends before the holdout.
    Writes both AUCs and the decision to the ``promotion`` report, and returns the scored holdout rows.

    The model is replaced last and atomically, so an interrupted run always leaves a complete serving model.
    """
    # Materialize so that pending upserts are merged once, not on every scan for splitting, counting or training.
    current_model = load_model(store)
    master = materialize(get_master_table(store).read(), "master")
    feed_timeline = Timeline(
        materialize(
            _filter_outside_archive_range(master, StoredReadings(store).read()),
            "added-hours",
        )
    )
    (holdout_start,) = feed_timeline.cuts(feed_timeline.train_size(feed_timeline.size))
    training_timeline = Timeline(
        master.filter(
            col("datetime") < shift_hours(holdout_start.time, -FORECAST_HORIZON)
        )
    )
    spec = build_model_spec(current_model.settings, features=current_model.features)
    (candidate_model,) = fit_boosted_trees(
        training_timeline.split(), [spec], row_key=SERIES_HOUR_KEY
    )

    holdout_df = feed_timeline.master.filter(~holdout_start.ahead).withColumnRenamed(
        LABEL, "label"
    )
    holdout_df = store.keep(
        "trial_scores",
        candidate_model.score(
            current_model.score(holdout_df, "current_prob"), "candidate_prob"
        ),
    )
    unpivoted_df = holdout_df.unpivot(
        "label", ["current_prob", "candidate_prob"], "model", "prob"
    )
    auc_by_model = dict(
        metrics.roc_auc(unpivoted_df, ["model"]).select("model", "auc").collect()
    )
    current_auc = auc_by_model.get("current_prob")
    candidate_auc = auc_by_model.get("candidate_prob")
    promoted = current_auc is not None and candidate_auc > current_auc

    decision = {
        "available_rows": training_timeline.size,
        "current_auc": current_auc,
        "candidate_auc": candidate_auc,
    }
    store.write_reports(
        {
            "promotion": create_local_dataframe(
                store.spark, [decision | {"promoted": promoted}], _DECISION_SCHEMA
            )
        }
    )
    if promoted:
        save_model(candidate_model, store)
    return holdout_df.select(
        *SERIES_HOUR_KEY,
        "label",
        lit(training_timeline.size).cast("long").alias("available_rows"),
        "current_prob",
        "candidate_prob",
        lit(promoted).alias("promoted"),
        load_model(store).probability(holdout_df).alias("served_prob"),
    )


def _filter_outside_archive_range(master: DataFrame, readings: DataFrame) -> DataFrame:
    archived_by_series = readings.filter("source != 'feed'").groupBy("series_id")
    archive_ranges = materialize_summary(
        archived_by_series.agg(
            F.min("datetime").alias("earliest"), F.max("datetime").alias("latest")
        ),
        "spans",
    )
    is_outside_range = "(datetime BETWEEN earliest AND latest) IS NOT TRUE"
    return (
        master.join(archive_ranges, "series_id", "left")
        .filter(is_outside_range)
        .select(master.columns)
    )
