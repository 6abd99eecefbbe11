"""Train and evaluate the storm classifier on the stored master table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from magnetide.domain import FEATURES, LABEL, SERIES_HOUR_KEY
from magnetide.models.boosting import ModelSpec, fit_boosted_trees
from magnetide.models.ensemble import DEFAULT_SETTINGS, BoostingSettings, TreeModel
from magnetide.models.explain import feature_importances
from magnetide.models.registry import save_model
from magnetide.plans import metrics
from magnetide.plans.datasets import Timeline, dataset_summary
from magnetide.plans.master import get_master_table
from magnetide.session import create_local_dataframe, materialize
from magnetide.sources import schemas
from magnetide.sources.master_csv import get_feature_names, read_master_csv
from magnetide.sources.store import Store, StoredTable

log = logging.getLogger(__name__)

TOP_FEATURES = 10


def load_timeline(store: Store) -> Timeline:
    """Load the stored master table as a ``Timeline`` for chronological splitting."""
    return Timeline(get_master_table(store).read())


def get_scored_test_table(store: Store) -> StoredTable:
    """Return the table where ``evaluate`` writes the test set scores."""
    return store.table("test_scores", f"{schemas.SERIES_HOUR}, label int, prob double")


def build_model_spec(
    settings: BoostingSettings,
    *,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    stop_on: str = "test",
) -> ModelSpec:
    """Build a model spec that fits on the ``train`` split and uses the ``stop_on`` split for early stopping."""
    return ModelSpec(
        features, label, col("split") == "train", col("split") == stop_on, settings
    )


def train_classifier(
    store: Store,
    split_df: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    label: str = LABEL,
    features: Sequence[str] = FEATURES,
) -> TreeModel:
    """Fit the classifier, keep its best boosting round on the test set, and overwrite the saved model."""
    (model,) = fit_boosted_trees(
        split_df,
        [build_model_spec(settings, features=features, label=label)],
        row_key=SERIES_HOUR_KEY,
    )
    log.info("Kept %d of %d boosting rounds.", model.best_round, len(model.losses))
    save_model(model, store)
    return model


def evaluate(
    store: Store, split_df: DataFrame, model: TreeModel, label: str = LABEL
) -> DataFrame:
    """Score the test set, write evaluation reports, and return the scores with ``predicted`` and ``predicted_tuned``.

    The test set is also used for early stopping and threshold tuning, so the metrics are slightly
    optimistic. Use ``experiments.evaluate_on_untouched_test`` for unbiased metrics.
    """
    table = get_scored_test_table(store)
    table.replace(
        model.score(split_df.filter("split = 'test'")).selectExpr(
            *SERIES_HOUR_KEY, f"{label} AS label", "prob"
        )
    )
    scores_df = table.read()
    store.write_reports(
        {
            "dataset_summary": dataset_summary(split_df, label, model.features),
            "confusion_matrix": metrics.confusion_matrix(scores_df),
            "classification_report": metrics.classification_report(scores_df),
            "roc_auc": metrics.roc_auc(scores_df),
            "threshold_sweep": metrics.threshold_sweep(scores_df),
            "top_features": get_feature_importance(store.spark, model)
            .filter("top_ten")
            .drop("top_ten"),
            "tuned_threshold": metrics.tune_threshold(scores_df),
        }
    )
    tuned_row = store.report("tuned_threshold").read().first()
    return metrics.classify(
        metrics.classify(scores_df),
        tuned_row.threshold if tuned_row else None,
        "predicted_tuned",
    )


def train_and_evaluate(
    store: Store, settings: BoostingSettings = DEFAULT_SETTINGS, label: str = LABEL
) -> DataFrame:
    """Train on the earliest 80% of the master table and ``evaluate`` on the latest 20%."""
    split_df = load_timeline(store).split()
    return evaluate(
        store, split_df, train_classifier(store, split_df, settings, label), label
    )


def train_from_csv(
    store: Store, path: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and evaluate like ``train_and_evaluate``, using a standalone master CSV and all of its features.

    Returns every row, scored, with its ``split`` and the model's ``feature_count``.
    """
    # Materialize to parse the CSV only once, since splitting, training and scoring each read the table.
    master_df = materialize(
        read_master_csv(store.spark, path, required=(LABEL,)), "master"
    )
    split_df = Timeline(master_df).split()
    features = get_feature_names(master_df)
    model = train_classifier(store, split_df, settings, features=features)
    evaluate(store, split_df, model)
    output_exprs = "split", f"{LABEL} AS label", f"{len(features)} AS feature_count"
    return metrics.classify(
        model.score(split_df).selectExpr(*SERIES_HOUR_KEY, *output_exprs, "prob")
    )


def get_loss_curve(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return the weighted mean train and test log loss for each boosting round, flagging the best round."""
    rows = (
        {
            "boost_round": boost_round,
            "train_loss": train_loss,
            "test_loss": test_loss,
            "is_best": boost_round == model.best_round,
        }
        for boost_round, (train_loss, test_loss) in enumerate(
            model.losses.tolist(), start=1
        )
    )
    return create_local_dataframe(
        spark,
        rows,
        "boost_round int, train_loss double, test_loss double, is_best boolean",
    )


def get_feature_importance(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Rank features by descending importance, breaking ties by name. Importances sum to 100."""
    ranked_features = sorted(
        feature_importances(model).items(), key=lambda item: (-item[1], item[0])
    )
    rows = (
        {
            "feature": name,
            "importance": importance,
            "importance_rank": rank,
            "top_ten": rank <= TOP_FEATURES,
        }
        for rank, (name, importance) in enumerate(ranked_features, start=1)
    )
    return create_local_dataframe(
        spark,
        rows,
        "feature string, importance double, importance_rank int, top_ten boolean",
    )
