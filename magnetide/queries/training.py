"""Queries that train, compare and apply storm models. Each builds the master table and trains from scratch."""

from pyspark.sql import DataFrame, SparkSession

from magnetide.domain import FEATURES
from magnetide.models.linear import fit_logistic_regression
from magnetide.models.registry import load_model
from magnetide.plans import datasets, experiments, promotion, refresh, serving, training
from magnetide.plans.chain import ForecastPipeline
from magnetide.plans.master import LatestFeatureCache
from magnetide.queries.inputs import Inputs
from magnetide.sources.store import Store


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three-hour storm classifier, write its reports, and return the scored test set (latest 20%)."""
    return training.train_and_evaluate(Inputs(spark, data_dir).store_with_master())


def forecast_from_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw files to published risk levels, and summarize the results per series."""
    pipeline = ForecastPipeline(Inputs(spark, data_dir).raw, Store.scratch(spark))
    pipeline.run()
    return pipeline.summary()


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three storm probabilities for each registered series' latest hour, falling back to flagged defaults."""
    inputs = Inputs(spark, data_dir)
    return serving.publish_latest_forecast(
        inputs.store_with_model(), inputs.table("monitors")
    )


def explain_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signed feature contributions to each series' latest storm prediction."""
    store = Inputs(spark, data_dir).store_with_model()
    return serving.explain_latest_scores(
        LatestFeatureCache(store).read(), load_model(store)
    )


def score_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the classifier, then score every hour of every series."""
    store = Inputs(spark, data_dir).store_with_master()
    split_df = training.load_timeline(store).split()
    training.train_classifier(store, split_df)
    return serving.score_master(store, split_df)


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss after each boosting round, flagging the round selected by early stopping."""
    return training.get_loss_curve(
        spark, load_model(Inputs(spark, data_dir).store_with_model())
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifier's features by importance, and flag the top ten."""
    return training.get_feature_importance(
        spark, load_model(Inputs(spark, data_dir).store_with_model())
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression to convergence, and return its coefficients."""
    return fit_logistic_regression(
        datasets.build_training_matrix(Inputs(spark, data_dir).split_master()), FEATURES
    )


def train_horizon_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate classifier for each horizon instead of deriving all horizons from one probability."""
    return experiments.train_horizon_models(Inputs(spark, data_dir).store_with_master())


def evaluate_on_untouched_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a validation period for early stopping and threshold tuning, so that test metrics are unbiased."""
    return experiments.evaluate_on_untouched_test(
        Inputs(spark, data_dir).store_with_master()
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, training each fold on past data and scoring the next period."""
    return experiments.walk_forward_backtest(
        Inputs(spark, data_dir).store_with_master()
    )


def tune_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and learning rate on a validation period, and keep the best model."""
    return experiments.tune_model_settings(Inputs(spark, data_dir).store_with_master())


def source_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the CME and flare catalogs improve a model trained only on solar-wind features."""
    return experiments.source_ablation(Inputs(spark, data_dir).store_with_master())


def train_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate model for each series, and use it to score the latest 20% of that series."""
    return experiments.train_per_series(Inputs(spark, data_dir).store_with_master())


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain after merging the feed, and promote the new model only if it outperforms the serving model on new data."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    cmes_df = store.keep("cmes", inputs.cmes())
    flares_df = store.keep("flares", inputs.flares())
    refresh.initialize_master(store, inputs.archive_readings(), cmes_df, flares_df)
    training.train_classifier(store, training.load_timeline(store).split())
    refresh.refresh_master(store, inputs.feed_readings(), cmes_df, flares_df)
    return promotion.retrain_and_promote(store)
