"""Queries for the master table of features and labels, and the training datasets derived from it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from magnetide.domain import MEASUREMENTS
from magnetide.plans import baselines, datasets, master, readings, refresh
from magnetide.queries.inputs import Inputs
from magnetide.sources.store import Store


def build_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the wind archive and both catalogs into the master table, write it as CSV and read it back."""
    return master.write_master(
        master.TypedSources.parse(Inputs(spark, data_dir).raw),
        Store.scratch(spark),
        "csv",
    )


def master_without_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the master table with its full schema when both catalogs are missing."""
    store = Store.scratch(spark)
    raw_sources = replace(
        Inputs(spark, data_dir).raw,
        cmes=store.path("cme_lines"),
        flares=store.path("flare_files"),
    )
    return master.write_master(master.TypedSources.parse(raw_sources), store)


def refresh_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the master table from the archive, refresh it from the feed, and return the stored table."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    cmes_df = store.keep("cmes", inputs.cmes())
    flares_df = store.keep("flares", inputs.flares())
    refresh.initialize_master(store, inputs.archive_readings(), cmes_df, flares_df)
    refresh.refresh_master(store, inputs.feed_readings(), cmes_df, flares_df)
    return master.get_master_table(store).read()


def causal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features without look-ahead, using only data available at the start of each hour."""
    inputs = Inputs(spark, data_dir)
    return master.causal_features(
        inputs.archive_readings(MEASUREMENTS), inputs.cmes(), inputs.flares()
    )


def latest_feature_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features from the latest master row of each series."""
    inputs = Inputs(spark, data_dir)
    return master.build_latest_features(
        inputs.archive_readings(MEASUREMENTS), inputs.cmes(), inputs.flares()
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign chronological row numbers across all series, and split the rows exactly 80/20 into train and test."""
    return datasets.chronological_split(
        readings.build_series_grid(Inputs(spark, data_dir).wind(columns=()))
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's features and label with balanced class weights."""
    return datasets.build_training_matrix(Inputs(spark, data_dir).split_master())


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and storm rate of the master table and of its train and test splits."""
    return datasets.dataset_summary(Inputs(spark, data_dir).split_labels())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test periods."""
    return datasets.compute_feature_drift(Inputs(spark, data_dir).split_master())


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence baseline, which predicts that current storm conditions continue, on the test period."""
    return baselines.evaluate_persistence_baseline(
        Inputs(spark, data_dir).split_labels()
    )


def recurrence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard long-range baseline, which predicts that a storm recurs one solar rotation later."""
    return baselines.evaluate_recurrence_baseline(
        Inputs(spark, data_dir).archive_readings(["kp"])
    )
