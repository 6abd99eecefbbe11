"""Shared input datasets for the built-in queries."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from magnetide.domain import READINGS
from magnetide.plans import metrics, publishing, readings
from magnetide.plans.datasets import Timeline
from magnetide.plans.master import TypedSources, build_master_labels, write_master
from magnetide.plans.training import load_timeline, train_classifier
from magnetide.session import materialize
from magnetide.sources.flares import build_typed_flares
from magnetide.sources.lines import WIND_LAYOUT, build_typed_cmes, build_typed_wind
from magnetide.sources.raw import RawSources
from magnetide.sources.store import Store
from magnetide.sources.tables import read_table, stream_table


class Inputs:
    """Raw and derived datasets for an input directory. Select fewer ``columns`` to reduce parsing and shuffling."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.folder = spark, data_dir

    @cached_property
    def raw(self) -> RawSources:
        """The three raw text sources."""
        return RawSources.in_folder(self.spark, self.folder)

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self.spark, self.folder, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming file source."""
        return stream_table(self.spark, self.folder, name)

    def wind(self, columns: Sequence[str] = READINGS) -> DataFrame:
        """Parse the wind archive into typed rows."""
        fields = ("kp_code" if name == "kp" else name for name in columns)
        return build_typed_wind(
            self.raw.wind_lines(), {name: WIND_LAYOUT[name] for name in fields}
        )

    def cmes(self) -> DataFrame:
        """Parse the CME catalog into typed rows."""
        return build_typed_cmes(self.raw.cme_lines())

    def flares(self) -> DataFrame:
        """Parse the flare files into typed rows."""
        return build_typed_flares(self.raw.flare_files())

    def archive_readings(self, columns: Sequence[str] = READINGS) -> DataFrame:
        """Return the decoded archive reading for each series and hour."""
        return readings.archive_readings(self.wind(columns))

    def feed_readings(self, columns: Sequence[str] = READINGS) -> DataFrame:
        """Return the decoded feed reading for each series and hour."""
        return readings.feed_readings(self.table("wind_feed"), columns)

    def clean_series(self, columns: Sequence[str] = READINGS) -> DataFrame:
        """Return the archive's gap-filled hourly series."""
        return readings.clean_series(self.archive_readings(columns))

    def current_forecasts(self) -> DataFrame:
        """Return the current logged forecast for each series and hour."""
        return publishing.current_forecasts(self.table("forecast_log"))

    def scores(self) -> DataFrame:
        """Return the valid holdout scores."""
        return metrics.filter_valid_scores(self.table("holdout_scores"))

    def store_with_master(self) -> Store:
        """Create a scratch store containing the master table."""
        store = Store.scratch(self.spark)
        write_master(TypedSources.parse(self.raw), store)
        return store

    def store_with_model(self) -> Store:
        """Create a scratch store containing the master table and a classifier trained on it."""
        store = self.store_with_master()
        train_classifier(store, load_timeline(store).split())
        return store

    def split_master(self) -> DataFrame:
        """Return the master table with a train/test ``split`` column."""
        return load_timeline(self.store_with_master()).split()

    def split_labels(self) -> DataFrame:
        """Return only the key, Kp, target and ``split`` columns of ``split_master``."""
        return Timeline(
            materialize(build_master_labels(self.archive_readings(["kp"])), "labels")
        ).split()
