"""Restartable end-to-end pipeline from raw files to published risk levels."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from magnetide.domain import LABEL
from magnetide.functions.risk import risk_level
from magnetide.models.ensemble import DEFAULT_SETTINGS, BoostingSettings
from magnetide.models.registry import load_model
from magnetide.operators.rows import fill_constant
from magnetide.plans.ingest import LandingZone
from magnetide.plans.master import LatestFeatureCache, get_master_table, write_master
from magnetide.plans.publishing import with_horizon_probabilities
from magnetide.plans.serving import score_latest_hours
from magnetide.plans.training import (
    evaluate,
    get_scored_test_table,
    load_timeline,
    train_classifier,
)
from magnetide.sources import schemas
from magnetide.sources.filesystem import Location
from magnetide.sources.raw import RawSources
from magnetide.sources.store import Store

log = logging.getLogger(__name__)


class ForecastPipeline:
    """Ingest, build the master table, train, evaluate and publish. Each stage reads persisted upstream output.

    Each stage writes a completion marker under the ``run`` name. Restarting the same run skips the
    completed stages; a new run name executes every stage again.
    """

    def __init__(
        self,
        raw_sources: RawSources,
        store: Store,
        run: str = "first",
        settings: BoostingSettings = DEFAULT_SETTINGS,
    ):
        self._raw = raw_sources
        self._store = store
        self._run = run
        self._settings = settings
        schema = f"series_id bigint, as_of timestamp, {schemas.PROBABILITIES}, risk_level string"
        self.risk_levels = store.table("risk_levels", schema, file_format="json")

    def run(self) -> list[str]:
        """Run the stages that have not finished, and return their names."""
        executed = []
        for stage in (
            self.ingest,
            self.build_master,
            self.train,
            self.evaluate,
            self.publish,
        ):
            marker = Location(
                self._store.spark,
                self._store.path(f"runs/{self._run}/{stage.__name__}.done"),
            )
            if marker.exists():
                log.info("Skipping %s, which has finished.", stage.__name__)
                continue
            stage()
            marker.create_empty()
            executed.append(stage.__name__)
        return executed

    def ingest(self) -> None:
        """Ingest the three sources into the landing zone as typed tables."""
        # Do not treat a failed source as absent: continuing would train without a catalog that should be there.
        for error in LandingZone(self._store).ingest(self._raw).values():
            raise error

    def build_master(self) -> None:
        """Build and write the master table from the ingested sources."""
        write_master(LandingZone(self._store).typed_sources(), self._store)

    def train(self) -> None:
        """Fit and save the classifier."""
        train_classifier(self._store, self._split, self._settings)

    def evaluate(self) -> None:
        """Write the saved model's test scores and reports."""
        evaluate(self._store, self._split, load_model(self._store))

    def publish(self) -> None:
        """Write the latest probabilities and risk level for each series."""
        forecasts = with_horizon_probabilities(
            score_latest_hours(
                LatestFeatureCache(self._store).read(), load_model(self._store)
            )
        )
        self.risk_levels.replace(
            forecasts.withColumn("risk_level", risk_level("kp_probability_3h"))
        )

    def summary(self) -> DataFrame:
        """Return the master, storm and test row counts and the published forecast for each series."""
        master = get_master_table(self._store).read()
        master_counts = master.groupBy("series_id").agg(
            count("*").alias("master_rows"), F.sum(LABEL).alias("storm_rows")
        )
        test_counts = (
            get_scored_test_table(self._store)
            .read()
            .groupBy("series_id")
            .agg(count("*").alias("test_rows"))
        )
        forecasts = self.risk_levels.read().select(
            "series_id", "as_of", "kp_probability_3h", "risk_level"
        )
        return fill_constant(
            master_counts.join(test_counts, "series_id", "left"), ["test_rows"]
        ).join(forecasts, "series_id")

    @cached_property
    def _split(self) -> DataFrame:
        return load_timeline(self._store).split()
