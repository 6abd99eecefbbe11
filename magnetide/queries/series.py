"""Queries for the hourly wind series from the archive and the feed, and their data quality."""

from pyspark.sql import DataFrame, SparkSession

from magnetide.plans import quality, readings
from magnetide.plans.refresh import StoredReadings
from magnetide.queries.inputs import Inputs
from magnetide.sources.store import Store


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask and fill the archive's readings and complete the hourly grid. Also writes a duplicate hours report."""
    store = Store.scratch(spark)
    deduplicated_df = store.keep(
        "archive_hours", readings.deduplicate_wind_lines(Inputs(spark, data_dir).wind())
    )
    store.write_reports({"repeated_hours": quality.repeated_hours(deduplicated_df)})
    return readings.clean_series(deduplicated_df)


def repeated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive's duplicate hours and the line retained for each by deduplication."""
    return quality.repeated_hours(
        readings.deduplicate_wind_lines(Inputs(spark, data_dir).wind(columns=()))
    )


def decode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the current reading per series and hour, with fill values masked and Kp decoded."""
    return Inputs(spark, data_dir).feed_readings().drop("received_at")


def upsert_wind_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's readings, then upsert the feed to add new hours and fill missing values."""
    inputs = Inputs(spark, data_dir)
    stored_readings = StoredReadings(Store.scratch(spark))
    stored_readings.start(inputs.archive_readings())
    stored_readings.merge(inputs.feed_readings())
    return stored_readings.read()


def last_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each sensor's feed values over the hourly grid."""
    return readings.forward_fill_readings(Inputs(spark, data_dir).feed_readings())


def interpolate_on_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the feed's hourly grid before interpolating, so that missing hours are imputed."""
    return readings.interpolate_on_grid(Inputs(spark, data_dir).feed_readings())


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feed hour with whether a storm occurs 1, 3 and 6 hours later, or null if unknown."""
    return readings.horizon_labels(Inputs(spark, data_dir).feed_readings(["kp"]))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of consecutive hours missing from the archive."""
    return quality.series_gaps(Inputs(spark, data_dir).wind(columns=()))


def measurement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report measurement coverage per series, and each sensor's longest outage."""
    return quality.compute_measurement_coverage(
        Inputs(spark, data_dir).archive_readings()
    )


def measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measurement's yearly distribution with approximate quantiles."""
    return quality.compute_yearly_quantiles(Inputs(spark, data_dir).archive_readings())


def feed_archive_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the preliminary feed with the archive over their overlapping hours."""
    inputs = Inputs(spark, data_dir)
    return quality.reconcile_feed(inputs.archive_readings(), inputs.feed_readings())


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed latency and correction frequency per series."""
    return quality.compute_feed_latency(Inputs(spark, data_dir).table("wind_feed"))
