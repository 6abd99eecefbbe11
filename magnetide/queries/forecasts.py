"""Queries for forecast publishing, power grid alerts and forecast verification."""

from pyspark.sql import DataFrame, SparkSession

from magnetide.plans import hindsight, publishing, recalibration, verification
from magnetide.queries.inputs import Inputs
from magnetide.sources.store import Store


def forecast_risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each hour's current forecast as three horizon probabilities and a risk level."""
    return publishing.with_risk_levels(Inputs(spark, data_dir).current_forecasts())


def forecast_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged forecast for each registered series, falling back to flagged defaults."""
    inputs = Inputs(spark, data_dir)
    return publishing.with_fallback(
        inputs.table("monitors"),
        publishing.get_latest_forecasts(inputs.table("forecast_log")),
    )


def grid_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest induced-current level and mitigation flag for each power grid site."""
    inputs = Inputs(spark, data_dir)
    return publishing.compute_site_alerts(
        inputs.table("grid_sites"),
        publishing.get_latest_forecasts(inputs.table("forecast_log")),
    )


def site_mitigation_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's hours at elevated alert levels and its mitigation usage over the full history."""
    inputs = Inputs(spark, data_dir)
    return publishing.site_mitigation_hours(
        inputs.table("grid_sites"), inputs.current_forecasts()
    )


def verify_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate published forecasts against subsequent Kp observations, per series and horizon."""
    inputs = Inputs(spark, data_dir)
    return verification.verify_forecasts(
        inputs.current_forecasts(), inputs.feed_readings(["kp"])
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alert hours into episodes, and identify hits and false alarms."""
    inputs = Inputs(spark, data_dir)
    return verification.alert_episodes(
        inputs.current_forecasts(), inputs.feed_readings(["kp"])
    )


def storm_warning_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the advance warning count and lead time for each observed storm onset."""
    inputs = Inputs(spark, data_dir)
    valid_forecasts_df = publishing.filter_valid_forecasts(inputs.table("forecast_log"))
    return verification.compute_warning_lead_time(
        valid_forecasts_df, inputs.feed_readings(["kp"])
    )


def recalibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a probability calibration on verified forecasts, and publish the latest 20% recalibrated."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    return recalibration.recalibrate_forecasts(
        store, inputs.current_forecasts(), inputs.feed_readings(["kp"])
    )


def forecast_inputs_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading and flares available as of each forecast's issue time, and the data that arrived later."""
    tables = map(
        Inputs(spark, data_dir).table, ("forecast_log", "wind_feed", "solar_events")
    )
    return hindsight.get_point_in_time_inputs(*tables)
