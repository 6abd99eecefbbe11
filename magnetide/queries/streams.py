"""Queries that run a streaming job against a scratch store until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from magnetide.queries.inputs import Inputs
from magnetide.sources.store import Store
from magnetide.streaming import catalogs, forecasts, live, master, wind


def stream_wind_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archive lines as they arrive, and append them to the typed table exactly once."""
    return wind.build_wind_ingest_job(
        Inputs(spark, data_dir).stream("wind_lines"), Store.scratch(spark)
    ).catch_up()


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a table of current hourly readings, handling duplicates, corrections and late data."""
    return wind.build_current_readings_job(
        Inputs(spark, data_dir).stream("wind_feed"), Store.scratch(spark)
    ).catch_up()


def stream_storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track storm episodes as readings and corrections arrive."""
    return wind.build_storm_episodes_job(
        Inputs(spark, data_dir).stream("wind_feed"), Store.scratch(spark)
    ).catch_up()


def stream_cme_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly CME aggregates as catalog lines arrive."""
    return catalogs.cme_hourly(
        Inputs(spark, data_dir).stream("cme_lines"), Store.scratch(spark)
    ).catch_up()


def stream_arrival_countdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an hourly countdown to the next CME arrival."""
    return catalogs.arrival_countdown(
        Inputs(spark, data_dir).stream("cme_lines"), Store.scratch(spark)
    ).catch_up()


def stream_flare_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the rolling 6-hour and 12-hour flare features from the live event catalog."""
    return catalogs.build_flare_rolling_job(
        Inputs(spark, data_dir).stream("solar_events"), Store.scratch(spark)
    ).catch_up()


def stream_forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each forecast once its Kp observation is available, regardless of which arrives first."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    return forecasts.build_forecast_outcomes_job(
        inputs.stream("forecast_log"), inputs.stream("wind_feed"), store
    ).catch_up()


def stream_grid_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each grid site's alert level and mitigation flag as forecasts arrive."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    return forecasts.grid_alerts(
        inputs.stream("forecast_log"), inputs.table("grid_sites"), store
    ).catch_up()


def stream_live_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the archive, then score each series' latest feed hour as readings arrive."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store_with_model()
    return live.build_live_forecast_job(
        inputs.stream("wind_feed"), inputs.cmes(), inputs.flares(), store
    ).catch_up()


def stream_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the master table consistent with a full rebuild as archive lines, CME lines and flare files arrive."""
    streams = map(
        Inputs(spark, data_dir).stream, ("wind_lines", "cme_lines", "flare_files")
    )
    return master.build_master_table_job(*streams, Store.scratch(spark)).catch_up()
