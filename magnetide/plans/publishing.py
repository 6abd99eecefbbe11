"""Derive published outputs from storm probabilities: horizons, risk levels, fallbacks and power-grid alerts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from magnetide.domain import FALLBACK_PROBABILITIES, SERIES_KEY, SERIES_HOUR_KEY
from magnetide.functions.risk import (
    grid_level,
    horizon_probabilities,
    is_auto_mitigation,
    needs_mitigation,
    probability_column,
    risk_level,
)
from magnetide.functions.time import floor_hour
from magnetide.operators.rows import fill_constant, get_latest_records
from magnetide.operators.windows import with_rolling_windows, offset_frame

_REISSUE_ORDER = ("issued_at", "forecast_id")


def filter_valid_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return logged forecasts with a base time and a probability in [0, 1]. ``datetime`` is the base hour."""
    valid_forecasts = forecast_log.filter(
        "base_time IS NOT NULL AND prob >= 0 AND prob <= 1"
    )
    return valid_forecasts.select(
        "series_id",
        floor_hour("base_time").alias("datetime"),
        "forecast_id",
        "issued_at",
        "prob",
    )


def current_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the most recently issued valid forecast for each series and hour."""
    return get_latest_records(
        filter_valid_forecasts(forecast_log), keys=SERIES_HOUR_KEY, order=_REISSUE_ORDER
    ).drop("issued_at")


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return ``as_of`` and ``prob`` of the current forecast for each series' latest hour. Supports streaming."""
    latest_forecasts = get_latest_records(
        filter_valid_forecasts(forecast_log),
        keys=SERIES_KEY,
        order=("datetime", *_REISSUE_ORDER),
    )
    return latest_forecasts.selectExpr("series_id", "datetime AS as_of", "prob")


def with_horizon_probabilities(forecasts: DataFrame) -> DataFrame:
    """Add the published probability of each horizon, derived from the three-hour ``prob``."""
    return forecasts.withColumns(horizon_probabilities("prob"))


def with_risk_levels(forecasts: DataFrame) -> DataFrame:
    """Add the horizon probabilities and a ``risk_level`` based on the unrounded probability."""
    return with_horizon_probabilities(forecasts).withColumn(
        "risk_level", risk_level("prob")
    )


def with_fallback(
    monitors: DataFrame,
    latest_forecasts: DataFrame,
    defaults: Mapping[int, float] = FALLBACK_PROBABILITIES,
) -> DataFrame:
    """Return each registered series' forecast with status ``live``, or the defaults with status ``mocked``."""
    defaults_by_column = {
        probability_column(hours): default for hours, default in defaults.items()
    }
    return (
        monitors.select("series_id")
        .join(with_horizon_probabilities(latest_forecasts), "series_id", "left")
        .select(
            "series_id",
            "as_of",
            *(
                coalesce(name, lit(default)).alias(name)
                for name, default in defaults_by_column.items()
            ),
            expr("if(prob IS NULL, 'mocked', 'live') AS status"),
        )
    )


def compute_site_alerts(
    sites: DataFrame, latest_forecasts: DataFrame, how: str = "left"
) -> DataFrame:
    """Compute each site's induced-current level and mitigation flag. ``inner`` drops sites without a forecast."""
    return sites.join(latest_forecasts, "series_id", how).select(
        "site_id",
        "series_id",
        "as_of",
        "prob",
        grid_level("prob").alias("gic_level"),
        (is_auto_mitigation("mitigation_mode") & needs_mitigation("prob")).alias(
            "mitigation_on"
        ),
    )


def site_mitigation_hours(sites: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Count each site's hours at elevated levels, hours under mitigation and mitigation activations.

    The forecast history is aggregated per series before the join, so it does not fan out across sites.
    """
    hourly_levels = forecasts.select(
        *SERIES_HOUR_KEY,
        grid_level("prob").alias("level"),
        needs_mitigation("prob").alias("needed"),
    )
    series_totals = (
        with_rolling_windows(
            hourly_levels,
            {"needed_before": offset_frame("needed", -1)},
            keys=SERIES_KEY,
        )
        .groupBy("series_id")
        .agg(
            expr("count(*) AS forecast_hours"),
            expr("count_if(level = 'Moderate') AS moderate_hours"),
            expr("count_if(level = 'Severe') AS severe_hours"),
            expr("count_if(needed) AS mitigation_hours"),
            expr("count_if(needed AND needed_before IS NOT TRUE) AS activations"),
        )
    )
    count_columns = series_totals.columns[1:]
    is_automatic = is_auto_mitigation("mitigation_mode")
    site_totals = sites.join(series_totals, "series_id", "left").withColumns(
        {
            name: when(is_automatic, col(name))
            for name in ("mitigation_hours", "activations")
        }
    )
    return fill_constant(site_totals, count_columns).select("site_id", *count_columns)
