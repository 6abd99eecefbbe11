"""Fit a probability calibration curve on verified forecasts and apply it to later forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lead,
    least,
    lit,
    sequence,
)

from magnetide.domain import FORECAST_HORIZON, SERIES_KEY, SERIES_HOUR_KEY
from magnetide.functions.risk import risk_level
from magnetide.functions.solar import is_storm
from magnetide.functions.time import shift_hours
from magnetide.operators.resample import attach_rollup
from magnetide.plans.datasets import Timeline
from magnetide.plans.metrics import isotonic_calibration
from magnetide.session import materialize
from magnetide.sources.store import Store, StoredTable

# Bin count for the range join: a forecast is compared only with the calibration segments that overlap its bin.
_NUM_BINS = 4096


def get_calibration_table(store: Store) -> StoredTable:
    """Return the table that stores the calibration curve as linear segments over ``[low, high)``."""
    return store.table(
        "models/calibration", "low double, high double, at_low double, at_high double"
    )


def recalibrate_forecasts(
    store: Store, forecasts: DataFrame, readings: DataFrame
) -> DataFrame:
    """Fit and save a calibration curve on the first 80% of the forecasts, then calibrate and store the rest.

    ``storm`` is the outcome in ``readings`` three hours later. Forecasts without one are excluded from the fit.
    """
    base_hour = shift_hours("datetime", -FORECAST_HORIZON).alias("datetime")
    outcomes = readings.select(
        "series_id", base_hour, is_storm().cast("int").alias("storm")
    )
    split_forecasts = Timeline(
        materialize(attach_rollup(forecasts, outcomes, keys=SERIES_KEY), "verified")
    ).split()
    train_scores = split_forecasts.filter(
        "split = 'train' AND storm IS NOT NULL"
    ).selectExpr("storm AS label", "prob")
    get_calibration_table(store).replace(fit_calibration(train_scores))
    test_forecasts = split_forecasts.filter("split = 'test'").select(
        *SERIES_HOUR_KEY, "forecast_id", "prob", "storm"
    )
    return store.keep(
        "calibrated_forecasts",
        with_calibration(test_forecasts, get_calibration_table(store).read()),
    )


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit an isotonic regression of ``label`` on ``prob``, linear between scores and constant outside their range."""
    pools = (
        isotonic_calibration(scores)
        .groupBy("calibrated")
        .agg(array(F.min("prob"), F.max("prob")).alias("ends"))
    )
    knots = pools.select(
        explode(array_distinct("ends")).alias("low"), col("calibrated").alias("at_low")
    )
    # An unpartitioned window is safe: there are few pools, with at most two rows each. See ``operators.isotonic``.
    knot_window = Window.orderBy("low")
    next_value = coalesce(lead("at_low").over(knot_window), "at_low")
    segments = knots.select(
        "low",
        lead("low", 1, 2.0).over(knot_window).alias("high"),
        "at_low",
        next_value.alias("at_high"),
    )
    first_segment = knots.selectExpr(
        "0D AS low",
        "min(low) AS high",
        "min(at_low) AS at_low",
        "min(at_low) AS at_high",
    )
    return segments.union(first_segment).filter("low < high")


def with_calibration(forecasts: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``calibrated_prob`` and its ``risk_level``, falling back to ``prob`` if ``segments`` is empty."""

    def get_bin_index(column: str) -> Column:
        return floor(least(col(column), lit(1.0)) * _NUM_BINS)

    binned_segments = segments.withColumn(
        "cell", explode(sequence(get_bin_index("low"), get_bin_index("high")))
    )
    joined = forecasts.join(
        binned_segments,
        (get_bin_index("prob") == col("cell")) & expr("prob >= low AND prob < high"),
        "left",
    )
    interpolated_prob = expr(
        "least(at_high, at_low + (at_high - at_low) * ((prob - low) / (high - low)))"
    )
    calibrated = joined.select(
        *forecasts.columns, coalesce(interpolated_prob, "prob").alias("calibrated_prob")
    )
    return calibrated.withColumn(
        "risk_level", risk_level(F.round("calibrated_prob", 4))
    )
