"""Verify published forecasts against subsequent Kp observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from magnetide.domain import FORECAST_HORIZON, HORIZONS, SERIES_KEY, SERIES_HOUR_KEY
from magnetide.functions.risk import should_alert, probability_column
from magnetide.functions.solar import is_storm
from magnetide.functions.time import hours_between, shift_hours
from magnetide.operators.aggregates import MergeableAggregate
from magnetide.operators.resample import attach_rollup
from magnetide.operators.rows import fill_constant
from magnetide.operators.runs import aggregate_consecutive_hours
from magnetide.plans.metrics import brier_score, confusion_counts
from magnetide.plans.publishing import with_horizon_probabilities
from magnetide.plans.storms import find_storm_onsets


def verify_forecasts(
    current_forecasts_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Compute confusion counts and the Brier score of the published probabilities, per series and horizon."""
    horizon_structs = ", ".join(
        f"struct({hours} AS horizon_hours, {probability_column(hours)} AS prob)"
        for hours in HORIZONS
    )
    labels_df = readings_df.dropna(subset="kp").select(
        *SERIES_HOUR_KEY, is_storm().cast("int").alias("label")
    )
    return (
        with_horizon_probabilities(current_forecasts_df)
        .selectExpr(*SERIES_HOUR_KEY, f"inline(array({horizon_structs}))")
        .withColumn("datetime", shift_hours("datetime", col("horizon_hours")))
        .join(labels_df, list(SERIES_HOUR_KEY))
        .groupBy("series_id", "horizon_hours")
        .agg(*confusion_counts(should_alert()), brier_score())
    )


def alert_episodes(
    current_forecasts_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Group consecutive alert hours into ``hit``, ``false_alarm`` or ``unknown`` episodes by Kp at the forecast horizon."""
    target_kp_df = readings_df.select(
        "series_id", shift_hours("datetime", -FORECAST_HORIZON).alias("datetime"), "kp"
    )
    alert_hours_df = attach_rollup(
        current_forecasts_df.filter(should_alert()), target_kp_df, keys=SERIES_KEY
    )
    peak_aggs = {
        "peak_prob": MergeableAggregate("max", "prob"),
        "peak_kp": MergeableAggregate("max", "kp"),
    }
    episodes_df = aggregate_consecutive_hours(
        alert_hours_df, peak_aggs, keys=SERIES_KEY
    )
    outcome = (
        when(isnull("peak_kp"), "unknown")
        .when(is_storm("peak_kp"), "hit")
        .otherwise("false_alarm")
    )
    return episodes_df.withColumnRenamed("hours", "alert_hours").withColumn(
        "outcome", outcome
    )


def compute_warning_lead_time(
    valid_forecasts_df: DataFrame,
    readings_df: DataFrame,
    max_lead_hours: int = max(HORIZONS),
) -> DataFrame:
    """Count the advance alerts for the hours preceding each storm onset, and compute the lead time of the earliest.

    Superseded alerts still count, since they had already been published.
    """
    warnings_df = (
        valid_forecasts_df.filter(should_alert())
        .distinct()
        .selectExpr("*", f"explode(sequence(1, {max_lead_hours})) AS lead")
        .withColumn("onset", shift_hours("datetime", col("lead")))
        .filter("issued_at < onset")
        .groupBy("series_id", "onset")
        .agg(
            count("*").alias("warning_count"),
            F.min("issued_at").alias("first_warning_at"),
        )
    )
    onsets_df = fill_constant(
        find_storm_onsets(readings_df).join(
            warnings_df, ["series_id", "onset"], "left"
        ),
        ["warning_count"],
    )
    return onsets_df.withColumn(
        "lead_hours", hours_between("first_warning_at", "onset")
    )


def forecast_outcome() -> Column:
    """Return ``hit``, ``miss``, ``false_alarm`` or ``calm`` from ``prob`` and ``kp``, or ``pending`` if Kp is null."""
    return (
        when(isnull("kp"), "pending")
        .when(is_storm(), when(should_alert(), "hit").otherwise("miss"))
        .otherwise(when(should_alert(), "false_alarm").otherwise("calm"))
    )
