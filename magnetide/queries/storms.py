"""Queries for storms in the archive and their causes."""

from pyspark.sql import DataFrame, SparkSession

from magnetide.models import regimes
from magnetide.plans import storms
from magnetide.queries.inputs import Inputs


def storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List storm episodes with their duration, peak and solar-wind extremes."""
    return storms.find_storm_episodes(
        Inputs(spark, data_dir).clean_series(["bz_gse", "flow_speed", "kp"])
    )


def storm_cme_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each storm to the CME whose estimated arrival is nearest its onset, and compute the timing error."""
    inputs = Inputs(spark, data_dir)
    return storms.attribute_to_cmes(
        storms.find_storm_onsets(inputs.clean_series(["kp"])), inputs.cmes()
    )


def cme_storm_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the storm rate after estimated CME arrivals, grouped by speed and halo flag."""
    inputs = Inputs(spark, data_dir)
    return storms.compute_storm_rate_after_cmes(
        inputs.clean_series(["kp"]), inputs.cmes()
    )


def storm_onset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the solar wind by hour relative to onset across all storms, to show storm precursors."""
    return storms.compute_onset_profile(Inputs(spark, data_dir).clean_series())


def kp_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each measurement with Kp at zero lag and at the three forecast horizons."""
    return storms.compute_lag_correlation(Inputs(spark, data_dir).clean_series())


def activity_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize storms, CMEs and flares by month, by year and overall, to track the solar cycle."""
    inputs = Inputs(spark, data_dir)
    return storms.summarize_activity_by_period(
        inputs.clean_series(["kp"]), inputs.cmes(), inputs.flares()
    )


def kp_markov_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a three-day storm outlook for each Kp level from a Markov chain of observed three-hour transitions."""
    return storms.compute_markov_outlook(Inputs(spark, data_dir).clean_series(["kp"]))


def wind_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the hourly feed readings into four solar-wind regimes, ordered from slowest to fastest."""
    return regimes.cluster_wind_regimes(
        Inputs(spark, data_dir).feed_readings(regimes.REGIME_MEASUREMENTS)
    )
