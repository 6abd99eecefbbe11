"""Analyze storm timing, causes and precursors in the cleaned series."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    expr,
    floor,
    format_string,
    least,
    lit,
    posexplode,
    stddev_pop,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from magnetide.domain import (
    HORIZONS,
    MEASUREMENTS,
    READINGS,
    SERIES_KEY,
    SERIES_HOUR_KEY,
    STORM_KP,
)
from magnetide.functions.columns import clip
from magnetide.functions.solar import is_storm
from magnetide.functions.time import floor_hour, hours_between, utc_date
from magnetide.operators.aggregates import MergeableAggregate
from magnetide.operators.intervals import match_nearest_interval_end
from magnetide.operators.resample import attach_rollup
from magnetide.operators.rows import fill_constant, union_all
from magnetide.operators.runs import aggregate_consecutive_hours
from magnetide.operators.windows import WindowFrame, with_rolling_windows, offset_frame
from magnetide.plans.catalogs import (
    aggregate_cmes_by_hour,
    aggregate_flares_by_hour,
    with_arrival_estimates,
)
from magnetide.session import create_local_dataframe

SPEED_BAND_WIDTH = 250
TOP_SPEED_BAND = 2000


def find_storm_episodes(series: DataFrame) -> DataFrame:
    """Return one row per run of consecutive storm hours, with its peak Kp and solar wind extremes."""
    aggregates = {
        "peak": MergeableAggregate("min", expr("struct(-kp AS negated_kp, datetime)")),
        "min_bz_gse": MergeableAggregate("min", "bz_gse"),
        "max_flow_speed": MergeableAggregate("max", "flow_speed"),
    }
    return aggregate_consecutive_hours(
        series.filter(is_storm()), aggregates, keys=SERIES_KEY
    ).selectExpr(
        "series_id",
        "first_hour AS onset",
        "last_hour",
        "hours AS storm_hours",
        "-peak.negated_kp AS peak_kp",
        "peak.datetime AS peak_time",
        "min_bz_gse",
        "max_flow_speed",
    )


def find_storm_onsets(series: DataFrame) -> DataFrame:
    """Find the ``onset`` of each storm: a storm hour that is not immediately preceded by another."""
    storm_hours = series.filter(is_storm()).select(*SERIES_HOUR_KEY, "kp")
    lagged = with_rolling_windows(
        storm_hours, {"kp_before": offset_frame("kp", -1)}, keys=SERIES_KEY
    )
    return lagged.filter("kp_before IS NULL").select(
        "series_id", col("datetime").alias("onset")
    )


def attribute_to_cmes(
    onsets: DataFrame, cmes: DataFrame, within_hours: int = 24
) -> DataFrame:
    """Match each storm to the previously launched CME whose estimated arrival is nearest to the storm's onset.

    ``error_hours`` is positive if the storm began after the estimated arrival.
    """
    matched = match_nearest_interval_end(
        onsets,
        with_arrival_estimates(cmes),
        "datetime",
        "arrival_estimate",
        within_hours=within_hours,
        carry=["line_id", "cme_speed"],
        keys=SERIES_KEY,
        ts="onset",
    )
    error_hours = hours_between("arrival_estimate", "onset").alias("error_hours")
    return matched.select(
        "series_id",
        "onset",
        "candidate_count",
        col("line_id").alias("cme_line_id"),
        "cme_speed",
        error_hours,
    )


def compute_storm_rate_after_cmes(
    series: DataFrame, cmes: DataFrame, window_hours: int = 24
) -> DataFrame:
    """Compute how often Kp reaches storm level in the ``window_hours`` from CME arrival, by halo flag and speed band."""
    speed_band = (
        floor(least("cme_speed", lit(TOP_SPEED_BAND)) / SPEED_BAND_WIDTH)
        * SPEED_BAND_WIDTH
    )
    arrivals = (
        with_arrival_estimates(cmes)
        .withColumns(
            {
                "datetime": floor_hour("arrival_estimate"),
                "speed_band": speed_band.cast("int"),
            }
        )
        .dropna(subset="datetime")
        .groupBy(*SERIES_HOUR_KEY, "cme_halo", "speed_band")
        .agg(F.count("*").alias("cmes"))
    )
    timeline = union_all([series.select(*SERIES_HOUR_KEY, "kp"), arrivals])
    storm_count = F.sum(when(is_storm("peak"), col("cmes")).otherwise(0))
    return (
        with_rolling_windows(
            timeline,
            {"peak": WindowFrame("max(kp)", 0, window_hours - 1)},
            keys=SERIES_KEY,
        )
        .dropna(subset=["cmes", "peak"])
        .groupBy("cme_halo", "speed_band")
        .agg(
            F.sum("cmes").alias("cme_count"),
            storm_count.alias("storm_count"),
            (storm_count / F.sum("cmes")).alias("storm_rate"),
            expr("sum(peak * cmes) / sum(cmes) AS mean_peak_kp"),
        )
    )


def compute_onset_profile(series: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute each measure's mean and standard deviation per hourly offset within ``window_hours`` of storm onset."""
    is_onset = f"kp >= {STORM_KP} AND nvl(previous_kp < {STORM_KP}, true)"
    readings_with_onsets = with_rolling_windows(
        series.select(*SERIES_HOUR_KEY, *READINGS),
        {"previous_kp": offset_frame("kp", -1)},
        {
            "onsets": WindowFrame(
                f"collect_list(if({is_onset}, datetime, NULL))",
                -window_hours,
                window_hours,
            )
        },
        complete=True,
        keys=SERIES_KEY,
    )
    return (
        readings_with_onsets.withColumn("onset", explode("onsets"))
        .withColumn("offset_hours", hours_between("onset", "datetime").cast("int"))
        .unpivot("offset_hours", list(READINGS), "measure", "value")
        .dropna(subset="value")
        .groupBy("offset_hours", "measure")
        .agg(
            F.count("*").alias("value_count"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("sd_value"),
        )
    )


def compute_lag_correlation(
    series: DataFrame, lags: Sequence[int] = (0, *HORIZONS)
) -> DataFrame:
    """Compute the Pearson correlation of each measurement with future Kp at each lag, pooled across all series."""
    lead_frames = {f"kp_{lag}": offset_frame("kp", lag) for lag in lags}
    hourly_values = series.select(
        *SERIES_HOUR_KEY, "kp", array(*MEASUREMENTS).alias("values")
    )
    has_variance = (F.min("value") < F.max("value")) & (
        F.min("later_kp") < F.max("later_kp")
    )
    pearson = try_divide(
        covar_pop("value", "later_kp"), stddev_pop("value") * stddev_pop("later_kp")
    )
    correlations = (
        with_rolling_windows(hourly_values, lead_frames, complete=True, keys=SERIES_KEY)
        .select("values", posexplode(array(*lead_frames)).alias("lag_slot", "later_kp"))
        .select("lag_slot", "later_kp", posexplode("values").alias("slot", "value"))
        .dropna()
        .groupBy("slot", "lag_slot")
        .agg(
            F.count("*").alias("pairs"),
            when(has_variance, clip(pearson, -1.0, 1.0)).alias("correlation"),
        )
    )
    combinations = create_local_dataframe(
        series.sparkSession,
        (
            {
                "slot": measure_index,
                "measure": name,
                "lag_slot": lag_index,
                "lag_hours": lag,
            }
            for measure_index, name in enumerate(MEASUREMENTS)
            for lag_index, lag in enumerate(lags)
        ),
        "slot int, measure string, lag_slot int, lag_hours int",
    )
    all_correlations = combinations.join(correlations, ["slot", "lag_slot"], "left")
    return all_correlations.select(
        "measure", "lag_hours", zeroifnull("pairs").alias("pair_count"), "correlation"
    )


def summarize_activity_by_period(
    series: DataFrame, cmes: DataFrame, flares: DataFrame
) -> DataFrame:
    """Aggregate storm, CME and flare activity over the master table's hours by month (``YYYY-MM``), year and ``all``."""
    sum_columns = ("cme_count", "cme_halo", "flare_count", "flare_energy")
    sum_exprs = [F.sum(name).alias(name) for name in sum_columns]
    year, month = F.year("month"), F.month("month")
    periods = array(
        format_string("%04d-%02d", year, month), format_string("%04d", year), lit("all")
    )
    return (
        series.transform(attach_rollup, aggregate_cmes_by_hour(cmes), keys=SERIES_KEY)
        .transform(attach_rollup, aggregate_flares_by_hour(flares), keys=SERIES_KEY)
        .transform(fill_constant, ["kp", *sum_columns])
        .groupBy("series_id", trunc(utc_date("datetime"), "month").alias("month"))
        .agg(
            F.count("*").alias("hours"),
            count_if(is_storm()).alias("storms"),
            F.max("kp").alias("kp"),
            *sum_exprs,
        )
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            count_distinct("series_id").alias("series_count"),
            F.sum("hours").alias("row_count"),
            F.sum("storms").alias("storm_hours"),
            F.max("kp").alias("max_kp"),
            *sum_exprs,
        )
    )


def compute_markov_outlook(
    series: DataFrame, step_hours: int = 3, steps: int = 24
) -> DataFrame:
    """Estimate the storm probability at and by each lead time from each integer Kp level, using a Markov chain.

    Spark counts the observed transitions. Kp has ten levels, so the driver handles at most a 10 x 10 matrix.
    """
    hourly_states = series.select(
        *SERIES_HOUR_KEY, floor("kp").cast("int").alias("state")
    ).dropna(subset="state")
    state_pairs = with_rolling_windows(
        hourly_states,
        {"next_state": offset_frame("state", step_hours)},
        keys=SERIES_KEY,
    )
    transitions = state_pairs.groupBy("state", "next_state").count().collect()

    states = sorted({state for state, _, _ in transitions})
    counts = np.zeros((len(states), len(states)))
    for state, next_state, count in transitions:
        if next_state is not None:
            counts[states.index(state), states.index(next_state)] = count
    has_no_transitions = counts.sum(axis=1) == 0
    counts[has_no_transitions, has_no_transitions] = 1
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)

    is_storm_state = np.array(states) >= STORM_KP
    storm_at, storm_by, outlook = (
        is_storm_state.astype(float),
        np.zeros(len(states)),
        [],
    )
    for step in range(1, steps + 1):
        storm_at, storm_by = transition_matrix @ storm_at, transition_matrix @ np.where(
            is_storm_state, 1.0, storm_by
        )
        outlook += [
            {
                "kp_state": state,
                "lead_hours": step * step_hours,
                "storm_at": min(prob, 1.0),
                "storm_by": min(cumulative_prob, 1.0),
            }
            for state, prob, cumulative_prob in zip(
                states, storm_at, storm_by, strict=True
            )
        ]
    return create_local_dataframe(
        series.sparkSession,
        outlook,
        "kp_state int, lead_hours int, storm_at double, storm_by double",
    )
