"""Datasets derived from the CME and flare catalogs alone: hourly totals, arrival estimates and event associations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from magnetide.domain import TIME_TO_ARRIVAL_COLUMN, NO_ARRIVAL_HOURS, SERIES_KEY
from magnetide.functions.solar import travel_hours
from magnetide.functions.time import HOUR_SECONDS, add_hours, hours_between
from magnetide.operators.aggregates import MergeableAggregate
from magnetide.operators.grid import fill_missing_hours
from magnetide.operators.intervals import (
    HOURS_PER_DAY,
    find_earliest_end_changes,
    aggregate_preceding_events,
    compute_time_until_end,
)
from magnetide.operators.overtaking import with_overtaking_groups
from magnetide.operators.resample import attach_rollup, resample
from magnetide.operators.rows import fill_constant, union_all
from magnetide.operators.windows import ForwardFilledTable

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGION_SKETCH_BITS = 14


def aggregate_cmes_by_hour(cmes: DataFrame, label: str = "start") -> DataFrame:
    """Compute the maximum speed, halo count and CME count for each hour with a launch.

    Supports batch and streaming DataFrames.
    """
    aggregates = {
        "cme_speed": F.max("cme_speed"),
        "cme_halo": F.sum("cme_halo"),
        "cme_count": count("*"),
    }
    return resample(cmes, aggregates, keys=SERIES_KEY, label=label)


def aggregate_flares_by_hour(flares: DataFrame, label: str = "start") -> DataFrame:
    """Compute the total flux and flare count for each hour with a flare.

    The count includes flares with an unparseable class but excludes those with a null class.
    """
    aggregates = {
        "flare_energy": F.sum("flare_energy"),
        "flare_count": count("flare_class"),
    }
    return resample(flares, aggregates, keys=SERIES_KEY, label=label)


def build_cme_grid(cmes: DataFrame) -> DataFrame:
    """Aggregate CMEs by hour, filling gaps with a null speed and zero counts."""
    return fill_constant(
        fill_missing_hours(aggregate_cmes_by_hour(cmes), keys=SERIES_KEY),
        ["cme_halo", "cme_count"],
    )


def build_flare_grid(flares: DataFrame) -> DataFrame:
    """Aggregate flares by hour, filling gaps with zeros."""
    return fill_constant(
        fill_missing_hours(aggregate_flares_by_hour(flares), keys=SERIES_KEY),
        ["flare_energy", "flare_count"],
    )


def with_arrival_estimates(cmes: DataFrame) -> DataFrame:
    """Add ``travel_time_h`` and ``arrival_estimate``, assuming that each CME travels at constant speed."""
    with_travel_time = cmes.withColumn("travel_time_h", travel_hours("cme_speed"))
    return with_travel_time.withColumn(
        "arrival_estimate", add_hours("datetime", "travel_time_h")
    )


def compute_hourly_countdown(cmes: DataFrame) -> DataFrame:
    """For each hour, compute the hours until the next in-transit CME arrives, if below ``NO_ARRIVAL_HOURS``.

    Supports batch and streaming DataFrames.
    """
    arrivals = with_arrival_estimates(cmes)
    return compute_time_until_end(
        arrivals,
        "datetime",
        "arrival_estimate",
        below=NO_ARRIVAL_HOURS,
        name=TIME_TO_ARRIVAL_COLUMN,
        keys=SERIES_KEY,
    )


def get_next_arrivals(cmes: DataFrame) -> ForwardFilledTable:
    """Return the next ``arrival_estimate`` as a sparse table (few rows per day) to attach in ``with_rolling_windows``."""
    arrivals = with_arrival_estimates(cmes)
    changes = find_earliest_end_changes(
        arrivals,
        "datetime",
        "arrival_estimate",
        within_hours=NO_ARRIVAL_HOURS,
        keys=SERIES_KEY,
    )
    return ForwardFilledTable(changes, HOURS_PER_DAY)


def hours_to_arrival() -> Column:
    """Return the hours until the arrival attached from ``get_next_arrivals``, or null if no CME is due."""
    return when(
        col("arrival_estimate") > col("datetime"),
        hours_between("datetime", "arrival_estimate"),
    )


def build_hourly_events(cmes: DataFrame, flares: DataFrame) -> DataFrame:
    """Union all hourly catalog features: CME totals, flare totals and arrival countdowns."""
    return union_all(
        [
            aggregate_cmes_by_hour(cmes),
            aggregate_flares_by_hour(flares),
            compute_hourly_countdown(cmes),
        ]
    )


def with_countdown(hourly_df: DataFrame, cmes: DataFrame) -> DataFrame:
    """Add the arrival countdown to every row of ``hourly_df``, defaulting to ``NO_ARRIVAL_HOURS`` if no CME is due."""
    return fill_constant(
        attach_rollup(hourly_df, compute_hourly_countdown(cmes), keys=SERIES_KEY),
        [TIME_TO_ARRIVAL_COLUMN],
        NO_ARRIVAL_HOURS,
    )


def summarize_flares_before_launch(
    cmes: DataFrame, flares: DataFrame, lookback_hours: int = 2
) -> DataFrame:
    """Return the count, latest start time and maximum energy of flares in the ``lookback_hours`` up to each launch."""
    aggregates = {
        "flare_count": MergeableAggregate("sum", lit(1)),
        "last_flare_time": MergeableAggregate("max", "datetime"),
        "top_flare_energy": MergeableAggregate("max", "flare_energy"),
    }
    launches = cmes.select("line_id", "series_id", "datetime")
    flare_stats = aggregate_preceding_events(
        launches,
        flares,
        aggregates,
        seconds=lookback_hours * HOUR_SECONDS,
        keys=SERIES_KEY,
    )
    return fill_constant(flare_stats, ["flare_count"])


def group_overtaking_cmes(cmes: DataFrame, within_hours: int = 24) -> DataFrame:
    """Group CMEs that overtake each other. Constant-speed arrival estimates are least reliable for these."""
    arrivals = (
        with_arrival_estimates(cmes)
        .select("line_id", "series_id", "datetime", "arrival_estimate")
        .dropna()
    )
    grouped = with_overtaking_groups(
        arrivals,
        "datetime",
        "arrival_estimate",
        id_column="line_id",
        within_hours=within_hours,
        keys=SERIES_KEY,
    )
    return grouped.selectExpr(
        "line_id",
        "series_id",
        "group_id AS group_line_id",
        "group_size",
        "group_first_end AS group_first_arrival",
    )


def summarize_active_regions(events: DataFrame) -> DataFrame:
    """Count the selected flares and estimate their number of distinct active regions, per year and overall."""
    region_hash = when(
        col("active_region") != "", xxhash64("series_id", "active_region")
    )
    return (
        events.select("event_id", "year", region_hash.alias("region"))
        .distinct()
        .groupBy("year")
        .agg(
            count("*").alias("flares"),
            hll_sketch_agg("region", _REGION_SKETCH_BITS).alias("regions"),
        )
        .selectExpr(
            "explode(array(string(year), 'all')) AS period", "flares", "regions"
        )
        .groupBy("period")
        .agg(
            F.sum("flares").alias("flare_count"),
            hll_sketch_estimate(hll_union_agg("regions")).alias("region_estimate"),
        )
    )
