"""Data quality reports on the completeness, consistency and timeliness of the inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    year,
)

from magnetide.domain import (
    FIRST_TIME,
    FORECAST_HORIZON,
    LAST_TIME,
    MEASUREMENTS,
    READINGS,
    SERIES_KEY,
    SERIES_HOUR_KEY,
)
from magnetide.functions.time import hour_number, hours_between, utc_date
from magnetide.operators.fills import forward_fill
from magnetide.operators.grid import find_gaps
from magnetide.plans.readings import get_feed_deliveries
from magnetide.sources.flares import parse_flare_records

PROFILE_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000


def repeated_hours(deduplicated_lines: DataFrame) -> DataFrame:
    """Return duplicated archive hours and the line kept for each, from ``readings.deduplicate_wind_lines`` output."""
    return deduplicated_lines.filter("line_count > 1").select(
        *SERIES_HOUR_KEY, "line_count", col("line_id").alias("kept_line_id")
    )


def series_gaps(wind: DataFrame) -> DataFrame:
    """Find runs of consecutive hours missing from the archive. The master table zero-fills these hours."""
    return find_gaps(wind, keys=SERIES_KEY)


def audit_flare_files(files: DataFrame) -> DataFrame:
    """Report each file's status and its counts of total records, kept records and kept records with zero flux."""
    in_period = col("datetime").between(FIRST_TIME, LAST_TIME)
    return (
        parse_flare_records(files)
        .groupBy("file_id", "series_id", "file_name", "status")
        .agg(
            count_if("is_record").alias("record_count"),
            count_if(in_period).alias("kept_count"),
            count_if(in_period & (col("flare_energy") == 0)).alias("zero_flux_count"),
        )
    )


def compute_measurement_coverage(readings: DataFrame) -> DataFrame:
    """Compute the fraction of hours with an observed value and the longest gap, per series and measure."""
    hour = hour_number("datetime")
    observed_hours = readings.withColumns(
        {name: when(isnotnull(name), hour) for name in READINGS}
    )
    # Hours since the measure was last observed; null before its first observation.
    gap_hours = col("hour") - col("last_known").cast("long")
    total_count = count("*")
    observed_count = count_if(gap_hours == 0)
    return (
        forward_fill(observed_hours, READINGS, keys=SERIES_KEY, absent_hours="fill")
        .withColumn("hour", hour)
        .unpivot(["series_id", "hour"], list(READINGS), "measure", "last_known")
        .groupBy("series_id", "measure")
        .agg(
            total_count.alias("total_hours"),
            observed_count.alias("known_hours"),
            (observed_count / total_count).alias("known_share"),
            greatest(F.max(gap_hours), count_if(gap_hours.isNull())).alias(
                "longest_gap_hours"
            ),
        )
    )


def reconcile_feed(
    archive: DataFrame, feed: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Summarize feed-to-archive differences per series and measure, over the hours where both have a value."""
    return (
        feed.alias("feed")
        .join(archive.alias("archive"), list(SERIES_HOUR_KEY))
        .selectExpr(
            "series_id",
            *(f"abs(feed.{name} - archive.{name}) AS {name}" for name in READINGS),
        )
        .unpivot("series_id", list(READINGS), "measure", "difference")
        .dropna(subset="difference")
        .groupBy("series_id", "measure")
        .agg(
            count("*").alias("pair_count"),
            count_if(col("difference") > tolerance).alias("differing_count"),
            avg("difference").alias("mean_abs_difference"),
            F.max("difference").alias("max_abs_difference"),
        )
    )


def compute_feed_latency(
    feed: DataFrame, deadline_hours: float = FORECAST_HORIZON
) -> DataFrame:
    """Summarize delivery latency and count the corrected hours for each series.

    Latency runs from the start of an hour to the arrival of its first reading. An hour is late if its
    latency exceeds the deadline. By default, that means its forecast target time has already passed.
    """
    delay = hours_between("datetime", F.min("received_at"))
    return (
        get_feed_deliveries(feed)
        .groupBy(*SERIES_HOUR_KEY)
        .agg(
            delay.alias("delay"),
            (F.min("reading_id") < F.max("reading_id")).alias("corrected"),
        )
        .groupBy("series_id")
        .agg(
            count("*").alias("delivered_hours"),
            count_if("corrected").alias("corrected_hours"),
            count_if(col("delay") > deadline_hours).alias("late_hours"),
            avg("delay").alias("mean_delay_hours"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


def compute_yearly_quantiles(
    readings: DataFrame, quantiles: Sequence[float] = PROFILE_QUANTILES
) -> DataFrame:
    """Compute approximate quantiles of each measurement's non-null values, per year across all series."""
    quantile_levels = lit(list(quantiles))
    # Aggregating in wide format keeps the group count low, so the quantile sketches are built without a sort.
    profiles = (
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, quantile_levels, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in MEASUREMENTS
    )
    return (
        readings.groupBy(year(utc_date("datetime")).alias("year"))
        .agg(array(*profiles).alias("profiles"))
        .select("year", inline_outer("profiles"))
        .select("*", posexplode("estimates").alias("position", "quantile_value"))
        .select(
            "year",
            "measure",
            get(quantile_levels, "position").alias("quantile"),
            "value_count",
            "quantile_value",
        )
    )
