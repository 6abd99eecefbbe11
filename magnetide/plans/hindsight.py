"""Point-in-time inputs for each forecast, and the corrections and late-arriving data that followed.

Inputs are bitemporal: each has an event time and an arrival time. Instead of joining forecasts to individual
deliveries or flares, as-of lookups union them and use a window partitioned by series and hour, ordered by arrival.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    last,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from magnetide.domain import READINGS, ROLLING_EVENTS, SERIES_HOUR_KEY
from magnetide.functions.columns import cumulative_window
from magnetide.functions.time import floor_hour, hour_number, shift_hours
from magnetide.operators.rows import union_all
from magnetide.plans.publishing import filter_valid_forecasts
from magnetide.plans.readings import decode_readings, get_feed_deliveries
from magnetide.session import materialize
from magnetide.sources.flares import select_events

# Bounds each forecast's lookup: it scans one block's hours, then falls back to at most 1,781 blocks of its series.
_BLOCK_HOURS = 128
_, _, _FLARE_HOURS = ROLLING_EVENTS["flare_count_12h"]


def get_point_in_time_inputs(
    forecast_log: DataFrame, feed: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the inputs of each valid forecast as of ``issued_at``, including superseded forecasts.

    The inputs are the latest reading at or before ``base_hour``, however old, and the flares of the last twelve hours.
    ``corrected_later`` and ``missed_flares`` report late-arriving data. Duplicate rows count once.
    """
    forecasts = (
        filter_valid_forecasts(forecast_log)
        .distinct()
        .withColumnRenamed("datetime", "base_hour")
    )
    deliveries = decode_readings(get_feed_deliveries(feed)).select(
        *SERIES_HOUR_KEY, "reading_id", "received_at", *READINGS
    )
    enriched_df = _with_flares_as_of_issue(
        _with_reading_hour(forecasts, deliveries), select_events(events)
    )
    return _with_reading_as_of_issue(enriched_df, deliveries).select(
        *(
            "forecast_id",
            "series_id",
            "issued_at",
            "base_hour",
            "reading_hour",
            "reading_id",
            *READINGS,
        ),
        *(
            "corrected_later",
            "flare_energy_sum_12h",
            "flare_count_12h",
            "missed_flares",
        ),
    )


def _with_reading_hour(forecasts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``reading_hour``: the latest hour at or before ``base_hour`` with a reading received by ``issued_at``."""

    def get_block_index(time_col: str) -> Column:
        return floor(hour_number(time_col) / _BLOCK_HOURS)

    def get_latest_available(array_col: str, upper_bound: Column) -> Column:
        return array_max(
            F.filter(
                array_col,
                lambda e: (e.place <= upper_bound) & (e.arrived <= col("issued_at")),
            ).place
        )

    hourly_arrivals = deliveries.groupBy(*SERIES_HOUR_KEY).agg(
        F.min("received_at").alias("arrived")
    )
    block_arrivals = hourly_arrivals.groupBy(
        "series_id", get_block_index("datetime").alias("block")
    ).agg(
        expr("collect_list(struct(datetime AS place, arrived)) AS hours"),
        F.min("arrived").alias("arrived"),
    )
    block_arrivals = materialize(block_arrivals, "arrivals")
    series_arrivals = block_arrivals.groupBy("series_id").agg(
        expr("collect_list(struct(block AS place, arrived)) AS blocks")
    )

    def find_hour_in_block(df: DataFrame, block: Column) -> DataFrame:
        joined_df = df.select(*forecasts.columns, block.alias("block")).join(
            block_arrivals, ["series_id", "block"], "left"
        )
        return joined_df.select(
            *forecasts.columns,
            get_latest_available("hours", col("base_hour")).alias("reading_hour"),
        )

    same_block_df = materialize(
        find_hour_in_block(forecasts, get_block_index("base_hour")), "reading-hours"
    )
    unmatched_df = same_block_df.filter("reading_hour IS NULL").join(
        materialize(series_arrivals, "series-arrivals"), "series_id", "left"
    )
    fallback_df = find_hour_in_block(
        unmatched_df, get_latest_available("blocks", get_block_index("base_hour") - 1)
    )
    return same_block_df.filter("reading_hour IS NOT NULL").union(fallback_df)


def _with_reading_as_of_issue(forecasts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add the version of the reading for ``reading_hour`` that was current at ``issued_at``."""
    versions = deliveries.select(
        "series_id",
        col("datetime").alias("reading_hour"),
        col("received_at").alias("arrived"),
        struct("reading_id", *READINGS).alias("version"),
    )
    combined_df = union_all(
        [versions, forecasts.withColumn("arrived", col("issued_at"))]
    )
    # Salt forecasts that have no reading with their base hour to avoid skew on the null key.
    partition_keys = [
        "series_id",
        "reading_hour",
        when(isnull("reading_hour"), col("base_hour")),
    ]
    as_of_window = cumulative_window(
        partition_keys, "arrived", asc_nulls_last("version.reading_id")
    )
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    as_of_version = last("version", True).over(as_of_window)
    final_id = last("version.reading_id", True).over(full_window)
    resolved_df = combined_df.withColumns(
        {"known": as_of_version, "final_id": final_id}
    ).filter("forecast_id IS NOT NULL")
    corrected_later = expr("(known.reading_id != final_id) IS TRUE AS corrected_later")
    return resolved_df.select(*forecasts.columns, "known.*", corrected_later)


def _with_flares_as_of_issue(forecasts: DataFrame, events: DataFrame) -> DataFrame:
    """Add the total flux and count of the window's flares reported by ``issued_at``, and the count reported later."""
    flares = events.select(
        "event_id", *SERIES_HOUR_KEY, "reported_at", "flare_class", "flare_energy"
    ).distinct()
    exploded_flares = flares.withColumn(
        "age", explode(sequence(lit(0), lit(_FLARE_HOURS - 1)))
    ).select(
        "series_id",
        shift_hours(floor_hour("datetime"), col("age")).alias("base_hour"),
        col("reported_at").alias("arrived"),
        "flare_class",
        "flare_energy",
    )
    combined_df = union_all(
        [exploded_flares, forecasts.withColumn("arrived", col("issued_at"))]
    )
    as_of_window = cumulative_window(
        ["series_id", "base_hour"], "arrived", asc_nulls_first("forecast_id")
    )
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "flare_energy_sum_12h": zeroifnull(F.sum("flare_energy").over(as_of_window)),
        "flare_count_12h": count("flare_class").over(as_of_window),
        "missed_flares": count("flare_class").over(full_window)
        - count("flare_class").over(as_of_window),
    }
    return (
        combined_df.withColumns(totals)
        .filter("forecast_id IS NOT NULL")
        .select(*forecasts.columns, *totals)
    )
