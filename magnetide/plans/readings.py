"""Transform raw solar wind readings into hourly time series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from magnetide.domain import (
    FILL_LIMITS,
    FIRST_TIME,
    HORIZONS,
    LAST_TIME,
    MAGNETIC_FIELD,
    MEASUREMENTS,
    READINGS,
    SERIES_KEY,
    SERIES_HOUR_KEY,
    STORM_KP,
)
from magnetide.functions.solar import decode_scaled
from magnetide.functions.time import calendar_parts, floor_hour
from magnetide.operators.fills import FillStrategy, fill_series, forward_fill
from magnetide.operators.grid import build_hourly_grid
from magnetide.operators.rows import get_latest_records, mask_above
from magnetide.operators.windows import WindowFrame, with_rolling_windows

# Kp is a three-hourly index, so it is forward-filled rather than interpolated.
_FILL_RULES = {
    **dict.fromkeys(MEASUREMENTS, FillStrategy.LINEAR),
    "kp": FillStrategy.CARRY,
}


def decode_readings(raw: DataFrame) -> DataFrame:
    """Replace sentinel fill values with null and decode ``kp_code`` to ``kp``, for whichever columns are present."""
    limits = {name: limit for name, limit in FILL_LIMITS.items() if name in raw.columns}
    masked = mask_above(raw, limits, absolute=MAGNETIC_FIELD)
    return (
        masked.withColumn("kp", decode_scaled("kp_code")).drop("kp_code")
        if "kp_code" in raw.columns
        else masked
    )


def deduplicate_wind_lines(wind: DataFrame) -> DataFrame:
    """Keep the last ingested line per series and hour of the typed archive, decode it and add ``line_count``."""
    return decode_readings(
        get_latest_records(
            wind, keys=SERIES_HOUR_KEY, order=["line_id"], count="line_count"
        )
    )


def archive_readings(wind: DataFrame) -> DataFrame:
    """Return one decoded reading per series and hour from the typed archive."""
    return deduplicate_wind_lines(wind).drop("line_id", "line_count")


def get_feed_deliveries(feed: DataFrame) -> DataFrame:
    """Filter the feed to the supported time range and add the observation hour as ``datetime``."""
    observed_at = col("observed_at")
    # Filter on the source column so the predicate is pushed down to the scan.
    deliveries = feed.filter(
        (observed_at >= FIRST_TIME) & (observed_at < LAST_TIME + timedelta(hours=1))
    )
    return deliveries.withColumn("datetime", floor_hour(observed_at))


def feed_readings(feed: DataFrame, columns: Sequence[str] = READINGS) -> DataFrame:
    """Decode a batch or streaming feed and keep the last received reading per series and hour.

    A correction replaces the whole reading, even if it has fewer values. Pass only the required
    ``columns`` to prune the others from the scan and the shuffle.
    """
    decoded = decode_readings(get_feed_deliveries(feed)).select(
        *SERIES_HOUR_KEY, "reading_id", "received_at", *columns
    )
    return get_latest_records(
        decoded, keys=SERIES_HOUR_KEY, order=["received_at", "reading_id"]
    )


def clean_series(readings: DataFrame) -> DataFrame:
    """Impute nulls in hourly readings, add calendar columns, then insert rows for missing hours.

    Measurements are interpolated by row position and default to 0 if a series has no values for them.
    Missing hours are inserted last, so their non-key columns are null. Use ``interpolate_on_grid`` to impute them.

    Args:
        readings: Hourly readings with Kp and any subset of the measurement columns.
    """
    rules = {
        name: rule for name, rule in _FILL_RULES.items() if name in readings.columns
    }
    filled = fill_series(
        readings,
        rules,
        keys=SERIES_KEY,
        by_position=True,
        absent_hours="blank",
        age="age",
    )
    return filled.select(
        *SERIES_HOUR_KEY,
        *(
            when(col("age") == 0, part).alias(name)
            for name, part in calendar_parts("datetime").items()
        ),
        *(
            expr(f"coalesce({name}, if(age = 0, 0D, NULL)) AS {name}")
            for name in MEASUREMENTS
            if name in rules
        ),
        "kp",
    )


def build_series_grid(wind: DataFrame) -> DataFrame:
    """Build only the key columns of ``clean_series``: one row per hour from each series' first to its last."""
    return build_hourly_grid(wind, keys=SERIES_KEY)


def forward_fill_readings(readings: DataFrame) -> DataFrame:
    """Forward-fill readings onto the hourly grid, with no lookahead, and add ``hours_since_reading``."""
    return forward_fill(
        readings,
        READINGS,
        keys=SERIES_KEY,
        absent_hours="fill",
        age="hours_since_reading",
    )


def interpolate_on_grid(readings: DataFrame) -> DataFrame:
    """Interpolate readings by time onto the hourly grid. ``added`` flags the hours that had no reading."""
    filled = fill_series(
        readings, _FILL_RULES, keys=SERIES_KEY, absent_hours="fill", age="added"
    )
    return filled.withColumn("added", col("added") > 0)


def storm_label_frames(
    horizons: Sequence[int] = HORIZONS, threshold: float = STORM_KP
) -> dict[str, WindowFrame]:
    """Build window frames for ``target_Nh``: 1 if Kp exactly N hours later is at storm level, null if unknown."""
    return {
        f"target_{hours}h": WindowFrame(f"max(int(kp >= {threshold!r}D))", hours, hours)
        for hours in horizons
    }


def horizon_labels(
    readings: DataFrame, horizons: Sequence[int] = HORIZONS, threshold: float = STORM_KP
) -> DataFrame:
    """Return each hour's Kp with the labels defined by ``storm_label_frames``."""
    return with_rolling_windows(
        readings.select(*SERIES_HOUR_KEY, "kp"),
        storm_label_frames(horizons, threshold),
        keys=SERIES_KEY,
    )
