"""Live forecasting: score the latest feed hour of each series as readings arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, max_by, unix_seconds, when

from magnetide.domain import LONGEST_WINDOW_HOURS, MEASUREMENTS, SERIES_HOUR_KEY
from magnetide.functions.time import shift_hours
from magnetide.models.registry import load_model
from magnetide.operators.rows import union_all
from magnetide.plans.catalogs import build_hourly_events
from magnetide.plans.master import with_event_features
from magnetide.plans.publishing import with_horizon_probabilities
from magnetide.plans.readings import feed_readings
from magnetide.session import materialize
from magnetide.sources import schemas
from magnetide.sources.store import Store
from magnetide.streaming.jobs import (
    StreamJob,
    get_time_bounds,
    build_update_job,
    upsert_once,
)


def build_live_forecast_job(
    feed: DataFrame, cmes: DataFrame, flares: DataFrame, store: Store
) -> StreamJob:
    """Build a job that maintains one forecast per series.

    Forecasts use the last known measurements, the static catalogs and the saved model. Each forecast row
    records the source hour of every measurement in ``known_at``. A series' history is only re-read when
    a correction retracts one of those values.
    """
    model = load_model(store)
    events = materialize(
        build_hourly_events(cmes, flares).sortWithinPartitions("datetime"), "events"
    )
    history = store.table(
        "streams/live_history",
        f"{schemas.SERIES_HOUR}, {schemas.MEASUREMENT_FIELDS}",
        keys=SERIES_HOUR_KEY,
    )
    forecasts = store.table(
        "streams/live_forecasts",
        f"series_id bigint, as_of timestamp, {schemas.FEATURES}, {schemas.PROBABILITIES}, known_at array<timestamp>",
        keys=["series_id"],
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        upsert_once(history, batch_df, tag)
        if forecasts.exists():
            candidates = _get_candidate_readings(
                forecasts.read(), batch_df, history.read()
            )
        else:
            candidates = _as_candidates(history.read())
        min_time, _ = get_time_bounds(batch_df)
        recent_events = events.filter(
            col("datetime") > shift_hours(min_time, -LONGEST_WINDOW_HOURS)
        )
        features = with_event_features(
            _get_last_known_values(candidates), recent_events
        )
        forecasts.upsert(with_horizon_probabilities(model.score(features)), tag)

    job = build_update_job(feed_readings(feed, MEASUREMENTS), forecasts, process_batch)
    return replace(job, result=lambda: job.result().drop("known_at"))


def _as_candidates(readings: DataFrame) -> DataFrame:
    """Convert readings to the layout stored in forecast rows and flag them as ``fresh``."""
    known_at = array(*(when(isnotnull(name), col("datetime")) for name in MEASUREMENTS))
    new_columns = {"as_of": col("datetime"), "known_at": known_at, "fresh": lit(1)}
    return readings.withColumns(new_columns).select(
        "series_id", *MEASUREMENTS, *new_columns
    )


def _get_candidate_readings(
    forecasts: DataFrame, batch_df: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the rows that may hold the last known values of each series in the batch."""
    batch_candidates = _as_candidates(batch_df)
    changed_series = batch_df.select("series_id").distinct()
    stored_candidates = (
        forecasts.withColumn("fresh", lit(0))
        .join(changed_series, "series_id")
        .select(batch_candidates.columns)
    )
    is_retraction = " OR ".join(
        f"known_at[{i}] = datetime AND {name} IS NULL"
        for i, name in enumerate(MEASUREMENTS)
    )
    stale_series = (
        forecasts.select("series_id", "known_at")
        .join(batch_df, "series_id")
        .filter(is_retraction)
        .select("series_id")
    )
    if stale_series.isEmpty():
        return union_all([stored_candidates, batch_candidates])
    history_candidates = _as_candidates(
        history.join(stale_series, "series_id", "left_semi")
    )
    return union_all(
        [
            stored_candidates.join(stale_series, "series_id", "left_anti"),
            batch_candidates,
            history_candidates,
        ]
    )


def _get_last_known_values(candidates: DataFrame) -> DataFrame:
    """Return the latest non-null value of each measurement per series.

    ``fresh`` adds one second to the sort key, so a new value wins a tie with a stored one.
    """
    timestamps = [col("known_at")[i] for i in range(len(MEASUREMENTS))]
    latest_values = (
        max_by(name, unix_seconds(timestamp) + col("fresh")).alias(name)
        for name, timestamp in zip(MEASUREMENTS, timestamps, strict=True)
    )
    known_at = array(*map(F.max, timestamps)).alias("known_at")
    return candidates.groupBy("series_id").agg(
        F.max("as_of").alias("as_of"), *latest_values, known_at
    )
