"""Streaming jobs that derive forecast outcomes and power grid alerts from the forecast log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from magnetide.domain import FORECAST_HORIZON, SERIES_KEY, SERIES_HOUR_KEY
from magnetide.functions.time import shift_hours
from magnetide.operators.resample import attach_rollup
from magnetide.operators.rows import union_all
from magnetide.plans.publishing import (
    get_latest_forecasts,
    compute_site_alerts,
    filter_valid_forecasts,
)
from magnetide.plans.readings import feed_readings
from magnetide.plans.verification import forecast_outcome
from magnetide.sources import schemas
from magnetide.sources.store import Store
from magnetide.streaming.jobs import (
    StreamJob,
    get_time_bounds,
    build_update_job,
    upsert_once,
)


def build_forecast_outcomes_job(
    forecast_log: DataFrame, feed: DataFrame, store: Store
) -> StreamJob:
    """Build a job that verifies each valid forecast once its hour has a reading, and again after any correction.

    A stream-stream join cannot retract emitted rows, so both streams are unioned into one query
    and each micro-batch is joined with the stored rows of the other stream.
    """
    observations = store.table(
        "streams/outcome_hours",
        schemas.HOURLY_KP,
        keys=SERIES_HOUR_KEY,
        sort_by="datetime",
    )
    outcomes = store.table(
        "streams/outcomes",
        "forecast_id bigint, series_id bigint, valid_time timestamp, prob double, kp double, outcome string",
        keys=["forecast_id"],
        sort_by="valid_time",
    )
    forecast_cols = ["forecast_id", *SERIES_HOUR_KEY, "prob"]

    def process_batch(batch: DataFrame, tag: str) -> None:
        in_time_range = col("datetime").between(*get_time_bounds(batch))
        updated_readings = batch.filter("forecast_id IS NULL")
        upsert_once(observations, updated_readings, tag)
        existing = (
            outcomes.read(missing_ok=True)
            .withColumnRenamed("valid_time", "datetime")
            .filter(in_time_range)
        )
        affected = existing.join(
            updated_readings, observations.keys, "left_semi"
        ).select(*forecast_cols)
        to_verify = affected.union(
            batch.filter("forecast_id IS NOT NULL").select(*forecast_cols)
        ).distinct()
        joined = attach_rollup(
            to_verify, observations.read().filter(in_time_range), keys=SERIES_KEY
        )
        outcomes.upsert(
            joined.withColumns(
                {"valid_time": col("datetime"), "outcome": forecast_outcome()}
            ),
            tag,
        )

    forecasts = filter_valid_forecasts(forecast_log).withColumn(
        "datetime", shift_hours("datetime", FORECAST_HORIZON)
    )
    readings = feed_readings(feed, ["kp"]).select(*SERIES_HOUR_KEY, "kp")
    return build_update_job(
        union_all([forecasts.select(*forecast_cols), readings]), outcomes, process_batch
    )


def grid_alerts(forecast_log: DataFrame, sites: DataFrame, store: Store) -> StreamJob:
    """Build a job that upserts each site's alert level and mitigation flag. State holds one forecast per series."""
    alerts = store.table(
        "streams/grid_alerts",
        "site_id bigint, series_id bigint, as_of timestamp, prob double, gic_level string, mitigation_on boolean",
        keys=["site_id"],
    )

    def process_batch(latest_forecasts: DataFrame, tag: str) -> None:
        alerts.upsert(compute_site_alerts(sites, latest_forecasts, "inner"), tag)

    return build_update_job(get_latest_forecasts(forecast_log), alerts, process_batch)
