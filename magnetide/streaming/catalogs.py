"""Streaming jobs that aggregate catalog entries into hourly feature tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from magnetide.domain import TIME_TO_ARRIVAL_COLUMN, ROLLING_EVENTS, SERIES_HOUR_KEY
from magnetide.functions.time import floor_hour, shift_hours
from magnetide.plans.catalogs import aggregate_cmes_by_hour, compute_hourly_countdown
from magnetide.sources import schemas
from magnetide.sources.flares import select_events
from magnetide.sources.lines import build_typed_cmes
from magnetide.sources.store import Store
from magnetide.streaming.jobs import StreamJob, build_upsert_job

_FLARE_WINDOWS = {
    name: window for name, window in ROLLING_EVENTS.items() if name.startswith("flare")
}


def cme_hourly(lines: DataFrame, store: Store) -> StreamJob:
    """Build a job that upserts the maximum speed, halo count and CME count for each hour with a launch."""
    table = store.table(
        "streams/cme_hourly",
        f"{schemas.SERIES_HOUR}, {schemas.HOURLY_CMES}",
        keys=SERIES_HOUR_KEY,
    )
    return build_upsert_job(aggregate_cmes_by_hour(build_typed_cmes(lines)), table)


def arrival_countdown(lines: DataFrame, store: Store) -> StreamJob:
    """Build a job that upserts the hours until the next CME arrival, updating them when a faster CME is reported."""
    table = store.table(
        "streams/countdown",
        f"{schemas.SERIES_HOUR}, {TIME_TO_ARRIVAL_COLUMN} double",
        keys=SERIES_HOUR_KEY,
    )
    return build_upsert_job(compute_hourly_countdown(build_typed_cmes(lines)), table)


def build_flare_rolling_job(events: DataFrame, store: Store) -> StreamJob:
    """Build a job that upserts rolling flare features, adding each new flare to every hour whose window contains it."""
    flares = select_events(events).selectExpr(
        "event_id",
        *SERIES_HOUR_KEY,
        "flare_energy",
        "int(flare_class IS NOT NULL) AS flare_count",
    )
    max_window_hours = max(hours for _, _, hours in _FLARE_WINDOWS.values())
    agg_exprs = (
        expr(f"{agg_func}(if(age < {hours}, {column}, 0)) AS {name}")
        for name, (agg_func, column, hours) in _FLARE_WINDOWS.items()
    )
    rolling_totals = (
        flares.dropDuplicates(["event_id"])
        .selectExpr("*", f"explode(sequence(0, {max_window_hours - 1})) AS age")
        .groupBy(
            "series_id",
            shift_hours(floor_hour("datetime"), col("age")).alias("datetime"),
        )
        .agg(*agg_exprs)
    )
    table = store.table(
        "streams/flare_rolling",
        f"{schemas.SERIES_HOUR}, {schemas.ROLLING_FLARES}",
        keys=SERIES_HOUR_KEY,
    )
    return build_upsert_job(rolling_totals, table)
