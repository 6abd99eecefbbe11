"""Incrementally maintain the master table from all three raw sources, matching a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from magnetide.domain import (
    TIME_TO_ARRIVAL_COLUMN,
    HOURLY_EVENTS,
    READINGS,
    SERIES_HOUR_KEY,
)
from magnetide.operators.rows import get_latest_records, union_all
from magnetide.plans.catalogs import build_hourly_events
from magnetide.plans.readings import decode_readings
from magnetide.plans.refresh import rebuild_affected_rows
from magnetide.session import materialize
from magnetide.sources import schemas
from magnetide.sources.flares import build_typed_flares
from magnetide.sources.lines import build_typed_cmes, build_typed_wind
from magnetide.sources.store import Store, StoredTable
from magnetide.streaming.jobs import (
    StreamJob,
    get_time_bounds,
    build_update_job,
    upsert_once,
)

_LATEST_LINES_SCHEMA = (
    f"{schemas.HOURLY_KP}, line_id bigint, {schemas.MEASUREMENT_FIELDS}"
)
# Per-column functions for merging partial hourly event aggregates.
_MERGE_AGGREGATES = {
    **dict.fromkeys(HOURLY_EVENTS, F.sum),
    "cme_speed": F.max,
    TIME_TO_ARRIVAL_COLUMN: F.min,
}


def build_master_table_job(
    wind_lines: DataFrame, cme_lines: DataFrame, flare_files: DataFrame, store: Store
) -> StreamJob:
    """Build a job that maintains the master table, tolerating out-of-sync sources and arbitrarily late rows.

    Each micro-batch is merged into two stored tables: the latest line per hour and the hourly event totals.
    Only the affected series are then rebuilt, starting from the earliest hour that the batch can affect.
    """
    table_options = {"keys": SERIES_HOUR_KEY, "sort_by": "datetime"}
    readings = store.table(
        "streams/master_readings", _LATEST_LINES_SCHEMA, **table_options
    )
    events = store.table(
        "streams/master_events", schemas.HOURLY_EVENTS, **table_options
    )
    master = store.table("streams/master", schemas.MASTER, keys=SERIES_HOUR_KEY)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        wind, cmes, flares = (
            batch_df.filter(col("source") == name) for name in sources
        )
        batch_readings = wind.select(*SERIES_HOUR_KEY, "line_id", *READINGS)
        batch_events = materialize(build_hourly_events(cmes, flares), "batch-events")
        upsert_once(
            readings,
            get_latest_records(
                _union_with_stored(batch_readings, readings),
                keys=SERIES_HOUR_KEY,
                order=["line_id"],
            ),
            tag,
        )
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATES.items()
        )
        upsert_once(
            events,
            _union_with_stored(batch_events, events)
            .groupBy(*SERIES_HOUR_KEY)
            .agg(*agg_exprs),
            tag,
        )
        changed_keys = batch_readings.select(*SERIES_HOUR_KEY).union(
            batch_events.select(*SERIES_HOUR_KEY)
        )
        master.upsert(
            rebuild_affected_rows(
                changed_keys, readings.read().drop("line_id"), events.read()
            ),
            tag,
        )

    sources = {
        "wind": decode_readings(build_typed_wind(wind_lines)),
        "cme": build_typed_cmes(cme_lines),
        "flares": build_typed_flares(flare_files),
    }
    return build_update_job(
        union_all(df.withColumn("source", lit(name)) for name, df in sources.items()),
        master,
        process_batch,
    )


def _union_with_stored(df: DataFrame, table: StoredTable) -> DataFrame:
    """Union ``df`` with the table's existing rows for the same keys."""
    if not table.exists():
        return df
    stored_in_range = table.read().filter(col("datetime").between(*get_time_bounds(df)))
    return df.unionByName(
        stored_in_range.join(df.select(table.keys).distinct(), table.keys, "left_semi")
    )
