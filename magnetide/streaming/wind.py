"""Streaming jobs for wind readings: the typed archive, current hourly readings and storm episodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence

from magnetide.domain import SERIES_KEY, SERIES_HOUR_KEY
from magnetide.functions.solar import is_storm
from magnetide.functions.time import shift_hours
from magnetide.operators.aggregates import MergeableAggregate
from magnetide.operators.runs import aggregate_consecutive_hours
from magnetide.plans.readings import feed_readings
from magnetide.sources import schemas
from magnetide.sources.lines import (
    select_valid_rows,
    parse_wind_lines,
    select_storable_rows,
)
from magnetide.sources.store import Store
from magnetide.streaming.jobs import (
    StreamJob,
    get_time_bounds,
    build_update_job,
    upsert_once,
    build_upsert_job,
)

_STREAMED_LINES_PATH = "streams/wind"


def read_streamed_wind_lines(store: Store) -> DataFrame:
    """Read the output of ``build_wind_ingest_job``.

    Use ``select_valid_rows`` for the typed table and ``select_rejected_rows`` for the quarantined rows.
    """
    return store.spark.read.schema(schemas.PARSED_WIND).parquet(
        store.path(_STREAMED_LINES_PATH)
    )


def build_wind_ingest_job(lines: DataFrame, store: Store) -> StreamJob:
    """Build a job that appends each archive line to the typed table or the quarantine.

    Spark's file sink commits both atomically.
    """
    path = store.path(_STREAMED_LINES_PATH)
    writer = (
        select_storable_rows(parse_wind_lines(lines))
        .writeStream.format("parquet")
        .partitionBy("status")
    )
    return StreamJob(
        writer.options(path=path, checkpointLocation=f"{path}/_checkpoint"),
        lambda: select_valid_rows(read_streamed_wind_lines(store)),
    )


def build_current_readings_job(feed: DataFrame, store: Store) -> StreamJob:
    """Build a job that upserts the most recently received decoded reading for each series and hour."""
    schema = f"{schemas.SERIES_HOUR}, reading_id bigint, received_at timestamp, {schemas.MEASUREMENT_FIELDS}, kp double"
    return build_upsert_job(
        feed_readings(feed),
        store.table("streams/readings", schema, keys=SERIES_HOUR_KEY),
    )


def build_storm_episodes_job(feed: DataFrame, store: Store) -> StreamJob:
    """Build a job that maintains storm episodes (runs of consecutive storm hours).

    Late readings and corrections can extend, merge, split or delete episodes. Each micro-batch only
    recomputes the episodes that contain or are adjacent to a changed hour.
    """
    storm_hours = store.table(
        "streams/storm_hours",
        schemas.HOURLY_KP,
        keys=SERIES_HOUR_KEY,
        sort_by="datetime",
    )
    episodes = store.table(
        "streams/episodes",
        "series_id bigint, onset timestamp, last_hour timestamp, storm_hours bigint, peak_kp double",
        keys=["series_id", "onset"],
        sort_by="last_hour",
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        is_storm_hour = coalesce(is_storm(), lit(False))
        upsert_once(
            storm_hours,
            batch_df.filter(is_storm_hour),
            tag,
            remove=batch_df.filter(~is_storm_hour),
        )
        if not episodes.exists():
            episodes.upsert(_group_into_episodes(storm_hours.read()), tag)
            return
        min_time, max_time = get_time_bounds(batch_df)
        hour_before = shift_hours("onset", -1)
        hour_after = shift_hours("last_hour", 1)
        candidates = episodes.read().filter(
            (hour_before <= max_time) & (hour_after >= min_time)
        )
        affected = (
            _explode_by_hour(candidates, hour_before, hour_after)
            .join(batch_df, storm_hours.keys, "left_semi")
            .drop("datetime")
            .distinct()
        )
        affected_keys = _explode_by_hour(
            affected, col("onset"), col("last_hour")
        ).select(*storm_hours.keys)
        affected_keys = affected_keys.union(batch_df.select(*storm_hours.keys))
        hours_in_range = storm_hours.read().filter(
            col("datetime").between(*get_time_bounds(affected_keys))
        )
        recomputed = _group_into_episodes(
            hours_in_range.join(affected_keys, storm_hours.keys, "left_semi")
        )
        episodes.upsert(
            recomputed,
            tag,
            remove=affected.join(recomputed, episodes.keys, "left_anti"),
        )

    return build_update_job(feed_readings(feed, ["kp"]), episodes, process_batch)


def _explode_by_hour(episodes: DataFrame, start: Column, end: Column) -> DataFrame:
    return episodes.withColumn(
        "datetime", explode(sequence(start, end, expr("INTERVAL 1 HOUR")))
    )


def _group_into_episodes(storm_hours: DataFrame) -> DataFrame:
    runs = aggregate_consecutive_hours(
        storm_hours, {"peak_kp": MergeableAggregate("max", "kp")}, keys=SERIES_KEY
    )
    return runs.withColumnsRenamed({"first_hour": "onset", "hours": "storm_hours"})
