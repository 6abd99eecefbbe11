import random

import pyarrow.parquet as pq
import pytest
from magnetide.domain import READINGS
from magnetide.plans import refresh
from magnetide.plans.master import build_master, get_master_table
from magnetide.queries.features import refresh_master_table
from magnetide.sources import schemas
from tests.support import (
    assert_tables_equal,
    at,
    run_reference_query,
    make_df,
    collect_sorted_rows,
)

READINGS_SCHEMA = f"{schemas.SERIES_HOUR}, {schemas.MEASUREMENT_FIELDS}, kp double"


def make_readings_df(spark, values_by_hour: dict[int, float | None]):
    rows = [
        (1, at(hour), *[value] * len(READINGS))
        for hour, value in values_by_hour.items()
    ]
    return make_df(spark, READINGS_SCHEMA, rows)


def run_full_rebuild(data_dir: str):
    merged = run_reference_query("upsert_wind_readings", data_dir).drop_columns(
        "source"
    )
    return run_reference_query("build_master_table", data_dir, archive_readings=merged)


def test_merge_overwrites_feed_values_and_preserves_archive_values(spark, store):
    stored_readings = refresh.StoredReadings(store)
    stored_readings.start(make_readings_df(spark, {0: 1.0, 1: 1.0, 2: None}))
    stored_readings.merge(make_readings_df(spark, {1: 2.0, 2: 2.0, 3: 2.0}))
    corrections_df = make_readings_df(spark, {1: 3.0, 2: 3.0, 3: None})
    stored_readings.merge(corrections_df)
    assert collect_sorted_rows(stored_readings.read(), "datetime", "kp", "source") == [
        (at(0), 1, "archive"),
        (at(1), 1, "both"),
        (at(2), 3, "both"),
        (at(3), None, "feed"),
    ]
    assert stored_readings.changes(corrections_df).isEmpty()


def test_incremental_refresh_with_long_gaps_and_retractions_matches_full_rebuild(
    spark, store
):
    rng = random.Random(13)

    def make_random_readings(start_hours: range) -> dict[tuple, list]:
        rows = {}
        for series_id in range(40):
            start_hour, non_null_rate = rng.choice(start_hours), rng.choice(
                [0.03, 0.2, 0.9]
            )
            for hour in rng.sample(
                range(start_hour, start_hour + 200), rng.choice([5, 170])
            ):
                rows[series_id, at(hour)] = [
                    rng.uniform(0, 9) if rng.random() < non_null_rate else None
                    for _ in READINGS
                ]
        return rows

    def to_df(rows: dict[tuple, list]):
        return make_df(
            spark, READINGS_SCHEMA, [(*key, *values) for key, values in rows.items()]
        )

    event_keys = [(rng.randrange(40), at(rng.uniform(-200, 500))) for _ in range(2000)]
    cmes = [(*event_key, rng.uniform(60, 2000), 1) for event_key in event_keys[::4]]
    cmes = make_df(
        spark, f"{schemas.SERIES_HOUR}, cme_speed double, cme_halo int", cmes
    )
    flares = make_df(
        spark, schemas.FLARES, [(1, *event_key, "C1", 1e-6) for event_key in event_keys]
    )

    archive, feed = make_random_readings(range(1)), {}
    refresh.initialize_master(store, to_df(archive), cmes, flares)
    for start_hours in (range(100, 260), range(-20, 300)):
        feed |= (batch := make_random_readings(start_hours))
        refresh.refresh_master(store, to_df(batch), cmes, flares)

    merged = feed | archive
    for key in feed.keys() & archive.keys():
        merged[key] = [
            feed_value if archive_value is None else archive_value
            for archive_value, feed_value in zip(archive[key], feed[key], strict=True)
        ]
    assert_tables_equal(
        get_master_table(store).read(), build_master(to_df(merged), cmes, flares)
    )
