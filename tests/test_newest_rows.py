"""Tests for the cache of latest features per series, stored alongside the master table."""

from magnetide.plans.master import (
    LatestFeatureCache,
    get_latest_features,
    get_master_table,
)
from magnetide.sources import schemas
from tests.support import at, make_df, collect_sorted_rows

NUM_VALUE_COLUMNS = len(schemas.MASTER.split(",")) - 2


def master_rows(spark, *rows: tuple[int, int, int]):
    return make_df(
        spark,
        schemas.MASTER,
        [
            (series_id, at(hour), *[value] * NUM_VALUE_COLUMNS)
            for series_id, hour, value in rows
        ],
    )


def test_cache_reflects_upserts_and_is_read_without_scanning_master(spark, store):
    master = get_master_table(store)
    cache = LatestFeatureCache(store)
    master.replace(master_rows(spark, (1, 0, 1), (1, 1, 2), (2, 0, 3), (3, 5, 4)))
    cache.rebuild()
    cache.upsert_master(
        master_rows(spark, (1, 1, 5), (2, 0, 6), (2, 1, 7), (4, 0, 8)), ""
    )
    expected = [(1, at(1), 5), (2, at(1), 7), (3, at(5), 4), (4, at(0), 8)]
    assert (
        collect_sorted_rows(cache.read(), "series_id", "datetime", "b_mag") == expected
    )
    assert collect_sorted_rows(cache.read()) == collect_sorted_rows(
        get_latest_features(master.read())
    )
    assert all("/newest_features/" in path for path in cache.read().inputFiles())


def test_direct_write_to_master_invalidates_cache(spark, store):
    master = get_master_table(store)
    cache = LatestFeatureCache(store)
    master.replace(master_rows(spark, (1, 0, 1), (2, 0, 1)))
    cache.rebuild()
    master.upsert(master_rows(spark, (1, 1, 2)))
    assert collect_sorted_rows(cache.read(), "series_id", "b_mag") == [(1, 2), (2, 1)]
    cache.upsert_master(master_rows(spark, (2, 1, 3)), "")
    assert collect_sorted_rows(cache.read(), "series_id", "b_mag") == [(1, 2), (2, 3)]
