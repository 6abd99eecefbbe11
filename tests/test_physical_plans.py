"""Check the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql.functions import col

from magnetide.operators import grid
from magnetide.plans.master import (
    TypedSources,
    get_latest_features,
    get_master_table,
    write_master,
)
from magnetide.queries.catalog import get_all_queries
from magnetide.sources import schemas
from magnetide.sources.raw import RawSources
from magnetide.streaming.jobs import get_time_bounds
from tests.support import at, make_df

QUERIES = get_all_queries()


def get_physical_plan(df, *, run: bool = False) -> str:
    """Return the physical plan. With `run`, execute the query first so the final plan reflects exchange reuse."""
    if run:
        df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "alert_episodes",
        "arrival_countdown",
        "causal_features",
        "cme_storm_rate",
        "flare_cme_association",
        "site_mitigation_hours",
        "storm_cme_attribution",
        "storm_onset_profile",
        "storm_warning_lead",
        "tune_threshold",
    ],
)
def test_plan_has_no_cross_joins_single_partitions_or_python_udfs(
    spark, awkward_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_master_table_parses_archive_once(spark, awkward_dir):
    master_df = TypedSources.parse(RawSources.in_folder(spark, awkward_dir)).master()
    assert get_physical_plan(master_df, run=True).count("MapInArrow") == 1


@pytest.mark.parametrize(
    "name",
    [
        "series_gaps",
        "cme_hourly",
        "flare_hourly",
        "interpolate_on_grid",
        "tune_threshold",
    ],
)
def test_rows_and_block_summaries_share_one_scan(spark, awkward_dir, name):
    """Score ranking also runs two narrow scans up front, to count and sample, which do not appear in this plan."""
    assert (
        get_physical_plan(QUERIES[name](spark, awkward_dir), run=True).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "name", ["repeated_hours", "decode_feed", "forecast_risk_levels", "roc_auc"]
)
def test_partial_aggregation_precedes_first_shuffle(spark, awkward_dir, name):
    before_first_shuffle = get_physical_plan(QUERIES[name](spark, awkward_dir)).rsplit(
        "Exchange", 1
    )[1]
    assert "partial_" in before_first_shuffle


def collect_shuffle_row_counts(df) -> list[int]:
    """Run the query and return the number of rows written by each shuffle, in ascending order."""

    def get_shuffle_counts(node) -> list[int]:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return get_shuffle_counts(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if name == "Exchange"
            else []
        )
        return node_counts + [
            count
            for i in range(node.children().size())
            for count in get_shuffle_counts(node.children().apply(i))
        ]

    df.toArrow()
    return sorted(get_shuffle_counts(df._jdf.queryExecution().executedPlan()))


def test_flare_parsing_avoids_shuffle_and_pushes_down_file_name_filter(
    spark, awkward_dir
):
    plan = get_physical_plan(
        TypedSources.parse(RawSources.in_folder(spark, awkward_dir)).flares
    )
    assert "Exchange" not in plan and "StringStartsWith(file_name,flares_)" in plan


def test_grid_shuffles_input_rows_once_and_never_shuffles_generated_hours(spark):
    hours_df = spark.range(0, 40_000, 2, 2).selectExpr(
        "id % 1 AS series_id", "timestamp_seconds(3600 * id) AS datetime"
    )
    assert collect_shuffle_row_counts(
        grid.fill_missing_hours(hours_df, keys=["series_id"])
    ) == [20, 20_000]
    assert collect_shuffle_row_counts(
        grid.build_hourly_grid(hours_df, keys=["series_id"])
    ) == [2, 10]


def test_export_computes_each_master_row_once(spark, awkward_dir, store, monkeypatch):
    sources = TypedSources.parse(RawSources.in_folder(spark, awkward_dir))
    row_counter = spark.sparkContext.accumulator(0)
    master_df = sources.master()
    instrumented_df = master_df.mapInArrow(
        lambda batches: (row_counter.add(len(batch)) or batch for batch in batches),
        master_df.schema,
    )
    monkeypatch.setattr(TypedSources, "master", lambda _: instrumented_df)
    assert write_master(sources, store, "csv").count() == row_counter.value


def test_get_latest_features_avoids_sort(spark, store):
    get_master_table(store).replace(make_df(spark, schemas.MASTER, []))
    assert "Sort" not in get_physical_plan(
        get_latest_features(get_master_table(store).read())
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    scan = get_physical_plan(QUERIES["horizon_labels"](spark, awkward_dir)).split(
        "FileScan"
    )[1]
    assert (
        "GreaterThanOrEqual(observed_at" in scan
        and "kp_code" in scan
        and "b_mag" not in scan
    )


def test_batch_time_range_is_pushed_down_to_upserted_table(spark, store):
    table = store.table(
        "hours", schemas.HOURLY_KP, keys=["series_id", "datetime"], sort_by="datetime"
    )
    table.upsert(
        make_df(
            spark, schemas.HOURLY_KP, [(1, at(hour), 1.0) for hour in (5, 0, 9)]
        ).coalesce(1)
    )
    assert table.read().toArrow()["datetime"].to_pylist() == [at(0), at(5), at(9)]

    batch_df = make_df(spark, schemas.HOURLY_KP, [(1, at(9), 2.0)])
    table.upsert(batch_df)
    in_range_df = table.read().filter(
        col("datetime").between(*get_time_bounds(batch_df))
    )
    scans = get_physical_plan(in_range_df).split("FileScan")[1:]
    assert scans and all("GreaterThanOrEqual(date" in scan for scan in scans)


def test_reading_refreshed_master_shuffles_only_rows_from_first_change_onward(
    spark, store
):
    def make_master_rows(series_id: int, hours: range, value: int) -> list[tuple]:
        return [
            (series_id, at(hour), *[value] * (schemas.MASTER.count(",") - 1))
            for hour in hours
        ]

    table = get_master_table(store)
    table.replace(
        make_df(
            spark,
            schemas.MASTER,
            make_master_rows(1, range(100), 1) + make_master_rows(2, range(100), 1),
        )
    )
    table.upsert(
        make_df(spark, schemas.MASTER, make_master_rows(1, range(97, 102), 2)).coalesce(
            1
        )
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        # One shuffle each for the series' earliest change, the existing rows from then on, and the upserted rows.
        assert collect_shuffle_row_counts(table.read()) == [1, 3, 5]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert dict(table.read().groupBy("kp").count().collect()) == {1: 197, 2: 5}
