"""Test streaming jobs with out-of-order input over several micro-batches, with a crash and restart in between."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from magnetide.domain import FEATURES, MEASUREMENTS
from magnetide.models.ensemble import BoostingSettings
from magnetide.models.registry import save_model
from magnetide.queries.inputs import Inputs
from magnetide.sources.lines import select_rejected_rows
from magnetide.sources.schemas import INPUTS
from magnetide.sources.store import StoredTable
from magnetide.streaming import wind
from tests.plain_boosting import fit_arrays
from tests.support import (
    assert_tables_equal,
    at,
    run_reference_query,
    collect_sorted_rows,
    write_table,
)

NUM_PARTS = 3


@pytest.fixture
def inbox(spark, tmp_path) -> Inputs:
    return Inputs(spark, str(tmp_path / "inbox"))


@pytest.fixture
def deliver_in_parts(awkward_dir, inbox, monkeypatch) -> Callable:
    """Return a runner that writes the streamed tables in random thirds and runs the job after each.

    If `crash_after_writes` is nonzero, the second run fails after that many upserts, before Spark commits the batch.
    """

    def write_part(name: str, part: int, num_parts: int) -> None:
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        folder = Path(inbox.folder) / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        row_indices = np.random.default_rng(9).permutation(table.num_rows)[
            part::num_parts
        ]
        pq.write_table(table.take(row_indices), folder / f"part-{part}.parquet")

    def run(job_factory: Callable, streamed_tables: list[str], crash_after_writes: int):
        original_upsert, writes = StoredTable.upsert, []

        def upsert_and_crash(table, *args, **kwargs):
            writes.append(original_upsert(table, *args, **kwargs))
            if len(writes) == crash_after_writes:
                raise InterruptedError

        for name in INPUTS.keys() - streamed_tables:
            write_part(name, 0, 1)
        for part in range(NUM_PARTS):
            for name in streamed_tables:
                write_part(name, part, NUM_PARTS)
            if part == 1 and crash_after_writes:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(StoredTable, "upsert", upsert_and_crash)
                    job_factory().catch_up()
            else:
                result = job_factory().catch_up()
        return result

    return run


def test_archive_lines_are_ingested_or_quarantined_exactly_once(
    deliver_in_parts, inbox, store, awkward_dir
):
    result = deliver_in_parts(
        lambda: wind.build_wind_ingest_job(inbox.stream("wind_lines"), store),
        ["wind_lines"],
        0,
    )
    assert_tables_equal(result, run_reference_query("ingest_wind_archive", awkward_dir))
    rejected_ids = (
        run_reference_query("rejected_lines", awkward_dir)
        .to_pandas()
        .query("source == 'wind'")
        .line_id
    )
    assert collect_sorted_rows(
        select_rejected_rows(wind.read_streamed_wind_lines(store), "wind"), "line_id"
    ) == sorted(zip(rejected_ids))


@pytest.fixture
def model(store, awkward_dir):
    master_pdf = (
        run_reference_query("build_master_table", awkward_dir)
        .to_pandas()
        .sort_values(["datetime", "series_id"])
    )
    feature_columns = master_pdf[list(FEATURES)].to_numpy(float).T
    labels = master_pdf["target_3h"].to_numpy()
    fitted_model = fit_arrays(
        feature_columns,
        labels,
        len(labels) - 100,
        FEATURES,
        BoostingSettings(max_rounds=20),
    )
    save_model(fitted_model, store)
    return fitted_model


@pytest.fixture
def report(inbox) -> Callable:
    """Return a function that writes one feed file, using each hour's value for all measurements and the Kp code."""
    files = []

    def write_feed_file(values: dict[int, int | None]) -> None:
        files.append(Path(inbox.folder) / "wind_feed.parquet" / f"{len(files)}.parquet")
        received_at = at(100 + len(files))
        rows = [
            (100 * len(files) + hour, 1, at(hour), received_at, *[value] * 12)
            for hour, value in values.items()
        ]
        write_table(files[-1], INPUTS["wind_feed"], rows)

    return write_feed_file


def test_running_stream_merges_splits_and_retracts_episodes(report, inbox, store):
    report({0: 40, 2: 50, 3: 40, 9: 60})
    job = wind.build_storm_episodes_job(inbox.stream("wind_feed"), store)
    query = job.start("0 seconds")

    def collect_episodes():
        query.processAllAvailable()
        return collect_sorted_rows(job.result(), "onset", "storm_hours", "peak_kp")

    try:
        assert collect_episodes() == [(at(0), 1, 4), (at(2), 2, 5), (at(9), 1, 6)]
        report({1: 70})
        assert collect_episodes() == [(at(0), 4, 7), (at(9), 1, 6)]
        report({0: 10, 2: None, 9: 37})
        assert collect_episodes() == [(at(1), 1, 7), (at(3), 1, 4)]
    finally:
        query.stop()
