"""End-to-end tests of CLI jobs, from input directory to store."""

import pytest

from magnetide.cli import main
from magnetide.plans.ingest import LandingZone
from magnetide.plans.master import get_master_table
from tests.support import (
    assert_tables_equal,
    at,
    make_cme_line,
    run_reference_query,
    collect_sorted_rows,
)


def test_ingest_exits_with_error_when_wind_archive_is_missing(spark, tmp_path, store):
    assert (
        main(
            [
                "ingest",
                "--input",
                str(tmp_path),
                "--store",
                store.root,
                "--source",
                "wind",
            ]
        )
        == 1
    )


def test_query_writes_result_to_output_directory(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "grid_alerts",
                "--input",
                awkward_dir,
                "--output",
                str(tmp_path / "alerts"),
            ]
        )
        == 0
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "alerts")),
        run_reference_query("grid_alerts", awkward_dir),
    )


def test_superseded_lists_only_replaced_versions(spark, store, capsys):
    for name in ("reports/twice", "reports/twice", "once"):
        store.keep(name, spark.range(1))
    assert main(["superseded", "--store", store.root]) == 0
    assert capsys.readouterr().out.split() == [
        store.path("reports/twice/version=000000001.whole")
    ]


def test_ingest_accepts_source_path_outside_input_directory(spark, tmp_path, store):
    (tmp_path / "launches.txt").write_text(make_cme_line(at(1), 500))
    source_args = ["--source", "cme", "--cmes", str(tmp_path / "launches.txt")]
    assert (
        main(
            [
                "ingest",
                "--input",
                str(tmp_path / "nothing"),
                "--store",
                store.root,
                *source_args,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(LandingZone(store).cmes()) == [(1, 0, at(1), 500, 0)]
