from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from magnetide.operators.fields import Field
from magnetide.plans import flare_archive, quality
from magnetide.plans.flare_archive import FlareArchive
from magnetide.plans.ingest import LandingZone
from magnetide.plans.readings import deduplicate_wind_lines
from magnetide.sources import schemas
from magnetide.sources.lines import (
    WIND_LAYOUT,
    select_valid_rows,
    parse_wind_lines,
    build_typed_wind,
)
from magnetide.sources.raw import RawSources, read_lines
from tests.support import (
    at,
    make_cme_line,
    configured,
    make_df,
    collect_sorted_rows,
    make_wind_line,
)

HEADER = "event_starttime,fl_goeschcls"


def write_landing_files(base_dir: Path, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


@pytest.fixture
def raw(spark, tmp_path) -> RawSources:
    """Raw landing files, including synthetic malformed data."""
    raw_dir = tmp_path / "2024" / "raw files"
    write_landing_files(
        raw_dir,
        {
            "wind_lines/1/a.dat": f"# header\n{make_wind_line(at(0), b_mag=1)}\r\n{make_wind_line(at(1))}\n\nbroken line here",
            "wind_lines/1/b.dat": make_wind_line(at(0), b_mag=2),
            "wind_lines/series_id=2/a.dat": make_wind_line(at(5)),
            "cme_lines/1/catalog.txt": f"CME LIST\n{make_cme_line(at(0.5), 1000, 'Halo')}\n",
            "flare_files/1/flares_2023.csv": f"\ufeff{HEADER}\n2023-12-31T23:00:00,M1\n",
            "flare_files/1/flares_2024.csv": 'note,fl_goeschcls,event_starttime\n"a,\nb",X1,2024-01-01T00:30:00\n',
            "flare_files/2/flares_2022.csv": b'\xff\xfe\x00\n"',
            "flare_files/2/flares_2024.csv": "",
        },
    )
    return RawSources.in_folder(spark, str(raw_dir))


def test_ingest_loads_raw_files_into_typed_tables(raw, store):
    landing = LandingZone(store)
    assert landing.ingest(raw) == {}
    assert collect_sorted_rows(landing.inventory()) == [
        ("cme", 1, 1, at(0.5), at(0.5)),
        ("flares", 1, 2, at(-1), at(0.5)),
        ("wind", 1, 3, at(0), at(1)),
        ("wind", 2, 1, at(5), at(5)),
    ]
    assert collect_sorted_rows(landing.flares(), "datetime", "flare_class") == [
        (at(-1), "M1"),
        (at(0.5), "X1"),
    ]
    assert collect_sorted_rows(landing.quarantine(), "source", "reason", "line") == [
        ("cme", "too_short", "CME LIST"),
        ("wind", "bad_time", "broken line here"),
    ]
    assert collect_sorted_rows(
        quality.repeated_hours(deduplicate_wind_lines(landing.wind()))
    ) == [(1, at(0), 2, 6)]


def test_rerun_ingests_only_new_flare_files(raw, store):
    landing = LandingZone(store)
    landing.ingest(raw, ["flares"])
    files = landing.flares().inputFiles()
    landing.ingest(raw, ["flares"])
    assert landing.flares().inputFiles() == files
    write_landing_files(
        Path(raw.flares), {"2/flares_2024.csv": f"{HEADER}\n2024-01-01T07:00:00,C1\n"}
    )
    landing.ingest(raw, ["flares"])
    assert collect_sorted_rows(
        landing.inventory(), "source", "series_id", "row_count"
    ) == [("flares", 1, 2), ("flares", 2, 1)]


def test_ingest_reports_failed_source_and_loads_remaining_sources(raw, store):
    landing = LandingZone(store)
    failures = landing.ingest(
        replace(raw, wind=raw.wind + "-absent", cmes=raw.cmes + "-absent")
    )
    assert list(failures) == ["wind"] and isinstance(
        failures["wind"], FileNotFoundError
    )
    assert collect_sorted_rows(landing.inventory(), "source") == [("flares",)]
    assert landing.cmes().columns == [
        "line_id",
        "series_id",
        "datetime",
        "cme_speed",
        "cme_halo",
    ]
    with pytest.raises(ValueError, match="Unknown sources"):
        landing.ingest(raw, ["weather"])


def test_single_file_line_numbers_are_consecutive_across_splits(spark, tmp_path):
    write_landing_files(
        tmp_path,
        {"7/archive.dat": "\n".join(f"line {number}" for number in range(1, 3001))},
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        lines = collect_sorted_rows(
            read_lines(spark, str(tmp_path / "7" / "archive.dat"))
        )
    assert lines == [(number, 0, f"line {number}") for number in range(1, 3001)]


def test_no_lines_are_lost_when_split_config_changes_before_evaluation(spark, tmp_path):
    write_landing_files(
        tmp_path,
        {"archive.dat": "\n".join(f"line {number}" for number in range(1, 150_001))},
    )
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    with configured(spark, {parallelism_key: 2, max_bytes_key: 500_000}):
        lines_df = read_lines(spark, str(tmp_path / "archive.dat"))
    with configured(spark, {parallelism_key: 5, max_bytes_key: 170_000}):
        assert collect_sorted_rows(lines_df) == [
            (number, 0, f"line {number}") for number in range(1, 150_001)
        ]


def test_unexpected_files_and_directories_are_logged_and_skipped(raw, store, caplog):
    write_landing_files(
        Path(raw.flares),
        {
            "old/notes.txt": "x",
            "old/flares_2020.csv": f"{HEADER}\n2020-01-01T00:00:00,M1",
        },
    )
    write_landing_files(
        Path(raw.cmes), {"drafts/catalog.txt": make_cme_line(at(2), 500)}
    )
    landing = LandingZone(store)
    assert landing.ingest(raw, ["cme", "flares"]) == {}
    assert collect_sorted_rows(landing.inventory(), "source", "row_count") == [
        ("cme", 1),
        ("flares", 2),
    ]
    assert "Skipping 2 file(s)" in caplog.text and "drafts/catalog.txt" in caplog.text


def test_field_layout_is_configurable(spark):
    lines_df = make_df(
        spark, schemas.LINES, [(1, 1, "2024 60 23 " + " ".join(map(str, range(3, 55))))]
    )
    for layout in (
        WIND_LAYOUT,
        {**WIND_LAYOUT, "bx_gse": Field(12), "e_field": Field(54)},
    ):
        expected = [
            (1, 1, at(23, days=59), *(field.position for field in layout.values()))
        ]
        assert (
            collect_sorted_rows(select_valid_rows(parse_wind_lines(lines_df, layout)))
            == collect_sorted_rows(build_typed_wind(lines_df, layout))
            == expected
        )


@pytest.fixture
def events(spark):
    rows = [
        (year, 1, "FL", "GOES", f"{year}-12-31T23:00:00", "M1", "R1", None, at(0))
        for year in range(2019, 2025)
    ]
    return make_df(spark, schemas.INPUTS["solar_events"], rows)


def test_archive_writes_one_csv_partition_per_year_with_events(events, store):
    archive = FlareArchive(store, 2020, 2022)
    for _ in range(2):
        archive.rebuild(events.filter("event_id != 2021"))
        assert collect_sorted_rows(archive.read(), "year") == [(2020,), (2022,)]
    files = [Path(file.removeprefix("file:")) for file in archive.read().inputFiles()]
    assert sorted(file.parent.name for file in files) == ["year=2020", "year=2022"]
    assert files[0].read_text().startswith('"event_id","series_id"')


def test_failed_year_is_isolated_and_retried_on_resume(
    spark, events, store, monkeypatch
):
    archive = FlareArchive(store)
    fetched_files_df = make_df(spark, schemas.FILES, [(1, 1, "flares_2019.csv", "")])
    with monkeypatch.context() as patch:
        failing_expr = expr("if(year = 2022, raise_error('disk full'), remarks)")
        patch.setattr(
            flare_archive, "_by_year", lambda df: df.withColumn("remarks", failing_expr)
        )
        first_run = archive.resume(events, fetched_files_df)
    assert list(first_run.failures) == [2022]
    actions = [row[2] for row in collect_sorted_rows(first_run.report)]
    assert actions == ["skipped", "written", "written", "failed", "written", "written"]

    second_run = archive.resume(events, fetched_files_df)
    assert collect_sorted_rows(second_run.report.filter("action != 'skipped'")) == [
        (1, 2022, "written", 1)
    ]
    files = archive.read().inputFiles()
    assert (
        collect_sorted_rows(
            archive.resume(events, fetched_files_df).report.filter(
                "action != 'skipped'"
            )
        )
        == []
    )
    assert archive.read().inputFiles() == files
    assert collect_sorted_rows(archive.read(), "year") == [
        (year,) for year in range(2020, 2025)
    ]
