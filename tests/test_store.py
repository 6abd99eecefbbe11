import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from magnetide.session import JOB_ERRORS, materialize, get_shared_folder
from magnetide.sources import store as store_module
from magnetide.sources.filesystem import Location
from tests.support import at, make_df, collect_sorted_rows

SCHEMA = "key int, value double"


def inject_failure(df):
    return df.selectExpr(
        "key", "if(key = 2, raise_error('stopped'), value) AS value"
    ).filter("key > 0")


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_round_trip_preserves_values(spark, store, file_format):
    schema = "key bigint, datetime timestamp, value double"
    rows = [(1, at(0), 0.1 + 0.2), (2, at(5000), 3.5e-308), (2**62, None, None)]
    table = store.table("values", schema, file_format=file_format)
    table.replace(make_df(spark, schema, [(0, at(1), 1.0)]))
    table.replace(make_df(spark, schema, rows))
    assert collect_sorted_rows(table.read()) == rows


def test_reading_missing_table_raises_unless_missing_ok(store):
    table = store.table("absent", SCHEMA)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(missing_ok=True).dtypes == [("key", "int"), ("value", "double")]


def test_failed_write_preserves_previous_version(spark, store):
    table = store.table("values", SCHEMA, keys=["key"])
    table.replace(make_df(spark, SCHEMA, [(1, 1.0)]))
    with pytest.raises(JOB_ERRORS):
        table.replace(
            inject_failure(spark.range(4).selectExpr("int(id) AS key", "2D AS value"))
        )
    # Simulate a job that wrote all of its data files but exited before committing them.
    make_df(spark, SCHEMA, [(9, 9.0)]).write.parquet(
        f"{table.path}/version=000000007.whole"
    )
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    table.upsert(make_df(spark, SCHEMA, [(2, 2.0)]))
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 2)]


def test_read_snapshot_is_isolated_from_later_writes(spark, store):
    table = store.table("values", SCHEMA)
    table.append(make_df(spark, SCHEMA, [(1, 1.0)]))
    snapshot_df = table.read()
    table.append(table.read())
    table.replace(table.read().selectExpr("key", "value * 2 AS value"))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, 1)],
        [(1, 2), (1, 2)],
    )


def test_upserts_and_deletes_survive_compaction_and_retention(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_CHANGES", 2)
    rng, table, expected = (
        random.Random(8),
        store.table("values", SCHEMA, keys=["key"]),
        {},
    )
    for step, size in enumerate([900, 9, 9, 9, 9, 2000, 9, 9]):
        keys = rng.sample(range(max(size, 20)), size)
        deleted_keys, updates = keys[:3], {key: rng.random() for key in keys[3:]}
        updates_df = make_df(spark, SCHEMA, updates.items())
        deletes_df = make_df(spark, "key int", zip(deleted_keys))
        table.upsert(
            updates_df.coalesce(1), f"step-{step}", remove=deletes_df.coalesce(1)
        )
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if key not in deleted_keys
        }
        assert (table.tag(), collect_sorted_rows(table.read())) == (
            f"step-{step}",
            sorted(expected.items()),
        )

    superseded = {Path(folder).name for folder in table.superseded()}
    assert {name.split(".")[1] for name in superseded} == {
        "whole",
        "changed",
        "changes",
    }
    assert not superseded & {
        Path(file).parent.name for file in table.read().inputFiles()
    }


def test_filesystem_calls_do_not_grow_with_write_history(spark, store, monkeypatch):
    table = store.table("values", SCHEMA)
    df = make_df(spark, SCHEMA, [(1, 1.0)])
    location_calls = []
    monkeypatch.setattr(
        store_module,
        "Location",
        lambda *args: location_calls.append(args) or Location(*args),
    )
    monkeypatch.delattr(Location, "folder_names")

    def run_batch_and_count_calls() -> int:
        location_calls.clear()
        table.tag(), table.append(df), table.read()
        return len(location_calls)

    _, *call_counts = (run_batch_and_count_calls() for _ in range(20))
    assert len(set(call_counts)) == 1


@pytest.mark.parametrize("hint", ["", "1"])
def test_read_tolerates_truncated_or_stale_version_hint(spark, store, hint):
    table = store.table("values", SCHEMA)
    for key in range(3):
        table.replace(make_df(spark, SCHEMA, [(key, 1.0)]))
    Path(table.path, "_manifests", "hint").write_text(hint)
    assert collect_sorted_rows(table.read()) == [(2, 1)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
