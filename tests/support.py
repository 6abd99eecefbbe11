"""Test helpers for building small tables and comparing results."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from magnetide.queries.expected import load_expected_sql
from magnetide.sources.lines import WIND_LAYOUT

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(hours: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return START + timedelta(hours=hours, **more)


def make_wind_line(time: datetime, **overrides: object) -> str:
    """Build a solar wind archive line. The Kp code defaults to 10 and all other values to 1.0."""
    fields = [time.year, time.timetuple().tm_yday, time.hour, *["1.0"] * 52]
    for name, value in {"kp_code": 10, **overrides}.items():
        fields[WIND_LAYOUT[name].position] = value
    return " ".join(map(str, fields))


def make_cme_line(time: datetime, speed: object, angle: str = "90") -> str:
    return f"{time:%Y/%m/%d %H:%M:%S} {angle} 40 {speed} x"


@contextmanager
def configured(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily set Spark session configs. They are unset on exit, so previous values are not restored."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(
    path: Path, schema: str, rows: Iterable[Sequence], after: Path | None = None
) -> None:
    """Write rows to a single Parquet file, prepending the rows of the ``after`` file if given."""
    table = make_arrow_table(schema, rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        (
            pa.concat_tables([pq.read_table(after).cast(table.schema), table])
            if after
            else table
        ),
        path,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting ``columns``. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and any additional Arrow ``tables``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, strip_timezones(table))
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run the named reference query. Each entry in ``tables`` overrides the SQL statement of the same name."""
    return run_sql(data_dir, load_expected_sql(name, given=tables), **tables)


def strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point rounding error."""
    actual, expected = (
        strip_timezones(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        t.sort_by([(field.name, "ascending") for field in sort_fields])
        for t in (actual, expected)
    )
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if not pa.types.is_floating(field.type):
            assert (
                actual_col.equals(expected_col)
                or actual_col.to_pylist() == expected_col.to_pylist()
            ), field.name
            continue
        assert actual_col.is_null().equals(expected_col.is_null()), field.name
        # Fluxes are as small as 1e-8, so the usual absolute tolerance would hide errors in them.
        atol = 1e-20 if "flare_energy" in field.name else 1e-9
        np.testing.assert_allclose(
            actual_col.to_numpy(),
            expected_col.to_numpy(),
            rtol=1e-9,
            atol=atol,
            err_msg=field.name,
        )
