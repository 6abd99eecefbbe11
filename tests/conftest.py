import os
from pathlib import Path

import pytest

from magnetide.session import get_session
from magnetide.sources.schemas import INPUTS
from magnetide.sources.store import Store
from tests.awkward_rows import build_edge_case_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a half-hour UTC offset with DST to check that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, data_root, tmp_path_factory) -> str:
    """Return a directory of the smallest sample tables, plus hand-written edge-case rows for every rule."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in build_edge_case_tables().items():
        write_table(
            data_dir / f"{name}.parquet",
            INPUTS[name],
            rows,
            after=data_root / "sf0.001" / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in INPUTS.items():
        write_table(data_dir / f"{name}.parquet", schema, [])
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
