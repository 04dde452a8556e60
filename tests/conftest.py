"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.support import create_df
from weatherwork.jobs.output import Output
from weatherwork.operators.joins import BROADCAST_SETTING
from weatherwork.session import build_session, default_settings
from weatherwork.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "weatherwork-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def no_broadcasts(spark):
    """Disable size-based broadcast joins."""
    thresholds = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with default_settings(spark, thresholds):
        yield


@pytest.fixture
def table(spark):
    """Create a DataFrame with the named table's schema; omitted trailing columns are null."""
    return lambda name, rows: create_df(spark, SCHEMAS[name], rows)


@pytest.fixture
def stored(table, tmp_path):
    """Append rows to a Parquet table and return its path."""

    def write(name: str, rows: list[tuple]) -> str:
        path = str(tmp_path / f"{name}.parquet")
        table(name, rows).coalesce(1).write.mode("append").parquet(path)
        return path

    return write


@pytest.fixture
def text_file(tmp_path):
    """Write lines to a text file and return its path."""

    def write(name: str, *lines: str) -> str:
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
        return str(path)

    return write


@pytest.fixture
def out(spark, tmp_path):
    """Return an empty `Output` under the test's temporary directory."""
    return Output(spark, str(tmp_path / "out"))
