"""Shared fixtures for the Spark session and input table directories."""

from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.plans.sizing import ROWS_PER_TASK_SETTING
from tallyhouse.session import build_session
from tallyhouse.sources.catalog import SCHEMAS, table_path
from tests.odd_tables import make_edge_case_tables
from tests.support import data_folder, override_settings, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Start Spark in an empty directory so that Python workers can't import this package."""
    test_config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("tallyhouse tests", test_config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_tasks(spark):
    """Lower the rows per task so that small inputs trigger group splitting and skew handling."""
    adaptive_broadcast_config = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    }
    with override_settings(
        spark, {ROWS_PER_TASK_SETTING: 25, **adaptive_broadcast_config}
    ):
        yield


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    """Return a directory with a small edge-case version of every input table."""
    return _write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    """Return a directory with an empty version of every input table."""
    return _write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(params=["supplied", "odd"])
def data_dir(request) -> str:
    """Run on the supplied tables with default settings, then on edge cases with `tiny_tasks`."""
    if request.param == "supplied":
        return data_folder("sf0.01")
    request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue("odd_folder")


def _write_tables(folder: Path, tables: dict) -> str:
    for name, rows in tables.items():
        write_rows(Path(table_path(str(folder), name)), name, rows)
    return str(folder)
