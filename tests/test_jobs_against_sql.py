"""Check that each query with a SQL equivalent matches DuckDB and has a scalable physical plan."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.cli import available_queries
from tallyhouse.jobs.order_files import order_overview_report
from tests.support import assert_matches_sql, physical_plan, override_settings

# Cross joins, row-at-a-time Python UDFs, and single-partition global sorts.
UNSCALABLE_STEPS = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"
)


def _collect_sql_test_cases() -> list:
    cases = []
    for name, query in available_queries().items():
        module = f"{query.__module__}_sql"
        if find_spec(module) and (
            sql := getattr(import_module(module), name.upper(), None)
        ):
            cases.append(pytest.param(query, sql, id=name))
    return cases


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(("query", "sql"), _collect_sql_test_cases())
def test_query_matches_sql(spark, data_dir, written_plans, query, sql):
    actual = query(spark, data_dir)
    assert not UNSCALABLE_STEPS.findall(
        "".join([*written_plans, physical_plan(actual)])
    )
    assert_matches_sql(actual, sql, data_dir)


@pytest.mark.parametrize(("query", "sql"), _collect_sql_test_cases())
def test_query_matches_sql_on_empty_tables(spark, empty_folder, query, sql):
    assert_matches_sql(query(spark, empty_folder), sql, empty_folder)


def test_overview_scans_order_lines_only_for_subtotals_and_orders(
    spark, odd_folder, written_plans
):
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        order_overview_report(spark, odd_folder)
    plans = "".join(written_plans)
    # Deduplicate scans: the plan repeats a shared subquery for each column that uses it.
    scans = set(re.findall(r"FileScan .*", plans))
    assert sum(scan.startswith("FileScan csv") for scan in scans) == 1
    assert sum("/order-lines-" in scan for scan in scans) == 2
    assert plans.count("Exchange hashpartitioning(choice_description") == 1
