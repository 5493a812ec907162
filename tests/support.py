"""Shared test helpers for building tables and comparing rows regardless of order."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.catalog import SCHEMAS, table_path


def data_folder(scale: str) -> str:
    """Return the test data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow, so reading it does not require a Python worker."""
    return spark.createDataFrame(
        to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_rows(path: Path, table_name: str, rows: Iterable[tuple]) -> str:
    """Write rows to a single Parquet file using the schema of input table `table_name`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, SCHEMAS[table_name]), path)
    return str(path)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries, without Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*[values.to_pylist() for values in table.columns], strict=True))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert got == want or (
            len(got) == len(want) and all(map(_is_close, got, want))
        ), (got, want)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for `sql` on `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = pa.table(connection.sql(sql))
    actual_table = actual.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual_table, collect_rows(expected))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def override_settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _is_close(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (0, 0) if value is None else (1, 0) if value != value else (2, value)
        for value in row
    ]
