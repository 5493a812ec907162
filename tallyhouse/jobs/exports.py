"""Delimited text import and export for four input tables, plus a generic text loader."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructField, StructType

from tallyhouse.columns import columns
from tallyhouse.operators.sets import union_rows
from tallyhouse.plans.scratch import scratch_path
from tallyhouse.plans.sizing import ensure_min_partitions
from tallyhouse.sources.catalog import SCHEMAS, load_input
from tallyhouse.sources.delimited import (
    read_delimited,
    read_delimited_permissive,
    default_column_name,
    write_delimited,
)
from tallyhouse.sources.tables import write_split_tables

SEPARATORS = {
    "order_lines": "\t",
    "site_users": "|",
    "students": ",",
    "baby_names": ",",
}

# The baby names file starts with an unnamed index column.
_COLUMN_RENAMES = {"baby_names": {"row_no": default_column_name(0)}}


def export_input(spark: SparkSession, data_dir: str, name: str) -> str:
    """Export an input table to scratch space as delimited text with a header; return the path."""
    df = load_input(spark, data_dir, name).withColumnsRenamed(
        _COLUMN_RENAMES.get(name, {})
    )
    path = scratch_path(spark, f"{name}-text")
    write_delimited(ensure_min_partitions(df, by=df.columns[0]), path, SEPARATORS[name])
    return path


def read_export(
    spark: SparkSession,
    path: str,
    name: str,
    multiline: bool = True,
    null_markers: Collection[str] = (),
) -> DataFrame:
    """Read the delimited export of table `name` using its declared schema."""
    schema = export_schema(name)
    return read_delimited(
        spark, path, SEPARATORS[name], schema, multiline, null_markers
    )


def export_schema(name: str) -> StructType:
    """Return the schema of the delimited export of table `name`."""
    renames = _COLUMN_RENAMES.get(name, {})
    schema = StructType.fromDDL(SCHEMAS[name])
    return StructType(
        [StructField(renames.get(f.name, f.name), f.dataType) for f in schema]
    )


def run_text_load(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    schema: str,
    sep: str = ",",
    multiline: bool = True,
    null_markers: Collection[str] = (),
) -> DataFrame:
    """Load a directory of delimited files with headers into the typed `lines` table.

    Rows that don't match the schema are marked `mistyped` and written to `quarantine` with their
    raw text. All rows are returned with their `status`.
    """
    lines = read_delimited_permissive(
        spark, input_path, sep, schema, multiline, null_markers
    )
    data_cols = lines.drop("bad_value", "raw_line").columns
    is_valid = col("raw_line").isNull()
    destination = when(is_valid, "lines").otherwise("quarantine")
    table_columns = {"lines": data_cols, "quarantine": lines.columns}
    loaded_df = union_rows(
        *write_split_tables(lines, output_path, destination, table_columns)
    )
    status = when(is_valid, "ok").otherwise("mistyped")
    return loaded_df.select(*columns(data_cols), status.alias("status"), "bad_value")
