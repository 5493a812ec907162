"""Data profiling and schema inference jobs for tables and delimited files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.jobs.exports import SEPARATORS, export_input
from tallyhouse.operators.inspection import schema_profile
from tallyhouse.operators.sets import union_rows
from tallyhouse.sources.catalog import table_path
from tallyhouse.sources.delimited import infer_column_types, read_as_text

PROFILED_TABLES = ("order_lines", "students", "wine_samples")


def table_schema_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each main table's shape and its columns' positions, types and non-missing counts."""
    tables = {
        name: spark.read.parquet(table_path(data_dir, name)) for name in PROFILED_TABLES
    }
    return union_rows(
        *[_with_table_name(name, schema_profile(df)) for name, df in tables.items()]
    )


def delimited_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delimited export's schema and return its column names, types and counts."""
    raw_tables = {
        name: read_as_text(spark, export_input(spark, data_dir, name), separator)
        for name, separator in SEPARATORS.items()
    }
    return union_rows(
        *[
            _with_table_name(name, infer_column_types(df))
            for name, df in raw_tables.items()
        ]
    )


def _with_table_name(name: str, profile: DataFrame) -> DataFrame:
    return profile.select(lit(name).alias("table_name"), "*")
