"""Basic data profiling: table shape and column completeness."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from tallyhouse.columns import value_of
from tallyhouse.functions.values import sum_or_zero


def table_shape(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return a single row with `row_count` and `column_count`.

    `weight` is an optional column of frequency weights, summed to give the row count.
    """
    row_count = sum_or_zero(weight) if weight else count("*")
    return df.agg(
        row_count.alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Profile every column in a single scan, treating NaN as null.

    Returns one row per column with `column_name`, `column_no` (0-based), `data_type`,
    `non_null_count` and the table's `row_count` and `column_count`.
    """
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(index).alias("column_no"),
            lit(data_type).alias("data_type"),
            count(value_of(df, name)).alias("non_null_count"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for index, (name, data_type) in enumerate(df.dtypes)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
