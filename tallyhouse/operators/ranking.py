"""Compute row numbers and ranks without shuffling a whole table or group to a single partition.

If the input already has a `rank` column, the new column's name gets an underscore suffix.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from tallyhouse.columns import (
    ColumnNames,
    as_list,
    to_column,
    columns,
    drop_missing,
    unique_column_name,
    quote_identifier,
    descending_sort_key,
    value_of,
)
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import lookup_join
from tallyhouse.plans.slices import RunningAggregate, slice_groups


def with_row_index(
    df: DataFrame,
    order_by: ColumnNames,
    keys: ColumnNames = (),
    name: str = "row_index",
    start: int = 0,
) -> DataFrame:
    """Add a consecutive row index, either globally or within each group."""
    numbered = (
        slice_groups(df, keys, order_by)
        .running(_earlier=RunningAggregate.count("before"))
        .result()
    )
    return numbered.withColumn(name, col("_earlier") + start).drop("_earlier")


def with_place(summary: DataFrame, measure: str, ties: ColumnNames) -> DataFrame:
    """Add a 1-based `place` to an aggregated table by descending `measure`, missing values last."""
    materialized = materialize(summary, "unplaced")
    keyed_df = materialized.withColumn(
        "_descending", descending_sort_key(materialized, measure)
    )
    order_by = ["_descending", *as_list(ties)]
    return with_row_index(keyed_df, order_by, name="place", start=1).drop("_descending")


def ranked_values(
    df: DataFrame, value: str, keys: ColumnNames = (), include_null: bool = False
) -> DataFrame:
    """Return each group's distinct values with a 1-based descending `rank`, nulls last."""
    values = df.select(*columns(keys), value_of(df, value).alias(value))
    values = values if include_null else drop_missing(values, value)
    distinct = materialize(values.distinct(), "distinct-values")
    ascending_slices = slice_groups(
        distinct.withColumn("_present", to_column(value).isNotNull()),
        keys,
        ["_present", value],
    )
    with_counts = ascending_slices.running(
        _larger=RunningAggregate.count("after")
    ).result()
    rank = (col("_larger") + 1).alias(unique_column_name("rank", distinct.columns))
    return with_counts.select(*columns(keys), to_column(value), rank)


def dense_rank_rows(df: DataFrame, value: str, keys: ColumnNames = ()) -> DataFrame:
    """Add a 1-based dense `rank` by descending value, with missing values last.

    Only distinct values are sorted, so this scales to any number of ties. NaN is converted to null.
    """
    ranks = ranked_values(df, value, keys, include_null=True)
    cleaned = df.withColumn(value, value_of(df, value))
    return lookup_join(
        cleaned,
        _rename_rank_column(df, ranks),
        [*as_list(keys), value],
        null_equal=True,
    )


def top_values(df: DataFrame, keys: ColumnNames, value: str, n: int) -> DataFrame:
    """Return the `n` largest distinct values in each group, with a 1-based `rank`.

    For n <= 1,000, Spark applies the per-group limit before the shuffle. For larger `n`,
    filter `ranked_values` instead, which splits large groups across tasks.
    """
    required = [*as_list(keys), value]
    rank_col = unique_column_name("rank", required)
    window = Window.partitionBy(*columns(keys)).orderBy(to_column(value).desc())
    distinct = drop_missing(df, required).select(columns(required)).distinct()
    return distinct.withColumn(rank_col, row_number().over(window)).filter(
        to_column(rank_col) <= n
    )


def top_ranked_rows(df: DataFrame, keys: ColumnNames, value: str, n: int) -> DataFrame:
    """Return all rows matching their group's top `n` distinct values, with their dense `rank`."""
    return lookup_join(
        df,
        _rename_rank_column(df, top_values(df, keys, value, n)),
        [*as_list(keys), value],
    )


def group_max_rows(df: DataFrame, keys: ColumnNames, value: str) -> DataFrame:
    """Return all rows with their group's maximum value, excluding missing keys and values."""
    maxima = df.groupBy(*columns(keys)).agg(F.max(value_of(df, value)).alias(value))
    return lookup_join(df, maxima, [*as_list(keys), value])


def register_nth_highest(spark: SparkSession, name: str, view: str, value: str) -> None:
    """Register a SQL function `name(n)` returning a view column's nth-largest distinct value.

    The function returns null if there is no such value, and reads the view or table at query
    time. A SQL function body can't sample, so it ranks values within logarithmic buckets about
    0.1% wide, then adds the counts of all higher buckets. The number of buckets is bounded.
    """
    quoted_col = quote_identifier(value)
    sql_type = spark.table(view).schema[value].dataType.simpleString()
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {quote_identifier(name)}(_wanted INT) RETURNS {sql_type} RETURN (
            WITH banded AS (
                SELECT _value, floor(signum(_value) * log1p(abs(double(_value))) * 1000) AS band
                FROM (SELECT DISTINCT {quoted_col} AS _value FROM {view})
                WHERE _value IS NOT NULL AND NOT isnan(_value)
            ), bands AS (
                SELECT band, sum(count(*)) OVER (
                    PARTITION BY band IS NULL ORDER BY band DESC
                ) - count(*) AS higher
                FROM banded GROUP BY band
            ), ranked AS (
                SELECT *, row_number() OVER (PARTITION BY band ORDER BY _value DESC) AS place
                FROM banded
            )
            SELECT max(_value) FROM ranked JOIN bands USING (band) WHERE higher + place = _wanted
        )""")


def _rename_rank_column(df: DataFrame, ranks: DataFrame) -> DataFrame:
    return ranks.toDF(*ranks.columns[:-1], unique_column_name("rank", df.columns))
