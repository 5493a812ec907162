"""Union and deduplication operators."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

from tallyhouse.columns import ColumnNames, as_list, to_column, columns, sort_key


def union_rows(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_rows(df: DataFrame, col_names: ColumnNames) -> DataFrame:
    """Return the distinct combinations of the given columns, treating nulls as equal."""
    return df.select(*columns(col_names)).distinct()


def dedup_keep_first(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Null keys compare equal."""
    return _dedup_by_key(df, as_list(keys), order_by, min_by)


def dedup_keep_last(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by`. Null keys compare equal."""
    return _dedup_by_key(df, as_list(keys), order_by, max_by)


def _dedup_by_key(
    df: DataFrame,
    keys: list[str],
    order_by: ColumnNames,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Deduplicate with an aggregate instead of a window, so each map task shuffles one row per key."""
    non_key_cols = [name for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*columns(keys)).agg(
        agg_func(struct(*columns(non_key_cols)), sort_key(order_by)).alias("_row")
    )
    return deduped_df.select(
        *[
            to_column(name) if name in keys else col("_row")[name].alias(name)
            for name in df.columns
        ]
    )
