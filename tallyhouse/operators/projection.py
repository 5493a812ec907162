"""Select, drop and scale columns, and filter rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, try_multiply
from pyspark.sql.types import IntegralType

from tallyhouse.columns import (
    ColumnNames,
    as_list,
    to_column,
    columns,
    drop_missing,
    require_columns,
    value_of,
)


def select_columns(
    df: DataFrame, names: ColumnNames, rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Select columns in the given order, optionally renaming them."""
    require_columns(df, names)
    rename = rename or {}
    return df.select(
        *[to_column(name).alias(rename.get(name, name)) for name in as_list(names)]
    )


def slice_columns(
    df: DataFrame, first: str, last: str, keep: ColumnNames = ()
) -> DataFrame:
    """Select the `keep` columns, followed by `first` through `last` inclusive in schema order."""
    require_columns(df, [first, last, *as_list(keep)])
    column_range = df.columns[df.columns.index(first) : df.columns.index(last) + 1]
    return df.select(*columns(keep), *columns(column_range))


def drop_columns(df: DataFrame, names: ColumnNames) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, this raises an error if a column does not exist."""
    require_columns(df, names)
    return df.drop(*as_list(names))


def filter_rows(
    df: DataFrame, predicate: Column | str, required: ColumnNames = ()
) -> DataFrame:
    """Filter rows by `predicate`, first converting NaN to null so it satisfies no comparison.

    Rows with a missing value in a `required` column are dropped. Those columns skip the NaN
    conversion, so predicates on them can be pushed down to the scan.
    """
    return nan_to_null(drop_missing(df, required), exclude=required).filter(predicate)


def nan_to_null(df: DataFrame, exclude: ColumnNames = ()) -> DataFrame:
    """Replace NaN with null in every floating-point column not in `exclude`."""
    target_columns = [name for name in df.columns if name not in as_list(exclude)]
    return df.withColumns({name: value_of(df, name) for name in target_columns})


def scale_integer_columns(
    df: DataFrame, factor: int, exclude: ColumnNames = ()
) -> DataFrame:
    """Cast integer columns to bigint and multiply them by `factor`, returning null on overflow."""
    scaled_columns = {
        field.name: try_multiply(to_column(field.name).cast("bigint"), lit(factor))
        for field in df.schema
        if isinstance(field.dataType, IntegralType)
        and field.name not in as_list(exclude)
    }
    return df.withColumns(scaled_columns)
