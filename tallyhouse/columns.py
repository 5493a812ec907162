"""Small helpers for naming, comparing and ordering columns."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, isnan, lit, struct, when
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
)

ColumnNames = str | Sequence[str]
ColumnOrName = Column | str


def as_list(names: ColumnNames) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quote_identifier(name: str) -> str:
    """Quote an identifier so that dots, spaces and colons are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_column(col: ColumnOrName) -> Column:
    """Convert a literal top-level column name to a `Column`; return expressions unchanged."""
    return F.col(quote_identifier(col)) if isinstance(col, str) else col


def columns(names: ColumnNames) -> list[Column]:
    """Convert literal top-level column names to `Column` objects."""
    return [to_column(name) for name in as_list(names)]


def require_columns(df: DataFrame, names: ColumnNames) -> None:
    """Raise `ValueError` if any of the named columns is missing from `df`."""
    missing = [name for name in as_list(names) if name not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}; the table has {df.columns}")


def unique_column_name(name: str, existing_names: ColumnNames) -> str:
    """Append underscores to `name` until it no longer collides with `existing_names`.

    The comparison is case-insensitive, as in Spark, so `Count` collides with `count`.
    """
    while name.lower() in map(str.lower, as_list(existing_names)):
        name += "_"
    return name


def require_exact_numeric(df: DataFrame, name: str, decimals: bool) -> None:
    """Raise `TypeError` unless the column type is integral, or decimal when `decimals` is true."""
    dtype = df.schema[name].dataType
    if not (
        isinstance(dtype, IntegralType) or (decimals and isinstance(dtype, DecimalType))
    ):
        expected = "integers or decimals" if decimals else "integers"
        raise TypeError(f"{name} must hold {expected}, not {dtype.simpleString()}")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def value_of(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, since Spark sorts NaN above every number."""
    if isinstance(df.schema[name].dataType, FloatType | DoubleType):
        return when(~isnan(to_column(name)), to_column(name))
    return to_column(name)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; the result is true if there are none."""
    return reduce(and_, conditions, lit(True))


def drop_missing(df: DataFrame, names: ColumnNames) -> DataFrame:
    """Drop rows with null or NaN in any of the named columns."""
    return df.filter(all_of(value_of(df, name).isNotNull() for name in as_list(names)))


def sort_key(order_by: ColumnNames) -> Column:
    """Build a struct sort key that orders by the named columns, ascending with nulls last."""
    fields = []
    for i, col in enumerate(columns(order_by)):
        fields += [col.isNull().alias(f"null_{i}"), col.alias(f"value_{i}")]
    return struct(*fields)


def descending_sort_key(df: DataFrame, name: str) -> Column:
    """Build a sort key that reverses the order of a numeric column without overflowing."""
    if isinstance(df.schema[name].dataType, IntegralType):
        return bitwise_not(to_column(name))
    return -value_of(df, name)
