"""Predicates, mappings and sums over scalar values."""

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, create_map, isnan, lit, try_element_at, udf
from pyspark.sql.types import DataType

from tallyhouse.columns import ColumnOrName, to_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and positive or negative infinity, and true otherwise."""
    value = to_column(value)
    return value.isNotNull() & (F.abs(value.cast("double")) < float("inf"))


def threshold_flag(value: ColumnOrName, threshold: float) -> Column:
    """Return whether the value is strictly above the threshold; false for null and NaN."""
    value = to_column(value)
    return value.isNotNull() & ~isnan(value) & (value > threshold)


def map_values(value: ColumnOrName, mapping: Mapping) -> Column:
    """Map values through a small lookup dictionary; unmapped values become null."""
    if not mapping:
        return lit(None)
    lookup = create_map(*[lit(x) for x in chain.from_iterable(mapping.items())])
    return try_element_at(lookup, to_column(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(to_column(value)), lit(0))


def apply_scalar_udf(
    value: ColumnOrName, func: Callable, return_type: DataType | str
) -> Column:
    """Apply `func` to each value as a Python UDF, passing null as None.

    Values are sent to Python in Arrow batches. Prefer a built-in expression where one exists.
    """
    return udf(func, return_type, useArrow=True)(to_column(value))
