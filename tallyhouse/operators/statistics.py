"""Exact quantiles and summary statistics. Non-finite values are ignored."""

from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, ceil, floor, posexplode, stddev_samp, when

from tallyhouse.columns import ColumnNames, as_list, to_column, columns, numeric_columns
from tallyhouse.functions.values import is_finite
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.slices import RunningAggregate, slice_groups
from tallyhouse.sources.literal import from_columns

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    keys: ColumnNames = (),
    weight: str | None = None,
    attained: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return one quantile column per named probability p, linearly interpolated at rank p(n-1).

    Quantiles are returned as doubles. Those in `attained` keep the input column's type instead,
    and are null if they fall between two values. `weight` names a column of frequency weights.

    Spark's built-in `percentile` collects all of a group's distinct values in one task. This
    function instead counts each value and uses a cumulative count across slices to find the two
    values surrounding each rank.
    """
    count = F.col("_count")
    value_counts = (
        df.filter(is_finite(value))
        .groupBy(*columns(keys), to_column(value).alias("_value"))
        .agg((F.sum(to_column(weight)) if weight else F.count("*")).alias("_count"))
    )
    ranked = slice_groups(
        materialize(value_counts, "value-counts"), keys, "_value"
    ).running(
        _smaller=RunningAggregate("sum", count, "before"),
        _all=RunningAggregate("sum", count, "whole"),
    )

    def get_rank(p: float) -> Column:
        return (F.col("_all") - 1) * float(p)

    def get_bounds(p: float) -> list[Column]:
        return [
            F.max(
                when((rank - F.col("_smaller")).between(0, count - 1), F.col("_value"))
            )
            for rank in (floor(get_rank(p)), ceil(get_rank(p)))
        ]

    def interpolate(p: float) -> Column:
        lower, upper = (bound.cast("double") for bound in get_bounds(p))
        fraction = F.max(get_rank(p) % 1)
        weighted_mean = lower * (1 - fraction) + upper * fraction
        return when(
            is_finite(upper - lower), lower + (upper - lower) * fraction
        ).otherwise(weighted_mean)

    def get_observed_value(p: float) -> Column:
        lower, upper = get_bounds(p)
        return when(lower == upper, lower)

    quantile_cols = [interpolate(p).alias(name) for name, p in probabilities.items()]
    quantile_cols += [
        get_observed_value(p).alias(name) for name, p in (attained or {}).items()
    ]
    return ranked.result().groupBy(*columns(keys)).agg(*quantile_cols)


def exact_median(
    df: DataFrame, value: str, keys: ColumnNames = (), weight: str | None = None
) -> DataFrame:
    """Return the global or per-group `median`, averaging the two middle values for even counts."""
    return exact_quantiles(df, value, {"median": 0.5}, keys, weight)


def sample_stddev(df: DataFrame, value: str) -> DataFrame:
    """Return one row with the sample `stddev` (divisor n-1), null for fewer than two values."""
    return _finite_values(df, value).agg(_stddev(F.col("_value")).alias("stddev"))


def rows_at_statistic(
    df: DataFrame, value: str, statistic: Literal["minimum", "median"]
) -> DataFrame:
    """Return rows whose value equals the column's minimum or median. A median may match no row."""
    if statistic == "minimum":
        statistic_df = df.agg(F.min(to_column(value)))
    elif statistic == "median":
        statistic_df = exact_quantiles(df, value, {}, attained={"median": 0.5})
    else:
        raise ValueError(f"statistic must be 'minimum' or 'median', got {statistic!r}")
    return df.filter(to_column(value) == statistic_df.scalar())


def describe_numeric(df: DataFrame, col_names: ColumnNames | None = None) -> DataFrame:
    """Return a row per numeric column with count, sum, mean, stddev, min, max and exact quartiles."""
    col_names = numeric_columns(df) if col_names is None else as_list(col_names)
    doubles = array(*[col.cast("double") for col in columns(col_names)])
    unpivoted_df = df.select(posexplode(doubles).alias("column_no", "value"))
    value = F.col("_value")
    stats_df = (
        _finite_values(unpivoted_df, "value", "column_no")
        .groupBy("column_no")
        .agg(
            F.count("*").alias("value_count"),
            F.sum(value).alias("total"),
            _aggregate_with_rescaling(avg, value).alias("mean_value"),
            _stddev(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    quartiles_df = exact_quantiles(unpivoted_df, "value", QUARTILES, "column_no")
    columns_df = from_columns(
        df.sparkSession,
        {"column_no": range(len(col_names)), "column_name": col_names},
        "column_no int, column_name string",
    )
    return (
        columns_df.join(stats_df, "column_no", "left")
        .join(quartiles_df, "column_no", "left")
        .fillna(0, ["value_count", "total"])
        .select(
            *["column_name", "value_count", "total", "mean_value", "stddev_value"],
            *["min_value", *QUARTILES, "max_value"],
        )
    )


def _finite_values(df: DataFrame, value: str, keys: ColumnNames = ()) -> DataFrame:
    finite_df = df.filter(is_finite(value))
    return finite_df.select(
        *columns(keys), to_column(value).cast("double").alias("_value")
    )


def _stddev(value: Column) -> Column:
    # Force 0 for a constant column, where merging partial moments introduces rounding error.
    return _aggregate_with_rescaling(stddev_samp, value) * (
        F.min(value) < F.max(value)
    ).cast("int")


def _aggregate_with_rescaling(
    agg_func: Callable[[Column], Column], value: Column
) -> Column:
    """Apply an aggregate that scales with its input, rescaling if squares would overflow or underflow."""
    max_abs, scale = F.max(F.abs(value)), 2.0**600
    return (
        when(max_abs > 1e100, agg_func(value / scale) * scale)
        .when(max_abs < 1e-100, agg_func(value * scale) / scale)
        .otherwise(agg_func(value))
    )
