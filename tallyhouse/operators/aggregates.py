"""Totals, means and frequencies, for a whole table or per group.

Nulls and NaN are skipped and an empty sum is 0. Rows with a missing group key are dropped
unless `dropna=False`. Every aggregate uses map-side partial aggregation, so a hot key shuffles one
row per task. An output column whose name collides with a key gets an underscore suffix.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    grouping,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from tallyhouse.columns import (
    ColumnNames,
    as_list,
    to_column,
    columns,
    drop_missing,
    unique_column_name,
    numeric_columns,
    value_of,
)
from tallyhouse.functions.text import split_tokens
from tallyhouse.functions.values import map_values, sum_or_zero
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import lookup_join


def group_rows(df: DataFrame, keys: ColumnNames, dropna: bool = True) -> GroupedData:
    """Group by `keys`, dropping rows with any missing key by default."""
    return (drop_missing(df, keys) if dropna else df).groupBy(*columns(keys))


def column_totals(df: DataFrame, col_names: ColumnNames) -> DataFrame:
    """Return one row with `<name>_sum`, `<name>_min` and `<name>_max` for each given column."""
    agg_funcs = {"sum": sum_or_zero, "min": F.min, "max": F.max}
    return df.agg(
        *[
            agg_func(value_of(df, name)).alias(f"{name}_{suffix}")
            for name in as_list(col_names)
            for suffix, agg_func in agg_funcs.items()
        ]
    )


def sum_product(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return one row with `total`, the sum of the row-wise product of two columns."""
    return df.agg(
        sum_or_zero(value_of(df, left_col) * value_of(df, right_col)).alias("total")
    )


def distinct_count(
    df: DataFrame, col_name: str, include_null: bool = False
) -> DataFrame:
    """Return one row with a column's exact `distinct_count`, optionally including null."""
    values = df.select(value_of(df, col_name).alias("value")).distinct()
    return values.agg(F.count("*" if include_null else "value").alias("distinct_count"))


def conditional_totals(
    df: DataFrame, condition: Column, value: str, threshold: float
) -> DataFrame:
    """Aggregate matching rows into the `total` of `value` and a count of `rows_above` threshold."""
    value_expr = value_of(df, value)
    return df.filter(condition).agg(
        sum_or_zero(value_expr).alias("total"),
        count_if(value_expr > threshold).alias("rows_above"),
    )


def group_sum(
    df: DataFrame, keys: ColumnNames, value: str, dropna: bool = True
) -> DataFrame:
    """Sum `value` per group as `total`."""
    total = sum_or_zero(value_of(df, value))
    return group_rows(df, keys, dropna).agg(
        total.alias(unique_column_name("total", keys))
    )


def group_mean(
    df: DataFrame, keys: ColumnNames, value: str, dropna: bool = True
) -> DataFrame:
    """Return the `mean` of `value` per group as a double, or null for a group without values."""
    value_expr = value_of(df, value)
    dtype = df.schema[value].dataType
    if isinstance(dtype, DecimalType) and dtype.precision <= 18:
        # Spark's decimal average adds only four digits of scale, too few to rank close means.
        value_expr = value_expr.cast(
            DecimalType(dtype.precision + 12, dtype.scale + 12)
        )
    mean = avg(value_expr).cast("double")
    return group_rows(df, keys, dropna).agg(
        mean.alias(unique_column_name("mean", keys))
    )


def group_min_max(
    df: DataFrame, keys: ColumnNames, value: str, dropna: bool = True
) -> DataFrame:
    """Return the `minimum` and `maximum` of `value` per group."""
    value_expr = value_of(df, value)
    return group_rows(df, keys, dropna).agg(
        F.min(value_expr).alias(unique_column_name("minimum", keys)),
        F.max(value_expr).alias(unique_column_name("maximum", keys)),
    )


def group_sum_all(df: DataFrame, keys: ColumnNames, dropna: bool = True) -> DataFrame:
    """Sum every numeric non-key column per group, keeping the column names."""
    value_cols = [name for name in numeric_columns(df) if name not in as_list(keys)]
    return group_rows(df, keys, dropna).agg(
        *[sum_or_zero(value_of(df, name)).alias(name) for name in value_cols]
    )


def subtotals(
    df: DataFrame, keys: ColumnNames, **aggregates: Column
) -> list[DataFrame]:
    """Return one DataFrame per key, aggregated by that key alone. Nulls form their own group.

    All results are computed in one scan and materialized, so using them doesn't rescan the input.
    """
    keys = as_list(keys)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    grouping_key = coalesce(*[when(grouping(to_column(key)) == 0, key) for key in keys])
    grouped = df.groupingSets([columns(key) for key in keys], *columns(keys))
    agg_df = materialize(
        grouped.agg(grouping_key.alias("_key"), *agg_exprs), "subtotals"
    )
    return [
        agg_df.filter(col("_key") == key).select(columns([key, *aggregates]))
        for key in keys
    ]


def mean_group_total(df: DataFrame, keys: ColumnNames, value: str) -> DataFrame:
    """Return one row with `group_count` and `mean_total`, the mean of the per-group sums."""
    group_count = F.count("*")
    total = to_column(unique_column_name("total", keys))
    return group_sum(df, keys, value).agg(
        group_count.alias("group_count"),
        try_divide(F.sum(total).cast("double"), group_count).alias("mean_total"),
    )


def value_counts(df: DataFrame, col_name: str) -> DataFrame:
    """Return the `count` of each non-null value, sorted by count descending and then by value."""
    counts, count = _count_rows(df, col_name)
    return counts.orderBy(count.desc(), to_column(col_name))


def most_frequent(df: DataFrame, col_name: str) -> DataFrame:
    """Return the most frequent non-null value and its `count`, breaking ties by smallest value."""
    return value_counts(df, col_name).limit(1)


def token_counts(
    df: DataFrame, col_name: str, keys: ColumnNames = (), weight: str | None = None
) -> DataFrame:
    """Return the `count` of each `token` in a column of bracketed lists, optionally per group.

    Identical lists are aggregated first, so each distinct list is split only once. For
    pre-aggregated input, `weight` names the column holding each list's count.
    """
    group_cols = [*as_list(keys), col_name]
    if weight:
        list_counts = drop_missing(df, group_cols).withColumn(
            "_count", to_column(weight)
        )
    else:
        list_counts = group_rows(df, group_cols).agg(F.count("*").alias("_count"))
    token_col = unique_column_name("token", keys)
    count = F.sum("_count").alias(unique_column_name("count", keys))
    tokens = list_counts.select(
        *columns(keys), explode(split_tokens(col_name)).alias(token_col), "_count"
    )
    return tokens.groupBy(*columns(keys), token_col).agg(count)


def indicator_ratio(
    df: DataFrame, keys: ColumnNames, col_name: str, mapping: Mapping
) -> DataFrame:
    """Map values to 0/1 and return the mean per group as `ratio`, sorted descending.

    Unmapped values are excluded from both the numerator and the denominator.
    """
    ratio_col = unique_column_name("ratio", keys)
    ratios = group_rows(df, keys).agg(
        avg(map_values(col_name, mapping)).alias(ratio_col)
    )
    return ratios.orderBy(desc_nulls_last(ratio_col), *columns(keys))


def group_share(
    df: DataFrame, keys: ColumnNames, category_col: str, **aggregates: Column
) -> DataFrame:
    """Return each category's `count` and its `share` of the group's rows, as a fraction.

    Additional aggregates per group and category are computed in the same pass.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    group_cols = [*as_list(keys), category_col]
    count_col = unique_column_name("count", group_cols)
    counts = group_rows(df, group_cols).agg(F.count("*").alias(count_col), *agg_exprs)
    counts = materialize(counts, "category-counts")
    return with_share(counts, group_sum(counts, keys, count_col), keys, count_col)


def with_share(
    df: DataFrame, totals: DataFrame, keys: ColumnNames, value: str
) -> DataFrame:
    """Add `share`: `value` divided by its group's `total` in `totals`, or null if that is 0."""
    joined = lookup_join(
        df, totals.withColumnRenamed(unique_column_name("total", keys), "_whole"), keys
    )
    share = try_divide(to_column(value), col("_whole"))
    return joined.withColumn(unique_column_name("share", df.columns), share).drop(
        "_whole"
    )


def duplicate_keys(df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return duplicated key combinations with their `count`, including null keys."""
    counts, count = _count_rows(df, keys, dropna=False)
    return counts.filter(count > 1)


def has_duplicates(df: DataFrame, keys: ColumnNames, value: str) -> DataFrame:
    """Return `value_count`, `distinct_count` and `has_duplicates` per group, ignoring nulls."""
    value_expr = value_of(df, value)
    non_null_count = F.count(value_expr)
    unique_count = count_distinct(value_expr)
    return group_rows(df, keys).agg(
        non_null_count.alias("value_count"),
        unique_count.alias("distinct_count"),
        (non_null_count > unique_count).alias("has_duplicates"),
    )


def _count_rows(
    df: DataFrame, keys: ColumnNames, dropna: bool = True
) -> tuple[DataFrame, Column]:
    count_col = unique_column_name("count", keys)
    return group_rows(df, keys, dropna).agg(F.count("*").alias(count_col)), to_column(
        count_col
    )
