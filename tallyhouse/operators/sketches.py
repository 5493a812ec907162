"""Approximate aggregates that scan the input once and shuffle only fixed-size, mergeable sketches.

Large sketches are merged in two levels, so that no task has to read one from every map task.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from tallyhouse.columns import ColumnNames, as_list, to_column, columns, drop_missing
from tallyhouse.functions.values import is_finite
from tallyhouse.operators.aggregates import group_rows

# The frequent-items sketch's count error is at most 3.5 * total rows / sketch size.
_FREQUENT_ITEMS_ERROR = 3.5
_FIRST_LEVEL_MERGES = 509


def approx_distinct_counts(
    df: DataFrame,
    keys: ColumnNames,
    cols_by_alias: Mapping[str, str],
    precision_bits: int = 14,
) -> DataFrame:
    """Return the exact `row_count` and approximate distinct counts for each group.

    `cols_by_alias` maps output names to input columns. Counts below 2 ** precision_bits are exact.
    Larger counts have a relative standard error of 1 / sqrt(2 ** precision_bits), or 0.8% by
    default. The theta sketch retains the smallest hashes, so estimates are unaffected by row
    order, partitioning and duplicates.
    """
    sketches = [
        theta_sketch_agg(to_column(source_col), precision_bits).alias(name)
        for name, source_col in cols_by_alias.items()
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(to_column(name), precision_bits)).alias(
            name
        )
        for name in cols_by_alias
    ]
    return (
        group_rows(
            _with_merge_group(drop_missing(df, keys)), [*as_list(keys), "_merge"]
        )
        .agg(count("*").alias("_rows"), *sketches)
        .groupBy(*columns(keys))
        .agg(F.sum("_rows").alias("row_count"), *estimates)
    )


def approx_quantiles(
    df: DataFrame,
    keys: ColumnNames,
    value: str,
    probabilities: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return approximate quantiles and exact `value_count`, `min_value` and `max_value` per group."""
    value_col = to_column(value)
    estimates = percentile_approx(
        value_col, list(probabilities.values()), ceil(1 / rank_error)
    )
    return group_rows(df.filter(is_finite(value_col)), keys).agg(
        count("*").alias("value_count"),
        F.min(value_col).alias("min_value"),
        *[estimates[i].alias(name) for i, name in enumerate(probabilities)],
        F.max(value_col).alias("max_value"),
    )


def approx_frequent_values(
    df: DataFrame, col_name: str, min_share: float, error: float = 0.001
) -> DataFrame:
    """Return the values that make up at least `min_share` of a column's non-null values.

    Each value is returned with its `approx_count` and the exact `total_count`. There are no false
    negatives, and any false positive has a share of at least `min_share - 2 * error`. Counts are
    accurate to within `error * total_count`.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("error must be positive and less than half of min_share")
    max_results = ceil(1 / (min_share - 2 * error))
    max_items_tracked = max(max_results, ceil(_FREQUENT_ITEMS_ERROR / error))
    partial_sketch = call_function(
        "approx_top_k_accumulate", to_column(col_name), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("_sketch"), lit(max_items_tracked)
    )
    top_k = call_function("approx_top_k_estimate", col("_sketch"), lit(max_results))
    sketch_df = (
        _with_merge_group(drop_missing(df, col_name))
        .groupBy("_merge")
        .agg(partial_sketch.alias("_sketch"), count("*").alias("_rows"))
        .groupBy(col("_rows") > 0)
        .agg(merged_sketch.alias("_sketch"), F.sum("_rows").alias("total_count"))
        .withColumn("top", top_k)
    )
    candidates_df = sketch_df.select(
        inline("top").alias(col_name, "approx_count"), "total_count"
    )
    return candidates_df.filter(
        col("approx_count") >= col("total_count") * (min_share - error)
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_merge", spark_partition_id() % _FIRST_LEVEL_MERGES)
