"""Exact integer products within groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    flatten,
    least,
    lit,
    row_number,
    try_divide,
    try_multiply,
    when,
)

from tallyhouse.columns import (
    ColumnNames,
    as_list,
    to_column,
    columns,
    drop_missing,
    require_exact_numeric,
)
from tallyhouse.plans.skew import lookup_join

_MAX_BIGINT = 2**63 - 1
# Any product that fits in a bigint after dividing out one bigint factor has at most 38 digits.
_WIDE_DECIMAL_TYPE = "decimal(38,0)"
# The product of this many factors of magnitude >= 2 exceeds 38 digits, so the rest can be skipped.
_FACTORS_TO_OVERFLOW = 127


def leave_one_out_product(df: DataFrame, keys: ColumnNames, value: str) -> DataFrame:
    """Add `others_product`, the exact product of `value` over all other rows in the group.

    The result is 1 for a single-row group, and null only if that row's result overflows bigint.
    Rows with a missing key or value are dropped. Non-integer value columns are rejected.
    """
    require_exact_numeric(df, value, decimals=False)
    valid_df = drop_missing(df, [*as_list(keys), value])
    factor = to_column(value)
    zero_count = col("_zeros")
    product = col("_product")
    quotient = (
        when(zero_count.isNull(), 1)
        .when(zero_count > (factor == 0).cast("int"), 0)
        .when(factor == 0, product)
        .otherwise(try_divide(product, factor).try_cast(_WIDE_DECIMAL_TYPE))
    )
    others_product = when(F.abs(quotient) <= _MAX_BIGINT, quotient.try_cast("bigint"))
    joined = lookup_join(valid_df, _group_products(valid_df, keys, value), keys, "left")
    return joined.withColumn("others_product", others_product).drop(
        "_zeros", "_product"
    )


def _group_products(df: DataFrame, keys: ColumnNames, value: str) -> DataFrame:
    """Return each group's zero count (`_zeros`) and product of nonzero factors (`_product`).

    Groups containing only 1s are omitted, and the product is null if it exceeds 38 digits.
    Duplicate factors are pre-aggregated into counts. Each group then needs only 0, -1 and enough
    other factors to guarantee overflow, which bounds the collected array regardless of group size.
    """
    factor, count = col("_factor"), col("_count")
    factor_counts = (
        df.filter(to_column(value) != 1)
        .groupBy(*columns(keys), to_column(value).cast("bigint").alias("_factor"))
        .agg(F.count("*").alias("_count"))
    )
    priority_window = Window.partitionBy(*columns(keys)).orderBy(
        ~factor.isin(0, -1), factor
    )
    repeats = when(factor == -1, count % 2).otherwise(
        least(count, lit(_FACTORS_TO_OVERFLOW))
    )
    factors = collect_list(when(factor != 0, array_repeat(factor, repeats.cast("int"))))
    return (
        factor_counts.withColumn("_number", row_number().over(priority_window))
        .filter(col("_number") <= _FACTORS_TO_OVERFLOW + 2)
        .groupBy(*columns(keys))
        .agg(
            F.sum(when(factor == 0, count).otherwise(0)).alias("_zeros"),
            _multiply_all(flatten(factors)).alias("_product"),
        )
    )


def _multiply_all(factors: Column) -> Column:
    return aggregate(
        factors,
        lit(1).cast(_WIDE_DECIMAL_TYPE),
        lambda product, factor: try_multiply(product, factor),
    )
