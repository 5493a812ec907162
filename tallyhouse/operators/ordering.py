"""Sorting, head/tail and top-N selection. Nulls and NaN always sort last."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from tallyhouse.columns import (
    ColumnNames,
    as_list,
    to_column,
    drop_missing,
    unique_column_name,
    descending_sort_key,
    sort_key,
    value_of,
)
from tallyhouse.operators.aggregates import group_mean, group_sum
from tallyhouse.operators.ranking import ranked_values


def sort_rows(
    df: DataFrame, by: ColumnNames, ascending: bool | Sequence[bool] = True
) -> DataFrame:
    """Sort the table globally. `ascending` is either a single flag or one flag per column."""
    return df.orderBy(*_sort_order(df, as_list(by), ascending))


def head_rows(df: DataFrame, order_by: ColumnNames, n: int = 5) -> DataFrame:
    """Return the first `n` rows by `order_by`."""
    return sort_rows(df, order_by).limit(n)


def tail_rows(df: DataFrame, order_by: ColumnNames, n: int = 5) -> DataFrame:
    """Return the last `n` rows by `order_by`, in ascending order."""
    reverse_order = [
        value_of(df, name).desc_nulls_first() for name in as_list(order_by)
    ]
    return sort_rows(df.orderBy(*reverse_order).limit(n), order_by)


def argmax_row(df: DataFrame, value: str, order_by: ColumnNames) -> DataFrame:
    """Return the first row with the maximum value, or no rows if all values are missing."""
    return _top_n_rows(df, value, order_by, 1)


def top_k_groups(
    df: DataFrame,
    keys: ColumnNames,
    value: str,
    k: int = 5,
    agg: Literal["sum", "mean"] = "sum",
) -> DataFrame:
    """Return the top `k` groups by `total` or `mean`, with a 1-based `place`.

    Ties are broken by ascending key. Groups with a null mean are excluded.
    """
    agg_fn, measure = {"sum": (group_sum, "total"), "mean": (group_mean, "mean")}[agg]
    measure = unique_column_name(measure, keys)
    top_df = _top_n_rows(agg_fn(df, keys, value), measure, keys, k)
    with_sort_key = top_df.withColumn(
        "_descending", descending_sort_key(top_df, measure)
    )
    return number_first_rows(with_sort_key, ["_descending", *as_list(keys)], k).drop(
        "_descending"
    )


def top_group(df: DataFrame, keys: ColumnNames, value: str) -> DataFrame:
    """Return the group with the largest `total`, breaking ties by ascending key."""
    return argmax_row(
        group_sum(df, keys, value), unique_column_name("total", keys), keys
    )


def number_first_rows(df: DataFrame, order_by: ColumnNames, n: int) -> DataFrame:
    """Return the first `n` rows with a 1-based `place`. For whole tables, use `with_row_index`."""
    entry = struct(sort_key(order_by).alias("order"), struct("*").alias("row"))
    entries = head_rows(df, order_by, n).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    numbered = entries.select(posexplode("entries").alias("position", "entry"))
    place = (col("position") + 1).alias(unique_column_name("place", df.columns))
    return numbered.select("entry.row.*", place)


def nth_highest(df: DataFrame, value: str, n: int) -> DataFrame:
    """Return one row with the nth-largest distinct value, or null if `n` is below 1 or too large.

    Each partition's top `n` values are merged in a single task. For large `n`, use `value_at_rank`.
    """
    distinct = drop_missing(df, value).select(to_column(value)).distinct()
    nth_row = (
        sort_rows(distinct, value, ascending=False)
        .limit(max(n, 0))
        .offset(max(n - 1, 0))
    )
    return nth_row.agg(F.max(to_column(value)).alias(value))


def value_at_rank(df: DataFrame, value: str, n: int) -> DataFrame:
    """Return the same result as `nth_highest`, using a distributed ranking of distinct values."""
    nth_row = ranked_values(df, value).filter(
        to_column(unique_column_name("rank", value)) == n
    )
    return nth_row.agg(F.max(to_column(value)).alias(value))


def second_highest(df: DataFrame, value: str) -> DataFrame:
    """Return one row with the second-largest distinct value, or null if there is none."""
    return nth_highest(df, value, 2)


def _top_n_rows(
    df: DataFrame, value: str, tiebreakers: ColumnNames, n: int
) -> DataFrame:
    directions = [False] + [True] * len(as_list(tiebreakers))
    return sort_rows(
        drop_missing(df, value), [value, *as_list(tiebreakers)], directions
    ).limit(n)


def _sort_order(
    df: DataFrame, names: list[str], ascending: bool | Sequence[bool]
) -> list[Column]:
    directions = [ascending] * len(names) if isinstance(ascending, bool) else ascending
    return [
        (
            value_of(df, name).asc_nulls_last()
            if is_asc
            else value_of(df, name).desc_nulls_last()
        )
        for name, is_asc in zip(names, directions, strict=True)
    ]
