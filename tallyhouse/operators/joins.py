"""Join tables by key or row position. All joins handle skew by spreading hot keys across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, try_add, when

from tallyhouse.columns import (
    ColumnNames,
    as_list,
    to_column,
    columns,
    drop_missing,
    value_of,
)
from tallyhouse.operators.aggregates import duplicate_keys
from tallyhouse.operators.ranking import with_row_index
from tallyhouse.plans.sizing import fits_broadcast
from tallyhouse.plans.skew import balanced_join, lookup_join

Suffixes = tuple[str, str]
SUFFIXES = ("_x", "_y")


def inner_merge(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    suffixes: Suffixes = SUFFIXES,
    null_equal: bool = True,
) -> DataFrame:
    """Inner join on the given keys, adding suffixes to overlapping non-key columns."""
    return balanced_join(
        *_suffix_overlapping_columns(left, right, on, suffixes), on, "inner", null_equal
    )


def outer_merge(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    suffixes: Suffixes = SUFFIXES,
    null_equal: bool = True,
) -> DataFrame:
    """Full outer join with one set of key columns, applying suffixes as in `inner_merge`."""
    return balanced_join(
        *_suffix_overlapping_columns(left, right, on, suffixes), on, "full", null_equal
    )


def left_join(
    left: DataFrame, right: DataFrame, on: ColumnNames, suffixes: Suffixes = SUFFIXES
) -> DataFrame:
    """Left outer join on the given keys. As in SQL, null keys never match."""
    is_small_lookup = fits_broadcast(right) and duplicate_keys(right, on).isEmpty()
    join_fn = lookup_join if is_small_lookup else balanced_join
    return join_fn(*_suffix_overlapping_columns(left, right, on, suffixes), on, "left")


def anti_join(left: DataFrame, right: DataFrame, on: ColumnNames) -> DataFrame:
    """Return left rows with no match in `right`, which is first reduced to its distinct keys."""
    lookup = right.select(*columns(on)).distinct().withColumn("_known", lit(True))
    return (
        lookup_join(left, lookup, on, "left")
        .filter(col("_known").isNull())
        .drop("_known")
    )


def exceeds_parent(df: DataFrame, node: str, parent: str, value: str) -> DataFrame:
    """Return rows whose value is strictly greater than their parent's. Node IDs must be unique."""
    parents = df.select(
        to_column(node).alias(parent), value_of(df, value).alias("_parent_value")
    )
    joined = lookup_join(drop_missing(df, [parent, value]), parents, parent)
    return joined.filter(to_column(value) > col("_parent_value")).drop("_parent_value")


def zip_columns(
    left: DataFrame,
    right: DataFrame,
    left_order: ColumnNames,
    right_order: ColumnNames,
    suffixes: Suffixes = SUFFIXES,
) -> DataFrame:
    """Join two tables by position (`row_index`), padding the shorter one with nulls."""
    indexed_dfs = with_row_index(left, left_order), with_row_index(right, right_order)
    left, right = _suffix_overlapping_columns(*indexed_dfs, "row_index", suffixes)
    return left.join(right, "row_index", "full")


def swap_adjacent(
    df: DataFrame, position: str, new_position: str = "new_position"
) -> DataFrame:
    """Swap positions 1 and 2, 3 and 4 and so on, and sort by the new position.

    An odd position equal to the row count is unpaired and remains unchanged.
    """
    current = to_column(position)
    row_count = df.agg(count("*")).scalar()
    offset = when(current % 2 == 0, -1).when(current == row_count, 0).otherwise(1)
    return df.withColumn(new_position, try_add(current, offset)).orderBy(
        to_column(new_position)
    )


def _suffix_overlapping_columns(
    left: DataFrame, right: DataFrame, on: ColumnNames, suffixes: Suffixes
) -> tuple[DataFrame, DataFrame]:
    overlap = [
        name
        for name in left.columns
        if name in right.columns and name not in as_list(on)
    ]
    return (
        left.withColumnsRenamed({name: name + suffixes[0] for name in overlap}),
        right.withColumnsRenamed({name: name + suffixes[1] for name in overlap}),
    )
