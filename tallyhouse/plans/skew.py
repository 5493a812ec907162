"""Equi-joins that handle data skew by salting hot keys.

Keys that would overload a task are detected by sampling. For each hot key, the side with more
rows is distributed across salt buckets and the other side is replicated to every bucket, so each
matching pair is still joined exactly once. Sampling affects only the data distribution: an
undetected hot key is joined without salting.

All joins in this module require the two sides to have the same join key names and distinct non-key
column names. The result has the left columns followed by the right side's non-key columns.
"""

from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.columns import ColumnNames, all_of, as_list, to_column, columns
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.sizing import (
    fits_broadcast,
    rows_per_task,
    repartition_for_fanout,
)

SAMPLES_PER_TASK = 10_000

JoinType = Literal["inner", "left", "full"]

_SALT = "_slot"


class _HotKeys(NamedTuple):
    """Salting plan for the hot keys of a join.

    The materialized `table` holds each hot key, its salt bucket count (`_slots`) and whether the
    left side is distributed rather than replicated (`_deal_left`).
    """

    table: DataFrame
    slot_count: int
    multiplies_input: bool


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    how: JoinType = "inner",
    null_equal: bool = False,
) -> DataFrame:
    """Join without salting and merge the key columns. Use when both sides have few rows per key."""
    right_aliases = {key: f"_right_key_{i}" for i, key in enumerate(as_list(on))}
    key_pairs = {
        key: (to_column(key), to_column(alias)) for key, alias in right_aliases.items()
    }
    join_condition = all_of(
        a.eqNullSafe(b) if null_equal else a == b for a, b in key_pairs.values()
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(*pair) for key, pair in key_pairs.items()}
        )
    return joined_df.drop(*right_aliases.values())


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    how: Literal["inner", "left"] = "inner",
    null_equal: bool = False,
    weight: int = 1,
) -> DataFrame:
    """Join `rows` to a `lookup` table that has at most a few rows per key.

    Only `rows` is sampled for hot keys. With the default `weight`, sampling is skipped if Spark
    will broadcast `lookup`. For large lookup values, set `weight` to the size of a joined row
    relative to a typical row.
    """
    on = as_list(on)
    hot_keys = (
        None
        if weight == 1 and fits_broadcast(lookup)
        else _find_hot_keys([rows], on, weight)
    )
    return _salted_join(rows, lookup, on, how, null_equal, hot_keys)


def counted_lookup(
    rows: DataFrame, on: ColumnNames, key_counts: DataFrame, max_count: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that left-joins `rows` to a lookup table, salting without sampling.

    `key_counts` holds each key's `count` in `rows`, and `max_count` is the largest of those counts.
    """
    target_rows, hot_keys = rows_per_task(rows.sparkSession), None
    if max_count > target_rows:
        num_buckets = ceil(col("count") / target_rows).cast("int").alias("_slots")
        flags = lit(True).alias("_deal_left"), lit(False).alias("_multiplies")
        hot_keys = _store_hot_keys(key_counts.select(*columns(on), num_buckets, *flags))
    return lambda lookup: _salted_join(
        rows, lookup, as_list(on), "left", False, hot_keys
    )


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    how: JoinType = "inner",
    null_equal: bool = False,
) -> DataFrame:
    """Perform a many-to-many join, salting hot keys to balance output rows across tasks."""
    on = as_list(on)
    return _salted_join(
        left, right, on, how, null_equal, _find_hot_keys([left, right], on)
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: JoinType,
    null_equal: bool,
    hot_keys: _HotKeys | None,
) -> DataFrame:
    if hot_keys is None:
        return keyed_join(left, right, on, how, null_equal)
    salted_key = [*on, _SALT]
    sides = [
        _with_salt(left, hot_keys.table, on, col("_deal_left"), "_left_copy"),
        _with_salt(right, hot_keys.table, on, ~col("_deal_left"), "_right_copy"),
    ]
    if hot_keys.multiplies_input:
        sides = [
            repartition_for_fanout(side, salted_key, hot_keys.slot_count)
            for side in sides
        ]
    joined_df = keyed_join(*sides, salted_key, how, null_equal)
    if how != "inner":
        joined_df = joined_df.filter(~_is_unmatched_replica(on, null_equal))
    return joined_df.drop(_SALT, "_left_copy", "_right_copy")


def _find_hot_keys(
    sides: Sequence[DataFrame], on: list[str], weight: int = 1
) -> _HotKeys | None:
    spark = sides[0].sparkSession
    target_rows = max(1, rows_per_task(spark) // weight)
    fraction = min(1.0, SAMPLES_PER_TASK / target_rows)
    keys_df = sides[0].select(*columns(on), lit(True).alias("_is_left"))
    for right in sides[1:]:
        keys_df = keys_df.union(right.select(*columns(on), lit(False)))

    def estimate_rows(side_filter: Column) -> Column:
        """Scale up a key's sample count, except its first row, which only shows the key exists."""
        return greatest((count_if(side_filter) - 1) / fraction + 1, lit(0))

    left_rows = estimate_rows(col("_is_left"))
    right_rows = estimate_rows(~col("_is_left"))
    input_rows = left_rows + right_rows
    output_rows = left_rows * right_rows
    num_buckets = ceil(greatest(input_rows, output_rows) / target_rows)
    return _store_hot_keys(
        keys_df.sample(fraction=fraction, seed=0)
        .groupBy(*columns(on))
        .agg(
            num_buckets.cast("int").alias("_slots"),
            (left_rows >= right_rows).alias("_deal_left"),
            ((output_rows > input_rows) | lit(weight > 1)).alias("_multiplies"),
        )
    )


def _store_hot_keys(salt_plan_df: DataFrame) -> _HotKeys | None:
    hot_keys_df = materialize(salt_plan_df.filter(col("_slots") > 1), "hot-keys")
    if hot_keys_df.isEmpty():
        return None
    total_buckets, has_fanout = hot_keys_df.agg(
        F.sum("_slots"), bool_or("_multiplies")
    ).first()
    return _HotKeys(hot_keys_df.drop("_multiplies"), total_buckets, has_fanout)


def _with_salt(
    df: DataFrame,
    hot_keys_df: DataFrame,
    on: list[str],
    is_distributed: Column,
    replica_flag: str,
) -> DataFrame:
    """Assign distributed rows to one salt bucket and replicated rows to all. Non-hot keys use 0."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # Hashing the partition ID spreads duplicate rows; unlike a random salt, it is stable on retry.
    salt = xxhash64(spark_partition_id(), *columns(hashable_cols))
    num_buckets = coalesce(col("_slots"), lit(1))
    assigned_bucket = array(pmod(col("_salt"), num_buckets).cast("int"))
    all_buckets = sequence(lit(0), num_buckets - 1)
    return (
        keyed_join(df, hot_keys_df, on, "left", null_equal=True)
        .withColumns(
            {"_salt": salt, replica_flag: coalesce(~is_distributed, lit(False))}
        )
        .withColumn(
            _SALT,
            explode(when(col(replica_flag), all_buckets).otherwise(assigned_bucket)),
        )
        .drop("_salt", "_slots", "_deal_left")
    )


def _is_unmatched_replica(on: list[str], null_equal: bool) -> Column:
    """Flag outer join replicas that are unmatched only because their salt bucket is empty.

    Rows are replicated only for keys seen on the other side, so they match in some bucket. The
    exception is a null key in a join that is not null-safe, where the first replica is kept.
    """
    left = col("_left_copy")
    right = col("_right_copy")
    unmatched_replica = (left.isNull() | right.isNull()) & coalesce(left, right)
    if null_equal:
        return unmatched_replica
    return unmatched_replica & (
        all_of(key.isNotNull() for key in columns(on)) | (col(_SALT) > 0)
    )
