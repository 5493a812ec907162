"""Finding entries of a series whose amounts, integers or decimals, offset each other exactly."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_subtract,
    when,
)
from pyspark.sql.types import DecimalType

from tallyhouse.columns import (
    ColumnNames,
    as_list,
    to_column,
    columns,
    drop_missing,
    require_exact_numeric,
)
from tallyhouse.operators.sets import dedup_keep_first
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.sizing import repartition_for_fanout
from tallyhouse.plans.slices import RunningAggregate, slice_groups

# Each candidate block triple is split into chunks of at most this many `low` amounts.
_LOWS_PER_SHARE = 64
_ROLES = ("low", "mid", "high")


def match_pair_sum(
    df: DataFrame, keys: ColumnNames, position: str, value: str, target: int | Decimal
) -> DataFrame:
    """Find the first entry in each group that sums to `target` with an earlier entry (two-sum).

    Returns that entry as `second_position` and `second_value`, and its most recent preceding
    match as `first_position` and `first_value`. Groups with no matching pair are omitted.

    An amount and its complement share an equivalence class. The first match in a class is always
    between consecutive entries, so a one-row lag replaces a self-join.
    """
    require_exact_numeric(df, value, decimals=True)
    keys = as_list(keys)
    amount = col("second_value")
    if not isinstance(df.schema[value].dataType, DecimalType):
        amount = amount.cast("bigint")
    complement = try_subtract(lit(target), amount)
    entries = (
        drop_missing(df, [*keys, value])
        .select(
            *columns(keys),
            to_column(position).alias("second_position"),
            to_column(value).alias("second_value"),
        )
        .withColumn("_class", least(amount, complement))
    )
    first_entry = struct(
        col("second_position").alias("first_position"),
        col("second_value").alias("first_value"),
    )
    pairs = (
        slice_groups(entries, [*keys, "_class"], "second_position")
        .running(_previous=RunningAggregate("last", first_entry, "before"))
        .result()
        .select(*columns(keys), "_previous.*", "second_position", "second_value")
        .filter(col("first_value") == complement)
    )
    return dedup_keep_first(pairs, keys, "second_position")


def match_zero_sum_triples(
    df: DataFrame, keys: ColumnNames, value: str, block_size: int = 512
) -> DataFrame:
    """Find each group's distinct triples of entries `low <= mid <= high` summing to 0 (three-sum).

    The output can be quadratic in a group's distinct amounts, so large groups are split into
    numbered blocks of sorted amounts. A block triple is a candidate only if its ranges can sum to
    0. For n blocks this leaves at most 3n^2 candidates, which are distributed across all tasks.
    Amounts are matched within the blocks' arrays, and only valid triples are exploded into rows.

    Decimals are matched as unscaled integers and must have a precision of at most 18.
    """
    require_exact_numeric(df, value, decimals=True)
    keys = as_list(keys)
    amount_type = df.schema[value].dataType
    if getattr(amount_type, "precision", 0) > 18:
        raise TypeError(f"{value} has more than 18 digits")
    scale = getattr(amount_type, "scale", 0)
    amounts = drop_missing(df, [*keys, value]).select(
        *columns(keys), (to_column(value) * 10**scale).cast("bigint").alias("_amount")
    )
    blocks = materialize(_amount_blocks(amounts, keys, block_size), "amount-blocks")
    chunk_starts = sequence(lit(1), size("_lows"), lit(_LOWS_PER_SHARE))
    is_multi_block = col("_last_block") > 0
    candidates = (
        _candidate_block_triples(blocks.filter(is_multi_block), keys)
        .withColumn("_share", explode(chunk_starts))
        .withColumn("_lows", F.slice("_lows", col("_share"), _LOWS_PER_SHARE))
        .unionByName(blocks.filter(~is_multi_block), allowMissingColumns=True)
    )
    partition_keys = [*keys, "_low_block", "_mid_block", "_high_block", "_share"]
    unit = lit(Decimal(1).scaleb(-scale) if scale else 1)
    triple_cols = [
        (col(f"_{role}") * unit).cast(amount_type).alias(role) for role in _ROLES
    ]
    return _triples_in(repartition_for_fanout(candidates, partition_keys)).select(
        *columns(keys), *triple_cols
    )


def _amount_blocks(rows: DataFrame, keys: list[str], block_size: int) -> DataFrame:
    """Split each group's sorted distinct amounts into blocks of `block_size` with a `_range`."""
    amount = col("_amount")
    counts = rows.groupBy(*columns(keys), amount).agg(count("*").alias("_count"))
    numbered = slice_groups(
        materialize(counts, "amount-counts"), keys, "_amount"
    ).running(
        _number=RunningAggregate.count("before"), _size=RunningAggregate.count("whole")
    )
    block = floor(col("_number") / block_size).alias("_block")
    last_block = floor((col("_size") - 1) / block_size).alias("_last_block")
    # Cast to decimal so that summing three range bounds cannot overflow.
    min_amount, max_amount = (
        agg_fn(amount).cast("decimal(19,0)") for agg_fn in (F.min, F.max)
    )

    def collect_amounts(condition: Column) -> Column:
        return collect_list(when(condition, amount))

    return (
        numbered.result()
        .groupBy(*columns(keys), block, last_block)
        .agg(
            struct(min_amount.alias("least"), max_amount.alias("greatest")).alias(
                "_range"
            ),
            collect_amounts(amount <= 0).alias("_lows"),
            collect_list(amount).alias("_mids"),
            collect_amounts(amount >= 0).alias("_highs"),
            collect_amounts(col("_count") >= 2).alias("_twice"),
            collect_amounts(col("_count") >= 3).alias("_thrice"),
        )
    )


def _candidate_block_triples(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Return the amount arrays of each block triple that may contain a zero-sum triple.

    Block triples are pruned by their ranges alone, before the low and high arrays are joined in.
    Every join key includes a block number, so large groups do not cause skew.
    """

    def select_blocks(role: str, *extra_cols: str) -> DataFrame:
        renamed = blocks.filter(size(f"_{role}s") > 0).withColumnsRenamed(
            {"_block": f"_{role}_block", "_range": f"_{role}_range"}
        )
        return renamed.select(*columns(keys), f"_{role}_block", *extra_cols)

    def sum_bounds(bound: str) -> Column:
        return sum(col(f"_{role}_range")[bound] for role in _ROLES)

    pairs = (
        select_blocks("low", "_low_range", "_last_block")
        .withColumn("_high_block", explode(sequence("_low_block", "_last_block")))
        .join(select_blocks("high", "_high_range"), [*keys, "_high_block"])
    )
    return (
        repartition_for_fanout(pairs, [*keys, "_low_block", "_high_block"])
        .withColumn("_mid_block", explode(sequence("_low_block", "_high_block")))
        .join(
            select_blocks("mid", "_mid_range", "_mids", "_twice", "_thrice"),
            [*keys, "_mid_block"],
        )
        .filter((sum_bounds("least") <= 0) & (sum_bounds("greatest") >= 0))
        .join(select_blocks("low", "_lows"), [*keys, "_low_block"])
        .join(select_blocks("high", "_highs"), [*keys, "_high_block"])
    )


def _triples_in(meetings: DataFrame) -> DataFrame:
    """Extract the zero-sum triples from each row's amount arrays.

    Since low <= 0 <= high, low + high cannot overflow.
    """
    low = col("_low")

    def complement(amount: Column) -> Column:
        return try_subtract(lit(0), low + amount)

    def is_valid_triple(mid: Column) -> Column:
        high = complement(mid)
        return (
            when(low == high, array_contains("_thrice", mid))
            .when((mid == low) | (mid == high), array_contains("_twice", mid))
            .otherwise(mid.between(low, high))
        )

    mids = F.filter(
        array_intersect(transform("_highs", complement), "_mids"), is_valid_triple
    )
    return (
        meetings.withColumn("_low", explode("_lows"))
        .withColumn("_mid", explode(mids))
        .withColumn("_high", complement(col("_mid")))
    )
