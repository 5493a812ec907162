"""Analytics over multiple ordered series.

A series is a group of rows with the same non-null `keys`, sorted by `order_by`, which must be
unique within the series. Rows with a missing value are skipped without interrupting the sequence,
and their series still appears in the output. Long series are split into chunks, so skewed input
where one series holds most of the table is supported.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    sequence,
    shiftright,
    signum,
    try_add,
    try_subtract,
    when,
)

from tallyhouse.columns import (
    ColumnNames,
    all_of,
    as_list,
    to_column,
    columns,
    drop_missing,
    sort_key,
    value_of,
)
from tallyhouse.functions.values import map_values, sum_or_zero
from tallyhouse.plans.slices import RunningAggregate, SlicedTable, slice_groups

BRACKETS = {"(": ")", "[": "]", "{": "}"}

# Windows over consecutive integers are partitioned into blocks of at least 2 ** _BLOCK_BITS.
_BLOCK_BITS = 14


def max_gain(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, value: str
) -> DataFrame:
    """Return each series' `value_count` and `max_gain` (largest increase to a later value, or 0)."""
    series = _slice_series(df, keys, order_by, value_of(df, value))
    price = col("_value")
    chunk_stats = series.with_columns(
        _low=F.min(price).over(series.within_piece("through"))
    ).per_piece(
        _count=count(price),
        _low=F.min(price),
        _high=F.max(price),
        _gain=F.max(price - col("_low")),
    )
    preceding_min = F.min("_low").over(series.across_pieces("before"))
    cross_chunk_gain = col("_high") - least(preceding_min, col("_high"))
    return (
        chunk_stats.withColumn("_gain", greatest("_gain", cross_chunk_gain, lit(0)))
        .groupBy(*columns(keys))
        .agg(F.sum("_count").alias("value_count"), F.max("_gain").alias("max_gain"))
    )


def max_segment_sum(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, value: str
) -> DataFrame:
    """Return each series' `best_sum`, the maximum sum of a non-empty contiguous segment.

    A segment's sum is the running sum at its end minus the running sum just before its start.
    """
    series = _slice_series(df, keys, order_by, value_of(df, value))
    amount = col("_value")
    running_window = series.within_piece("through")
    chunk_stats = (
        series.with_columns(
            _end=when(amount.isNotNull(), F.sum(amount).over(running_window))
        )
        .with_columns(_start=F.min(col("_end") - amount).over(running_window))
        .per_piece(
            _total=F.sum(amount),
            _start=F.min("_start"),
            _end=F.max("_end"),
            _best=F.max(col("_end") - col("_start")),
        )
    )
    preceding_window = series.across_pieces("before")
    offset = col("_offset")
    cross_chunk_sum = (
        offset + col("_end") - F.min(offset + col("_start")).over(preceding_window)
    )
    return (
        chunk_stats.withColumn(
            "_offset", coalesce(F.sum("_total").over(preceding_window), lit(0))
        )
        .withColumn("_best", greatest("_best", cross_chunk_sum))
        .groupBy(*columns(keys))
        .agg(F.max("_best").alias("best_sum"))
    )


def longest_distinct_run(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, symbol: str
) -> DataFrame:
    """Return each series' `run_length`, the length of its longest run without duplicate symbols.

    The run ending at a position starts just after the latest symbol that recurs by that position.
    """
    has_value = col("_value").isNotNull()
    position = col("_position")
    runs = (
        _slice_series(df, keys, order_by, to_column(symbol))
        .running(_position=RunningAggregate("sum", has_value.cast("int")))
        .running(
            _repeated=RunningAggregate(
                "max", when(has_value, position), "before", by=("_value",)
            )
        )
        .running(_barrier=RunningAggregate("max", col("_repeated")))
        .result()
    )
    length = position - coalesce("_barrier", lit(0))
    return runs.groupBy(*columns(keys)).agg(F.max(length).alias("run_length"))


def longest_tolerant_streak(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, symbol: str, k: int
) -> DataFrame:
    """Return each series' `streak_length`, its longest run of one symbol with up to `k` mismatches.

    Each occurrence of a symbol is labelled with the number of other symbols before it.
    Occurrences fit in one streak if and only if their labels differ by at most `k`.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    has_value = col("_value").isNotNull().cast("int")
    runs = (
        _slice_series(df, keys, order_by, to_column(symbol))
        .running(
            _position=RunningAggregate("sum", has_value),
            _seen=RunningAggregate("sum", has_value, by=("_value",)),
        )
        .with_columns(_others=col("_position") - col("_seen"))
        .per_piece(
            by=["_value", "_others"],
            _count=F.sum(has_value),
            _position=F.max("_position"),
        )
    )
    tolerance_window = (
        Window.partitionBy(*columns(keys), "_value", "_block")
        .orderBy("_others")
        .rangeBetween(-k, Window.currentRow)
    )
    streaks = _with_overlapping_blocks(runs, "_others", k).withColumn(
        "_matching", F.sum("_count").over(tolerance_window)
    )
    length = least(F.max("_matching") + k, F.max("_position"))
    return streaks.groupBy(*columns(keys)).agg(length.alias("streak_length"))


def validate_nesting(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    symbol: str,
    pairs: Mapping[str, str] = BRACKETS,
) -> DataFrame:
    """Return each series' `bracket_count` and `is_valid` (brackets are matched and properly nested).

    `pairs` maps opening to closing symbols; all other symbols are ignored. Each bracket type is
    encoded as an integer, negated for the closing symbol. At each nesting level, opening and
    closing brackets must alternate, and each closing code must negate the preceding code.
    """
    codes = {}
    for type_id, (opening, closing) in enumerate(pairs.items(), start=1):
        codes |= {opening: type_id, closing: -type_id}
    if len(codes) != 2 * len(pairs):
        raise ValueError("a symbol may open or close only one kind of bracket")

    code, level = col("_value"), col("_level")
    series = (
        _slice_series(df, keys, order_by, map_values(symbol, codes))
        .running(_depth=RunningAggregate("sum", signum(code).cast("int")))
        .with_columns(_level=col("_depth") + (code < 0).cast("int"))
    )
    level_window = series.within_piece("before", by=["_level"])
    prev_code = col("_previous")
    chunk_stats = series.with_columns(
        _previous=last(code).over(level_window)
    ).per_piece(
        by=["_level"],
        _count=count(code),
        _balance=F.sum(signum(code)),
        _crossed=bool_or((code < 0) & (prev_code != -code)),
        _first=F.max(when(prev_code.isNull(), code)),
        _last=max_by(code, sort_key(order_by)),
    )
    prev_chunk_code = last("_last").over(series.across_pieces("before", by=["_level"]))
    boundary_mismatch = (col("_first") < 0) & (prev_chunk_code != -col("_first"))
    has_error = col("_crossed") | boundary_mismatch | (level < 1)
    is_valid = (count_if("_faulty") == 0) & (sum_or_zero("_balance") == 0)
    return (
        chunk_stats.withColumn("_faulty", has_error)
        .groupBy(*columns(keys))
        .agg(F.sum("_count").alias("bracket_count"), is_valid.alias("is_valid"))
    )


def drop_nth_from_end(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, n: int
) -> DataFrame:
    """Drop each series' nth row from the end. Shorter series and rows with null keys are kept."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    ranked_df = (
        slice_groups(df, keys, order_by)
        .running(_later=RunningAggregate.count("after"))
        .result()
    )
    in_series = all_of(key.isNotNull() for key in columns(keys))
    return ranked_df.filter(~in_series | (col("_later") != n - 1)).drop("_later")


def consecutive_values(
    df: DataFrame, position: str, value: str, n: int = 3, keys: ColumnNames = ()
) -> DataFrame:
    """Return the distinct values that occur at `n` consecutive positions.

    Positions must be integers that are unique within a series. A gap in the positions ends a run.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    required_cols = [*as_list(keys), position, value]
    blocks_df = _with_overlapping_blocks(
        drop_missing(df, required_cols).select(columns(required_cols)), position, n - 1
    )
    value_window = Window.partitionBy(*columns(keys), to_column(value), "_block")
    run_start = lag(to_column(position), n - 1).over(
        value_window.orderBy(to_column(position))
    )
    return (
        blocks_df.withColumn("_span", try_subtract(to_column(position), run_start))
        .filter(col("_span") == n - 1)
        .select(*columns(keys), to_column(value))
        .distinct()
    )


def consecutive_runs(
    df: DataFrame, keys: ColumnNames, position: str, min_length: int = 1
) -> DataFrame:
    """Return the `first` and `last` position of each run of consecutive integers in each series."""
    positions_df = drop_missing(df, [*as_list(keys), position]).select(
        *columns(keys), to_column(position)
    )
    ranked_df = (
        slice_groups(positions_df, keys, position)
        .running(_earlier=RunningAggregate.count("before"))
        .result()
    )
    position_col = to_column(position)
    runs = ranked_df.groupBy(
        *columns(keys), (position_col - col("_earlier")).alias("_run")
    ).agg(
        F.min(position_col).alias("first"),
        F.max(position_col).alias("last"),
        count("*").alias("_length"),
    )
    return runs.filter(col("_length") >= min_length).drop("_run", "_length")


def _slice_series(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, value: Column
) -> SlicedTable:
    series_df = drop_missing(df, keys).select(
        *columns(keys), *columns(order_by), value.alias("_value")
    )
    return slice_groups(series_df, keys, order_by)


def _with_overlapping_blocks(df: DataFrame, position: str, overlap: int) -> DataFrame:
    """Add `_block`, replicating rows so that any two at most `overlap` apart share a block."""
    bits = max(_BLOCK_BITS, overlap.bit_length())
    start = to_column(position).cast("bigint")
    end = coalesce(try_add(start, lit(overlap)), start)
    blocks = sequence(shiftright(start, bits), shiftright(end, bits))
    return df.withColumn("_block", explode(blocks))
