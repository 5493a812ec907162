"""Ordered window aggregates over groups of any size.

A standard window sorts each group in a single task, which fails when one series holds a third of
the table or the whole table is one sequence. This module range-partitions rows by
`(keys, order_by)` into slices of roughly equal size. Most groups fit in one slice. A group that
crosses a slice boundary is *split* into chunks ("pieces" in method names). Windows run within each
chunk, and one row of partial aggregates per chunk carries running values across the boundaries.

Boundaries are literals in the query plan, so slice assignment is deterministic across task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    explode,
    get,
    greatest,
    inline,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.columns import (
    ColumnNames,
    all_of,
    as_list,
    to_column,
    columns,
    sort_key,
)
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.sizing import encode_record, record_literals, rows_per_task

SLICE = "_slice"
_SPLIT = "_split"
_POINT = "_point"
_GROUP = "_group"

# Split even small tables, so that test runs use the same query plan as production runs.
MIN_SLICES = 2
# Slices smaller than this are not worth creating just to increase parallelism.
MIN_SLICE_ROWS = 10_000
SAMPLES_PER_SLICE = 2_000
SAMPLES_PER_SORT = 1_000_000
MAX_BROADCAST_CARRIES = 40_000

Frame = Literal["before", "through", "after", "whole"]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame of a row's group. Nulls are ignored, and an empty sum is 0.

    `frame` selects the preceding rows ("before"), the preceding and current rows ("through"), the
    following rows ("after") or the entire group ("whole"). `by` adds window partition columns.
    `last` returns the latest non-null value and supports only "before" and "through".
    """

    how: Literal["sum", "min", "max", "last"]
    value: Column
    frame: Frame = "through"
    by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.how == "last" and self.frame not in ("before", "through"):
            raise ValueError(f"'last' cannot be taken over the frame {self.frame!r}")

    @classmethod
    def count(cls, frame: Frame = "through", by: tuple[str, ...] = ()) -> Self:
        """Create an aggregate that counts the rows in the frame."""
        return cls("sum", lit(1), frame, by)

    def aggregate(self, value: Column) -> Column:
        """Apply the aggregate function to row values or per-chunk partial aggregates."""
        if self.how == "last":
            return last(value, ignorenulls=True)
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.how](value)

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate for a chunk, without requiring sorted input."""
        if self.how == "last":
            return max_by(self.value, when(self.value.isNotNull(), sort_key(order_by)))
        return self.aggregate(self.value)

    def combine(self, local: Column, carry: Column) -> Column:
        """Merge the chunk-local result with the carry-over value from the other chunks."""
        if self.frame == "whole":
            return coalesce(carry, local)
        if self.how == "sum":
            return local + coalesce(carry, lit(0))
        return {"min": least, "max": greatest, "last": coalesce}[self.how](local, carry)


@dataclass(frozen=True)
class SlicedTable:
    """A table range-partitioned into slices; see `slice_groups`.

    `rows` is partitioned by slice. `source` holds the same rows, before that shuffle where
    possible. Partial aggregates are computed from the shuffled rows unless the rows are `wide`,
    in which case a column-pruned scan of `source` is cheaper.
    """

    rows: DataFrame
    source: DataFrame
    keys: list[str]
    order_by: list[str]
    slice_count: int
    wide: bool

    def within_piece(self, frame: Frame, by: Sequence[str] = ()) -> WindowSpec:
        """Return a window over the rows of one chunk."""
        # Spark sorts fastest on the leading column, so put the one that varies within a task first.
        return _build_window(
            columns([*self.keys, *by, SLICE, _SPLIT]), self.order_by, frame
        )

    def across_pieces(self, frame: Frame, by: Sequence[str] = ()) -> WindowSpec:
        """Return a window over a group's `per_piece` output, which has at most one row per slice."""
        global_partition = [F.col(SLICE) >= 0]
        return _build_window(
            columns([*self.keys, *by]) or global_partition, [SLICE], frame
        )

    def per_piece(self, by: Sequence[str] = (), **aggregates: Column) -> DataFrame:
        """Aggregate each chunk to one row, without an additional shuffle."""
        return _aggregate_slices(self.rows, [*self.keys, *by], aggregates)

    def with_columns(self, **exprs: Column) -> Self:
        """Add columns from row-level expressions or `within_piece` window expressions."""
        df = self.rows.withColumns(exprs)
        return replace(self, rows=df, source=df)

    def running(self, **aggregates: RunningAggregate) -> Self:
        """Add running aggregates computed over entire groups, across chunk boundaries."""
        df = self.rows
        source_df = self.source if self.wide else self.rows
        if not all(self._has_few_carries(agg.by) for agg in aggregates.values()):
            # A separate job computes these carry-over values, so materialize to avoid recomputation.
            source_df = materialize(self.source, "sliced")
            df = _repartition_by_slice(source_df, self.slice_count)
        df = df.withColumns(
            {name: self._local(agg) for name, agg in aggregates.items()}
        )
        for by in dict.fromkeys(agg.by for agg in aggregates.values()):
            matching_aggs = {
                name: agg for name, agg in aggregates.items() if agg.by == by
            }
            df = self._add_carried(df, source_df, by, matching_aggs)
        return replace(self, rows=df, source=df)

    def result(self) -> DataFrame:
        """Return the rows without the internal slice columns."""
        return self.rows.drop(SLICE, _SPLIT)

    def _local(self, agg: RunningAggregate) -> Column:
        local = agg.aggregate(agg.value).over(self.within_piece(agg.frame, agg.by))
        return coalesce(local, lit(0)) if agg.how == "sum" else local

    def _has_few_carries(self, by: Sequence[str]) -> bool:
        """Return whether the carry-over table is known to be small enough to broadcast.

        A slice contains at most two split groups, but with `by` the row count is unbounded.
        """
        return not by and 2 * self.slice_count <= MAX_BROADCAST_CARRIES

    def _add_carried(
        self,
        df: DataFrame,
        source_df: DataFrame,
        by: Sequence[str],
        aggregates: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        chunk_keys = [SLICE, *self.keys, *by]
        partials_df = _aggregate_slices(
            source_df.filter(_SPLIT),
            [*self.keys, *by],
            {name: agg.summary(self.order_by) for name, agg in aggregates.items()},
        )
        carry_cols = []
        for name, agg in aggregates.items():
            frame = "before" if agg.frame == "through" else agg.frame
            value = agg.aggregate(to_column(name)).over(self.across_pieces(frame, by))
            carry_cols.append(value.alias(f"_carried_{name}"))
        carry_df = partials_df.select(
            *[to_column(key).alias(f"_piece_{key}") for key in chunk_keys], *carry_cols
        )

        # Broadcast if known to be small; otherwise Spark picks the join from the materialized size.
        can_broadcast = self._has_few_carries(by)
        carry_df = (
            broadcast(carry_df) if can_broadcast else materialize(carry_df, "carries")
        )
        join_condition = all_of(
            to_column(key).eqNullSafe(to_column(f"_piece_{key}")) for key in chunk_keys
        )
        combined_cols = {
            name: agg.combine(to_column(name), to_column(f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
        return (
            df.join(carry_df, join_condition, "left")
            .withColumns(combined_cols)
            .drop(*carry_df.columns)
        )


def slice_groups(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, weight: int = 1
) -> SlicedTable:
    """Range-partition a DataFrame into balanced slices by `keys` and `order_by`.

    Rows are sorted ascending with nulls last, and null keys form a group like any other.
    Rows that tie on all `keys` and `order_by` columns stay in one slice, so aggregate ties first.
    The input is sampled eagerly and scanned again later, so `materialize` it if it is expensive
    to compute or nondeterministic. For wide rows, set `weight` to their size relative to a
    typical row.
    """
    keys, order_by = as_list(keys), as_list(order_by)
    if any("collate" in df.schema[key].dataType.simpleString() for key in keys):
        raise ValueError(
            "collated keys can't be sliced; group by their collation key instead"
        )
    aliased_keys = [key.alias(f"key_{i}") for i, key in enumerate(columns(keys))]
    range_key = struct(*aliased_keys, sort_key(order_by).alias("order"))
    range_key_type = df.select(range_key).schema[0].dataType.toNullable()
    group_hash = xxhash64(lit(0), *columns(keys))
    keyed_df = df.withColumns(
        {_POINT: range_key.cast(range_key_type), _GROUP: group_hash}
    )

    boundaries = _choose_boundaries(keyed_df.select(_POINT, _GROUP), weight)
    sliced_df = _assign_slices(keyed_df, boundaries).drop(_POINT, _GROUP)
    slice_count = len(boundaries) + 1
    partitioned_df = _repartition_by_slice(sliced_df, slice_count)
    return SlicedTable(
        partitioned_df, sliced_df, keys, order_by, slice_count, wide=weight > 1
    )


def _repartition_by_slice(df: DataFrame, slice_count: int) -> DataFrame:
    """Repartition by slice ID with a single exchange that all downstream consumers reuse.

    The generator blocks filter pushdown and column pruning, so the subplans below it stay
    identical and execute once.
    """
    row = struct(*columns(df.drop(SLICE).columns))
    return df.repartitionById(slice_count, SLICE).select(inline(array(row)), SLICE)


def _choose_boundaries(range_keys_df: DataFrame, weight: int) -> dict[str, int]:
    """Return evenly spaced boundaries from a sorted sample, as {JSON range key: group hash}.

    The sample is also used to estimate the table size. It is sorted on the executors, and only
    the boundaries, one per slice, are collected to the driver.
    """
    spark = range_keys_df.sparkSession
    fraction = min(1.0, SAMPLES_PER_SLICE * weight / rows_per_task(spark))
    sample_df = materialize(
        range_keys_df.sample(fraction=fraction, seed=0), "cut-sample"
    )
    sample_size = sample_df.count()
    if sample_size == 0:
        return {}
    weighted_rows = sample_size / fraction * weight
    parallelism = min(
        spark.sparkContext.defaultParallelism, weighted_rows // MIN_SLICE_ROWS
    )
    step = ceil(
        sample_size
        / max(ceil(weighted_rows / rows_per_task(spark)), parallelism, MIN_SLICES)
    )
    # The low 33 bits of this ID are the row index within its partition.
    row_id = F.col("_number")
    return dict(
        sample_df.repartitionByRange(ceil(sample_size / SAMPLES_PER_SORT), _POINT)
        .sortWithinPartitions(_POINT)
        .withColumn("_number", monotonically_increasing_id())
        .filter((row_id > 0) & (row_id % 2**33 % step == 0))
        .select(encode_record(F.col(_POINT)), _GROUP)
        .collect()
    )


def _assign_slices(keyed_df: DataFrame, boundaries: Mapping[str, int]) -> DataFrame:
    """Flag groups that contain a boundary, and assign each row's slice ID by binary search."""
    split_groups = ", ".join(map(str, sorted(set(boundaries.values()))))
    is_split = F.expr(f"{_GROUP} IN ({split_groups})") if boundaries else lit(False)
    sliced_df = keyed_df.withColumns({_SPLIT: is_split, SLICE: lit(0)})
    range_key_type = keyed_df.schema[_POINT].dataType
    leading_bits = F.col(SLICE)
    # Each step computes one bit of the slice ID and embeds only the boundaries needed for that bit.
    # Projections keep the search in whole-stage codegen, which a higher-order function would not.
    for bit in reversed(range(max(1, len(boundaries).bit_length()))):
        midpoints = record_literals(
            list(boundaries)[2**bit - 1 :: 2 ** (bit + 1)], range_key_type
        )
        next_bit = when(get(midpoints, leading_bits) <= F.col(_POINT), 1).otherwise(0)
        sliced_df = sliced_df.withColumn(SLICE, leading_bits * 2 + next_bit)
    # The optimiser traces a join key through projections by inlining them, which here would
    # double the expression size at each step. The generator prevents that inlining.
    return sliced_df.withColumn(SLICE, explode(array(SLICE)))


def _aggregate_slices(
    df: DataFrame, group_cols: ColumnNames, aggregates: Mapping[str, Column]
) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return df.groupBy(*columns(group_cols), SLICE, _SPLIT).agg(*agg_exprs)


def _build_window(
    partition_cols: Sequence[Column], order_by: ColumnNames, frame: Frame
) -> WindowSpec:
    # Spark recomputes an unbounded-following frame for every row, so "after" reverses the sort.
    sort_cols = [
        col.desc_nulls_first() if frame == "after" else col.asc_nulls_last()
        for col in columns(order_by)
    ]
    frame_end = {"through": Window.currentRow, "whole": Window.unboundedFollowing}.get(
        frame, -1
    )
    window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
