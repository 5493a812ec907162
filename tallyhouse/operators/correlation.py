"""Compute Pearson correlations for many column pairs in a single scan.

Each pair uses only the rows where both values are finite. The correlation is null if there are
fewer than two such rows, or if either column is constant across them.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    inline,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyhouse.columns import ColumnNames, as_list, columns, numeric_columns
from tallyhouse.sources.literal import from_columns


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return `pair_count` and `correlation` for each `(column_a, column_b)` pair."""
    a_names = [pair[0] for pair in pairs]
    b_names = [pair[1] for pair in pairs]
    pairs_df = from_columns(
        df.sparkSession,
        {"pair_no": range(len(pairs)), "column_a": a_names, "column_b": b_names},
        "pair_no bigint, column_a string, column_b string",
    )
    stats_df = _merge_moments(_partition_moments(df, pairs))
    return (
        pairs_df.join(stats_df, "pair_no", "left")
        .fillna(0, "pair_count")
        .drop("pair_no")
    )


def correlation_matrix(df: DataFrame, names: ColumnNames | None = None) -> DataFrame:
    """Return `correlations` for all ordered column pairs, computing each unordered pair once."""
    names = numeric_columns(df) if names is None else as_list(names)
    upper_triangle = correlations(df, list(combinations_with_replacement(names, 2)))
    swapped = struct(
        col("column_b").alias("column_a"), col("column_a").alias("column_b")
    )
    ordered_pairs = array_distinct(F.array(struct("column_a", "column_b"), swapped))
    return upper_triangle.select(inline(ordered_pairs), "pair_count", "correlation")


def _partition_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute partial statistics for each partition and column pair.

    Returns the count `n`, each column's `mean`, minimum (`low`) and maximum (`high`), and
    `scatter`, the flattened 2x2 matrix of summed products of deviations from the mean.
    Means and deviations are in units of 2 ** `exponent` to avoid overflow and underflow when
    squaring. Vectorising over Arrow batches is many times faster here than one aggregate per pair.
    """
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    pair_indices = [[names.index(name) for name in pair] for pair in pairs]

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        size = len(pair_indices)
        n = np.zeros(size, np.int64)
        mean = np.zeros((size, 2))
        scatter = np.zeros((size, 2, 2))
        low = np.full((size, 2), np.inf)
        high = np.full((size, 2), -np.inf)
        exponent = np.full((size, 2), -1022, np.int32)
        for batch in batches:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_finite = np.isfinite(values)
            for pair, col_indices in enumerate(pair_indices):
                samples = values[col_indices].compress(
                    is_finite[col_indices].all(axis=0), axis=1
                )
                if count := samples.shape[1]:
                    low[pair] = np.minimum(low[pair], samples.min(axis=1))
                    high[pair] = np.maximum(high[pair], samples.max(axis=1))
                    max_abs = np.maximum(-low[pair], high[pair]).clip(min=2.0**-1023)
                    exp_delta = np.frexp(max_abs)[1] - exponent[pair]
                    exponent[pair] += exp_delta
                    mean[pair] = np.ldexp(mean[pair], -exp_delta)
                    scatter[pair] = np.ldexp(
                        scatter[pair], -np.add.outer(exp_delta, exp_delta)
                    )
                    samples *= np.ldexp(1.0, -exponent[pair])[:, None]

                    batch_mean = samples.mean(axis=1)
                    deviations = samples - batch_mean[:, None]
                    mean_delta = batch_mean - mean[pair]
                    weight = count / (n[pair] + count)
                    scatter[pair] += np.einsum("ik,jk->ij", deviations, deviations)
                    scatter[pair] += np.outer(mean_delta, mean_delta) * n[pair] * weight
                    mean[pair] += mean_delta * weight
                    n[pair] += count
        arrays = {
            "mean": mean,
            "low": low,
            "high": high,
            "scatter": scatter.reshape(size, 4),
        }
        lists = {
            name: list(array)
            for name, array in {**arrays, "exponent": exponent}.items()
        }
        yield pa.record_batch({"pair_no": np.arange(size), "n": n, **lists})

    schema = (
        "pair_no bigint, n bigint, mean array<double>, low array<double>, high array<double>, "
        "scatter array<double>, exponent array<int>"
    )
    doubles_df = df.select(*[column.cast("double") for column in columns(names)])
    return doubles_df.mapInArrow(accumulate_moments, schema).filter(col("n") > 0)


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Compute correlations by combining within-partition and between-partition scatter.

    Expects one row per partition and column pair.
    """
    n = col("n")
    pair_window = Window.partitionBy("pair_no")

    def scale_factor(side: int) -> Column:
        exponent = col("exponent")[side]
        return F.pow(2.0, exponent - F.max(exponent).over(pair_window))

    def mean_delta(side: int) -> Column:
        mean = col("mean")[side] * col("unit")[side]
        return mean - F.sum(mean * n).over(pair_window) / F.sum(n).over(pair_window)

    def sum_scatter(a: int, b: int) -> Column:
        partition_scatter = col("scatter")[2 * a + b] * col("unit")[a] * col("unit")[b]
        return F.sum(partition_scatter + n * col("shift")[a] * col("shift")[b])

    def has_variance(side: int) -> Column:
        return F.min(col("low")[side]) < F.max(col("high")[side])

    raw_corr = try_divide(
        sum_scatter(0, 1), sqrt(sum_scatter(0, 0) * sum_scatter(1, 1))
    )
    clipped_corr = when(F.abs(raw_corr) > 1, signum(raw_corr)).otherwise(raw_corr)
    correlation = when(has_variance(0) & has_variance(1), clipped_corr)
    return (
        moments.withColumn("unit", F.array(scale_factor(0), scale_factor(1)))
        .withColumn("shift", F.array(mean_delta(0), mean_delta(1)))
        .groupBy("pair_no")
        .agg(F.sum(n).alias("pair_count"), correlation.alias("correlation"))
    )
