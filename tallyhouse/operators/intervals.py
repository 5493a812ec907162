"""Operations on closed intervals, grouped by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.columns import ColumnNames, as_list, to_column, columns, drop_missing
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.slices import RunningAggregate, slice_groups


def merge_intervals(
    df: DataFrame, keys: ColumnNames, start: str, end: str
) -> DataFrame:
    """Merge each key's overlapping or touching intervals into periods, with `interval_count`.

    Rows with a missing key or bound, or with `end` before `start`, are dropped. Intervals with
    the same start are pre-aggregated, so duplicates collapse to one row before the sort.
    """
    valid = drop_missing(df, [*as_list(keys), start, end]).filter(
        to_column(start) <= to_column(end)
    )
    by_start = valid.groupBy(*columns(keys), to_column(start)).agg(
        F.max(to_column(end)).alias(end), count("*").alias("_count")
    )
    prev_max_end = col("_reach")
    is_period_start = prev_max_end.isNull() | (to_column(start) > prev_max_end)
    labelled = (
        slice_groups(materialize(by_start, "intervals"), keys, start)
        .running(_reach=RunningAggregate("max", to_column(end), "before"))
        .running(
            _period=RunningAggregate("max", when(is_period_start, to_column(start)))
        )
        .result()
    )
    return labelled.groupBy(*columns(keys), col("_period").alias(start)).agg(
        F.max(to_column(end)).alias(end), F.sum("_count").alias("interval_count")
    )
