"""Track the exact maximum gain of each price series from out-of-order quotes.

A late quote can fall anywhere in its series, so running aggregates alone are not enough. However,
a quote can affect future results only if it is lower than all earlier quotes or higher than all
later ones. These *turning points* (prefix minima and suffix maxima) are stored in a table, and each
micro-batch uses them to recompute only the affected series. No series has to fit in a single
task's state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.scratch import cached
from tallyhouse.plans.skew import lookup_join
from tallyhouse.plans.slices import RunningAggregate, slice_groups
from tallyhouse.sources.tables import merge_into, read_table, table_exists
from tallyhouse.streaming.runtime import process_batches

_QUOTE_COLUMNS = ["series_id", "log_id", "price"]


def track_gains(
    quotes_df: DataFrame,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `last_price`, `min_price` and `max_gain` per `series_id`, ordered by `log_id`."""

    def merge_batch(batch_df: DataFrame) -> None:
        merge_quotes(batch_df, table_path, f"{checkpoint_path}/turning-points")

    return process_batches(
        quotes_df.select(_QUOTE_COLUMNS).dropna(),
        merge_batch,
        checkpoint_path,
        interval,
    )


def merge_quotes(
    quotes_df: DataFrame, table_path: str, turning_points_path: str
) -> None:
    """Idempotently update the gains and turning points tables from a batch of quotes."""
    price = col("price")
    with (
        cached(
            _union_stored_turning_points(quotes_df, turning_points_path)
        ) as combined_df,
        cached(_with_running_min_max(combined_df)) as min_max_df,
    ):
        metrics_df = min_max_df.groupBy("series_id").agg(
            max_by(price, "log_id").alias("last_price"),
            F.min(price).alias("min_price"),
            F.max(price - least("earlier_low", price)).alias("max_gain"),
        )
        merge_into(metrics_df, table_path, "series_id")

        is_within_bounds = price.between(
            col("earlier_low"), col("later_high")
        ).eqNullSafe(True)
        turning_points_df = min_max_df.filter(col("is_new") & ~is_within_bounds).select(
            _QUOTE_COLUMNS
        )
        merge_into(turning_points_df, turning_points_path, ["series_id", "log_id"])


def _union_stored_turning_points(
    quotes_df: DataFrame, turning_points_path: str
) -> DataFrame:
    """Union incoming quotes, flagged `is_new`, with the stored turning points of their series."""
    spark = quotes_df.sparkSession
    new_df = quotes_df.withColumn("is_new", lit(True))
    if not table_exists(spark, turning_points_path):
        return new_df
    affected_series_df = quotes_df.select("series_id").distinct()
    stored_df = lookup_join(
        read_table(spark, turning_points_path), affected_series_df, "series_id"
    )
    return new_df.unionByName(stored_df.withColumn("is_new", lit(False)))


def _with_running_min_max(quotes_df: DataFrame) -> DataFrame:
    """Add the minimum preceding price and maximum following price within each series."""
    sliced_series = slice_groups(quotes_df, "series_id", ["log_id", "is_new"]).running(
        earlier_low=RunningAggregate("min", col("price"), "before"),
        later_high=RunningAggregate("max", col("price"), "after"),
    )
    return sliced_series.result()
