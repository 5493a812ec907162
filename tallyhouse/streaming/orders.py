"""Running totals of order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import line_amounts, money_total, parse_currency
from tallyhouse.functions.values import sum_or_zero
from tallyhouse.operators.aggregates import group_rows
from tallyhouse.streaming.runtime import upsert_stream


def track_item_totals(
    order_lines_df: DataFrame,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each item's `line_count`, `total_quantity` and `revenue`."""
    revenue = line_amounts("price", "quantity")["revenue"]
    totals_df = _aggregate_totals(
        order_lines_df, "item_name", money_total(revenue).alias("revenue")
    )
    return upsert_stream(totals_df, table_path, "item_name", checkpoint_path, interval)


def track_order_totals(
    order_lines_df: DataFrame,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each order's `line_count`, `total_quantity` and `total_price`."""
    totals_df = _aggregate_totals(
        order_lines_df, "order_id", money_total("price").alias("total_price")
    )
    return upsert_stream(totals_df, table_path, "order_id", checkpoint_path, interval)


def _aggregate_totals(
    order_lines_df: DataFrame, key: str, amount_agg: Column
) -> DataFrame:
    priced_df = order_lines_df.withColumn(
        "price", parse_currency("item_price", strict=False)
    )
    return group_rows(priced_df, key).agg(
        count("*").alias("line_count"),
        sum_or_zero("quantity").alias("total_quantity"),
        amount_agg,
    )
