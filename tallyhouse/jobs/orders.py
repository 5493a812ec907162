"""Analytics jobs for the restaurant order lines table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.money import line_amounts, parse_currency
from tallyhouse.functions.values import sum_or_zero
from tallyhouse.operators.aggregates import (
    group_rows,
    group_sum,
    token_counts,
    with_share,
)
from tallyhouse.operators.baskets import co_occurrences
from tallyhouse.operators.ordering import (
    head_rows,
    number_first_rows,
    tail_rows,
    top_k_groups,
)
from tallyhouse.operators.products import leave_one_out_product
from tallyhouse.operators.projection import select_columns
from tallyhouse.operators.ranking import top_ranked_rows, with_place, with_row_index
from tallyhouse.operators.sets import dedup_keep_first, union_rows
from tallyhouse.operators.sketches import approx_distinct_counts, approx_frequent_values
from tallyhouse.plans.scratch import materialize, scratch_path
from tallyhouse.sources.catalog import load_input, read_input, table_path
from tallyhouse.sources.tables import write_table

PREVIEW_HEAD, PREVIEW_TAIL = 10, 5
BEST_SELLER_COUNT = 5
FAVOURITE_INGREDIENT_RANKS = 3
FREQUENT_CHOICE_SHARE = 0.005
FREQUENT_CHOICE_ERROR = 0.0005


def run_price_list(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write every line's item, choices and unit price, sorted by item and numbered by `place`.

    The output is globally sorted when its files are read in filename order.
    """
    unit_price = line_amounts(parse_currency("item_price", strict=False), "quantity")[
        "unit_price"
    ]
    lines = read_input(spark, input_path, "order_lines").select(
        "line_no", "item_name", "choice_description", unit_price.alias("product_price")
    )
    indexed = with_row_index(lines, ["item_name", "line_no"], name="place", start=1)
    # Indexing already range-partitioned the rows, so sorting within partitions is enough.
    price_list = indexed.select(
        "line_no", "place", "item_name", "choice_description", "product_price"
    )
    return write_table(price_list.sortWithinPartitions("place"), output_path)


def sorted_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's item, choices and unit price, numbered in item order."""
    input_path = table_path(data_dir, "order_lines")
    return run_price_list(spark, input_path, scratch_path(spark, "price-list"))


def order_lines_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten and the last five order lines.

    The line numbers are collected first so that filtering on them prunes the full-column scan.
    """
    lines = _load_order_lines(spark, data_dir)
    line_numbers = lines.select("line_no")
    preview_keys = head_rows(line_numbers, "line_no", PREVIEW_HEAD).union(
        tail_rows(line_numbers, "line_no", PREVIEW_TAIL)
    )
    lines = lines.filter(
        col("line_no").isin([row.line_no for row in preview_keys.collect()])
    )
    head = number_first_rows(lines, "line_no", PREVIEW_HEAD)
    tail = number_first_rows(
        tail_rows(lines, "line_no", PREVIEW_TAIL), "line_no", PREVIEW_TAIL
    )
    previews = [
        df.select(lit(side).alias("side"), "place", *lines.columns)
        for side, df in (("head", head), ("tail", tail))
    ]
    return union_rows(*previews)


def first_line_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines by item and choices into a product catalogue, keeping the first line."""
    lines = _load_order_lines(spark, data_dir).drop("customer_id")
    return dedup_keep_first(lines, ["item_name", "choice_description"], "line_no")


def best_selling_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five menu items by total quantity."""
    top_items = top_k_groups(
        _load_order_lines(spark, data_dir), "item_name", "quantity", BEST_SELLER_COUNT
    )
    return select_columns(
        top_items, ["place", "item_name", "total"], {"total": "total_quantity"}
    )


def item_quantity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all menu items by total quantity ordered."""
    item_totals = group_rows(_load_order_lines(spark, data_dir), "item_name").agg(
        count("*").alias("line_count"), sum_or_zero("quantity").alias("total_quantity")
    )
    return with_place(item_totals, "total_quantity", ties="item_name")


def ingredient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ingredient's occurrences in the choice lists and rank by frequency."""
    counts = token_counts(_load_order_lines(spark, data_dir), "choice_description")
    return with_place(
        counts.toDF("ingredient", "mentions"), "mentions", ties="ingredient"
    )


def top_ingredients_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top three ingredients, including ties, with their share of mentions."""
    counts = token_counts(
        _load_order_lines(spark, data_dir), "choice_description", keys="item_name"
    )
    counts = materialize(counts, "ingredient-counts")
    top_counts = top_ranked_rows(
        counts, "item_name", "count", FAVOURITE_INGREDIENT_RANKS
    )
    shares = with_share(
        top_counts, group_sum(counts, "item_name", "count"), "item_name", "count"
    )
    return select_columns(
        shares,
        ["item_name", "token", "count", "share", "rank"],
        {"token": "ingredient", "count": "mentions", "rank": "ingredient_rank"},
    )


def items_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of menu items in the same order."""
    pairs = co_occurrences(_load_order_lines(spark, data_dir), "order_id", "item_name")
    return pairs.toDF("item_a", "item_b", "pair_orders", "orders_a", "orders_b", "lift")


def order_leave_one_out_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each line, compute the exact product of the quantities on its order's other lines."""
    lines = _load_order_lines(spark, data_dir).select("line_no", "order_id", "quantity")
    return leave_one_out_product(lines, "order_id", "quantity")


def approx_distinct_orders_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct orders and customers per menu item."""
    columns_by_alias = {"approx_orders": "order_id", "approx_customers": "customer_id"}
    estimates = approx_distinct_counts(
        _load_order_lines(spark, data_dir), "item_name", columns_by_alias
    )
    return estimates.withColumnRenamed("row_count", "line_count")


def approx_frequent_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for choice lists that appear on at least 0.5% of the lines with choices."""
    frequent_choices = approx_frequent_values(
        _load_order_lines(spark, data_dir),
        "choice_description",
        FREQUENT_CHOICE_SHARE,
        FREQUENT_CHOICE_ERROR,
    )
    return frequent_choices.toDF("choice_description", "approx_lines", "total_lines")


def _load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "order_lines")
