"""Jobs for the tab-separated order file: a typed load, two reports and chart data."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, when

from tallyhouse.functions.money import TOTAL_TYPE, line_amounts, parse_currency
from tallyhouse.jobs.exports import SEPARATORS, export_input, export_schema, read_export
from tallyhouse.operators.aggregates import (
    column_totals,
    conditional_totals,
    distinct_count,
    group_sum_all,
    mean_group_total,
    subtotals,
    sum_product,
    token_counts,
)
from tallyhouse.operators.inspection import table_shape
from tallyhouse.operators.ordering import argmax_row, top_group, top_k_groups
from tallyhouse.operators.sets import union_rows
from tallyhouse.plans.scalars import combine_results
from tallyhouse.plans.scratch import materialize, scratch_path
from tallyhouse.sources.delimited import read_delimited_permissive
from tallyhouse.sources.tables import write_split_tables, write_table

CHART_BARS = 5


def run_load(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    multiline: bool = True,
    null_markers: Collection[str] = (),
) -> DataFrame:
    """Load the order file into the typed `lines` table and return every line with its `status`.

    Lines with a malformed price or a type mismatch are written to the `quarantine` table instead,
    along with their raw text.
    """
    text_format = SEPARATORS["order_lines"], export_schema("order_lines")
    lines = _with_price(
        read_delimited_permissive(
            spark, input_path, *text_format, multiline, null_markers
        )
    )
    status = (
        when(col("raw_line").isNotNull(), "mistyped")
        .when(col("item_price").isNull(), "missing_price")
        .when(col("price").isNull(), "bad_price")
        .otherwise("ok")
    )
    amounts = line_amounts("price", "quantity")
    lines = lines.withColumns(
        {
            "revenue": amounts["revenue"],
            "unit_price": amounts["unit_price"],
            "status": status,
        }
    )
    is_invalid = col("status").isin("mistyped", "bad_price")
    destination = when(is_invalid, "quarantine").otherwise("lines")
    raw_cols = ["item_price", "bad_value", "raw_line"]
    table_columns = {
        "lines": lines.drop(*raw_cols).columns,
        "quarantine": lines.columns,
    }
    valid_df, quarantined_df = write_split_tables(
        lines, output_path, destination, table_columns
    )
    return union_rows(valid_df, quarantined_df.drop(*raw_cols))


def run_overview_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    multiline: bool = True,
    null_markers: Collection[str] = (),
) -> DataFrame:
    """Write a single-row order summary: counts, best sellers, revenue and mean order value."""
    required_cols = ["order_id", "quantity", "item_name", "choice_description", "price"]
    lines = _read_priced_lines(spark, input_path, multiline, null_markers)
    lines = materialize(lines.select(required_cols), "order-lines")
    items, choices, prices = subtotals(
        lines,
        ["item_name", "choice_description", "price"],
        line_count=count("*"),
        quantity=F.sum("quantity"),
        max_order_id=F.max("order_id"),
    )
    # Each line is in exactly one price group (including null), so all grand totals reuse that scan.
    totals = column_totals(prices, "quantity")
    ingredients = token_counts(choices, "choice_description", weight="line_count")
    top_ingredient = argmax_row(ingredients, "count", "token")
    report = combine_results(
        table_shape(prices, weight="line_count").select("row_count").toDF("line_count"),
        totals.select("quantity_sum").toDF("total_quantity"),
        sum_product(prices, "price", "quantity").select(
            col("total").cast(TOTAL_TYPE).alias("revenue")
        ),
        top_group(items, "item_name", "quantity").toDF("top_item", "top_item_quantity"),
        top_group(choices, "choice_description", "quantity")
        .drop("total")
        .toDF("top_choice"),
        top_ingredient.select("token").toDF("top_ingredient"),
        prices.agg(F.max("max_order_id").alias("max_order_id")),
        mean_group_total(
            lines.withColumn("revenue", line_amounts("price", "quantity")["revenue"]),
            "order_id",
            "revenue",
        ).toDF("order_count", "mean_order_revenue"),
        distinct_count(items, "item_name", include_null=True).toDF("distinct_items"),
    )
    return write_table(report, output_path)


def run_price_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pot_item: str = "Garden Millet Pot",
    fizz_item: str = "Bottled Fizz",
    multiline: bool = True,
    null_markers: Collection[str] = (),
) -> DataFrame:
    """Write a single-row price report for the order file.

    The report includes the number of products with a unit price above 10 dollars, the most
    expensive line, the quantity of `pot_item` sold, and the number of lines with more than one
    `fizz_item`. A product is an item plus its choices, priced from its first order line.
    """
    product_keys = ["item_name", "choice_description"]
    lines = _read_priced_lines(spark, input_path, multiline, null_markers)
    lines = materialize(
        lines.select("line_no", "quantity", *product_keys, "price"), "order-lines"
    )
    unit_price = line_amounts("price", "quantity")["unit_price"]
    products = lines.groupBy(product_keys).agg(
        min_by(unit_price, "line_no").alias("unit_price")
    )

    def summarize_sales(item: str) -> DataFrame:
        return conditional_totals(
            lines, col("item_name") == item, "quantity", threshold=1
        )

    report = combine_results(
        products.agg(
            count("*").alias("product_count"),
            count_if(col("unit_price") > 10).alias("products_over_10"),
        ),
        argmax_row(lines, "price", "line_no")
        .select("line_no", "quantity")
        .toDF("dearest_line_no", "dearest_quantity"),
        summarize_sales(pot_item).select("total").toDF("pot_quantity"),
        summarize_sales(fizz_item).select("rows_above").toDF("multi_fizz_lines"),
    )
    return write_table(report, output_path)


def run_chart_data(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    multiline: bool = True,
    null_markers: Collection[str] = (),
) -> DataFrame:
    """Write one table per chart and return their union, labelled by a `chart` column.

    `top_quantity` holds the best-selling items, `top_mean_price` the items with the highest mean
    price, and `order_scatter` the total quantity and price of each order.
    """
    lines = _read_priced_lines(spark, input_path, multiline, null_markers)
    lines = materialize(
        lines.select("order_id", "item_name", "quantity", "price"), "order-lines"
    )
    label = col("item_name").alias("label")
    top_by_quantity = top_k_groups(lines, "item_name", "quantity", CHART_BARS)
    top_by_price = top_k_groups(lines, "item_name", "price", CHART_BARS, agg="mean")
    charts = {
        "top_quantity": top_by_quantity.select(
            label, "place", col("total").alias("quantity")
        ),
        "top_mean_price": top_by_price.select(
            label, "place", col("mean").alias("amount")
        ),
        "order_scatter": group_sum_all(lines, "order_id").select(
            col("order_id").cast("string").alias("label"),
            "quantity",
            col("price").cast("double").alias("amount"),
        ),
    }
    chart_dfs = [
        write_table(df, f"{output_path}/{chart}").select(lit(chart).alias("chart"), "*")
        for chart, df in charts.items()
    ]
    return union_rows(*chart_dfs)


def order_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line as loaded from text, with its parsed price, amounts and status."""
    export_path = export_input(spark, data_dir, "order_lines")
    return run_load(spark, export_path, scratch_path(spark, "order-load")).drop(
        "customer_id"
    )


def order_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order counts, best sellers, most popular choices, revenue and mean order value."""
    export_path = export_input(spark, data_dir, "order_lines")
    return run_overview_report(
        spark, export_path, scratch_path(spark, "order-overview")
    )


def order_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products above 10 dollars, the most expensive line and sales of two tracked items."""
    export_path = export_input(spark, data_dir, "order_lines")
    return run_price_report(spark, export_path, scratch_path(spark, "order-prices"))


def order_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for best sellers, most expensive items, and price versus quantity."""
    export_path = export_input(spark, data_dir, "order_lines")
    return run_chart_data(spark, export_path, scratch_path(spark, "order-charts"))


def _read_priced_lines(
    spark: SparkSession, path: str, multiline: bool, null_markers: Collection[str]
) -> DataFrame:
    return _with_price(read_export(spark, path, "order_lines", multiline, null_markers))


def _with_price(lines: DataFrame) -> DataFrame:
    return lines.withColumn("price", parse_currency("item_price", strict=False))
