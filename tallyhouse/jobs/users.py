"""Jobs that process customer accounts."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
)

from tallyhouse.columns import drop_missing
from tallyhouse.functions.money import line_amounts, money_total, parse_currency
from tallyhouse.functions.values import apply_scalar_udf, map_values
from tallyhouse.jobs.exports import export_input, read_export
from tallyhouse.operators.aggregates import (
    duplicate_keys,
    group_min_max,
    group_rows,
    group_share,
    indicator_ratio,
)
from tallyhouse.operators.joins import anti_join, left_join
from tallyhouse.operators.ranking import with_place
from tallyhouse.plans.scratch import materialize, scratch_path
from tallyhouse.plans.skew import lookup_join
from tallyhouse.sources.catalog import load_input, read_input, table_path
from tallyhouse.sources.literal import from_columns
from tallyhouse.sources.tables import write_table

# Gender codes as a 0/1 indicator, and the maximum age of a minor.
IS_MALE = {"M": 1, "F": 0}
OLDEST_MINOR = 17

# Placeholder values entered by customers who decline to give an email address.
PLACEHOLDER_EMAILS = ("nobody@unknown.example",)


def run_occupation_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    multiline: bool = True,
    null_markers: Collection[str] = (),
) -> DataFrame:
    """Write age statistics and the male ratio per occupation from the pipe-delimited user file.

    The `report` table ranks occupations by male ratio; `by_gender` breaks them down by gender.
    """
    users = read_export(spark, input_path, "site_users", multiline, null_markers)
    users = materialize(users.select("occupation", "gender", "age"), "users")
    write_table(_summarize_by_gender(users), f"{output_path}/by_gender")
    occupation_stats = group_rows(users, "occupation").agg(
        count("*").alias("user_count"),
        avg("age").alias("mean_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        avg(map_values("gender", IS_MALE)).alias("male_ratio"),
    )
    report = with_place(occupation_stats, "male_ratio", ties="occupation")
    return write_table(report, f"{output_path}/report")


def run_account_merge(
    spark: SparkSession,
    users_path: str,
    lines_path: str,
    output_path: str,
    placeholders: Collection[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Deduplicate accounts by email address, using the smallest user id as the canonical id.

    Accounts with null, empty or placeholder emails are never merged. Writes the deduplicated
    `accounts`, a `mapping` from each id to its canonical id, and all `order_lines` with remapped
    customer ids. Returns the mapping with each account's line count before and after the merge.
    """
    users = read_input(spark, users_path, "site_users")
    lines = read_input(spark, lines_path, "order_lines")
    matchable = users.filter(~col("email").isin("", *placeholders))
    groups = matchable.groupBy("email").agg(
        F.min("user_id").alias("kept"), count("*").alias("n")
    )
    duplicates = materialize(groups.filter(col("n") > 1), "shared-emails")
    mapping = lookup_join(
        users.select("user_id", "email"), duplicates, "email", "left"
    ).select(
        "user_id",
        coalesce("kept", "user_id").alias("kept_user_id"),
        coalesce("n", lit(1)).alias("account_count"),
    )
    mapping = write_table(mapping, f"{output_path}/mapping")

    merged_ids = mapping.filter(col("user_id") != col("kept_user_id")).drop(
        "account_count"
    )
    write_table(
        users.join(merged_ids, "user_id", "left_anti"), f"{output_path}/accounts"
    )
    remapped = lookup_join(
        lines, merged_ids.toDF("customer_id", "kept"), "customer_id", "left"
    )
    remapped = remapped.withColumn("customer_id", coalesce("kept", "customer_id")).drop(
        "kept"
    )
    remapped = write_table(remapped, f"{output_path}/order_lines")

    for count_col, table in {"lines_before": lines, "lines_after": remapped}.items():
        counts = table.groupBy("customer_id").count().toDF("user_id", count_col)
        mapping = mapping.join(counts, "user_id", "left").fillna(0, count_col)
    return mapping


def duplicate_account_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accounts by email; return canonical ids and order line counts before and after."""
    input_paths = table_path(data_dir, "site_users"), table_path(
        data_dir, "order_lines"
    )
    return run_account_merge(spark, *input_paths, scratch_path(spark, "account-merge"))


def occupation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age statistics and the male ratio per occupation, ranked by male ratio."""
    export_path = export_input(spark, data_dir, "site_users")
    return run_occupation_report(spark, export_path, scratch_path(spark, "occupations"))


def occupation_gender_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gender's mean age and share of users within each occupation."""
    return _summarize_by_gender(_load_users(spark, data_dir))


def occupation_age_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max age per occupation and gender, to help detect implausible values."""
    ranges = group_min_max(
        _load_users(spark, data_dir), ["occupation", "gender"], "age"
    )
    return ranges.toDF("occupation", "gender", "min_age", "max_age")


def male_ratio_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the male ratio per age among users with gender M or F, highest first."""
    ratios = indicator_ratio(_load_users(spark, data_dir), "age", "gender", IS_MALE)
    return ratios.toDF("age", "male_ratio")


def occupation_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user, buyer and order counts, revenue and mean order value per occupation."""
    users = drop_missing(_load_users(spark, data_dir), "occupation").select(
        "user_id", "occupation"
    )
    revenue = line_amounts(parse_currency("item_price", strict=False), "quantity")[
        "revenue"
    ]
    lines = drop_missing(
        load_input(spark, data_dir, "order_lines"), ["order_id", "customer_id"]
    )
    lines = lines.withColumnRenamed("customer_id", "user_id")
    spend_per_user = lines.groupBy("user_id").agg(money_total(revenue).alias("spent"))
    occupation_stats = (
        users.join(spend_per_user, "user_id", "left")
        .groupBy("occupation")
        .agg(
            count("*").alias("user_count"),
            count("spent").alias("buyer_count"),
            money_total("spent").alias("revenue"),
        )
    )
    user_orders = materialize(
        lines.select("user_id", "order_id").distinct(), "placed-orders"
    )
    order_counts = (
        lookup_join(user_orders, users, "user_id")
        .groupBy("occupation")
        .agg(count_distinct("order_id").alias("order_count"))
    )
    mean_order_value = try_divide(col("revenue").cast("double"), col("order_count"))
    return (
        occupation_stats.join(order_counts, "occupation", "left")
        .fillna(0, "order_count")
        .select("occupation", "user_count", "buyer_count", "order_count", "revenue")
        .withColumn("mean_order_value", mean_order_value)
    )


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return email addresses used by more than one account, treating nulls as one group."""
    return duplicate_keys(_load_users(spark, data_dir), "email").toDF(
        "email", "user_count"
    )


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who have never placed an order."""
    buyers = load_input(spark, data_dir, "order_lines").withColumnRenamed(
        "customer_id", "user_id"
    )
    return anti_join(
        _load_users(spark, data_dir).select("user_id", "user_name"), buyers, "user_id"
    )


def user_gender_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode each user's gender using a lookup table; unmatched codes map to null."""
    lookup_data = {"gender": list(IS_MALE), "is_male": list(IS_MALE.values())}
    lookup = from_columns(spark, lookup_data, "gender string, is_male int")
    return left_join(
        _load_users(spark, data_dir).select("user_id", "gender"), lookup, "gender"
    )


def user_function_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's capitalized name and adult flag with scalar Python UDFs."""

    def capitalize_name(name: str | None) -> str | None:
        return name and name.capitalize()

    def is_adult(age: int | None) -> bool:
        return age is not None and age > OLDEST_MINOR

    return _load_users(spark, data_dir).select(
        "user_id",
        apply_scalar_udf("user_name", capitalize_name, "string").alias(
            "capitalized_name"
        ),
        apply_scalar_udf("age", is_adult, "boolean").alias("is_adult"),
    )


def _summarize_by_gender(users: DataFrame) -> DataFrame:
    shares = group_share(users, "occupation", "gender", mean_age=avg("age"))
    return shares.withColumnRenamed("count", "user_count")


def _load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "site_users")
