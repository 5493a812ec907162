"""Item co-occurrence for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from tallyhouse.columns import columns, drop_missing
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import balanced_join, lookup_join


def co_occurrences(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return basket counts and lift for each co-occurring pair of items (`item_a` < `item_b`).

    The counts are `both_count`, `a_count` and `b_count`. `lift` is `both_count` divided by its
    expected value under independence. Duplicates and rows with a missing basket or item are
    ignored. Large baskets are split across tasks, and pairs are counted map-side before the shuffle.
    """
    basket_items = (
        drop_missing(df, [basket_col, item_col])
        .select(columns([basket_col, item_col]))
        .distinct()
    )
    basket_items = materialize(basket_items.toDF("basket", "item_a"), "baskets")
    pairs = balanced_join(basket_items, basket_items.toDF("basket", "item_b"), "basket")
    pairs = pairs.filter(col("item_a") < col("item_b")).groupBy("item_a", "item_b")
    pairs = materialize(pairs.agg(count("*").alias("both_count")), "item-pairs")
    item_counts = materialize(basket_items.groupBy("item_a").count(), "items")
    for side in "ab":
        pairs = lookup_join(
            pairs, item_counts.toDF(f"item_{side}", f"{side}_count"), f"item_{side}"
        )
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    lift = col("both_count") / col("a_count") * basket_count / col("b_count")
    return pairs.withColumn("lift", lift)
