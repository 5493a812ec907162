"""Join and group strings that consist of the same characters, such as transposed codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.columns import to_column, drop_missing
from tallyhouse.functions.text import character_signature
from tallyhouse.operators.joins import inner_merge
from tallyhouse.operators.sets import union_rows
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.slices import RunningAggregate, slice_groups


def signature_join(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Inner join rows whose strings are case-sensitive anagrams. Nulls never match."""
    keyed_dfs = _with_signature(left, left_col), _with_signature(right, right_col)
    return inner_merge(*keyed_dfs, "_signature").drop("_signature")


def signature_groups(df: DataFrame, text_col: str, order_by: str) -> DataFrame:
    """Assign each row with a non-null `text_col` to its anagram group.

    Adds `group_id` (the group's smallest `order_by` value), `member_no` (1-based), `group_size` and
    `spelling_count`. Members remain separate rows, since a group may be too large for an array.
    """
    members = drop_missing(df, text_col)
    # One marker row per spelling lets a single sorted pass count both spellings and members.
    spellings = members.groupBy(to_column(text_col)).agg(
        F.min(to_column(order_by)).alias(order_by)
    )
    combined = union_rows(
        members.withColumn("_member", lit(1)), spellings.withColumn("_member", lit(0))
    )
    combined = materialize(_with_signature(combined, text_col), "signatures")
    member_flag = col("_member")
    labelled = slice_groups(combined, "_signature", order_by).running(
        group_id=RunningAggregate("min", to_column(order_by), "whole"),
        member_no=RunningAggregate("sum", member_flag),
        group_size=RunningAggregate("sum", member_flag, "whole"),
        spelling_count=RunningAggregate("sum", 1 - member_flag, "whole"),
    )
    return labelled.result().filter(member_flag == 1).drop("_member", "_signature")


def _with_signature(df: DataFrame, text_col: str) -> DataFrame:
    return drop_missing(df, text_col).withColumn(
        "_signature", character_signature(text_col)
    )
