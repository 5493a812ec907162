"""Tests for correctness and task balance of sliced windows, salted joins and scratch storage."""

import re
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from time import perf_counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tallyhouse.jobs.series import series_max_gain
from tallyhouse.operators import sequences
from tallyhouse.operators.joins import left_join
from tallyhouse.operators.products import leave_one_out_product
from tallyhouse.operators.ranking import top_values
from tallyhouse.operators.reconciliation import match_zero_sum_triples
from tallyhouse.plans import skew
from tallyhouse.plans.scratch import materialize, scratch_scope, shared_folder
from tallyhouse.plans.sizing import ROWS_PER_TASK_SETTING
from tallyhouse.plans.skew import balanced_join, lookup_join
from tallyhouse.plans.slices import RunningAggregate, slice_groups
from tests.support import (
    assert_rows,
    frame,
    physical_plan,
    collect_rows,
    override_settings,
)

FORCE_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": 32,
    ROWS_PER_TASK_SETTING: 500,
}


def largest_task_share(df) -> float:
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, count=40_000):
    return spark.range(count).withColumn("key", expr("if(id % 2 = 0, -1, id div 10)"))


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("by", [(), ("tag",)])
def test_running_aggregates_span_slice_boundaries(spark, tiny_tasks, keys, by):
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot"] * 5 + [None, None, "a", "b", f"lone{position}"]),
            position,
            rng.choice([None, 1, 2]),
            rng.randrange(-99, 99) if position % 90 < 50 else None,
        )
        for position in range(300)
    ]
    window_frames = {
        "before": int.__lt__,
        "through": int.__le__,
        "after": int.__gt__,
        "whole": None,
    }
    specs = [
        (agg, frame_name)
        for agg in ("sum", "min", "max")
        for frame_name in window_frames
    ]
    specs += [("last", "before"), ("last", "through")]

    def compute_expected(row, agg, frame_name):
        values = [
            value
            for key, position, tag, value in rows
            if (not keys or key == row[0])
            and (not by or tag == row[2])
            and value is not None
            if frame_name == "whole" or window_frames[frame_name](position, row[1])
        ]
        if agg == "sum":
            return sum(values)
        return (
            {"min": min, "max": max, "last": list.pop}[agg](values) if values else None
        )

    df = frame(spark, rows, "key string, position int, tag int, value int")
    sliced = slice_groups(df, keys, "position")
    aggregates = {
        f"{agg}_{frame_name}": RunningAggregate(agg, col("value"), frame_name, by)
        for agg, frame_name in specs
    }
    assert sliced.slice_count > 10
    assert_rows(
        sliced.running(**aggregates).result(),
        [(*row, *[compute_expected(row, *spec) for spec in specs]) for row in rows],
    )


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        (
            "timestamp_ntz",
            [datetime(2025, 1, 1) + timedelta(microseconds=n) for n in range(3)],
        ),
        ("double", [float("-inf"), 0.1 + 0.2, float("nan")]),
        ("binary", [b"", b"\x00", b"\xff"]),
        ("string", ['"\\', "\x00", "😀"]),
    ],
)
def test_slice_groups_supports_any_key_type(spark, tiny_tasks, data_type, values):
    rows = [(value, position) for value in values for position in range(60)]
    df = frame(spark, rows, f"`the.key` {data_type}, position bigint")
    counted = slice_groups(df, "the.key", "position").running(
        earlier=RunningAggregate.count("before")
    )
    assert_rows(counted.result(), [(*row, row[1]) for row in rows])


def test_window_over_hot_key_balances_partitions(spark):
    with override_settings(spark, {ROWS_PER_TASK_SETTING: 2_000}):
        sliced = slice_groups(make_skewed_df(spark), "key", "id")
        assert (
            largest_task_share(sliced.running(n=RunningAggregate.count()).result())
            < 0.1
        )


def test_thousands_of_slices_are_planned_quickly(spark):
    with override_settings(spark, {ROWS_PER_TASK_SETTING: 4}):
        sliced = slice_groups(make_skewed_df(spark), "key", "id")
    assert sliced.slice_count > 2**13
    start_time = perf_counter()
    sliced.running(n=RunningAggregate.count()).result().explain()
    assert perf_counter() - start_time < 30


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("null_equal", [False, True])
def test_salted_join_does_not_drop_or_duplicate_rows(
    spark, tiny_tasks, how, null_equal
):
    left_counts = {
        "left-hot": 90,
        "right-hot": 2,
        "both": 20,
        "left-only": 60,
        None: 3,
        "x": 1,
    }
    right_counts = {
        "left-hot": 2,
        "right-hot": 90,
        "both": 20,
        "right-only": 60,
        None: 70,
        "y": 1,
    }
    left = [(key, n // 30) for key, count in left_counts.items() for n in range(count)]
    right = [
        (key, n // 30) for key, count in right_counts.items() for n in range(count)
    ]

    def find_matches(key, rows):
        return [
            n
            for other_key, n in rows
            if other_key == key and (null_equal or key is not None)
        ]

    expected = [(key, a, b) for key, a in left for b in find_matches(key, right)]
    if how != "inner":
        expected += [(key, a, None) for key, a in left if not find_matches(key, right)]
    if how == "full":
        expected += [(key, None, b) for key, b in right if not find_matches(key, left)]
    input_dfs = frame(spark, left, "key string, a int"), frame(
        spark, right, "key string, b int"
    )
    assert_rows(balanced_join(*input_dfs, "key", how, null_equal), expected)


def test_join_on_hot_key_balances_partitions(spark):
    with override_settings(spark, FORCE_SHUFFLE_CONFIG):
        lookup_df = spark.range(-1, 4_000).select(
            col("id").alias("key"), lit("x").alias("label")
        )
        assert largest_task_share(make_skewed_df(spark).join(lookup_df, "key")) >= 0.5
        assert (
            largest_task_share(lookup_join(make_skewed_df(spark), lookup_df, "key"))
            < 0.15
        )


def test_hot_key_count_is_not_capped(spark):
    df = spark.range(24_000).selectExpr("id div 2 AS key")
    with override_settings(spark, {ROWS_PER_TASK_SETTING: 1}):
        assert skew._find_hot_keys([df], ["key"]).table.count() == 12_000


def test_high_fanout_join_on_small_input_balances_partitions(spark):
    with override_settings(spark, {ROWS_PER_TASK_SETTING: 2_000}):
        df = make_skewed_df(spark, count=600)
        joined_df = balanced_join(df, df.withColumnRenamed("id", "other"), "key")
        assert largest_task_share(joined_df) < 0.15


def test_matching_amounts_with_same_remainder_balances_partitions(spark):
    amounts_df = spark.range(-800, 800).selectExpr("0 AS key", "7 * id AS value")
    with override_settings(spark, {"spark.sql.shuffle.partitions": 16}):
        triples_df = match_zero_sum_triples(amounts_df, "key", "value")
        assert largest_task_share(triples_df) < 0.25
    pairs = ((low, mid) for low in range(-800, 0) for mid in range(low + 1, 400))
    expected = {(0, 7 * a, 7 * b, -7 * (a + b)) for a, b in pairs if b < -a - b < 800}
    actual = collect_rows(triples_df)
    assert (len(actual), set(actual)) == (len(expected), expected)


@pytest.mark.parametrize(
    ("operator", "scans"),
    [
        (lambda df: sequences.longest_distinct_run(df, "key", "id", "symbol"), 2),
        (lambda df: sequences.longest_tolerant_streak(df, "key", "id", "symbol", 1), 2),
        (lambda df: sequences.validate_nesting(df, "key", "id", "symbol"), 2),
        (lambda df: sequences.drop_nth_from_end(df, "key", "id", 2), 2),
        (
            lambda df: left_join(
                df, frame(df.sparkSession, [(1,)], "key bigint"), "key"
            ),
            1,
        ),
    ],
    ids=["distinct run", "tolerant streak", "nesting", "nth from end", "small lookup"],
)
def test_input_scan_count(spark, operator, scans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    input_df = spark.range(9_000, numPartitions=1).selectExpr(
        "id", "id % 3 AS key", "'(' AS symbol"
    )
    collect_rows(operator(input_df.mapInArrow(count_rows, input_df.schema)))
    assert rows_read.value == scans * 9_000


def test_scratch_scope_deletes_tables_on_exit(spark):
    with scratch_scope():
        file = Path(
            materialize(spark.range(3), "numbers").inputFiles()[0].removeprefix("file:")
        )
        assert file.exists()
    assert not file.exists()


def test_sliced_operators_prune_unused_columns(spark, odd_folder, tiny_tasks):
    plan = physical_plan(series_max_gain(spark, odd_folder))
    assert "ReadSchema: struct<log_id:bigint,series_id:bigint,price:bigint>" in plan
    assert "PushedFilters: [IsNotNull(series_id)]" in plan
    assert plan.count("FileScan") == 1


def test_rank_filters_apply_before_the_shuffle(spark):
    df = make_skewed_df(spark)
    for ranked_df in (
        top_values(df, "key", "id", 3),
        leave_one_out_product(df, "key", "id"),
    ):
        assert re.search(r"WindowGroupLimit.*Partial", physical_plan(ranked_df))


def test_materialize_writes_to_shared_folder(spark):
    folder = shared_folder(spark).removeprefix("file:")
    assert all(
        folder in path for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
