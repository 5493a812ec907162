"""Tests for null handling, tie-breaking and column name resolution in the table operators."""

from math import prod
from random import Random
from statistics import correlation, quantiles, stdev

import pytest
from pyspark.sql.functions import count

from tallyhouse.jobs import names, orders, students
from tallyhouse.operators import (
    aggregates,
    joins,
    ordering,
    projection,
    ranking,
    sets,
    statistics,
)
from tallyhouse.operators.correlation import correlations
from tallyhouse.operators.inspection import table_shape
from tallyhouse.operators.products import leave_one_out_product
from tests.odd_tables import NAN
from tests.support import (
    assert_rows,
    frame,
    physical_plan,
    read_records,
    collect_rows,
    override_settings,
)


@pytest.fixture
def sales(spark):
    rows = [
        (1, "a", 2.0),
        (2, "a", NAN),
        (3, "b", 2.0),
        (4, None, 9.0),
        (5, "c", None),
        (6, "b", 0.0),
    ]
    return frame(spark, rows, "id int, `shop.name` string, `sold: kg` double")


def numbers(spark, values, data_type="int"):
    return frame(spark, [(value,) for value in values], f"value {data_type}")


@pytest.mark.parametrize(
    "operator", [projection.drop_columns, projection.select_columns]
)
def test_unknown_columns_raise_value_error(sales, operator):
    with pytest.raises(ValueError, match="no such columns: .'shop'."):
        operator(sales, ["id", "shop"])


def test_column_names_support_special_characters(sales):
    assert (
        projection.slice_columns(sales, "shop.name", "sold: kg").columns
        == sales.columns[1:]
    )
    assert projection.drop_columns(sales, "shop.name").columns == ["id", "sold: kg"]
    assert collect_rows(table_shape(sales)) == [(6, 3)]


def test_aggregates_skip_missing_keys_and_values(sales):
    agg_args = sales, "shop.name", "sold: kg"
    assert_rows(aggregates.group_sum(*agg_args), [("a", 2.0), ("b", 2.0), ("c", 0.0)])
    assert (None, 9.0) in collect_rows(aggregates.group_sum(*agg_args, dropna=False))
    assert_rows(aggregates.group_mean(*agg_args), [("a", 2.0), ("b", 1.0), ("c", None)])
    assert_rows(aggregates.mean_group_total(*agg_args), [(3, 4 / 3)])
    assert_rows(aggregates.column_totals(sales, "sold: kg"), [(13.0, 0.0, 9.0)])
    assert_rows(aggregates.sum_product(sales, "id", "sold: kg"), [(44.0,)])


def test_distinct_count_includes_null_only_when_requested(sales):
    assert_rows(aggregates.distinct_count(sales, "sold: kg"), [(3,)])
    assert_rows(aggregates.distinct_count(sales, "sold: kg", include_null=True), [(4,)])


def test_subtotals_separate_null_groups_by_grouping_key(sales):
    by_shop_df, by_id_df = aggregates.subtotals(
        sales, ["shop.name", "id"], rows=count("*")
    )
    assert by_shop_df.columns == ["shop.name", "rows"]
    assert_rows(by_shop_df, [("a", 2), ("b", 2), ("c", 1), (None, 1)])
    assert_rows(by_id_df, [(sale_id, 1) for sale_id in range(1, 7)])
    assert_rows(table_shape(by_shop_df, weight="rows"), [(6, 2)])


def test_weighted_token_counts_handle_duplicates_and_nulls(spark):
    rows = [
        (1, "[a, b]", 2),
        (1, "[a, b]", 3),
        (1, "[a, a]", 1),
        (1, None, 7),
        (None, "[a]", 9),
    ]
    df = frame(spark, rows, "key int, list string, times int")
    assert_rows(
        aggregates.token_counts(df, "list", "key", "times"), [(1, "a", 7), (1, "b", 5)]
    )


def test_ties_are_broken_by_smallest_key(sales):
    assert collect_rows(aggregates.value_counts(sales, "shop.name")) == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
    ]
    assert_rows(aggregates.most_frequent(sales, "shop.name"), [("a", 2)])
    assert_rows(ordering.top_group(sales, "shop.name", "sold: kg"), [("a", 2.0)])


def test_missing_values_sort_last_in_both_directions(sales):
    def collect_ids(df):
        return [row[0] for row in collect_rows(df)]

    sort_columns = ["sold: kg", "id"]
    assert collect_ids(ordering.sort_rows(sales, sort_columns)) == [6, 1, 3, 4, 2, 5]
    assert collect_ids(ordering.sort_rows(sales, sort_columns, [False, True])) == [
        4,
        1,
        3,
        6,
        2,
        5,
    ]
    assert collect_ids(ordering.head_rows(sales, sort_columns, 2)) == [6, 1]
    assert collect_ids(ordering.tail_rows(sales, sort_columns, 3)) == [4, 2, 5]
    assert collect_ids(ordering.argmax_row(sales, "sold: kg", "id")) == [4]
    assert collect_ids(projection.filter_rows(sales, "`sold: kg` > 2")) == [4]


@pytest.mark.parametrize(
    ("n", "expected"), [(-1, None), (0, None), (1, 5), (2, 3), (3, None)]
)
def test_nth_highest_always_returns_one_row(spark, n, expected):
    assert_rows(
        ordering.nth_highest(numbers(spark, [5, 5, 3, None]), "value", n), [(expected,)]
    )


def test_ranking_operators_handle_large_ranks(spark):
    df = spark.range(3_000).selectExpr("'all' AS key", "id % 2000 AS value")
    assert_rows(ordering.nth_highest(df, "value", 1_500), [(500,)])
    assert_rows(ordering.value_at_rank(df, "value", 1_500), [(500,)])
    expected = [("all", 2_000 - rank, rank) for rank in range(1, 1_501)]
    assert_rows(ranking.top_values(df, "key", "value", 1_500), expected)
    assert_rows(
        ranking.ranked_values(df, "value", "key").filter("rank <= 1500"), expected
    )


def test_nth_highest_sql_function_reads_replaced_view(spark):
    numbers(spark, [1.0], "double").createOrReplaceTempView("readings")
    ranking.register_nth_highest(spark, "nth_reading", "readings", "value")
    values_desc = [1e300, 1000.5, 1000.25, 0.0, -3.0]
    numbers(spark, [*values_desc, 0.0, NAN, None], "double").createOrReplaceTempView(
        "readings"
    )
    result_df = spark.sql("SELECT id, nth_reading(int(id)) FROM range(7)")
    assert_rows(result_df, enumerate([None, *values_desc, None]))


@pytest.mark.parametrize("name", ["Count", "total", "rank", "value"])
def test_input_column_can_share_name_with_output_column(spark, name):
    df = frame(spark, [(5, 1), (5, 1), (7, 1)], f"{name} int, one int")
    assert collect_rows(aggregates.value_counts(df, name)) == [(5, 2), (7, 1)]
    assert_rows(aggregates.most_frequent(df, name), [(5, 2)])
    assert_rows(aggregates.duplicate_keys(df, name), [(5, 2)])
    assert_rows(aggregates.mean_group_total(df, name, "one"), [(2, 1.5)])
    assert_rows(
        aggregates.group_share(df, name, "one"), [(5, 1, 2, 1.0), (7, 1, 1, 1.0)]
    )
    assert_rows(ordering.top_group(df, name, "one"), [(5, 2)])
    assert_rows(ordering.top_k_groups(df, name, "one", 1), [(5, 2, 1)])
    assert_rows(ranking.dense_rank_rows(df, name), [(5, 1, 2), (5, 1, 2), (7, 1, 1)])
    assert_rows(ranking.top_ranked_rows(df, "one", name, 1), [(7, 1, 1)])
    assert_rows(statistics.exact_median(df, "one", name), [(5, 1.0), (7, 1.0)])


def test_median_match_is_exact_beyond_double_precision(spark):
    df = numbers(spark, [1, 2**53, 2**53 + 1], "bigint")
    assert_rows(statistics.rows_at_statistic(df, "value", "median"), [(2**53,)])


def test_names_report_counts_only_exact_median_matches(spark, tmp_path):
    records = [
        f"{n},{n},N{n},2010,F,AA,{total}\n"
        for n, total in enumerate([1, 2**53, 2**53 + 1])
    ]
    source_path = tmp_path / "names.csv"
    header = ",record_id,baby_name,birth_year,gender,state_code,births\n"
    source_path.write_text(header + "".join(records))
    report_df = names.run_report(spark, str(source_path), str(tmp_path / "report"))
    assert_rows(report_df.select("names_at_median"), [(1,)])


@pytest.mark.parametrize(
    "values", [[0.0, 1.0, 2.0, 1e200], [0.0, 1e-200, 2e-200, 9e-200]]
)
def test_extreme_values_do_not_overflow_or_underflow(spark, values):
    rows = [(value, float(index)) for index, value in enumerate(values)]
    df = frame(spark, rows, "value double, place double").repartition(3)
    expected = correlation([value / values[-1] for value in values], range(4))
    result_df = correlations(df, [("value", "value"), ("value", "place")]).select(
        "correlation"
    )
    assert_rows(result_df, [(1.0,), (expected,)])
    actual_stddev = statistics.describe_numeric(df, "value").first().stddev_value
    assert actual_stddev / stdev(values) == pytest.approx(1)


def test_leave_one_out_product_rejects_non_integer_column(sales):
    with pytest.raises(TypeError, match="must hold integers"):
        leave_one_out_product(sales, "shop.name", "sold: kg")


def test_commute_distance_filter_is_pushed_down(spark, odd_folder):
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = physical_plan(students.long_commute_day_pupils(spark, odd_folder))
    assert "GreaterThan(commute_km,10.0)" in plan


def test_dense_ranks_within_groups(sales, tiny_tasks):
    ranked_df = ranking.dense_rank_rows(sales, "sold: kg", keys="shop.name").select(
        "id", "rank"
    )
    assert_rows(ranked_df, [(1, 1), (2, 2), (3, 1), (4, 1), (5, 1), (6, 2)])


def test_ranking_handles_bigint_boundary_values(spark):
    values = [-(2**63), 2**63 - 1, None, 0]
    ranked_df = ranking.with_place(numbers(spark, values, "bigint"), "value", ties=[])
    assert_rows(ranked_df, zip(values, [3, 1, 4, 2], strict=True))


def test_union_resolves_columns_by_name(spark):
    left = frame(spark, [(1, "x")], "a int, b string")
    right = frame(spark, [("y",)], "b string")
    assert_rows(sets.union_rows(left, right, left), [(1, "x"), (None, "y"), (1, "x")])


def test_null_keys_match_in_merges_but_not_in_sql_joins(spark):
    left = frame(spark, [(None, "l0"), (1, "l1"), (2, "l2")], "key int, name string")
    right = frame(spark, [(None, "r0"), (1, "r1"), (1, "r2")], "key int, name string")
    matched_rows = [(1, "l1", "r1"), (1, "l1", "r2")]
    merged_df = joins.inner_merge(left, right, "key")
    assert merged_df.columns == ["key", "name_x", "name_y"]
    assert_rows(merged_df, [*matched_rows, (None, "l0", "r0")])
    unmatched_rows = [(None, "l0", None), (2, "l2", None)]
    assert_rows(joins.left_join(left, right, "key"), matched_rows + unmatched_rows)
    assert_rows(joins.anti_join(left, right, "key"), [(None, "l0"), (2, "l2")])


def test_seat_swap_output_is_sorted_by_seat(spark, data_dir):
    seats = [row[1] for row in collect_rows(students.seat_swap(spark, data_dir))]
    assert seats == sorted(seats)


def test_quartiles_are_interpolated(spark):
    df = numbers(spark, [1, 2, 3, 10, None])
    summary_df = statistics.describe_numeric(df).select("mean_value", "q1", "q2", "q3")
    assert_rows(summary_df, [(4.0, 1.75, 2.5, 4.75)])
    assert_rows(statistics.rows_at_statistic(df, "value", "median"), [])
    assert_rows(statistics.sample_stddev(df.limit(1), "value"), [(None,)])


def test_exact_quantiles_for_groups_split_across_tasks(spark, tiny_tasks):
    rng = Random(2)
    groups = {
        n: [rng.choice([0.5, rng.random()]) for _ in range(n)] for n in (2, 5, 400)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, NAN]]
    result_df = statistics.exact_quantiles(
        frame(spark, rows, "key int, value double"),
        "value",
        statistics.QUARTILES,
        "key",
    )
    expected = [
        (key, *quantiles(values, method="inclusive")) for key, values in groups.items()
    ]
    assert_rows(result_df, expected)


def test_correlation_is_accurate_across_batches_and_tasks(spark):
    df = spark.range(75_000, numPartitions=3).selectExpr(
        "1e9 + id / 1000 AS far",
        "if(id % 7 = 0, NULL, sin(id) + id / 9e4) AS wavy",
        "0.1d AS flat",
    )
    non_null_pairs = [(x - 1e9, y) for x, y, _ in collect_rows(df) if y is not None]
    expected = [
        (
            "far",
            "wavy",
            len(non_null_pairs),
            correlation(*zip(*non_null_pairs, strict=True)),
        ),
        ("far", "flat", 75_000, None),
    ]
    assert_rows(correlations(df, [("far", "wavy"), ("far", "flat")]), expected)


def others_product(factors: list[int], excluded_index: int) -> int | None:
    result = prod(factors[:excluded_index] + factors[excluded_index + 1 :])
    return result if abs(result) < 2**63 else None


def test_leave_one_out_product_is_exact_within_bigint_range(spark, tiny_tasks):
    max_long = 2**63 - 1
    groups = [
        [2, 3, 4],
        [2, 0, 4],
        [0, 0, 4],
        [0],
        [7],
        [1, 1],
        [max_long, -max_long, 1, -1],
    ]
    groups += [
        [-(2**63), -(2**63)],
        [-(2**63), 1],
        [max_long, max_long, 0],
        [3**20, 3**19, 7**22],
    ]
    groups += [[2] * 63, [2] * 64, [-2] * 130, [-1] * 201 + [3], [0, *range(-300, -1)]]
    groups += [list(range(2, 22)), [max_long, max_long - 1], [10**18, 10**18, 99]]
    rows = [
        (key, n, value)
        for key, group in enumerate(groups)
        for n, value in enumerate(group)
    ]
    df = frame(
        spark, [*rows, (None, 0, 2), (0, 9, None)], "key int, n int, value bigint"
    )
    expected = [
        (key, n, value, others_product(groups[key], n)) for key, n, value in rows
    ]
    assert_rows(leave_one_out_product(df, "key", "value"), expected)


def test_leave_one_out_product_of_order_quantities(spark, data_dir):
    quantities_by_order = {}
    for line in read_records(data_dir, "order_lines"):
        if line["order_id"] is not None and line["quantity"] is not None:
            quantities_by_order.setdefault(line["order_id"], {})[line["line_no"]] = (
                line["quantity"]
            )
    expected = [
        (
            line_no,
            order_id,
            quantity,
            others_product(list(line_quantities.values()), index),
        )
        for order_id, line_quantities in quantities_by_order.items()
        for index, (line_no, quantity) in enumerate(line_quantities.items())
    ]
    assert_rows(orders.order_leave_one_out_product(spark, data_dir), expected)
