"""Tests that approximate aggregates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tallyhouse.jobs import orders, sittings
from tallyhouse.operators.sketches import approx_distinct_counts
from tests.support import data_folder, read_records, collect_rows


@pytest.fixture(params=["large", "odd", "empty"])
def folder(request, odd_folder, empty_folder):
    return {"large": data_folder("sf0.1"), "odd": odd_folder, "empty": empty_folder}[
        request.param
    ]


def test_distinct_counts(spark, folder):
    lines_by_item = defaultdict(list)
    for line in read_records(folder, "order_lines"):
        lines_by_item[line["item_name"]].append(line)
    actual = collect_rows(orders.approx_distinct_orders_per_item(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(lines_by_item.keys() - {None})
    for item, line_count, *estimates in actual:
        assert line_count == len(lines_by_item[item])
        for column, estimate in zip(
            ["order_id", "customer_id"], estimates, strict=True
        ):
            exact = len({line[column] for line in lines_by_item[item]} - {None})
            assert abs(estimate - exact) <= 0.05 * exact


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    unique_df = spark.range(300_000, numPartitions=1).selectExpr(
        "id % 20 = 0 AS rare", "id"
    )
    duplicated_df = unique_df.union(unique_df).repartition(5)
    estimates = [
        dict(
            collect_rows(
                approx_distinct_counts(df, "rare", {"ids": "id"}).drop("row_count")
            )
        )
        for df in (unique_df, duplicated_df)
    ]
    assert estimates[0] == estimates[1]
    assert estimates[0] == {True: 15_000, False: pytest.approx(285_000, rel=0.03)}


def test_frequent_choices(spark, folder):
    counts = Counter(
        line["choice_description"] for line in read_records(folder, "order_lines")
    )
    del counts[None]
    total = counts.total()
    actual = collect_rows(orders.approx_frequent_choices(spark, folder))
    assert {choice for choice, n in counts.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for choice, estimate, total_lines in actual:
        assert total_lines == total
        assert counts[choice] >= 0.003 * total
        assert abs(estimate - counts[choice]) <= 0.002 * total


def test_score_quartiles(spark, folder):
    scores_by_test = defaultdict(list)
    for record in read_records(folder, "subject_tests"):
        if None not in (record["test_id"], record["score"]) and math.isfinite(
            record["score"]
        ):
            scores_by_test[record["test_id"]].append(record["score"])
    actual = collect_rows(sittings.approx_score_quartiles(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(scores_by_test)
    for test_id, n, min_score, *quartiles, max_score in actual:
        scores = sorted(scores_by_test[test_id])
        assert (n, min_score, max_score) == (len(scores), scores[0], scores[-1])
        for quantile, estimate in zip([0.25, 0.5, 0.75], quartiles, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
            assert scores[min_rank - 1] <= estimate <= scores[max_rank - 1]
