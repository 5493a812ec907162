"""Tests for ordered-series operators against brute-force reference implementations."""

from decimal import Decimal
from itertools import combinations, product
from random import Random

import pytest

from tallyhouse.operators import reconciliation, sequences
from tallyhouse.operators.intervals import merge_intervals
from tallyhouse.operators.reconciliation import match_pair_sum, match_zero_sum_triples
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.sizing import ROWS_PER_TASK_SETTING
from tests.support import assert_rows, frame, override_settings

pytestmark = pytest.mark.usefixtures("tiny_tasks")


def random_series(values: list, seed: int) -> list[list]:
    """Generate a few series long enough to be sliced, plus many short ones."""
    rng = Random(seed)
    lengths = [120, 70, 70, *[rng.randint(1, 9) for _ in range(60)]]
    return [rng.choices([None, *values], k=length) for length in lengths] + [
        [None] * 60
    ]


def series_to_df(spark, all_series: list, data_type: str):
    rows = [
        (key, position, value)
        for key, series in enumerate(all_series)
        for position, value in enumerate(series)
    ]
    Random(0).shuffle(rows)
    return frame(
        spark, [*rows, (None, 0, rows[0][2])], f"key int, at int, value {data_type}"
    )


def drop_nulls(series: list) -> list:
    return [value for value in series if value is not None]


def contiguous_subarrays(series: list) -> list[list]:
    values = drop_nulls(series)
    return [values[start:end] for start, end in combinations(range(len(values) + 1), 2)]


def test_max_gain(spark):
    all_series = [
        [5, 2, 6, 1],
        list(range(90, 0, -1)),
        *random_series(list(range(-99, 99)), 1),
    ]
    expected = [
        (
            key,
            len(drop_nulls(series)),
            max([0, *[b - a for a, b in combinations(drop_nulls(series), 2)]]),
        )
        for key, series in enumerate(all_series)
    ]
    df = series_to_df(spark, all_series, "bigint")
    assert_rows(sequences.max_gain(df, "key", "at", "value"), expected)


def test_max_segment_sum(spark):
    all_series = [
        [2, -5, 3, -1, 4],
        [-3, -1] * 40,
        [2**31 - 1] * 60,
        [5] + [None] * 70 + [5],
    ]
    all_series += random_series(list(range(-9, 10)), 2)
    expected = [
        (key, max(map(sum, contiguous_subarrays(series)), default=None))
        for key, series in enumerate(all_series)
    ]
    df = series_to_df(spark, all_series, "int")
    assert_rows(sequences.max_segment_sum(df, "key", "at", "value"), expected)


def test_longest_distinct_run(spark):
    all_series = [list("abba"), [str(n % 83) for n in range(150)]]
    all_series += random_series(list("abcdefgABC( "), 3)
    expected = [
        (
            key,
            max(
                [
                    len(run)
                    for run in contiguous_subarrays(series)
                    if len(set(run)) == len(run)
                ]
                or [0]
            ),
        )
        for key, series in enumerate(all_series)
    ]
    df = series_to_df(spark, all_series, "string")
    assert_rows(sequences.longest_distinct_run(df, "key", "at", "value"), expected)


@pytest.mark.parametrize("k", [0, 2, 40])
def test_longest_tolerant_streak(spark, monkeypatch, k):
    monkeypatch.setattr(sequences, "_BLOCK_BITS", 2)
    all_series = [list("abaca"), ["a"] * 80, *random_series(list("aaaaabc"), 4)]

    def is_streak(run: list) -> bool:
        return len(run) - max(map(run.count, set(run))) <= k

    expected = [
        (key, max(map(len, filter(is_streak, contiguous_subarrays(series))), default=0))
        for key, series in enumerate(all_series)
    ]
    df = series_to_df(spark, all_series, "string")
    assert_rows(
        sequences.longest_tolerant_streak(df, "key", "at", "value", k), expected
    )


def expected_nesting(all_series: list) -> list[tuple]:
    expected = []
    for key, series in enumerate(all_series):
        brackets = unmatched = "".join(
            symbol for symbol in series if symbol in set("()[]{}")
        )
        for _ in brackets:
            unmatched = unmatched.replace("()", "").replace("[]", "").replace("{}", "")
        expected.append((key, len(brackets), unmatched == ""))
    return expected


def test_validate_nesting_on_all_short_sequences(spark):
    all_series = [
        list(symbols)
        for length in range(1, 7)
        for symbols in product("()[]", repeat=length)
    ]
    df = materialize(series_to_df(spark, all_series, "string"), "brackets")
    with override_settings(spark, {ROWS_PER_TASK_SETTING: 1_000}):
        result_df = sequences.validate_nesting(df, "key", "at", "value")
    assert_rows(result_df, expected_nesting(all_series))


def test_validate_nesting_across_slices(spark):
    nested = "([{" * 20 + "x" * 30 + "}])" * 20
    texts = [
        nested,
        nested[:-1],
        nested + ")",
        nested[:-1] + "]",
        "[" + "()" * 40 + ")",
        ")" + nested + "(",
    ]
    all_series = [*map(list, texts), [None, "()", "x"], list("()" * 50)]
    result_df = sequences.validate_nesting(
        series_to_df(spark, all_series, "string"), "key", "at", "value"
    )
    assert_rows(result_df, expected_nesting(all_series))


@pytest.mark.parametrize("n", [1, 3, 65])
def test_drop_nth_from_end(spark, n):
    all_series = random_series([1], 5)
    df = series_to_df(spark, all_series, "int").select("key", "at")
    expected = [
        (key, position)
        for key, series in enumerate(all_series)
        for position in range(len(series))
        if position != len(series) - n
    ]
    assert_rows(sequences.drop_nth_from_end(df, "key", "at", n), [*expected, (None, 0)])


def test_runs_break_on_gaps_and_nulls_but_not_block_boundaries(spark):
    positions = {
        7: [1, 2, 4],
        8: [5, 6, 7],
        9: [16_383, 16_384, 16_385],
        None: [10, 11, 12],
    }
    positions |= {
        1: [-2, -1, 0],
        2: [2**63 - 3, 2**63 - 2, 2**63 - 1],
        3: [-(2**63), 20, 21],
    }
    rows = [
        (position, value)
        for value, value_positions in positions.items()
        for position in value_positions
    ]
    result_df = sequences.consecutive_values(
        frame(spark, rows, "at bigint, value int"), "at", "value"
    )
    assert_rows(result_df, [(8,), (9,), (1,), (2,)])


def test_consecutive_runs(spark):
    rows = [("a", n) for n in [*range(100), 102, 103, 200, 201, 202]] + [
        ("b", 100),
        (None, 1),
    ]
    result_df = sequences.consecutive_runs(
        frame(spark, rows, "key string, at int"), "key", "at", 3
    )
    assert_rows(result_df, [("a", 0, 99), ("a", 200, 202)])


@pytest.mark.parametrize("target", [7, 8])
def test_match_pair_sum(spark, target):
    all_series = [[3, 3, 5, 4], [3] * 90 + [5, 4], [4], [2**31 - 1, -(2**31) + 8]]
    all_series += random_series(list(range(-3, 12)), 6)
    expected = []
    for key, series in enumerate(all_series):
        entries = [entry for entry in enumerate(series) if entry[1] is not None]
        pairs = [(a, b) for a, b in combinations(entries, 2) if a[1] + b[1] == target]
        if pairs:
            first, second = min(pairs, key=lambda pair: (pair[1][0], -pair[0][0]))
            expected.append((key, *first, *second))
    df = series_to_df(spark, all_series, "int")
    assert_rows(match_pair_sum(df, "key", "at", "value", target), expected)


@pytest.mark.parametrize("block_size", [4, 1024])
def test_match_zero_sum_triples(spark, block_size):
    all_series = [
        [-2, 1, 1, 0, 2, 0],
        [0, 0, 0],
        [-(2**31), 2**30, 2**30, 2**31 - 1, 1],
    ]
    all_series += [[31 * n for n in range(-12, 12)], [2**31 - 1, 2**31 - 1, 2]]
    all_series += random_series(list(range(-40, 40)), 7) + random_series(
        list(range(-3, 4)), 8
    )
    expected = {
        (key, *triple)
        for key, series in enumerate(all_series)
        for triple in combinations(sorted(drop_nulls(series)), 3)
        if sum(triple) == 0
    }
    df = series_to_df(spark, all_series, "int")
    assert_rows(match_zero_sum_triples(df, "key", "value", block_size), expected)


def test_prunes_block_combinations_that_cannot_sum_to_zero(spark, monkeypatch):
    candidate_counts = []
    original_search = reconciliation._triples_in

    def count_and_search(candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_search(candidates_df)

    monkeypatch.setattr(reconciliation, "_triples_in", count_and_search)
    amounts = [-(2**63), *[31 * n for n in range(-28, 29)], 2**63 - 31, 2**63 - 1]
    triples_df = match_zero_sum_triples(
        series_to_df(spark, [amounts], "bigint"), "key", "value", 2
    )
    assert_rows(
        triples_df,
        [(0, *triple) for triple in combinations(amounts, 3) if sum(triple) == 0],
    )
    assert candidate_counts[0] < (len(amounts) // 2) ** 2


def test_decimal_amounts_are_matched_exactly(spark):
    amounts = [
        Decimal(text)
        for text in "40.00 60.75 40.25 59.75 -100.75 0.40 0.50 0.60".split()
    ]
    df = series_to_df(spark, [amounts], "decimal(18,2)")
    pair = 2, amounts[2], 3, amounts[3]
    assert_rows(match_pair_sum(df, "key", "at", "value", 100), [(0, *pair)])
    triple = amounts[4], amounts[0], amounts[1]
    assert_rows(match_zero_sum_triples(df, "key", "value"), [(0, *triple)])
    with pytest.raises(TypeError, match="integers or decimals"):
        match_zero_sum_triples(series_to_df(spark, [[0.5]], "double"), "key", "value")


def test_merge_intervals_handles_shared_endpoints_and_slice_boundaries(spark):
    rows = [
        ("a", 1, 10),
        ("a", 2, 3),
        ("a", 10, 12),
        ("a", 13, 14),
        ("a", 20, 19),
        (None, 1, 2),
    ]
    rows += [("long", 0, 300), *[("long", 3 * n, 3 * n + 1) for n in range(102)]]
    df = frame(spark, rows, "key string, start int, end int")
    expected = [
        ("a", 1, 12, 3),
        ("a", 13, 14, 1),
        ("long", 0, 301, 102),
        ("long", 303, 304, 1),
    ]
    assert_rows(merge_intervals(df, "key", "start", "end"), expected)
