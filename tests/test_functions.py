"""Column expressions. The malformed prices, names and bodies are made up for the tests."""

import sys
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from tallyhouse.functions.money import line_amounts, parse_currency
from tallyhouse.functions.requests import parse_feature_json
from tallyhouse.functions.text import capitalize, character_signature, split_tokens
from tallyhouse.functions.values import (
    apply_scalar_udf,
    is_finite,
    map_values,
    threshold_flag,
)
from tests.definitions import parse_request_features
from tests.odd_tables import INF, NAN
from tests.support import frame, collect_rows


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in collect_rows(df.select(column_fn("value")))]


def assert_maps(spark, column_fn, expected: dict, data_type="string") -> None:
    actual = evaluate(spark, column_fn, expected, data_type)
    assert dict(zip(expected, actual, strict=True)) == expected


def test_prices_are_parsed_exactly(spark):
    valid = {
        "$2.39 ": "2.39",
        "8.75$": "8.75",
        "$ 8": "8",
        "$8.755": "8.76",
        "$-8.755": "-8.76",
    }
    valid["0.004" + "9" * 60] = "0"
    invalid = [
        "$1,002.39",
        "-$8.75",
        "1e2",
        "$",
        ".",
        "5\n",
        "NaN",
        "٣",
        "9" * 17,
        "",
        None,
    ]
    expected = {text: Decimal(price) for text, price in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, lambda text: parse_currency(text, strict=False), expected)


def test_strict_parsing_error_includes_malformed_price(spark):
    assert evaluate(spark, parse_currency, ["$2.39 ", None]) == [Decimal("2.39"), None]
    with pytest.raises(PySparkException, match=r"malformed price: \$1,002.39"):
        frame(spark, [("$1,002.39",)], "price string").select(
            parse_currency("price")
        ).collect()


def test_line_amounts_handles_zero_and_extreme_quantities(spark):
    price = Decimal("9999999999999999.99")
    amounts = evaluate(
        spark, lambda q: line_amounts(lit(price), q), [0, None, 2**63 - 1], "bigint"
    )
    assert amounts[0] == {"revenue": 0, "unit_price": None}
    assert amounts[1] == {"revenue": None, "unit_price": None}
    assert str(amounts[2]["revenue"]).replace(".", "") == str(
        (10**18 - 1) * (2**63 - 1)
    )


def test_capitalize_titlecases_first_character_and_lowercases_rest(spark):
    expected = {
        "at hOME": "At home",
        " Baker": " baker",
        "éCLAIR": "Éclair",
        "": "",
        None: None,
    }
    unicode_cases = {
        text: text.capitalize() for text in ("ßA", "ǆX", "ΑΣ", "Σ", "İX", "ﬁN", "😀A")
    }
    assert_maps(spark, capitalize, expected | unicode_cases)


def test_split_tokens_flattens_and_keeps_empty_items(spark):
    expected = {
        "[A b, [C, 'D']],": ["A b", "C", "D", ""],
        "[\tE]": ["\tE"],
        "": [""],
        None: None,
    }
    assert_maps(spark, split_tokens, expected)


def test_character_signature_does_not_split_surrogate_pairs(spark):
    first, second = evaluate(
        spark, character_signature, ["😀\U00020001", "😁\U00020000"]
    )
    assert first != second
    assert_maps(spark, character_signature, {"b😀a": "ab😀", "": "", None: None})


def test_flags_are_false_for_missing_values(spark):
    values = [17.0, 17.5, INF, NAN, None]
    above_threshold = evaluate(
        spark, lambda value: threshold_flag(value, 17), values, "double"
    )
    assert above_threshold == [False, True, True, False, False]
    assert evaluate(spark, is_finite, values, "double") == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_unmapped_values_become_null(spark):
    expected = {"M": 1, "F": 0, "m": None, None: None}
    assert_maps(spark, lambda value: map_values(value, {"M": 1, "F": 0}), expected)


def test_scalar_udf_receives_nulls_and_exact_integers(spark):
    def apply_repr(column):
        return apply_scalar_udf(column, lambda value: f"{value!r}", "string")

    assert_maps(spark, apply_repr, {None: "None", 2**63 - 1: str(2**63 - 1)}, "bigint")


def test_request_body_parsing_matches_strict_json_parser(spark):
    valid = '{"id": {"data": 1}, "data": [-1, 2.5e-3]}'
    bodies = [
        *[valid[:end] for end in range(len(valid) + 1)],
        *[
            valid + suffix
            for suffix in (" \n", "x", "}", "]", "] x", ",", ",{}", ',{"seal":1}]')
        ],
        *[
            f'{{"data": [1, {last}]}}'
            for last in ('"2"', "null", "true", "[2]", "{}", "2, 3")
        ],
        *[
            f'{{"data": [1, {last}]}}'
            for last in ("NaN", '"NaN"', "1e999", "+2", "02", ".5", "2.")
        ],
        *[
            f'{{"data": [1, {last}]}}'
            for last in ("9" * 50, "0.1234567890123456789", "5e-324")
        ],
        '{"data": [1, 2], "data": "x"}',
        '{"data": "x", "data": [1, 2]}',
        '{"data": [1, 2], "data": {"a": 1, "a": 2}}',
        '{"data": [1, 2], "data": [{"a": 1, "a": 2}]}',
        '{"data": {"a": 1, "a": 2}, "data": [1, 2]}',
        '{"d\\u0061ta": [1, 2], "seal": "mine"}',
        '{"data": "[1, 2]"}',
        '{"Data": [1, 2]}',
        "{'data': [1, 2]}",
        f"[{valid}]",
        "[1, 2]",
        None,
    ]
    expected = {}
    for body in bodies:
        values = parse_request_features(body, count=2)
        expected[body] = values and dict(zip("ab", values, strict=True))
    assert_maps(spark, lambda body: parse_feature_json(body, ["a", "b"]), expected)
