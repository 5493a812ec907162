"""Parsing and validation of the JSON body of a prediction request."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    lit,
    locate,
    ltrim,
    regexp_substr,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyhouse.columns import ColumnOrName, to_column

# Matches a numeric array in Spark's compact JSON output. Infinities are quoted and don't match.
_NUMBER_ARRAY_PATTERN = r"\A\[[-+.,0123456789Ee]++\]\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_feature_json(body: ColumnOrName, feature_names: Sequence[str]) -> Column:
    """Parse `{"data": [1.5, 2, ...]}` into a struct with one double per feature name, in order.

    The result is null unless the body is exactly one JSON object whose `data` field holds one
    finite, unquoted number per feature. If the `data` key is duplicated, the last value is used.
    """
    data_json = to_json(_extract_data_field(to_column(body)))
    values_csv = btrim(regexp_substr(data_json, lit(_NUMBER_ARRAY_PATTERN)), lit("[]"))

    def to_feature_struct(values: Column) -> Column:
        features = struct(
            *[get(values, i).alias(name) for i, name in enumerate(feature_names)]
        )
        return when(size(values) == len(feature_names), features)

    return _eval_once(
        split(values_csv, ",").try_cast("array<double>"), to_feature_struct
    )


def _extract_data_field(body: Column) -> Column:
    """Extract the `data` field of a well-formed JSON body as a variant.

    Spark's parser stops after the first value and ignores trailing text. To detect this, the body
    is parsed as the first element of an array whose second must hold a checksum of the body.
    """
    checksum = xxhash64(body)
    wrapped = concat(
        lit("["), body, lit(',{"seal":'), checksum.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped, "array<struct<data: variant, seal: bigint>>", _STRICT_JSON_OPTIONS
    )

    # An object with duplicate keys is not a valid variant, so the parser would fall back to an
    # earlier `data` value.
    last_data_text = from_json(body, "data string", _STRICT_JSON_OPTIONS)["data"]
    contains_object = (locate("{", ltrim(body), 2) > 0) & last_data_text.contains("{")

    def validate_and_unwrap(items: Column) -> Column:
        is_well_formed = (size(items) == 2) & (get(items, 1)["seal"] == checksum)
        return when(is_well_formed & ~contains_object, get(items, 0)["data"])

    return _eval_once(parsed, validate_and_unwrap)


def _eval_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once even if `func` references it repeatedly."""
    return get(transform(array(expr), func), 0)
