"""Detect licenses in text with ordered signature rules, using only Spark SQL expressions.

Each text is tokenized once and matched only against the rules whose keywords it contains.
Overlapping matches are resolved in favour of the longer match or the earlier rule. No shuffle is
needed, and the cost per text scales with its length, not quadratically with its match count.
"""

import json
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    exists,
    flatten,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from tallyhouse.llm.frames import unwrap_rows, sanitize_text
from tallyhouse.llm.license_rules import RULES, Rule

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TYPE = (
    "array<struct<rule: int, label: string, keywords: array<string>, pattern: string, "
    "confidence: double>>"
)


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add `n_words` and a `detections` array, sorted by start position, to every row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Each detection has `first_word` and `last_word` (zero-based), the index of its `rule` in
    `rules`, that rule's `label` and `confidence`, and a `suppressed` flag. A match is suppressed
    if a longer match contains it, or if it overlaps an earlier rule's match that it doesn't
    strictly contain: "lesser general public license" suppresses "general public license".

    Null and empty texts have no words and no detections. Duplicate rows are preserved, and
    existing `n_words` and `detections` columns are overwritten.
    """
    lowercased = translate(sanitize_text(text_col), ascii_uppercase, ascii_lowercase)
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    scanned = (
        docs.select(
            struct("*").alias("row"), split(lowercased, _SEPARATORS).alias("words")
        )
        .withColumn("words", array_remove("words", ""))
        .withColumn(
            "keywords",
            array_intersect("words", _typed_literal(keywords, "array<string>")),
        )
        .withColumn(
            "matches",
            transform(_filter_rules_by_keywords(rules, col("keywords")), _find_matches),
        )
    )
    new_columns = {
        "n_words": size("words").cast("long"),
        "detections": _resolve_overlaps(col("matches")),
    }
    return unwrap_rows(scanned, new_columns)


def unsuppressed_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels of the unsuppressed detections."""
    return array_sort(array_distinct(_filter_unsuppressed(detections)["label"]))


def license_score(detections: Column) -> Column:
    """Return the maximum confidence of the unsuppressed detections, or 0 if there are none."""
    return coalesce(array_max(_filter_unsuppressed(detections)["confidence"]), lit(0.0))


def _filter_unsuppressed(detections: Column) -> Column:
    return F.filter(detections, lambda detection: ~detection["suppressed"])


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]


def _filter_rules_by_keywords(rules: Sequence[Rule], keywords: Column) -> Column:
    """Return the rules that have at least one keyword in `keywords`."""
    records = [
        {
            **rule._asdict(),
            "rule": index,
            "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
        }
        for index, rule in enumerate(rules)
    ]
    rule_array = when(
        size(keywords) > 0, _typed_literal(records, _RULE_TYPE)
    ).otherwise(array())
    return F.filter(rule_array, lambda rule: arrays_overlap(rule["keywords"], keywords))


def _find_matches(rule: Column) -> Column:
    """Match a rule against the `words` column.

    Returns the rule's metadata with the ascending start (`firsts`) and end (`lasts`) word indices
    of its matches.
    """

    def find_marker_indices(words: Column, marker: str) -> Column:
        return array_compact(
            transform(words, lambda word, i: when(word.contains(marker), i))
        )

    # Tokenization strips angle brackets, so they are safe to use as match markers.
    bracketed = regexp_replace(array_join("words", " "), rule["pattern"], lit("<$0>"))
    return _eval_once(
        _eval_once(
            bracketed,
            lambda text: split(when(text.contains("<"), text).otherwise(""), " "),
        ),
        lambda words: struct(
            *[rule[name].alias(name) for name in ("rule", "label", "confidence")],
            find_marker_indices(words, "<").alias("firsts"),
            find_marker_indices(words, ">").alias("lasts"),
        ),
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Flatten the matches of all rules into one sorted array and flag the suppressed ones."""

    def build_detections(rule_matches: Column) -> Column:
        return zip_with(
            rule_matches["firsts"],
            rule_matches["lasts"],
            lambda first, last: struct(
                first.cast("long").alias("first_word"),
                last.cast("long").alias("last_word"),
                *[
                    rule_matches[name].alias(name)
                    for name in ("rule", "label", "confidence")
                ],
                exists(
                    matches,
                    lambda other: _suppresses(other, rule_matches["rule"], first, last),
                ).alias("suppressed"),
            ),
        )

    return sort_array(flatten(transform(matches, build_detections)))


def _suppresses(other: Column, rule: Column, first: Column, last: Column) -> Column:
    """Check whether any match in `other` suppresses the match of `rule` from `first` to `last`.

    A suppressing match must cover one of the two endpoints, and a rule's matches never overlap
    each other, so only the last match starting at or before each endpoint has to be checked.
    """

    def suppresses_at(index: Column) -> Column:
        start = get(other["firsts"], index)
        end = get(other["lasts"], index)
        contains = (start <= first) & (end >= last)
        is_contained = (start >= first) & (end <= last)
        takes_priority = (
            (other["rule"] < rule) & (end >= first) & (contains | ~is_contained)
        )
        return (index >= 0) & ((contains & ~is_contained) | takes_priority)

    endpoints = array(first, last)
    return exists(
        transform(endpoints, lambda endpoint: _floor_index(other["firsts"], endpoint)),
        suppresses_at,
    )


def _floor_index(sorted_values: Column, bound: Column) -> Column:
    """Binary search for the index of the last element <= `bound`, or -1 if there is none."""
    steps = lit([2**bit for bit in reversed(range(30))])
    return aggregate(
        steps,
        lit(-1),
        lambda index, step: when(
            get(sorted_values, index + step) <= bound, index + step
        ).otherwise(index),
    )
