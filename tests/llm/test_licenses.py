"""Test license scanning against a Python regex reference with no prefilter."""

import re
from random import Random

from hypothesis import Phase, find, settings, strategies

from tallyhouse.llm import jobs
from tallyhouse.llm.license_rules import RULES, Rule
from tallyhouse.llm.licenses import license_score, scan_licenses, unsuppressed_labels
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import (
    assert_rows,
    data_folder,
    physical_plan,
    read_records,
    collect_rows,
)

LICENSE_FAMILIES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_detections(text: str | None, rules: list[Rule]) -> list[tuple]:
    normalized = " ".join(split_words(text))
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_idx,
        )
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def suppresses(other: tuple, candidate: tuple) -> bool:
        other_span, span = (
            set(range(first, last + 1)) for first, last, _ in (other, candidate)
        )
        return other_span > span or (
            other[2] < candidate[2]
            and bool(other_span & span)
            and not other_span < span
        )

    return sorted(
        (*candidate, any(suppresses(other, candidate) for other in matches))
        for candidate in matches
    )


def test_overlaps_are_resolved_by_containment_and_priority(spark):
    patterns = ["a b", "b c(?: c)?", "a b c", "c a", "b", "a b", "(?:a )+a"]
    rules = [Rule(pattern, ("a", "b"), pattern, 0.5) for pattern in patterns]
    rng = Random(3)
    rows = [(n, ", ".join(rng.choices("aAbcd", k=n % 30))) for n in range(120)]
    scanned_df = scan_licenses(documents(spark, rows), rules)
    for text, detections in collect_rows(scanned_df.select("text", "detections")):
        actual = [
            (d["first_word"], d["last_word"], d["rule"], d["suppressed"])
            for d in detections
        ]
        assert actual == expected_detections(text, rules)


def test_reports_most_specific_label(spark):
    expected = {
        "Licensed under the Apache License, Version 2.0.": (["apache-2.0"], 0.9),
        "the GNU Lesser General Public License": (["lgpl"], 0.75),
        "SPDX-License-Identifier: GPL-3.0-or-later": (["gpl-3.0-or-later"], 0.9),
        "Dual: LGPLv2.1 or the MIT License": (["lgpl-2.1", "mit"], 0.9),
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": (
            ["cc-by-nc-sa-4.0"],
            0.9,
        ),
        "Redistribution and use in source and binary forms": (["bsd"], 1.0),
        "Tous droits réservés.": (["all-rights-reserved"], 0.3),
        "Kaffee mit Milch, submit license, an Apache helicopter": ([], 0.0),
    }
    scanned_df = scan_licenses(documents(spark, list(enumerate(expected))))
    detections = scanned_df["detections"]
    actual = collect_rows(
        scanned_df.select(
            "text", unsuppressed_labels(detections), license_score(detections)
        )
    )
    assert {text: (labels, score) for text, labels, score in actual} == expected


def test_every_rule_passes_its_prefilter(spark):
    fast_settings = settings(database=None, derandomize=True, phases=[Phase.generate])
    examples = [
        find(
            strategies.from_regex(rule.pattern.replace("[^ ]+", "x"), fullmatch=True),
            lambda _: True,
            settings=fast_settings,
        )
        for rule in RULES
    ]
    scanned_df = scan_licenses(documents(spark, list(enumerate(examples))))
    for rule_idx, matched_rules in collect_rows(
        scanned_df.select("doc_id", "detections.rule")
    ):
        assert rule_idx in matched_rules, RULES[rule_idx]


def test_handles_edge_cases_and_high_match_counts(spark):
    rows = [*make_edge_case_rows(), (1, "MIT license. " * 20_000)]
    scanned_df = scan_licenses(documents(spark, rows))
    expected = [
        (n, len(split_words(text)), 20_000 * (n == 1), "mine") for n, text in rows
    ]
    assert_rows(
        scanned_df.selectExpr("doc_id", "n_words", "size(detections)", "words"),
        expected,
    )
    assert_rows(scan_licenses(documents(spark, [])), [])


def test_license_report_on_supplied_documents(spark):
    folder, expected = data_folder("sf0.01"), []
    for doc in read_records(folder, "documents"):
        words = split_words(doc["text"])
        labels_by_position = {
            start: label
            for label, phrase in LICENSE_FAMILIES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        labels = ",".join(sorted(set(labels_by_position.values())))
        expected.append(
            (doc["doc_id"], len(words), len(labels_by_position), *bounds, labels)
        )
    report_df = jobs.license_report(spark, folder)
    assert not re.search("Python|Arrow|Exchange", physical_plan(report_df))
    assert_rows(report_df.drop("labels", "score"), expected)
    for base_labels, labels in collect_rows(
        report_df.filter("n_base > 0").select("base_labels", "labels")
    ):
        assert set(base_labels.split(",")) <= set(labels.split(","))
