"""Test suffix arrays against a naive sort, and repeat removal against sliding-window counts."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
from hypothesis import given, settings, strategies

from tallyhouse.llm import jobs
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.suffix_sorting import sort_suffixes
from tests.llm.corpus import documents, make_edge_case_rows, random_text
from tests.support import assert_rows, data_folder, read_records

SHORT_BYTES_STRATEGY = strategies.lists(
    strategies.sampled_from([0, 1, 1, 255]), max_size=80
).map(bytes)


def without_repeats(
    texts: list[str | None], window_size: int
) -> list[tuple[int, bytes]]:
    """Return the number of removed runs and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows_by_text = [
        [data[i : i + window_size] for i in range(len(data) - window_size + 1)]
        for data in encoded
    ]
    counts = Counter(window for windows in windows_by_text for window in windows)
    results = []
    for data, windows in zip(encoded, windows_by_text, strict=True):
        removed_mask = np.zeros(len(data), bool)
        for i, window in enumerate(windows):
            if counts[window] > 1:
                removed_mask[i : i + window_size] = True
        run_count = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        results.append(
            (run_count, np.frombuffer(data, np.uint8)[~removed_mask].tobytes())
        )
    return results


@settings(deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        SHORT_BYTES_STRATEGY | strategies.binary(max_size=40), min_size=1, max_size=6
    )
)
def test_suffix_array_matches_naive_sort(texts):
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        offset + start
        for text, offset in zip(texts, offsets, strict=False)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        sort_suffixes(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_removes_repeats_with_skewed_buckets_and_edge_cases(spark):
    rng, passage = Random(5), random_text(1, 30)
    excerpts = [passage[rng.randrange(30) : rng.randrange(60, 170)] for _ in range(60)]
    texts = [
        random_text(10 + n, 9) + excerpt + random_text(n, 9)
        for n, excerpt in enumerate(excerpts)
    ]
    texts += ["".join(rng.choices(["ab" * 12, "a" * 25, "é"], k=12)) for _ in range(30)]
    texts += [
        "z" * 39,
        "y" * 40,
        "x" * 41,
        "w" * 25,
        "w" * 25,
        "v" * 20 + "u" * 20,
        "u" * 20,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    results = without_repeats([text for _, text in rows], 40)
    cleaned_df = remove_repeats(documents(spark, rows), min_bytes=40, bucket_segments=2)
    assert_rows(
        cleaned_df.selectExpr("doc_id", "text", "size(repeats)", "kept", "document"),
        [(*row, *result, "mine") for row, result in zip(rows, results, strict=True)],
    )


def test_handles_empty_input(spark):
    assert_rows(remove_repeats(documents(spark, [])), [])


def test_repeat_removal_report_on_supplied_documents(spark):
    folder = data_folder("sf0.001")
    docs = read_records(folder, "documents")
    results = without_repeats([doc["text"] for doc in docs], 200)
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(remaining),
            run_count,
            sha256(remaining).hexdigest(),
        )
        for doc, (run_count, remaining) in zip(docs, results, strict=True)
        for size in [len(doc["text"].encode())]
    ]
    assert_rows(jobs.repeated_string_removal(spark, folder), expected)
