"""Test near-duplicate detection against exact pairwise weighted Jaccard similarity."""

import re
from collections import Counter
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import darts, near_duplicates
from tallyhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_extra_columns,
)
from tests.support import assert_rows


def compute_shingle_weights(text: str | None) -> Counter:
    words = re.findall(r"\w+", (text or "").lower())
    starts = range(max(len(words) - 4, 1) if words else 0)
    counts = Counter(tuple(words[start : start + 5]) for start in starts)
    return Counter({shingle: 1 + log(count) for shingle, count in counts.items()})


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def expected_clusters(rows: list[tuple]) -> list[tuple]:
    weights = [compute_shingle_weights(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (rows[a][1] or "") == (rows[b][1] or "") or weighted_jaccard(
            weights[a], weights[b]
        ) >= 0.8:
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return [
        (
            doc_id,
            min({rows[member][0] for member in cluster} - {None}, default=None),
            len(cluster),
        )
        for (doc_id, _), cluster in zip(rows, clusters, strict=True)
    ]


def mutate_text(text: str, num_changes: int, rng: Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_changes):
        words[pos] = random_text(rng.getrandbits(32), 1)
    return " ".join(words)


def test_minhash_signatures_approximate_weighted_jaccard():
    phrase = random_text(1, 6) + " "
    texts = [
        phrase * 40 + random_text(2, 9),
        phrase * 3 + random_text(2, 9),
        random_text(2, 9),
        "two words",
    ]
    texts += [
        random_text(3, 20_000),
        mutate_text(random_text(3, 20_000), 900, Random(1)),
    ]
    sets = darts.build_weighted_sets(pa.array(texts), 5)
    weights = [compute_shingle_weights(text) for text in texts]
    expected = np.array([[weighted_jaccard(a, b) for b in weights] for a in weights])
    signatures = darts.dart_minhash_signatures(sets, 2_048)
    assert (signatures[:, None] == signatures).mean(axis=2) == pytest.approx(
        expected, abs=0.04
    )
    assert darts.similarity_matrix(sets, sets) == pytest.approx(expected)
    shifted = darts.build_weighted_sets(pa.array([*texts[1:], ""]), 5)
    assert darts.paired_similarity(sets, shifted) == pytest.approx(
        [*expected.diagonal(1), 0]
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", random_text(1, 300), "?", "few words", random_text(2, 5)]
    batch_signatures = darts.dart_minhash_signatures(
        darts.build_weighted_sets(pa.array(texts), 5), 64
    )
    for text, signature in zip(texts, batch_signatures, strict=True):
        single_signature = darts.dart_minhash_signatures(
            darts.build_weighted_sets(pa.array([text]), 5), 64
        )
        assert single_signature.tolist() == [signature.tolist()]


def test_clusters_match_reference_with_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_LOAD", 10 * near_duplicates._TEXT_LOAD)
    rng = Random(4)
    original = random_text(1, 150)
    boilerplate = random_text(2, 90)
    texts = [mutate_text(original, rng.randint(0, 5), rng) for _ in range(70)]
    texts += [
        f"{boilerplate} {random_text(100 + n, rng.randint(12, 40))}" for n in range(150)
    ]
    texts += [mutate_text(text, 2, rng) for text in texts[-25:]]
    source_words = random_text(3, 400).split()
    texts += [" ".join(source_words[start : start + 150]) for start in range(0, 60, 12)]
    rows = [
        *zip(rng.sample(range(800), len(texts)), texts, strict=True),
        *make_edge_case_rows(),
    ]
    assert_rows(
        cluster_near_duplicates(documents(spark, rows)), expected_clusters(rows)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    original = random_text(1, 200)
    duplicates = [
        (5, original),
        (None, original),
        (9, original.upper()),
        (3, f"{original} more"),
    ]
    expected = {*make_edge_case_rows(), duplicates[-1]} - {(901, ""), (None, None)}
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicates + make_edge_case_rows())
    )
    assert_rows(deduplicated_df, with_extra_columns(list(expected)))


def test_handles_empty_input(spark):
    assert_rows(cluster_near_duplicates(documents(spark, [])), [])
