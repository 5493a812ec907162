"""Test nearest-neighbour search against brute-force cosine similarity."""

from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.neighbours import CollisionIndex, IndexOptions, nearest_neighbours
from tests.support import assert_rows, data_folder, frame, read_records, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def assert_recall(actual: list[tuple], vectors: np.ndarray, query_ids: range) -> None:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -2)
    assert sorted(row[:2] for row in actual) == list(product(query_ids, range(1, 6)))
    expected = [similarities[query, neighbour] for query, _, neighbour, _ in actual]
    assert [row[3] for row in actual] == pytest.approx(expected, abs=1e-14)
    assert (
        np.mean(
            [n in np.argsort(-similarities[query])[:5] for query, _, n, _ in actual]
        )
        >= 0.9
    )


def test_recall_on_supplied_embeddings(spark):
    folder = data_folder("sf0.1")
    records = sorted(
        read_records(folder, "embeddings"), key=lambda record: record["vec_id"]
    )
    vectors = np.array([record["embedding"] for record in records])
    actual = collect_rows(jobs.embedding_neighbours(spark, folder))
    assert_recall(actual, vectors, range(0, len(vectors), 50))


def test_recall_across_multiple_tiles_with_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 16)) * rng.uniform(0.1, 10, (900, 1))
    vectors[::3] = 1 + 0.01 * vectors[::3]
    vectors_df = frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    options = IndexOptions(shard_rows=300, block_rows=50)
    actual = collect_rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, options)
    )
    assert_recall(actual, vectors, range(0, 900, 10))


def test_few_distant_vectors_reach_collision_threshold():
    unit_vectors = np.random.default_rng(2).normal(size=(3_000, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    index = CollisionIndex(unit_vectors, IndexOptions())
    candidate_mask = index.frequent(index.windows(unit_vectors[:20], np.ones(20)))
    assert candidate_mask.diagonal().all()
    assert candidate_mask.mean() < 0.05


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (8, [2e200, 0.0]), (7, [1e-200, 0.0])]
    rows += [
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = frame(
        spark, [*rows, *enumerate(invalid_vectors, start=10)], VECTOR_SCHEMA
    )
    vectors_df = vectors_df.selectExpr(
        "*", "'mine' AS id", "'mine' AS key", "'mine' AS rank"
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (3, 7, 8)"), 5
    )
    assert_rows(
        neighbours_df,
        [(0, 1, 7, 1.0), (0, 2, 8, 1.0), (0, 3, 3, -1.0), (0, 4, 3, -1.0)],
    )
    assert_rows(nearest_neighbours(vectors_df.limit(0), vectors_df, 5), [])
    assert_rows(nearest_neighbours(vectors_df, vectors_df.limit(0), 5), [])
