"""Test the toxicity and quality models on held-out texts. The insults and spam are synthetic."""

from random import Random

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.quality import filter_by_quality, quality_scores, train_quality
from tallyhouse.llm.toxicity import toxicity_score, train_toxicity
from tallyhouse.llm.training import sample_examples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_extra_columns,
)
from tests.support import assert_rows, data_folder, frame, read_records, collect_rows

VOCABULARY = random_text(0, 300).split()


def make_sentence(seed: int, *injected_words: str) -> str:
    rng = Random(seed)
    words = [*rng.choices(VOCABULARY, k=40 - len(injected_words)), *injected_words]
    return " ".join(rng.sample(words, len(words)))


def make_graded_text(seed: int, grade: int) -> str:
    """Generate text with more uppercase spam words for lower grades."""
    return make_sentence(seed, *["BUY!!"] * 10 * (3 - grade))


def test_toxicity_model_generalizes_to_unseen_misspellings(spark):
    insults = ["nincompoop", "dunderhead"]
    rows = [
        (n, make_sentence(n, *[insults[n // 4 % 2]] * 2 * (n % 4 == 0)))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (0, 1),
        (1, None),
        (None, 1),
        (900, 0),
    ]
    labels = frame(spark, labels, "doc_id bigint, toxic int")
    model = train_toxicity(documents(spark, rows + make_edge_case_rows()), labels)

    toxic = [
        (1, make_sentence(500, "nincompooop", "NINCOMPOP")),
        (2, make_sentence(501, *["dundrhead"] * 3)),
    ]
    clean = [(3, make_sentence(502)), *make_edge_case_rows()]
    scored_df = documents(spark, toxic + clean).select(
        "doc_id", toxicity_score(model, "text") >= 0.5
    )
    assert_rows(
        scored_df, [(n, True) for n, _ in toxic] + [(n, False) for n, _ in clean]
    )


def test_quality_model_predicts_ordinal_grades(spark):
    rows = [(n, make_graded_text(n, n % 4)) for n in range(200)]
    ratings = [(n, 10 * (n % 4)) for n, _ in rows] + [
        (0, 0),
        (1, None),
        (2, 99),
        (None, 0),
    ]
    ratings = frame(spark, ratings, "doc_id bigint, grade int")
    model = train_quality(
        documents(spark, rows + make_edge_case_rows()), ratings, [0, 10, 20, 30]
    )
    assert np.all(np.diff(model.thresholds) > 0)

    held_out = [(n, make_graded_text(n, n % 4)) for n in range(1_000, 1_040)]
    docs_df = documents(spark, held_out + make_edge_case_rows())
    for n, scores in collect_rows(
        docs_df.select("doc_id", quality_scores(model, "text", min_grade=20))
    ):
        assert 0 <= scores["tail_probability"] <= 1
        if n in range(1_000, 1_040):
            assert scores["expected_grade"] == pytest.approx(10 * (n % 4), abs=4)
    filtered_df = filter_by_quality(documents(spark, held_out), model, min_grade=20)
    assert_rows(
        filtered_df,
        with_extra_columns([(n, text) for n, text in held_out if n % 4 >= 2]),
    )


def test_models_handle_empty_and_single_class_training_data(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    labels_df = frame(spark, [(1, 1, 1)], "doc_id bigint, toxic int, grade int")
    untrained_score = toxicity_score(
        train_toxicity(docs_df.limit(0), labels_df), "text"
    )
    single_class_score = toxicity_score(train_toxicity(docs_df, labels_df), "text")
    uniform_scores = quality_scores(
        train_quality(docs_df, labels_df.limit(0), range(5)), "text", 1
    )
    scores = [
        untrained_score,
        single_class_score > 0.5,
        uniform_scores["expected_grade"],
    ]
    assert_rows(docs_df.select(scores).toDF("a", "b", "c"), [(0.5, True, 2.0)] * 2)
    assert docs_df.limit(0).select(scores).count() == 0


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [(n, f"{n:010}") for n in range(100)])
    labels_df = frame(
        spark, [(n, int(n < 10)) for n in range(100)], "doc_id bigint, toxic int"
    )
    row_limited = sample_examples(
        docs_df, labels_df, "toxic", (0, 1), 40, 10**6, "doc_id", "text"
    )
    repartitioned_df = docs_df.repartition(5)
    byte_limited = sample_examples(
        repartitioned_df, labels_df, "toxic", (0, 1), 999, 400, "doc_id", "text"
    )
    assert row_limited.texts == byte_limited.texts
    assert np.bincount(row_limited.classes).tolist() == [20, 10]
    assert np.bincount(row_limited.classes, row_limited.weights) == pytest.approx(
        [0.9, 0.1]
    )


@pytest.mark.parametrize(
    ("job", "decision", "label"),
    [
        (jobs.toxicity_scores, "predicted", "toxic"),
        (jobs.quality_grades, "keep", "quality"),
    ],
)
def test_held_out_accuracy_on_supplied_documents(spark, job, decision, label):
    folder = data_folder("sf0.1")
    predictions = dict(
        collect_rows(job(spark, folder).filter("held_out").select("doc_id", decision))
    )
    labelled = [
        row for row in read_records(folder, "labels") if row["doc_id"] in predictions
    ]
    for value in (0, 1):
        is_correct = [
            predictions[row["doc_id"]] == value
            for row in labelled
            if row[label] == value
        ]
        assert np.mean(is_correct) >= 0.9
