"""Predict quality grades with an ordinal cumulative-link regression on hashed text features.

A single weight vector maps each text to a latent score s, and ordered thresholds convert it to
P(grade >= g) = sigmoid(s - threshold[g]) (McCullagh, "Regression Models for Ordinal Data", 1980).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallyhouse.columns import ColumnOrName
from tallyhouse.llm.arrays import (
    count_per_row,
    to_byte_buffers,
    splitmix64,
    row_indices,
)
from tallyhouse.llm.frames import map_texts, sanitize_text
from tallyhouse.llm.texts import (
    normalize_texts,
    gram_hashes,
    shingle_hashes,
    word_hashes,
)
from tallyhouse.llm.training import (
    SparseEntries,
    Examples,
    SparseRows,
    minimize,
    sample_examples,
    sigmoid,
)

# Hash bits per feature family: words, character shapes, repetition and length.
FAMILY_BITS = 14
FEATURE_COUNT = 4 << FAMILY_BITS

_SHAPE_SIZE = 3
_PHRASE_WORDS = 3
_TRAINING_STEPS = 60

# Map bytes to classes: lowercase (or non-ASCII), uppercase and digit. Other ASCII is unchanged.
_SHAPE_LOOKUP = np.arange(256, dtype=np.uint8)
_SHAPE_LOOKUP[ord("a") : ord("z") + 1] = _SHAPE_LOOKUP[0x80:] = ord("a")
_SHAPE_LOOKUP[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_LOOKUP[ord("0") : ord("9") + 1] = ord("0")


class QualityModel(NamedTuple):
    """Ordinal model whose ascending `thresholds[i]` separate `grades[i]` from `grades[i + 1]`."""

    grades: tuple[int, ...]
    weights: np.ndarray
    thresholds: np.ndarray


def train_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grades: Sequence[int],
    grade_col: str = "grade",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 6_000,
    max_bytes: int = 16_000_000,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit a model to the documents labeled in `ratings` with one of `grades` (higher is better).

    Trains on a sample of whole texts, capped at `max_examples` and `max_bytes`. Null and unknown
    grades are ignored, and a document with several grades counts once per grade. With no
    training examples, the model predicts all grades with equal probability.
    """
    grades = tuple(sorted(set(grades)))
    if len(grades) < 2:
        raise ValueError("a rating scale needs at least two grades")
    examples = sample_examples(
        docs, ratings, grade_col, grades, max_examples, max_bytes, id_col, text_col
    )
    num_below = np.arange(1, len(grades))
    untrained = QualityModel(
        grades, np.zeros(FEATURE_COUNT), np.log(num_below / num_below[::-1])
    )
    return (
        _fit_model(examples, untrained, penalty) if len(examples.texts) else untrained
    )


def quality_scores(model: QualityModel, text: ColumnOrName, min_grade: int) -> Column:
    """Return a struct of `expected_grade` and `tail_probability`, i.e. P(grade >= `min_grade`).

    Null and empty texts are scored by their length alone.
    """
    if min_grade not in model.grades[1:]:
        raise ValueError(f"min_grade must be one of {model.grades[1:]}")

    def score_batch(texts: pa.Array) -> pa.Array:
        latent = SparseRows(_features(texts), (len(texts), FEATURE_COUNT)).dot(
            model.weights
        )
        tail_probs = sigmoid(latent - model.thresholds[:, None])
        expected = model.grades[0] + (np.diff(model.grades)[:, None] * tail_probs).sum(
            axis=0
        )
        scores = [expected, tail_probs[model.grades.index(min_grade) - 1]]
        return pa.StructArray.from_arrays(
            scores, ["expected_grade", "tail_probability"]
        )

    return map_texts(
        sanitize_text(text),
        score_batch,
        "expected_grade double, tail_probability double",
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, where P(grade >= `min_grade`) is at least `min_probability`."""
    tail_prob = quality_scores(model, text_col, min_grade)["tail_probability"]
    return docs.filter(tail_prob >= lit(min_probability))


def _features(texts: pa.Array) -> SparseEntries:
    """Return square roots of within-family feature frequencies, so each family has unit L2 norm."""
    words, offsets = word_hashes(normalize_texts(texts))
    word_counts = np.diff(offsets)
    families = [
        (row_indices(word_counts), words >> (64 - FAMILY_BITS)),
        _shape_features(texts),
        _repetition_features(words, offsets),
        (np.arange(len(texts)), _hash_count_magnitude(word_counts)),
    ]
    entries = []
    for family, occurrences in enumerate(families):
        rows, buckets, counts = count_per_row(*occurrences, FAMILY_BITS)
        frequencies = counts / np.bincount(rows, counts)[rows]
        entries.append((rows, family << FAMILY_BITS | buckets, np.sqrt(frequencies)))
    rows, columns, values = map(np.concatenate, zip(*entries, strict=True))
    row_order = np.argsort(rows, kind="stable")
    return rows[row_order], columns[row_order], values[row_order]


def _shape_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character-class n-gram starting at each byte outside the lowercase class."""
    data, offsets = to_byte_buffers(texts)
    shapes = _SHAPE_LOOKUP[data]
    starts = np.flatnonzero(shapes != ord("a"))
    rows = row_indices(np.diff(np.searchsorted(starts, offsets)))
    in_text = starts + _SHAPE_SIZE <= offsets[rows + 1]
    return rows[in_text], gram_hashes(shapes, _SHAPE_SIZE)[starts[in_text]] >> (
        32 - FAMILY_BITS
    )


def _repetition_features(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket each word shingle by its approximate occurrence count within its text."""
    rows, shingles = shingle_hashes(words, offsets, _PHRASE_WORDS)
    rows, _, counts = count_per_row(rows, shingles >> 24, 40)
    return rows.repeat(counts), _hash_count_magnitude(np.minimum(counts, 8)).repeat(
        counts
    )


def _hash_count_magnitude(counts: np.ndarray) -> np.ndarray:
    return splitmix64(np.frexp(counts)[1]) >> (64 - FAMILY_BITS)


def _fit_model(
    examples: Examples, initial: QualityModel, penalty: float
) -> QualityModel:
    features = SparseRows.of_texts(examples.texts, _features, FEATURE_COUNT)
    classes = examples.classes
    grade_count = len(initial.grades)
    weight_decay = penalty / len(classes)

    def unpack(params: np.ndarray) -> QualityModel:
        """Build a model; thresholds are encoded as the first plus log gaps to keep them ordered."""
        weights, first, log_gaps = np.split(params, [FEATURE_COUNT, FEATURE_COUNT + 1])
        return QualityModel(
            initial.grades, weights, np.cumsum([*first, *np.exp(log_gaps)])
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        _, weights, thresholds = unpack(params)
        latent = features.dot(weights)
        edges = np.array([-np.inf, *thresholds, np.inf])
        p_at_least = sigmoid(latent - edges[classes])
        p_above = sigmoid(latent - edges[classes + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        lower_grad = examples.weights * p_at_least * (1 - p_at_least) / likelihood
        upper_grad = examples.weights * p_above * (1 - p_above) / likelihood
        threshold_grad = (
            np.bincount(classes, lower_grad, grade_count)[1:]
            - np.bincount(classes, upper_grad, grade_count)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [1, *np.diff(thresholds)]
        gradient = np.concatenate(
            [features.transposed_dot(upper_grad - lower_grad), gap_grad]
        )
        loss = -(examples.weights * np.log(likelihood)).sum()
        return (
            loss + weight_decay / 2 * (params**2).sum(),
            gradient + weight_decay * params,
        )

    packed = [
        initial.weights,
        initial.thresholds[:1],
        np.log(np.diff(initial.thresholds)),
    ]
    return unpack(minimize(objective, np.concatenate(packed), _TRAINING_STEPS))
