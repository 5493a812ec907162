"""Toxicity scoring with a bag of subword embeddings and a linear softmax classifier.

A text is represented by the mean embedding of its words' character n-grams, including word
boundaries (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017). The
embeddings and the softmax layer are trained jointly. An unseen misspelling still shares most of
its n-grams, and therefore its embeddings, with the correctly spelled word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyhouse.columns import ColumnOrName
from tallyhouse.llm.arrays import count_per_row, row_indices
from tallyhouse.llm.frames import map_texts, sanitize_text
from tallyhouse.llm.texts import (
    SPACE,
    NormalizedTexts,
    chunk_slices,
    normalize_texts,
    gram_hashes,
)
from tallyhouse.llm.training import (
    SparseEntries,
    Examples,
    SparseRows,
    minimize,
    sample_examples,
    sigmoid,
)

GRAM_SIZES = range(3, 7)
BUCKET_BITS = 20

# Sentinel bucket for n-grams that span two words.
_NO_SUBWORD = 0
# Scale the per-text mean by this factor to keep the trained embeddings near unit length.
_AVERAGE_SCALE = 1000
# Minimum G statistic for selecting an n-gram, and the cap on occurrences counted per text.
_MIN_EVIDENCE = 20
_OCCURRENCES_PER_TEXT = 3
_TRAINING_STEPS = 80


class ToxicityModel(NamedTuple):
    """`embeddings[i]` is the vector of hash bucket `buckets[i]`; all other vectors are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 6_000,
    max_bytes: int = 16_000_000,
    max_subwords: int = 4_096,
    embedding_dim: int = 16,
    l2_penalty: float = 0.1,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in `labels`.

    Training uses a sample of at most `max_examples` whole texts and `max_bytes` bytes. Only
    n-grams that are informative about the label get an embedding, up to `max_subwords`, to avoid
    overfitting to rare words in a small sample. With no examples every text scores 0.5; with a
    single class, the model always predicts that class.
    """
    examples = sample_examples(
        docs, labels, label_col, (0, 1), max_examples, max_bytes, id_col, text_col
    )
    class_sizes = np.bincount(examples.classes, minlength=2)
    if not class_sizes.all():
        empty_parameters = (
            np.empty(0, np.int64),
            np.empty((0, embedding_dim)),
            np.zeros((embedding_dim, 2)),
        )
        return ToxicityModel(*empty_parameters, np.log1p(class_sizes))
    return _fit_model(
        examples,
        _select_informative_buckets(examples, max_subwords),
        embedding_dim,
        l2_penalty,
    )


def toxicity_score(model: ToxicityModel, text: ColumnOrName) -> Column:
    """Return the probability that a text is toxic. Null or wordless texts use only the bias."""
    # Mean pooling and the output layer are linear, so precompute each embedding's projection.
    margins = np.zeros(1 << BUCKET_BITS, np.float32)
    margins[model.buckets] = model.embeddings @ (
        model.output[:, 1] - model.output[:, 0]
    )
    bias = model.bias[1] - model.bias[0]

    def score_texts(texts: pa.Array) -> pa.Array:
        normalized = normalize_texts(texts)
        position_margins = sum(
            margins.take(buckets) for buckets in _subword_buckets(normalized)
        )
        totals = np.add.reduceat(
            position_margins.astype(np.float64), normalized.offsets[:-1]
        )
        return pa.array(sigmoid(totals * _subword_weights(normalized) + bias))

    return map_texts(sanitize_text(text), score_texts, "double")


def _subword_positions(normalized: NormalizedTexts) -> Iterator[np.ndarray]:
    """For each n-gram size, yield a mask of the positions whose n-gram has no interior space."""
    char_count = len(normalized.chars)
    is_letter = np.append(normalized.chars != SPACE, np.zeros(GRAM_SIZES[-1], bool))
    is_subword = np.ones(char_count, bool)
    for size in GRAM_SIZES:
        is_subword = is_subword & is_letter[size - 2 : size - 2 + char_count]
        yield is_subword


def _subword_buckets(normalized: NormalizedTexts) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the hash bucket of the n-gram at every position."""
    for size, is_subword in zip(
        GRAM_SIZES, _subword_positions(normalized), strict=True
    ):
        padded = np.append(normalized.chars, np.zeros(size - 1, np.uint32))
        yield (gram_hashes(padded, size) >> (32 - BUCKET_BITS)) * is_subword


def _subword_weights(normalized: NormalizedTexts) -> np.ndarray:
    """Return the weight of a single n-gram in each text's scaled mean."""
    position_counts = sum(
        is_subword.view(np.uint8) for is_subword in _subword_positions(normalized)
    )
    counts = np.add.reduceat(position_counts, normalized.offsets[:-1], dtype=np.int64)
    return _AVERAGE_SCALE / np.maximum(counts, 1)


def _select_informative_buckets(examples: Examples, limit: int) -> np.ndarray:
    """Select the hash buckets most strongly associated with the class label, using a G-test."""
    bucket_counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for row_slice in chunk_slices(examples.texts):
        normalized = normalize_texts(examples.texts[row_slice])
        rows = row_indices(np.diff(normalized.offsets))
        for buckets in _subword_buckets(normalized):
            text_indices, bucket_ids, counts = count_per_row(rows, buckets, BUCKET_BITS)
            flat_indices = (
                examples.classes[row_slice][text_indices] << BUCKET_BITS | bucket_ids
            )
            np.add.at(
                bucket_counts.reshape(-1),
                flat_indices,
                np.minimum(counts, _OCCURRENCES_PER_TEXT),
            )
    bucket_counts[:, _NO_SUBWORD] = 0
    seen_buckets = np.flatnonzero(bucket_counts.any(axis=0))
    observed = bucket_counts[:, seen_buckets] + 1e-9
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    g_statistics = 2 * (observed * np.log(observed / expected)).sum(axis=0)
    top_indices = np.argsort(-g_statistics, kind="stable")[:limit]
    return np.sort(
        seen_buckets[top_indices[g_statistics[top_indices] >= _MIN_EVIDENCE]]
    )


def _fit_model(
    examples: Examples, buckets: np.ndarray, embedding_dim: int, l2_penalty: float
) -> ToxicityModel:
    bucket_to_feature = np.full(1 << BUCKET_BITS, -1, np.int32)
    bucket_to_feature[buckets] = np.arange(len(buckets))

    def extract_features(texts: pa.Array) -> SparseEntries:
        normalized = normalize_texts(texts)
        feature_indices = np.stack(
            [
                bucket_to_feature.take(bucket_ids)
                for bucket_ids in _subword_buckets(normalized)
            ]
        )
        size_indices, positions = np.nonzero(feature_indices >= 0)
        rows = normalized.rows_at(positions)
        rows, columns, counts = count_per_row(
            rows, feature_indices[size_indices, positions], BUCKET_BITS
        )
        return rows, columns, counts * _subword_weights(normalized)[rows]

    feature_matrix = SparseRows.of_texts(examples.texts, extract_features, len(buckets))
    targets = np.eye(2)[examples.classes]
    weights = examples.weights[:, None]
    weight_decay = l2_penalty / len(targets)

    def unpack(parameters: np.ndarray) -> ToxicityModel:
        bias, output, embeddings = np.split(parameters, [2, 2 + 2 * embedding_dim])
        embeddings = embeddings.reshape(-1, embedding_dim)
        return ToxicityModel(
            buckets, embeddings, output.reshape(embedding_dim, 2), bias
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        _, embeddings, output, bias = unpack(parameters)
        logits = (
            np.column_stack(
                [feature_matrix.dot(column) for column in (embeddings @ output).T]
            )
            + bias
        )
        log_softmax = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        errors = (np.exp(log_softmax) - targets) * weights
        subword_gradients = np.column_stack(
            [feature_matrix.transposed_dot(column) for column in errors.T]
        )
        gradients = [
            errors.sum(axis=0),
            embeddings.T @ subword_gradients,
            subword_gradients @ output.T,
        ]
        loss = (
            -(log_softmax * targets * weights).sum()
            + weight_decay / 2 * (parameters**2).sum()
        )
        return loss, np.concatenate(gradients, axis=None) + weight_decay * parameters

    initial_parameters = np.zeros(2 + (2 + len(buckets)) * embedding_dim)
    unpack(initial_parameters).output[:] = np.random.default_rng(0).normal(
        0, embedding_dim**-0.5, (embedding_dim, 2)
    )
    return unpack(minimize(objective, initial_parameters, _TRAINING_STEPS))
