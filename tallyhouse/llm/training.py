"""Shared training utilities for the text classifiers: bounded sampling and optimization."""

from collections import deque
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from tallyhouse.columns import to_column
from tallyhouse.llm.arrays import find_runs
from tallyhouse.llm.frames import sanitize_text
from tallyhouse.llm.texts import chunk_slices
from tallyhouse.plans.scratch import materialize

SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


class Examples(NamedTuple):
    """Sampled texts with their class indices and sample weights.

    The `weights` sum to 1 and restore the class proportions of the full labelled dataset.
    """

    texts: pa.Array
    classes: np.ndarray
    weights: np.ndarray


class SparseRows:
    """A sparse matrix built from `(row, column, value)` entries sorted by row."""

    def __init__(self, entries: SparseEntries, shape: tuple[int, int]) -> None:
        rows, self.columns, self.values = entries
        self.starts, self.lengths = find_runs(rows)
        self.filled_rows = rows[self.starts]
        self.shape = shape

    @classmethod
    def of_texts(
        cls,
        texts: pa.Array,
        extract_features: Callable[[pa.Array], SparseEntries],
        feature_count: int,
    ) -> Self:
        """Build a matrix with one row per text by calling `extract_features` on each chunk."""
        chunk_entries = []
        for row_slice in chunk_slices(texts):
            rows, columns, values = extract_features(texts[row_slice])
            chunk_entries.append(
                ((rows + row_slice.start).astype(np.int32), columns, values)
            )
        return cls(
            tuple(map(np.concatenate, zip(*chunk_entries, strict=True))),
            (len(texts), feature_count),
        )

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        terms = vector[self.columns]
        terms *= self.values
        product = np.zeros(self.shape[0])
        product[self.filled_rows] = np.add.reduceat(terms, self.starts)
        return product

    def transposed_dot(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        terms = vector[self.filled_rows].repeat(self.lengths)
        terms *= self.values
        return np.bincount(self.columns, terms, self.shape[1])


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    classes: Sequence[int],
    max_examples: int,
    max_bytes: int,
    id_col: str,
    text_col: str,
) -> Examples:
    """Collect a stratified sample of at most `max_examples` whole texts and `max_bytes` bytes.

    Both limits are split equally among the classes. Documents are sampled by a hash of their
    id and text, so the sample doesn't depend on partitioning or row order. Labels outside
    `classes` and null ids are ignored, and rows are deduplicated.
    """
    doc_id = to_column(id_col).alias("id")
    label = to_column(label_col).cast("long")
    valid_labels_df = labels.select(doc_id, label.alias("label")).filter(
        col("label").isin(list(classes))
    )
    texts_df = docs.select(doc_id, coalesce(to_column(text_col), lit("")).alias("text"))
    texts_df = texts_df.withColumn("draw", xxhash64("id", "text"))
    sizes_df = texts_df.select("id", "draw", octet_length("text").alias("bytes"))
    labelled_df = materialize(
        sizes_df.join(valid_labels_df, "id").distinct(), "labelled"
    )

    rows_per_class = max_examples // len(classes)
    bytes_per_class = max_bytes // len(classes)
    candidates_df = labelled_df.filter(col("bytes") <= bytes_per_class).orderBy("draw")
    class_samples = [
        candidates_df.filter(col("label") == class_label).limit(rows_per_class)
        for class_label in classes
    ]
    selected_df = (
        reduce(DataFrame.union, class_samples)
        .withColumn(
            "bytes", F.sum("bytes").over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(col("bytes") <= bytes_per_class)
    )
    sampled_df = texts_df.join(broadcast(selected_df), ["id", "draw"])
    sample = (
        sampled_df.select("draw", "label", sanitize_text("text").alias("text"))
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])

    class_counts = dict(labelled_df.groupBy("label").count().collect())
    class_indices = np.searchsorted(classes, sample["label"].to_numpy())
    weights = np.array([class_counts.get(class_label, 0) for class_label in classes])[
        class_indices
    ]
    weights = weights / np.bincount(class_indices)[class_indices]
    return Examples(
        sample["text"].combine_chunks(), class_indices, weights / max(weights.sum(), 1)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `objective` returns the loss and its gradient."""
    point, (loss, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=10)
    for _ in range(max_iterations):
        direction = _newton_direction(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            step = step_size * direction
            next_loss, next_gradient = objective(point + step)
            if next_loss < loss + 1e-4 * (gradient * step).sum():
                break
        else:
            break
        gradient_delta = next_gradient - gradient
        if (curvature := (step * gradient_delta).sum()) > 0:
            history.append((step, gradient_delta, curvature))
        else:
            history.clear()
        point = point + step
        loss = next_loss
        gradient = next_gradient
    return point


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append((step * direction).sum() / curvature)
        direction -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        direction *= curvature / (gradient_delta * gradient_delta).sum()
    for (step, gradient_delta, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        direction += (alpha - (gradient_delta * direction).sum() / curvature) * step
    return direction
