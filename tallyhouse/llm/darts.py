"""DartMinHash signatures and exact similarity for weighted sets of word shingles.

Similarity is weighted Jaccard: the sum of minimum weights divided by the sum of maximum weights.
A shingle that occurs n times in a text has weight 1 + ln n, so that a repeated line can't make two
different texts appear similar.

For each shingle, hashing generates a Poisson process of points ("darts") in the (weight, rank)
plane that is identical across texts. A dart hits a text if it falls below the shingle's weight in
that text. Each dart is assigned to one signature position, which keeps its lowest-ranked hit
(Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020). Two signatures match at a
position with probability equal to the texts' similarity, and a signature of length k requires
about k ln k darts.
"""

from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import count_per_row, splitmix64, row_indices, concat_ranges
from tallyhouse.llm.texts import (
    chunk_slices,
    normalize_texts,
    shingle_hashes,
    word_hashes,
)

_SHINGLE_BITS = 50
_COLUMN_BATCH_SIZE = 4_096
# Poisson(1) inverse CDF table: maps a uniform 16-bit value to the number of darts in a unit cell.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
_EMPTY_MINHASH = np.iinfo(np.int64).max


class WeightedSets(NamedTuple):
    """The distinct `shingles` of each text with their `counts`, sorted by `rows` and shingle."""

    rows: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


def build_weighted_sets(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Build weighted shingle sets, ignoring case and punctuation. Requires at least one text."""
    chunk_results = []
    for chunk in chunk_slices(texts):
        rows, hashes = shingle_hashes(
            *word_hashes(normalize_texts(texts[chunk])), shingle_words
        )
        rows, shingles, counts = count_per_row(
            rows, hashes >> (64 - _SHINGLE_BITS), _SHINGLE_BITS
        )
        chunk_results.append((rows + chunk.start, shingles, counts))
    rows, shingles, counts = map(np.concatenate, zip(*chunk_results, strict=True))
    weights = _weight(counts)
    return WeightedSets(
        rows, shingles, counts, weights, np.bincount(rows, weights, len(texts))
    )


def dart_minhash_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return the minimum dart rank per text and signature position; ranks also identify darts."""
    signatures = np.full((len(sets.totals), size), _EMPTY_MINHASH)
    rank_limits = size * (log(size) + 2) / np.maximum(sets.totals, 1)
    incomplete = sets.totals > 0
    while incomplete.any():
        active_mask = incomplete[sets.rows]
        rows = sets.rows[active_mask]
        shingles = sets.shingles[active_mask]
        hit_idx, ranks, bucket_hashes = _generate_darts(
            shingles, sets.weights[active_mask], rank_limits[rows]
        )
        np.minimum.at(
            signatures.reshape(-1),
            rows[hit_idx] * size + (bucket_hashes * size >> 16),
            ranks,
        )
        incomplete &= (signatures == _EMPTY_MINHASH).any(axis=1)
        rank_limits *= 2
    return signatures


def paired_similarity(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the row-wise weighted Jaccard similarity between two batches of texts."""
    left_keys, right_keys = (
        sets.rows << _SHINGLE_BITS | sets.shingles for sets in (left, right)
    )
    _, left_idx, right_idx = np.intersect1d(
        left_keys, right_keys, assume_unique=True, return_indices=True
    )
    min_weights = np.minimum(left.weights[left_idx], right.weights[right_idx])
    intersection = np.bincount(left.rows[left_idx], min_weights, len(left.totals))
    return intersection / np.maximum(left.totals + right.totals - intersection, 1)


def similarity_matrix(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the all-pairs weighted Jaccard similarity between two small batches of texts."""
    expanded = [_expand_occurrences(left), _expand_occurrences(right)]
    common_keys = np.intersect1d(
        *[keys[np.diff(keys, prepend=-1) != 0] for keys, _, _ in expanded], True
    )
    intersection = np.zeros((len(left.totals), len(right.totals)))
    for start in range(0, len(common_keys), _COLUMN_BATCH_SIZE):
        batch_keys = common_keys[start : start + _COLUMN_BATCH_SIZE]
        blocks = []
        for (keys, rows, weight_deltas), row_count in zip(
            expanded, intersection.shape, strict=True
        ):
            match_starts = np.searchsorted(keys, batch_keys)
            match_counts = np.searchsorted(keys, batch_keys, "right") - match_starts
            match_idx = concat_ranges(match_starts, match_counts)
            blocks.append(np.zeros((row_count, len(batch_keys))))
            blocks[-1][rows[match_idx], row_indices(match_counts)] = weight_deltas[
                match_idx
            ]
        intersection += blocks[0] @ np.sign(blocks[1]).T
    return intersection / np.maximum(
        left.totals[:, None] + right.totals - intersection, 1
    )


def _weight(counts: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(counts, 1)) + (counts > 0)


def _expand_occurrences(
    sets: WeightedSets,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (shingle, occurrence) hash keys with their row indices and weight increments.

    Summing the increments of the occurrences two texts share gives each shingle's minimum weight.
    """
    occurrence_idx = concat_ranges(0, sets.counts)
    keys = (
        splitmix64(
            splitmix64(sets.shingles).repeat(sets.counts)
            + occurrence_idx.view(np.uint64)
        )
        >> 1
    ).view(int)
    order = keys.argsort()
    weight_deltas = _weight(occurrence_idx + 1) - _weight(occurrence_idx)
    return keys[order], sets.rows.repeat(sets.counts)[order], weight_deltas[order]


def _generate_darts(
    shingles: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate the darts that fall below each shingle's weight and rank limit.

    Returns each dart's shingle index, its rank in units of 2^-32, and a 16-bit bucket hash that
    determines its signature position.
    """
    strip_counts = np.ceil(weights).astype(np.int64)
    shingle_idx = row_indices(strip_counts)
    weight_offsets = concat_ranges(0, strip_counts)
    strip_keys = splitmix64(shingles[shingle_idx] | weight_offsets << _SHINGLE_BITS)
    weight_bounds = (weights[shingle_idx] - weight_offsets) * 2**16
    rank_bounds = rank_limits[shingle_idx] * 2**32

    cell_counts = np.ceil(rank_limits[shingle_idx]).astype(np.int64)
    strip_idx = row_indices(cell_counts)
    rank_offsets = concat_ranges(0, cell_counts)
    cell_keys = splitmix64(strip_keys[strip_idx] + rank_offsets.view(np.uint64))

    dart_counts = _POISSON_LOOKUP.take((cell_keys >> 48).view(np.int64)).astype(
        np.int64
    )
    cell_idx = row_indices(dart_counts)
    darts = splitmix64(
        cell_keys[cell_idx] + concat_ranges(0, dart_counts).view(np.uint64)
    ).view(np.int64)
    strip_idx = strip_idx[cell_idx]
    ranks = rank_offsets[cell_idx] << 32 | darts & 0xFFFFFFFF
    hits = np.flatnonzero(
        (ranks < rank_bounds[strip_idx])
        & (darts >> 32 & 0xFFFF < weight_bounds[strip_idx])
    )
    return shingle_idx[strip_idx[hits]], ranks[hits], darts[hits] >> 48 & 0xFFFF
