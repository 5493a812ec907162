"""Split texts into segments of sliding byte windows, and find the windows that repeat."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    to_byte_buffers,
    splitmix64,
    row_indices,
    concat_ranges,
    find_runs,
)
from tallyhouse.llm.suffix_sorting import sort_suffixes

WORD_BYTES = 8

_POSITION_MASK = np.uint64((1 << 32) - 1)


class Segments(NamedTuple):
    """Byte ranges of texts, from `starts` to `ends`, in which all windows share an anchor.

    `anchors` holds the anchor hashes, and `leads` each anchor's byte offset within its segment.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    leads: np.ndarray
    anchors: np.ndarray


def count_anchor_positions(window: int) -> int:
    """Count the positions in a window where its anchor, about a third of its size, can start."""
    return window - WORD_BYTES * max(1, window // (3 * WORD_BYTES)) + 1


def split_into_segments(texts: pa.Array, window: int) -> Segments:
    """Assign every window of the texts to exactly one segment.

    A window's anchor starts at its minimum hash (the minimizer), so it depends only on the
    window's bytes: identical windows have the same anchor at the same offset.
    """
    data, offsets = to_byte_buffers(texts)
    if len(data) < window:
        return Segments(*np.empty((5, 0), np.int64))
    words = _sliding_word_view(data)
    num_positions = count_anchor_positions(window)
    minimizers = words[: len(data) - window + num_positions] * np.uint64(
        0x9E3779B97F4A7C15
    )
    minimizers &= ~_POSITION_MASK
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    covered = 1
    while step := min(covered, num_positions - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    run_starts, counts = find_runs(minimizers)
    anchor_pos = (minimizers[run_starts] & _POSITION_MASK).view(np.int64)
    rows = np.searchsorted(offsets, anchor_pos, "right") - 1
    starts = np.maximum(run_starts, offsets[rows])
    ends = np.minimum(run_starts + counts - 1 + window, offsets[rows + 1])
    rows, starts, ends, anchor_pos = (
        values[ends - starts >= window] for values in (rows, starts, ends, anchor_pos)
    )
    anchors = np.zeros(len(anchor_pos), np.uint64)
    for shift in range(0, window - num_positions + 1, WORD_BYTES):
        anchors = splitmix64(anchors ^ words[anchor_pos + shift])
    row_starts = offsets[rows]
    return Segments(
        rows,
        starts - row_starts,
        ends - row_starts,
        anchor_pos - starts,
        anchors.view(np.int64),
    )


def merge_periodic_segments(segments: Segments, window: int) -> Segments:
    """Merge adjacent segments with equal anchors, up to about twice the usual segment length.

    Without this, a text that repeats a short pattern would produce one segment per repetition.
    """
    run_starts, counts = find_runs(segments.anchors)
    is_first = np.zeros(len(segments.rows) + 1, bool)
    is_first[run_starts] = is_first[-1] = True
    is_first[find_runs(segments.rows)[0]] = True
    is_first[
        find_runs(
            (segments.starts - segments.starts[run_starts].repeat(counts)) // window
        )[0]
    ] = True
    merged = Segments(*(values[is_first[:-1]] for values in segments))
    return merged._replace(ends=segments.ends[is_first[1:]])


def repeated_spans(
    segments: pa.Array, copies: np.ndarray, bucket_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `(segment, start, end)` spans covered by windows that repeat within their bucket.

    Each bucket's segments are concatenated into one text. Identical windows are adjacent in its
    suffix array, and count as repeated if the `copies` of their segments sum to at least two.
    """
    data, offsets = to_byte_buffers(segments)
    lengths = np.diff(offsets)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], lengths - window + 1)] = True
    order = sort_suffixes(data, offsets[bucket_offsets])
    order = order[is_window_start[order]]

    words = _sliding_word_view(data)
    matches = np.arange(1, len(order))
    for shift in [*range(0, window - WORD_BYTES, WORD_BYTES), window - WORD_BYTES]:
        matches = matches[
            words[order[matches] + shift] == words[order[matches - 1] + shift]
        ]
    is_first = np.ones(len(order), bool)
    is_first[matches] = False
    group_ids = is_first.cumsum()
    segment_ids = row_indices(lengths)
    repeated = np.sort(
        order[np.bincount(group_ids, copies[segment_ids[order]])[group_ids] > 1]
    )
    rows = segment_ids[repeated]
    starts = repeated - offsets[rows]
    return merge_spans(rows, starts, starts + window)


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return them in sorted order."""
    starts = np.sort(rows << 32 | starts)
    ends = np.sort(rows << 32 | ends)
    has_gap = np.ones(len(rows) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[has_gap[:-1]]
    ends = ends[has_gap[1:]]
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def _sliding_word_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes starting at each position as a uint64."""
    return np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,))
