"""Executor-side helpers that convert chunks of texts to character, word and hash arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    to_byte_buffers,
    splitmix64,
    lengths_to_offsets,
    row_indices,
    portions,
    concat_ranges,
)

# Small enough for the working arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024
SPACE = ord(" ")

# Per-row overhead that caps the row count in a chunk of very short texts.
_ROW_BYTES = 256
# Unicode blocks with whitespace and punctuation: ASCII and Latin-1, General Punctuation, and CJK.
_PUNCTUATION_BLOCKS = (
    range(0x0000, 0x00C0),
    range(0x2000, 0x2070),
    range(0x3000, 0x3040),
)
_IS_SEPARATOR = np.zeros(_PUNCTUATION_BLOCKS[-1].stop + 1, bool)
_IS_SEPARATOR[
    [c for block in _PUNCTUATION_BLOCKS for c in block if not chr(c).isalnum()]
] = True

_BASE_32 = np.uint32(0x9E3779B1)
_BASE_64 = 0x9E3779B97F4A7C15


class NormalizedTexts(NamedTuple):
    """Lowercase code points, with one space between words and at both ends of each text.

    `kept` is a mask over the original texts, each padded with a space at both ends, that marks
    the characters retained in `chars`.
    """

    chars: np.ndarray
    offsets: np.ndarray
    kept: np.ndarray

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def origins(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions in `chars` back to positions in the original texts."""
        padded_positions = np.flatnonzero(self.kept)
        return padded_positions[positions] - padded_positions[self.offsets[rows]] - 1


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about `chunk_bytes` each, without splitting any text."""
    return portions(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES, chunk_bytes
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    text_col: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about `chunk_bytes` of text each."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in chunk_slices(batch[text_col], chunk_bytes)
        )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the per-text offsets."""
    decoded = str(to_byte_buffers(texts)[0].data, "utf-8")
    chars = np.frombuffer(decoded.encode("utf-32-le"), np.uint32)
    return chars, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def normalize_texts(texts: pa.Array) -> NormalizedTexts:
    """Lowercase the texts and collapse runs of whitespace and punctuation into single spaces."""
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    chars, offsets = code_points(pc.binary_join_element_wise("", lowered, "", " "))
    is_separator = _IS_SEPARATOR.take(chars, mode="clip")
    keep_mask = np.ones(len(chars), bool)
    keep_mask[1:] = ~(is_separator[1:] & is_separator[:-1])
    keep_mask[offsets[:-1]] = True
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    normalized_chars = chars - (chars - np.uint32(SPACE)) * is_separator
    return NormalizedTexts(
        normalized_chars[keep_mask], offsets - dropped_before, keep_mask
    )


def gram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Return a 32-bit hash of each n-gram of `size` symbols. The high bits are the best mixed."""
    count = max(0, len(symbols) - size + 1)
    hashes = np.full(count, size, np.uint32)
    for shift in range(size):
        hashes ^= symbols[shift : shift + count]
        hashes *= _BASE_32
    return hashes


def word_hashes(normalized: NormalizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word and the per-text offsets into those hashes."""
    chars = normalized.chars
    is_space = chars == SPACE
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1
    # Use one polynomial hash for the whole chunk, then shift each word's terms back to degree 0.
    powers = np.full(len(chars), _BASE_64, np.uint64).cumprod()
    sums = np.add.reduceat(powers * (chars - np.uint32(SPACE)), starts)
    inverse_power = np.uint64(pow(_BASE_64, -len(chars) - 1, 2**64))
    return splitmix64(sums * powers[::-1][starts] * inverse_power), np.searchsorted(
        starts, normalized.offsets
    )


def shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each `size`-word shingle. A shorter text is one shingle."""
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    starts = offsets[:-1] + size * np.arange(len(shingle_counts))
    padded_words = np.zeros(len(words) + size * (len(shingle_counts) + 1), np.uint64)
    padded_words[concat_ranges(starts, word_counts)] = words
    hashes = np.zeros(len(padded_words) - size, np.uint64)
    for shift in range(size):
        hashes *= np.uint64(_BASE_64)
        hashes += padded_words[shift : shift + len(hashes)]
    return row_indices(shingle_counts), splitmix64(
        hashes[concat_ranges(starts, shingle_counts)]
    )
