"""A file format for token ids, compressed in patched frame-of-reference (PFOR) blocks.

Each block of 128 ids stores their deltas from the block minimum, bit-packed at a width that fits
90% of them. The high bits of the remaining deltas are patched in from an exception list (Zukowski
et al., "Super-Scalar RAM-CPU Cache Compression", 2006). All numbers are little-endian:

    blocks      per block: 16 * width bytes of packed deltas, least significant bit first,
                then per exception its position (1 byte) and its high bits (patch_bytes)
    index       per block: a BLOCK_ENTRY, which holds its byte offset
    documents   per document: a DOCUMENT_ENTRY
    footer      one FOOTER
"""

from typing import BinaryIO

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, row_indices, concat_ranges

BLOCK_IDS = 128
WIDTH_PERCENTILE = 90
MAGIC = b"PFORIDS1"

BLOCK_ENTRY = np.dtype(
    [
        ("at", "<u4"),
        ("base", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("patch_bytes", "u1"),
    ]
)
DOCUMENT_ENTRY = np.dtype([("id", "<i8"), ("has_id", "?"), ("length", "<u4")])
FOOTER = np.dtype(
    [("index_at", "<u8"), ("blocks", "<u8"), ("documents", "<u8"), ("magic", "S8")]
)

_IDS_PER_BATCH = 512 * BLOCK_IDS


class TokenFileWriter:
    """Appends documents to a stream, buffering only the index and one partial block in memory."""

    def __init__(self, stream: BinaryIO) -> None:
        self.id_count = 0
        self._stream, self._size = stream, 0
        self._open_block = np.empty(0, np.uint32)
        self._index = [np.empty(0, BLOCK_ENTRY)]
        self._documents = [np.empty(0, DOCUMENT_ENTRY)]

    def append(self, documents: np.ndarray, token_ids: np.ndarray) -> None:
        """Append `DOCUMENT_ENTRY` records and the token ids of those documents."""
        self._documents.append(documents)
        self.id_count += len(token_ids)
        for start in range(0, len(token_ids), _IDS_PER_BATCH):
            pending = np.concatenate(
                [self._open_block, token_ids[start : start + _IDS_PER_BATCH]]
            )
            full_blocks, self._open_block = np.split(
                pending, [len(pending) - len(pending) % BLOCK_IDS]
            )
            self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Flush the final block, padded with its last id, then the index, documents and footer."""
        padding = self._open_block[-1:].repeat(-len(self._open_block) % BLOCK_IDS)
        self._write_blocks(np.concatenate([self._open_block, padding]))
        index = np.concatenate(self._index)
        documents = np.concatenate(self._documents)
        footer = np.array((self._size, len(index), len(documents), MAGIC), FOOTER)
        for section in (index, documents, footer):
            self._stream.write(section.tobytes())

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        payload, index = encode_blocks(token_ids.reshape(-1, BLOCK_IDS))
        if self._size + len(payload) >= 1 << 32:
            raise ValueError("a token file holds at most 4 GiB of blocks")
        index["at"] += self._size
        self._stream.write(payload.tobytes())
        self._index.append(index)
        self._size += len(payload)


class TokenFileReader:
    """Random-access reader for a token file; `documents` holds its `DOCUMENT_ENTRY` records."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        stream.seek(-FOOTER.itemsize, 2)
        index_offset, num_blocks, num_documents, magic = self._read(FOOTER, 1)[0].item()
        if magic != MAGIC:
            raise ValueError("not a token file, or an unfinished one")
        stream.seek(index_offset)
        self.index = self._read(BLOCK_ENTRY, num_blocks)
        self.documents = self._read(DOCUMENT_ENTRY, num_documents)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions [start, end), reading only the blocks needed."""
        index = self.index[start // BLOCK_IDS : -(-end // BLOCK_IDS)]
        if len(index):
            self._stream.seek(int(index["at"][0]))
        payload = self._read(np.dtype("u1"), int(_compute_block_layout(index)[0][-1]))
        return decode_blocks(payload, index).reshape(-1)[start % BLOCK_IDS :][
            : end - start
        ]

    def _read(self, dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(self._stream.read(dtype.itemsize * count), dtype, count)


def encode_blocks(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a matrix of uint32 ids, one block per row, into payload bytes and index entries."""
    index = np.zeros(len(blocks), BLOCK_ENTRY)
    sorted_ids = np.sort(blocks, axis=1)
    index["base"] = base = sorted_ids[:, 0]
    percentile_ids = sorted_ids[:, BLOCK_IDS * WIDTH_PERCENTILE // 100]
    index["width"] = widths = _bit_length(percentile_ids - base)
    index["patch_bytes"] = (_bit_length(sorted_ids[:, -1] - base) - widths + 7) // 8
    deltas = (blocks - base[:, None]).astype("<u4")
    high_bits = (deltas >> index["width"][:, None]).reshape(-1)
    exception_indices = np.flatnonzero(high_bits > 0)
    index["exceptions"] = np.bincount(
        exception_indices // BLOCK_IDS, minlength=len(blocks)
    )

    block_offsets, exception_offsets, patch_sizes = _compute_block_layout(index)
    index["at"] = block_offsets[:-1]
    payload = np.empty(block_offsets[-1], np.uint8)
    for width, rows, byte_offsets in _group_blocks_by_width(index, block_offsets):
        bits = np.unpackbits(deltas[rows].view(np.uint8), bitorder="little").reshape(
            -1, 32
        )
        payload[byte_offsets] = np.packbits(bits[:, :width], bitorder="little")
    payload[exception_offsets] = exception_indices % BLOCK_IDS
    patches = high_bits[exception_indices].astype("<u4").view(np.uint8)
    patch_byte_indices = concat_ranges(
        4 * np.arange(len(exception_indices)), patch_sizes
    )
    payload[concat_ranges(exception_offsets + 1, patch_sizes)] = patches[
        patch_byte_indices
    ]
    return payload, index


def decode_blocks(payload: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Decode the payload of consecutive index entries into a matrix of ids, one block per row."""
    block_offsets, exception_offsets, patch_sizes = _compute_block_layout(index)
    blocks = np.zeros((len(index), BLOCK_IDS), "<u4")
    for width, rows, byte_offsets in _group_blocks_by_width(index, block_offsets):
        bits = np.zeros((len(rows) * BLOCK_IDS, 32), np.uint8)
        bits[:, :width] = np.unpackbits(
            payload[byte_offsets], bitorder="little"
        ).reshape(-1, width)
        blocks[rows] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_IDS)
        )
    patches = np.zeros(len(exception_offsets), "<u4")
    patch_byte_indices = concat_ranges(4 * np.arange(len(patches)), patch_sizes)
    patches.view(np.uint8)[patch_byte_indices] = payload[
        concat_ranges(exception_offsets + 1, patch_sizes)
    ]
    rows = row_indices(index["exceptions"])
    blocks[rows, payload[exception_offsets]] |= patches << index["width"][rows]
    return blocks + index["base"][:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _compute_block_layout(
    index: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offsets of the blocks, and the offset and patch size of each exception."""
    exception_counts = index["exceptions"].astype(np.int64)
    patch_bytes = index["patch_bytes"].astype(int)
    packed_sizes = index["width"].astype(np.int64) * (BLOCK_IDS // 8)
    block_offsets = lengths_to_offsets(
        packed_sizes + exception_counts * (1 + patch_bytes)
    )
    patch_sizes = patch_bytes.repeat(exception_counts)
    list_offsets = (block_offsets[:-1] + packed_sizes).repeat(exception_counts)
    return (
        block_offsets,
        list_offsets + concat_ranges(0, exception_counts) * (1 + patch_sizes),
        patch_sizes,
    )


def _group_blocks_by_width(
    index: np.ndarray, block_offsets: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return each nonzero bit width with its block rows and the offsets of their packed bytes."""
    groups = []
    for width in np.setdiff1d(index["width"], 0).tolist():
        rows = np.flatnonzero(index["width"] == width)
        byte_offsets = block_offsets[rows, None] + np.arange(width * BLOCK_IDS // 8)
        groups.append((width, rows, byte_offsets.reshape(-1)))
    return groups
