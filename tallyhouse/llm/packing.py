"""Pack documents into training sequences so that similar documents share a context window.

Each document's hashed bag of tokens is projected to a low-dimensional point. A Hilbert curve
preserves locality, so the documents are sorted by Hilbert index, concatenated and split into
fixed-length sequences. Only the final sequence needs padding, and the result doesn't depend on
how the input is partitioned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tallyhouse.columns import to_column
from tallyhouse.llm.arrays import (
    to_binary_array,
    count_per_row,
    splitmix64,
    row_indices,
)
from tallyhouse.llm.frames import map_texts, sanitize_text
from tallyhouse.llm.tokenizing import ENCODER_CHUNK_BYTES, TextEncoder
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.slices import RunningAggregate, slice_groups

CURVE_DIMENSIONS = 4
CURVE_BITS = 15

# Approximate size of a row holding a document's token ids, relative to an ordinary row.
_DOCUMENT_WEIGHT = 100


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    sequence_length: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece of a document in a sequence.

    Each piece has its `doc_id`, that document's `doc_tokens` and `curve_key`, its `start` in the
    document and its `length`, its `sequence_id` and `offset` in that sequence, and its token `ids`
    serialized as `encoder.id_type`. Sequence ids start at 0. Null and empty texts encode to a
    single end-of-text token. Every row is packed, including duplicates and rows with a null id,
    and other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")

    def encode(texts: pa.Array) -> pa.Array:
        token_ids, offsets = encoder.encode(texts)
        curve_keys = hilbert_keys(_project_to_grid(token_ids, offsets), CURVE_BITS)
        fields = [curve_keys, np.diff(offsets), to_binary_array(token_ids, offsets)]
        return pa.StructArray.from_arrays(fields, ["curve_key", "doc_tokens", "ids"])

    schema = "curve_key bigint, doc_tokens bigint, ids binary"
    tokens = map_texts(sanitize_text(text_col), encode, schema, ENCODER_CHUNK_BYTES)
    encoded = docs.select(to_column(id_col).alias("doc_id"), tokens.alias("tokens"))
    encoded = encoded.select("doc_id", "tokens.*").withColumn(
        "content", xxhash64("ids")
    )
    sorted_slices = slice_groups(
        materialize(encoded, "tokens"),
        [],
        ["curve_key", "doc_id", "content"],
        _DOCUMENT_WEIGHT,
    )
    with_positions = sorted_slices.running(
        position=RunningAggregate("sum", col("doc_tokens"), "before")
    ).result()
    return _split_into_pieces(with_positions, sequence_length, encoder.id_type.itemsize)


def assemble_sequences(
    pieces: DataFrame, encoder: TextEncoder, sequence_length: int, padding_id: int
) -> DataFrame:
    """Aggregate `pack_documents` output into padded `ids` and piece `offsets` per `sequence_id`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    concatenated = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(padding_id, encoder.id_type).tobytes())
    return pieces.groupBy("sequence_id").agg(
        rpad(
            concatenated, lit(sequence_length * encoder.id_type.itemsize), padding
        ).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of `points`, given `bits` bits per coordinate.

    See Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = points.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * is_bit_set
    keys = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are the Gray code of the key.
            keys = keys << 1 | (keys ^ (axis >> level)) & 1
    return keys


def _project_to_grid(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map each document to grid coordinates with a hash-based random projection.

    Documents are represented by their log-scaled, L2-normalized token counts.
    """
    rows, tokens, counts = count_per_row(row_indices(np.diff(offsets)), token_ids, 32)
    weights = 1 + np.log(counts)
    directions = splitmix64(tokens).view(np.int16).reshape(-1, CURVE_DIMENSIONS)
    projected = np.array(
        [np.bincount(rows, weights * direction) for direction in directions.T]
    )
    projected /= 2**15 * np.sqrt(np.bincount(rows, weights * weights))
    # Projections are roughly Gaussian; tanh spreads them almost uniformly over the grid.
    return ((1 + np.tanh(1.5 * projected)) / 2 * (2**CURVE_BITS - 1)).astype(np.int64)


def _split_into_pieces(
    docs: DataFrame, sequence_length: int, bytes_per_id: int
) -> DataFrame:
    doc_start = col("position")
    doc_end = col("position") + col("doc_tokens")
    sequence_ids = expr(
        f"sequence(position DIV {sequence_length}, (position + doc_tokens - 1) DIV {sequence_length})"
    )
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(doc_start, sequence_start)
    start_in_doc = piece_start - doc_start
    piece_length = least(doc_end, sequence_start + sequence_length) - piece_start
    token_ids = substring(
        "ids",
        (start_in_doc * bytes_per_id + 1).cast("int"),
        (piece_length * bytes_per_id).cast("int"),
    )
    return docs.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        "doc_tokens",
        "curve_key",
        start_in_doc.alias("start"),
        piece_length.alias("length"),
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        token_ids.alias("ids"),
    )
