"""Read and write token files that a training job can load directly; see `pfor` for the format.

A folder contains the token files, which form one token stream in filename order, and a Parquet
`manifest` that lists them. Executors access the files directly, so the folder must be on HDFS,
an object store or a shared mount. The manifest is written last: a folder without one is
incomplete, and orphaned files from failed tasks are not listed in it.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tallyhouse.columns import to_column
from tallyhouse.llm.arrays import to_binary_array, lengths_to_offsets, portions
from tallyhouse.llm.frames import sanitize_text
from tallyhouse.llm.pfor import DOCUMENT_ENTRY, TokenFileReader, TokenFileWriter
from tallyhouse.llm.texts import chunk_batches
from tallyhouse.llm.tokenizing import ENCODER_CHUNK_BYTES, TextEncoder
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.sizing import repartition_for_fanout
from tallyhouse.plans.slices import RunningAggregate, slice_groups
from tallyhouse.sources.folders import resolve_arrow_location
from tallyhouse.sources.storage import StoragePath

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, n_tokens bigint, start bigint"
_IDS_PER_READ = 250_000


def write_token_files(
    docs: DataFrame,
    encoder: TextEncoder,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens_per_file: int = 1 << 27,
) -> None:
    """Write each document's token ids to a new folder, in ascending order of integer document id.

    A file rolls over after the chunk of documents that brings it to `tokens_per_file`. Null and
    empty texts produce only the end-of-text token. Duplicate rows are preserved, null document
    ids sort last, and ties are broken by a hash of the text. Empty input gives an empty manifest.
    """
    target = StoragePath(docs.sparkSession, folder)
    if target.exists():
        raise FileExistsError(target.uri)
    target.create_folder()
    filesystem, base_path = resolve_arrow_location(target)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_batches(batches, min(ENCODER_CHUNK_BYTES, tokens_per_file))
        for file_index, first_chunk in enumerate(chunks):
            file_name = f"{TaskContext.get().partitionId():07}-{file_index:07}.pfor"
            temp_path = f"{base_path}/.{uuid.uuid4().hex}.draft"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                writer = TokenFileWriter(stream)
                for chunk in chain([first_chunk], chunks):
                    writer.append(*_encode(chunk, encoder))
                    if writer.id_count >= tokens_per_file:
                        break
                writer.finish()
            filesystem.move(temp_path, f"{base_path}/{file_name}")
            yield pa.record_batch({"file": [file_name], "n_tokens": [writer.id_count]})

    # Salt with the input partition id so heavily duplicated rows can be split across partitions.
    salted_df = docs.select(
        to_column(id_col).cast("long").alias("id"),
        sanitize_text(text_col).alias("text"),
        spark_partition_id().alias("origin"),
    )
    sort_keys = [col("id").asc_nulls_last(), xxhash64("text"), col("origin")]
    sorted_df = salted_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    files_df = materialize(
        sorted_df.mapInArrow(write_partition, "file string, n_tokens bigint"),
        "token-files",
    )
    start_offset = RunningAggregate("sum", col("n_tokens"), "before")
    manifest_df = (
        slice_groups(files_df, [], "file").running(start=start_offset).result()
    )
    manifest_df.write.parquet(target.child(_MANIFEST).uri)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of token ids packed as little-endian unsigned 32-bit integers.
    """
    source = StoragePath(spark, folder)
    filesystem, base_path = resolve_arrow_location(source)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{base_path}/{entry['file']}") as stream:
                yield from _documents(TokenFileReader(stream), entry["start"])

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        source.child(_MANIFEST).uri
    )
    files_df = repartition_for_fanout(manifest_df, "file", at_least=manifest_df.count())
    return files_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _encode(
    chunk: pa.RecordBatch, encoder: TextEncoder
) -> tuple[np.ndarray, np.ndarray]:
    token_ids, offsets = encoder.encode(chunk["text"])
    documents = np.empty(chunk.num_rows, DOCUMENT_ENTRY)
    documents["id"] = chunk["id"].fill_null(0).to_numpy()
    documents["has_id"] = chunk["id"].is_valid().to_numpy(zero_copy_only=False)
    documents["length"] = np.diff(offsets)
    return documents, token_ids


def _documents(reader: TokenFileReader, file_start: int) -> Iterator[pa.RecordBatch]:
    lengths = reader.documents["length"].astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    for row_slice in portions(lengths, _IDS_PER_READ):
        documents = reader.documents[row_slice]
        batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(documents["id"].copy(), mask=~documents["has_id"]),
                "start": file_start + batch_offsets[:-1],
                "n_tokens": lengths[row_slice],
                "ids": to_binary_array(
                    reader.ids(batch_offsets[0], batch_offsets[-1]),
                    batch_offsets - batch_offsets[0],
                ),
            }
        )
