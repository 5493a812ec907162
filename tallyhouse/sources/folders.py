"""Write, list and read regular files on the executors.

Executors use Arrow file systems, so the directory must be on HDFS, an object store or a shared
mount. The task functions are closures with no other dependencies on this package, so they run
on workers that don't have it installed.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched, chain

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length

from tallyhouse.columns import to_column, columns
from tallyhouse.plans.scalars import single_row
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.sizing import repartition_for_fanout
from tallyhouse.sources.storage import StoragePath

MAX_NAME_BYTES = 255
_LISTING_BATCH_SIZE = 10_000
_CONTENT_BATCH_BYTES = 16 << 20
_ENTRY_SCHEMA = "path string, is_folder boolean, size_bytes bigint, modified_ns bigint"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": "string",
        "is_folder": "bool",
        "size_bytes": "int64",
        "modified_ns": "int64",
    }
)
# Reject path traversal and the prefixes reserved for hidden and metadata files.
_VALID_FILE_NAME_PATTERN = r"\A[^._/\\\x00][^/\\\x00]*\z"


def write_files(
    files_df: DataFrame, folder: str, name_col: str, content_col: str
) -> int:
    """Write one file per row, creating `folder` if needed, and return the number written.

    File names must be unique. Names that exceed the file system limit, contain a path separator
    or start with `.` or `_` are skipped. Each file is written to a temporary path and then
    renamed, so a failed or retried task never exposes a partial file.
    """
    target = StoragePath(files_df.sparkSession, folder)
    target.create_folder()
    filesystem, base_path = resolve_arrow_location(target)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, data in zip(*batch.columns, strict=True):
                temp_path = f"{base_path}/.{uuid.uuid4().hex}.draft"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(data.as_py())
                filesystem.move(temp_path, f"{base_path}/{file_name.as_py()}")
            yield pa.record_batch({"saved": [batch.num_rows]})

    has_valid_name = to_column(name_col).rlike(_VALID_FILE_NAME_PATTERN) & (
        octet_length(to_column(name_col)) <= MAX_NAME_BYTES
    )
    counts_df = (
        files_df.filter(has_valid_name)
        .select(columns([name_col, content_col]))
        .mapInArrow(write_partition, "saved bigint")
    )
    return counts_df.agg(F.sum("saved")).first()[0] or 0


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `name` and `size_bytes` of each regular file in a directory, without recursing.

    Unlike Spark's `binaryFile` source, this includes empty files. Hidden and metadata files
    (names starting with `.` or `_`) are excluded.
    """
    entries_df = _list_entries(
        single_row(spark).select(lit("").alias("path")), StoragePath(spark, path)
    )
    files_df = entries_df.filter(
        col("size_bytes").isNotNull() & ~col("path").rlike(r"\A[._]")
    )
    return files_df.select(col("path").alias("name"), "size_bytes")


def walk_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the relative `path`, `size_bytes` and `modified_ns` of every file.

    Hidden and metadata files are included. Directories at the same depth are listed in parallel.
    """
    folders_df = single_row(spark).select(lit("").alias("path"))
    listings = []
    while not folders_df.isEmpty():
        listings.append(
            materialize(_list_entries(folders_df, StoragePath(spark, path)), "listing")
        )
        folder_prefix = concat("path", lit("/")).alias("path")
        folders_df = repartition_for_fanout(
            listings[-1].filter("is_folder").select(folder_prefix), "path"
        )
    return (
        reduce(DataFrame.union, listings)
        .filter(col("size_bytes").isNotNull())
        .drop("is_folder")
    )


def read_files(files_df: DataFrame, folder: str, max_bytes: int) -> DataFrame:
    """Add each file's contents to the output of `walk_files` as `file_bytes`.

    The value is null if the file exceeds `max_bytes` or no longer exists.
    """
    filesystem, base_path = resolve_arrow_location(
        StoragePath(files_df.sparkSession, folder)
    )

    def read_file(path: str, size: int) -> bytes | None:
        if size > max_bytes:
            return None
        try:
            with filesystem.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                return stream.read(size)
        except FileNotFoundError:
            return None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, buffered_bytes, contents = 0, 0, []
            entries = zip(
                batch["path"].to_pylist(), batch["size_bytes"].to_pylist(), strict=True
            )
            for end, (path, size) in enumerate(entries, start=1):
                contents.append(read_file(path, size))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _CONTENT_BATCH_BYTES or end == batch.num_rows:
                    yield batch[start:end].append_column(
                        "file_bytes", pa.array(contents, "binary")
                    )
                    start, buffered_bytes, contents = end, 0, []

    schema = files_df.schema.toNullable().add("file_bytes", "binary")
    return repartition_for_fanout(files_df, "path").mapInArrow(read_partition, schema)


def _list_entries(folders_df: DataFrame, root: StoragePath) -> DataFrame:
    """List the direct children of each directory `path` under `root`.

    Only regular files have a size. A single directory must be listed sequentially. Remote store
    listings already include sizes. On a local mount, one task streams a directory's names, and
    the expensive stat calls are distributed across tasks.
    """
    filesystem, base_path = resolve_arrow_location(root)
    is_local = isinstance(filesystem, arrow_fs.LocalFileSystem)

    def to_entry(path: str, info: arrow_fs.FileInfo) -> tuple:
        is_folder = info.type == arrow_fs.FileType.Directory
        return path, is_folder, info.size if info.is_file else None, info.mtime_ns

    def list_local_names(folder: str) -> Iterator[tuple]:
        with os.scandir(f"{base_path}/{folder}") as entries:
            for entry in entries:
                if not (entry.is_symlink() and entry.is_dir()):
                    yield folder + entry.name, None, None, None

    def stat_path(path: str) -> Iterator[tuple]:
        yield to_entry(path, filesystem.get_file_info(f"{base_path}/{path}"))

    def list_remote_entries(folder: str) -> Iterator[tuple]:
        for info in filesystem.get_file_info(
            arrow_fs.FileSelector(f"{base_path}/{folder}")
        ):
            yield to_entry(folder + info.base_name, info)

    def flat_map_paths(
        paths_df: DataFrame, func: Callable[[str], Iterator[tuple]]
    ) -> DataFrame:
        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
            for rows in batched(
                chain.from_iterable(map(func, paths)), _LISTING_BATCH_SIZE
            ):
                yield pa.record_batch(
                    list(zip(*rows, strict=True)), schema=_ENTRY_ARROW_SCHEMA
                )

        return paths_df.mapInArrow(map_partition, _ENTRY_SCHEMA)

    if is_local:
        return flat_map_paths(
            repartition_for_fanout(
                flat_map_paths(folders_df, list_local_names), "path"
            ),
            stat_path,
        )
    return flat_map_paths(folders_df, list_remote_entries)


def resolve_arrow_location(location: StoragePath) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path that executors use to access a location."""
    if location.uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), location.uri.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", location.uri))
