"""Shared column expressions for the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
)

from tallyhouse.columns import ColumnOrName, to_column
from tallyhouse.llm.texts import CHUNK_BYTES, chunk_slices

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3_500_000


def sanitize_text(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(to_column(text).cast("string"), lit("")))


def fingerprint(*values: ColumnOrName) -> Column:
    """Hash the values into a non-null, 16-byte join key.

    Hashing both id and text distinguishes documents even if their ids are duplicated or null.
    """
    parts = [coalesce(to_column(value).cast("string"), lit("")) for value in values]
    return unhex(md5(concat_ws("\x00", *parts)))


def wrap_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `id` and `text`, and nest the input in a `row` struct to avoid name collisions."""
    return docs.select(
        to_column(id_col).alias("id"),
        sanitize_text(text_col).alias("text"),
        struct("*").alias("row"),
    )


def unwrap_rows(wrapped: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Flatten the `row` struct and add `new_columns`, replacing columns of the same name."""
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(f"`{name}`", value)
    # Use a generator so the optimizer does not re-evaluate the new values for every output column.
    return wrapped.select(inline(array(row)))


def map_texts(
    text: ColumnOrName,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` as an Arrow UDF to bounded, null-free chunks, returning one value per text.

    Spark's default batches hold tens of megabytes of text, with several copies off-heap.
    This sets a smaller batch size on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                kernel(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)
            )

    # Kernels are deterministic; asNondeterministic() stops filter pushdown from running them twice.
    return arrow_udf(apply, result_type).asNondeterministic()(to_column(text))
