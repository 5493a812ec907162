"""Streaming ingestion and monitoring of file uploads."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.files.store import content_size, ingest_files
from tallyhouse.files.validation import (
    ALLOWED_EXTENSIONS,
    MAX_UPLOAD_BYTES,
    validate_files,
)
from tallyhouse.functions.values import sum_or_zero
from tallyhouse.streaming.runtime import (
    deduplicate_stream,
    upsert_stream,
    process_batches,
)


def ingest_stream(
    uploads_df: DataFrame,
    store_path: str,
    rejects_path: str,
    checkpoint_path: str,
    interval: str | None = None,
    allowed_extensions: Collection[str] = ALLOWED_EXTENSIONS,
    max_bytes: int = MAX_UPLOAD_BYTES,
) -> StreamingQuery:
    """Validate each micro-batch of uploads and merge it into the file store.

    The query is stateless: the store itself ignores stale, redelivered and replayed uploads.
    """

    def ingest_batch(batch_df: DataFrame) -> None:
        ingest_files(batch_df, store_path, rejects_path, allowed_extensions, max_bytes)

    return process_batches(uploads_df, ingest_batch, checkpoint_path, interval)


def track_upload_outcomes(
    uploads_df: DataFrame,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `upload_count` and `byte_count` per `hour_start` and `status`.

    The state store keeps one ID per upload, so duplicates are dropped however late they arrive.
    """
    received_at = col("received_at")
    # Build from date and time fields because `date_trunc` would apply the session time zone.
    hour_start = make_timestamp_ntz(
        year(received_at),
        month(received_at),
        day(received_at),
        hour(received_at),
        lit(0),
        lit(0),
    )
    outcomes_df = validate_files(uploads_df).select(
        "request_id",
        hour_start.alias("hour_start"),
        "status",
        content_size().alias("size"),
    )
    keys = ["hour_start", "status"]
    hourly_totals_df = (
        deduplicate_stream(outcomes_df, "request_id")
        .groupBy(*keys)
        .agg(count("*").alias("upload_count"), sum_or_zero("size").alias("byte_count"))
    )
    return upsert_stream(hourly_totals_df, table_path, keys, checkpoint_path, interval)
