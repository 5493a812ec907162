"""Point-in-time state of the file store, reconstructed from the request log.

Files are reduced to their digest or size during the scan, so their contents are never shuffled.
All functions take the output of `accepted_uploads` and deduplicate redelivered requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    unhex,
)

from tallyhouse.files.store import (
    REQUEST_ORDER,
    content_digest,
    content_size,
    download_status,
)
from tallyhouse.functions.filenames import sanitize_filename
from tallyhouse.operators.sets import union_rows
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.slices import RunningAggregate, slice_groups


def replay_downloads(uploads: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the `upload_id` and `sha256` of the version served for each download, if any."""
    version = struct(
        col("request_id").alias("upload_id"), content_digest().alias("sha256")
    )
    requests = union_rows(
        uploads.select(
            col("stored_name").alias("clean_name"),
            *REQUEST_ORDER,
            version.alias("version"),
        ),
        downloads.select(
            sanitize_filename("file_name").alias("clean_name"), *REQUEST_ORDER
        ),
    )
    served_versions = (
        slice_groups(
            materialize(requests.distinct(), "requests"), "clean_name", REQUEST_ORDER
        )
        .running(served=RunningAggregate("last", col("version")))
        .result()
        .filter(col("version").isNull())
        .select("request_id", "clean_name", "served.*")
    )
    status = download_status().alias("status")
    return served_versions.select(
        "request_id", "clean_name", status, "upload_id", "sha256"
    )


def replay_listings(uploads: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the store's `file_count` and `total_bytes` as of each listing request."""
    sizes = uploads.select("stored_name", *REQUEST_ORDER, content_size().alias("size"))
    deltas = _with_previous_value(sizes, "size").select(
        *REQUEST_ORDER,
        col("previous").isNull().cast("int").alias("new_files"),
        (col("size") - coalesce("previous", lit(0))).alias("new_bytes"),
    )
    timeline = union_rows(deltas, listings.select(REQUEST_ORDER).distinct())
    running_totals = slice_groups(
        materialize(timeline, "timeline"), [], REQUEST_ORDER
    ).running(
        file_count=RunningAggregate("sum", col("new_files")),
        total_bytes=RunningAggregate("sum", col("new_bytes")),
    )
    listing_totals = running_totals.result().filter(col("new_files").isNull())
    return listing_totals.select("request_id", "file_count", "total_bytes")


def audit_overwrites(uploads: DataFrame) -> DataFrame:
    """Count the uploads, distinct raw names and distinct contents of each overwritten file.

    `change_count` counts uploads whose content differs from the previous version.
    """
    versions = uploads.select(
        "stored_name",
        *REQUEST_ORDER,
        "file_name",
        unhex(content_digest()).alias("digest"),
    )
    upload_stats = (
        _with_previous_value(versions, "digest")
        .groupBy("stored_name")
        .agg(
            count("*").alias("upload_count"),
            count_distinct("file_name").alias("raw_name_count"),
            count_distinct("digest").alias("content_count"),
            count_if(col("digest") != col("previous")).alias("change_count"),
        )
    )
    return upload_stats.filter(col("upload_count") > 1)


def _with_previous_value(uploads: DataFrame, value_col: str) -> DataFrame:
    """Deduplicate uploads and add `previous`, the `value_col` of the file's preceding upload."""
    by_name = slice_groups(
        materialize(uploads.distinct(), "uploads"), "stored_name", REQUEST_ORDER
    )
    return by_name.running(
        previous=RunningAggregate("last", col(value_col), "before")
    ).result()
