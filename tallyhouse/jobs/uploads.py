"""Jobs that process file store requests: uploads, downloads and listings."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.files import history
from tallyhouse.files.store import (
    REQUEST_ORDER,
    content_digest,
    describe_files,
    fetch_files,
    ingest_files,
    latest_files,
)
from tallyhouse.files.validation import (
    ALLOWED_EXTENSIONS,
    MAX_UPLOAD_BYTES,
    accepted_uploads,
    rejected_uploads,
    validate_files,
)
from tallyhouse.operators.sets import dedup_keep_last
from tallyhouse.plans.scratch import materialize, scratch_path
from tallyhouse.sources.catalog import load_input, read_input, table_path
from tallyhouse.sources.folders import list_files, write_files
from tallyhouse.sources.tables import read_table, write_table

SECOND_BATCH_START = datetime(2025, 3, 8)

# Proposed stricter upload policy: allowed extensions and maximum request size in bytes.
PROPOSED_EXTENSIONS = ("txt", "json", "csv", "pdf")
PROPOSED_MAX_BYTES = 1_000


def filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    """Filter requests to one route: `upload`, `download`, `list` or `predict`."""
    return requests.filter(col("route") == route)


def run_validation(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    allowed: Collection[str] = ALLOWED_EXTENSIONS,
    max_bytes: int = MAX_UPLOAD_BYTES,
) -> DataFrame:
    """Validate uploads, writing all results to the `verdicts` table and failures to `rejected`."""
    uploads = filter_by_route(read_input(spark, input_path, "web_requests"), "upload")
    validated = validate_files(uploads, allowed, max_bytes)
    results = validated.select(
        *REQUEST_ORDER, "file_name", "status", "clean_name"
    ).distinct()
    results = write_table(results, f"{output_path}/verdicts")
    write_table(rejected_uploads(results), f"{output_path}/rejected")
    return results


def run_ingest(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    rejects_path: str,
    allowed: Collection[str] = ALLOWED_EXTENSIONS,
    max_bytes: int = MAX_UPLOAD_BYTES,
) -> DataFrame:
    """Upsert a batch of uploads into the store and return metadata for all stored files."""
    uploads = filter_by_route(read_input(spark, input_path, "web_requests"), "upload")
    ingest_files(uploads, store_path, rejects_path, allowed, max_bytes)
    return describe_files(read_table(spark, store_path))


def run_policy_impact(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    new_allowed: Collection[str],
    new_max_bytes: int,
    old_allowed: Collection[str] = ALLOWED_EXTENSIONS,
    old_max_bytes: int = MAX_UPLOAD_BYTES,
) -> DataFrame:
    """Report which stored files an upload policy change would add, remove or replace.

    Writes the resulting store for each policy (`old` and `new`) and a `comparison` table.
    """
    uploads = filter_by_route(read_input(spark, input_path, "web_requests"), "upload")

    def build_store(
        policy_name: str, allowed: Collection[str], max_bytes: int
    ) -> DataFrame:
        latest = latest_files(validate_files(uploads, allowed, max_bytes))
        store = write_table(latest, f"{output_path}/{policy_name}")
        return store.select(
            "stored_name", col("request_id").alias(f"{policy_name}_request_id")
        )

    old_id = col("old_request_id")
    new_id = col("new_request_id")
    effect = (
        when(old_id.isNull(), "added")
        .when(new_id.isNull(), "removed")
        .when(old_id == new_id, "same")
        .otherwise("replaced")
    )
    comparison = build_store("old", old_allowed, old_max_bytes).join(
        build_store("new", new_allowed, new_max_bytes), "stored_name", "full"
    )
    return write_table(
        comparison.withColumn("effect", effect), f"{output_path}/comparison"
    )


def run_downloads(
    spark: SparkSession, input_path: str, store_path: str, output_path: str
) -> DataFrame:
    """Write each download request with its status and the bytes of the stored file."""
    downloads = filter_by_route(
        read_input(spark, input_path, "web_requests"), "download"
    )
    requests = materialize(
        downloads.select("request_id", "file_name").distinct(), "downloads"
    )
    return write_table(
        fetch_files(read_table(spark, store_path), requests), output_path
    )


def run_folder_export(spark: SparkSession, input_path: str, folder: str) -> DataFrame:
    """Export the latest accepted upload per file name to `folder` and return its listing."""
    accepted = _get_accepted_uploads(read_input(spark, input_path, "web_requests"))
    files = accepted.select("stored_name", *REQUEST_ORDER, "file_bytes")
    latest = dedup_keep_last(files, "stored_name", REQUEST_ORDER)
    write_files(latest, folder, "stored_name", "file_bytes")
    listing = materialize(list_files(spark, folder), "listing").toDF(
        "stored_name", "size_bytes"
    )
    return listing.withColumn("file_count", listing.agg(count("*")).scalar())


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and sanitized file name of each upload."""
    results = run_validation(
        spark, _log_path(data_dir), scratch_path(spark, "validation")
    )
    return results.select("request_id", "status", "clean_name")


def file_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads into a new store, keeping the latest per name; return file metadata."""
    output_path = scratch_path(spark, "ingest")
    return run_ingest(
        spark, _log_path(data_dir), f"{output_path}/store", f"{output_path}/rejected"
    )


def file_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether upserting the second week's uploads kept, inserted or replaced each file."""
    uploads = filter_by_route(_load_requests(spark, data_dir), "upload")
    in_first_batch = col("received_at") < lit(SECOND_BATCH_START.isoformat()).cast(
        "timestamp_ntz"
    )
    store_path = scratch_path(spark, "store")
    ingest_files(uploads.filter(in_first_batch), store_path)
    before = read_table(spark, store_path).select(
        "stored_name", col("request_id").alias("earlier_id")
    )
    ingest_files(uploads.filter(~in_first_batch), store_path)

    outcome = (
        when(col("earlier_id").isNull(), "inserted")
        .when(col("earlier_id") == col("request_id"), "kept")
        .otherwise("replaced")
    )
    comparison = describe_files(read_table(spark, store_path)).join(
        before, "stored_name", "left"
    )
    return comparison.select(
        "stored_name", "request_id", "sha256", outcome.alias("outcome")
    )


def upload_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the proposed upload policy would affect each stored file."""
    paths = _log_path(data_dir), scratch_path(spark, "policies")
    return run_policy_impact(spark, *paths, PROPOSED_EXTENSIONS, PROPOSED_MAX_BYTES)


def file_download_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each download request against the store after all uploads are ingested."""
    store_path = scratch_path(spark, "store")
    ingest_files(filter_by_route(_load_requests(spark, data_dir), "upload"), store_path)
    fetched = run_downloads(
        spark, _log_path(data_dir), store_path, scratch_path(spark, "downloads")
    )
    sha256 = content_digest().alias("sha256")
    return fetched.select("request_id", "clean_name", "status", "upload_id", sha256)


def file_folder_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accepted uploads to a new folder and return its listing."""
    return run_folder_export(spark, _log_path(data_dir), scratch_path(spark, "folder"))


def download_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file version that was current as of each download request."""
    requests = _load_requests(spark, data_dir)
    return history.replay_downloads(
        _get_accepted_uploads(requests), filter_by_route(requests, "download")
    )


def listing_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's file count and total bytes as of each listing request."""
    requests = _load_requests(spark, data_dir)
    return history.replay_listings(
        _get_accepted_uploads(requests), filter_by_route(requests, "list")
    )


def file_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silently overwritten files and whether their original names or contents conflicted."""
    return history.audit_overwrites(
        _get_accepted_uploads(_load_requests(spark, data_dir))
    )


def _log_path(data_dir: str) -> str:
    return table_path(data_dir, "web_requests")


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "web_requests")


def _get_accepted_uploads(requests: DataFrame) -> DataFrame:
    return accepted_uploads(validate_files(filter_by_route(requests, "upload")))
