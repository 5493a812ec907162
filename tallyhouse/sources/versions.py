"""Versioned outputs. An overwrite commits a new version and never deletes the previous one.

A location contains numbered version directories. A version becomes visible once the matching
commit file in `_commits` references it, so a job that fails midway leaves the previous version
readable and can safely be rerun. The latest of n commits is found with about 2 log n existence
checks and no directory listing. Each location supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallyhouse.sources.storage import StoragePath


class Version(NamedTuple):
    """A committed version's directory and the properties recorded by its writer."""

    path: str
    properties: dict


def commit_version(
    spark: SparkSession,
    location: str,
    write_fn: Callable[[str], None],
    **properties: object,
) -> Version:
    """Call `write_fn` with a staging path under `location`, then commit it as a new version."""
    staging_path = new_staging_path(spark, location)
    write_fn(staging_path)
    return publish_folder(spark, staging_path, **properties)


def new_staging_path(spark: SparkSession, location: str) -> str:
    """Return a unique path for the next version's data."""
    root = StoragePath(spark, location)
    return root.child(f"v{_count_commits(root) + 1:010d}-{uuid.uuid4().hex[:8]}").uri


def publish_folder(
    spark: SparkSession, staging_path: str, **properties: object
) -> Version:
    """Commit the data written to a path from `new_staging_path` as the latest version."""
    location, _, folder_name = staging_path.rpartition("/")
    root = StoragePath(spark, location)
    _get_commit_path(root, _count_commits(root) + 1).create_text(
        json.dumps([folder_name, properties])
    )
    return Version(staging_path, properties)


def get_latest_version(spark: SparkSession, location: str) -> Version | None:
    """Return the latest version, or None if nothing has been committed."""
    root = StoragePath(spark, location)
    if not (commit_count := _count_commits(root)):
        return None
    folder_name, properties = json.loads(
        _get_commit_path(root, commit_count).read_text()
    )
    return Version(root.child(folder_name).uri, properties)


def _get_commit_path(root: StoragePath, commit_number: int) -> StoragePath:
    return root.child(f"_commits/{commit_number:010d}.json")


def _count_commits(root: StoragePath) -> int:
    """Count commits by exponential search, relying on consecutive numbering from 1."""

    def is_missing(commit_number: int) -> bool:
        return not _get_commit_path(root, commit_number).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
