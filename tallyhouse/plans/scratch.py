"""Materialization of intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.storage import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"tallyhouse-{uuid.uuid4().hex}"
_RUN_FOLDER_LOCK = Lock()
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WRITTEN_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE: ContextVar[list[DataFrame] | None] = ContextVar("scratch scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Only local mode falls back to a temporary directory. On a cluster, its files would be
    inaccessible to other nodes and lost with their executor.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's directory, which is deleted when the application exits."""
    run_dir = StoragePath(spark, shared_folder(spark)).child(_RUN_FOLDER)
    with _RUN_FOLDER_LOCK:
        if not run_dir.exists():
            run_dir.create_temporary_folder()
    return run_dir.child(f"{label}-{uuid.uuid4().hex[:12]}").uri


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    The result has no lineage, survives executor loss, and gives the optimiser accurate size
    statistics, column pruning and filter pushdown. Upstream shuffle files are deleted immediately.
    """
    path = scratch_path(df.sparkSession, label)
    with _enable_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN_PATHS[materialized_df] = path
    if (scope := _SCOPE.get()) is not None:
        scope.append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results. The DataFrames must not be read afterwards."""
    for df in dfs:
        StoragePath(df.sparkSession, _WRITTEN_PATHS.pop(df)).remove_own_folder()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the block's materialized DataFrames on exit, so long-running jobs don't leak storage."""
    dfs = []
    token = _SCOPE.set(dfs)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        release(*[df for df in dfs if df in _WRITTEN_PATHS])


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, unless the session already configures it.

    By default, shuffle files remain until garbage collection.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
