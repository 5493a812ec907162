"""Versioned Parquet output tables that support safe overwrites and upserts.

Tables are merge-on-read: each consists of ordered layers, Parquet directories whose rows supersede
those with the same key in older layers. A merge writes only the changed rows, as a new layer. When
the layer count exceeds `MAX_LAYERS`, the writer compacts the small, recent layers into one, which
bounds read amplification. Each version records the table's schema, merge keys and layers.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, substring_index
from pyspark.sql.types import StructType

from tallyhouse.columns import ColumnNames, as_list, columns
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.sizing import fits_broadcast
from tallyhouse.sources.storage import StoragePath
from tallyhouse.sources.versions import (
    Version,
    new_staging_path,
    get_latest_version,
    publish_folder,
)

MAX_LAYERS = 8

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def table_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a table has been committed at `location`."""
    return get_latest_version(spark, location) is not None


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the table's latest snapshot. Later writes don't affect the returned DataFrame."""
    version = get_latest_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no table has been written at {location}")
    return _read_version(spark, version)


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the table with `df` and return a DataFrame that reads the new version."""
    layer_path = new_staging_path(df.sparkSession, location)
    df.write.parquet(layer_path)
    return _read_version(df.sparkSession, _publish_layer(df, layer_path))


def write_split_tables(
    df: DataFrame,
    folder: str,
    destination: Column,
    table_columns: Mapping[str, ColumnNames],
) -> list[DataFrame]:
    """Route rows to multiple tables under `folder` in a single pass and return those tables.

    `destination` gives each row's table name, and `table_columns` maps each table to its columns.
    Each task keeps one file open per table, so use this only for a small number of tables.
    """
    spark = df.sparkSession
    parent_dir = StoragePath(df.sparkSession, folder)
    staging_dir = parent_dir.child(f"_staging-{uuid.uuid4().hex}")
    staging_dir.create_temporary_folder()
    routed_df = df.withColumn("_table", destination)
    with _use_concurrent_writers(spark, len(table_columns)):
        routed_df.write.parquet(staging_dir.uri, "append", partitionBy="_table")
    written_tables = {
        name.removeprefix("_table=")
        for name in staging_dir.names_descending("_table=*")
    }
    if unknown_tables := written_tables - table_columns.keys():
        raise ValueError(
            f"rows were sent to {sorted(unknown_tables)}, not one of {list(table_columns)}"
        )

    def publish_table(name: str) -> DataFrame:
        partition_dir = staging_dir.child(f"_table={name}")
        layer_path = new_staging_path(spark, parent_dir.child(name).uri)
        partition_dir.create_folder()
        partition_dir.move_to(StoragePath(spark, layer_path))
        return _read_version(
            spark, _publish_layer(df.select(columns(table_columns[name])), layer_path)
        )

    return [publish_table(name) for name in table_columns]


def merge_into(changes: DataFrame, location: str, keys: ColumnNames) -> None:
    """Upsert rows by key, creating the table if it doesn't exist.

    `changes` must have one row per key and match the table's schema and merge keys. The merge is
    idempotent, so replaying a streaming micro-batch is safe. Merging an empty DataFrame into an
    existing table does not create a new version.
    """
    spark, keys = changes.sparkSession, as_list(keys)
    if current_version := get_latest_version(spark, location):
        target_schema = _get_schema(current_version).simpleString()
        source_schema = changes.schema.simpleString()
        if source_schema != target_schema:
            raise ValueError(
                f"cannot merge {source_schema} into {location}, which holds {target_schema}"
            )
        if current_version.properties["keys"] not in ([], keys):
            raise ValueError(
                f"{location} is merged by {current_version.properties['keys']}, not {keys}"
            )
    layer_path = new_staging_path(spark, location)
    changes.write.parquet(layer_path)
    if (
        current_version
        and spark.read.schema(changes.schema).parquet(layer_path).isEmpty()
    ):
        StoragePath(spark, layer_path).remove_own_folder()
        return
    new_version = _publish_layer(
        changes,
        layer_path,
        keys,
        _get_layer_paths(current_version) if current_version else [],
    )
    if len(_get_layer_paths(new_version)) > MAX_LAYERS:
        _compact_top_layers(spark, location, new_version)


def compact_table(spark: SparkSession, location: str) -> DataFrame:
    """Compact all layers into one, so that reads no longer depend on older versions."""
    return write_table(read_table(spark, location), location)


@contextmanager
def _use_concurrent_writers(spark: SparkSession, folder_count: int) -> Iterator[None]:
    """Temporarily enable concurrent output writers, unless the session already configures them.

    By default, a task buffers and sorts all its rows to write one partition directory at a time.
    """
    if spark.conf.get(_MAX_WRITERS_SETTING, None) is not None:
        yield
        return
    # Add one because Spark falls back to sorting as soon as the open file count reaches the limit.
    spark.conf.set(_MAX_WRITERS_SETTING, str(folder_count + 1))
    try:
        yield
    finally:
        spark.conf.unset(_MAX_WRITERS_SETTING)


def _compact_top_layers(spark: SparkSession, location: str, version: Version) -> None:
    """Compact the newest layers into one.

    Starts with the two newest layers and includes each older one as long as it has at most twice
    as many rows as those selected so far.
    """
    layer_paths = _get_layer_paths(version)
    reader = spark.read.schema(_get_schema(version))
    start_layer = len(layer_paths) - 2
    total_rows = reader.parquet(*layer_paths[-2:]).count()
    while (
        start_layer
        and (row_count := reader.parquet(layer_paths[start_layer - 1]).count())
        <= 2 * total_rows
    ):
        start_layer = start_layer - 1
        total_rows = total_rows + row_count
    compacted_df = _read_version(spark, version, start_layer)
    layer_path = new_staging_path(spark, location)
    compacted_df.hint("rebalance").write.parquet(layer_path)
    _publish_layer(
        compacted_df, layer_path, version.properties["keys"], layer_paths[:start_layer]
    )


def _publish_layer(
    df: DataFrame,
    layer_path: str,
    keys: Sequence[str] = (),
    older_layer_paths: Sequence[str] = (),
) -> Version:
    older_layer_names = [path.rpartition("/")[2] for path in older_layer_paths]
    properties = {
        "schema": df.schema.jsonValue(),
        "keys": keys,
        "builds_on": older_layer_names,
    }
    return publish_folder(df.sparkSession, layer_path, **properties)


def _get_schema(version: Version) -> StructType:
    return StructType.fromJson(version.properties["schema"])


def _get_layer_paths(version: Version) -> list[str]:
    location = version.path.rpartition("/")[0]
    return [
        *(f"{location}/{name}" for name in version.properties["builds_on"]),
        version.path,
    ]


def _read_version(
    spark: SparkSession, version: Version, start_layer: int = 0
) -> DataFrame:
    """Read the layers from `start_layer` onward, dropping rows superseded by a newer layer.

    No shuffle is needed as long as the keys in the delta layers are small enough to broadcast.
    """
    base_path, *delta_paths = _get_layer_paths(version)[start_layer:]
    reader = spark.read.schema(_get_schema(version))
    if not delta_paths:
        return reader.parquet(base_path)

    merge_key = struct(*columns(version.properties["keys"]))
    # Version directory names sort in commit order, and keys are unique within each directory.
    layer_name = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    changed_keys_df = reader.parquet(*delta_paths).select(
        merge_key.alias("_changed"), layer_name.alias("_changed_in")
    )
    if not fits_broadcast(changed_keys_df):
        # Spark estimates the keys' size from full rows. Materialize them for accurate statistics.
        changed_keys_df = materialize(changed_keys_df, "changed-keys")
    is_superseded = (merge_key == col("_changed")) & (
        col("_layer") < col("_changed_in")
    )
    all_rows_df = reader.parquet(base_path, *delta_paths).withColumn(
        "_layer", layer_name
    )
    return all_rows_df.join(changed_keys_df, is_superseded, "left_anti").drop("_layer")
