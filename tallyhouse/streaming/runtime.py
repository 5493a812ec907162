"""Read landing directories as streams and start checkpointed streaming queries."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyhouse.columns import ColumnNames
from tallyhouse.plans.scratch import scratch_scope
from tallyhouse.sources.catalog import SCHEMAS
from tallyhouse.sources.storage import StoragePath
from tallyhouse.sources.tables import merge_into

# Split a backlog into micro-batches of this many files, so a failure replays only one batch.
FILES_PER_BATCH = 2_000

# State that never expires outgrows the heap, so use RocksDB unless the session overrides it.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that accepts new files of any age, overriding Spark's one-week limit."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "100000d"}
    return spark.readStream.schema(schema).options(**options)


def read_landing_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land at `path`, using the declared schema for `table_name`."""
    reader = create_file_stream_reader(spark, SCHEMAS[table_name], files_per_batch)
    landing_path = StoragePath(spark, path)
    if landing_path.is_file():
        # The file source rejects a single file path but accepts a glob matching only that file.
        folder, _, file_name = landing_path.uri.rpartition("/")
        return reader.parquet(f"{folder}/{{{file_name}}}")
    return reader.parquet(landing_path.uri)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, assuming that rows with the same key are identical.

    The state store keeps every distinct key. Streaming `dropDuplicates` does no map-side
    aggregation, so each Arrow batch is deduplicated before the shuffle. This prevents a heavily
    duplicated row from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates([key])


def process_batches(
    stream_df: DataFrame,
    process_fn: Callable[[DataFrame], None],
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `process_fn`.

    The query resumes from `checkpoint_path`. The last batch is replayed after a failure, so
    `process_fn` must be idempotent. With a trigger interval such as `"1 minute"`, the query runs
    until stopped; without one, it stops after processing all available data.
    """

    def run_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            process_fn(batch_df)

    conf = stream_df.sparkSession.conf
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
    )
    missing_settings = [
        setting for setting in STATE_DEFAULTS if conf.get(setting, None) is None
    ]
    try:
        for setting in missing_settings:
            conf.set(setting, STATE_DEFAULTS[setting])
        return writer.start()
    finally:
        for setting in missing_settings:
            conf.unset(setting)


def upsert_stream(
    aggregated_df: DataFrame,
    table_path: str,
    keys: ColumnNames,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation into a table on each micro-batch.

    Batches contain cumulative totals rather than increments, so replays don't double-count.
    """
    upsert_batch = partial(merge_into, location=table_path, keys=keys)
    return process_batches(aggregated_df, upsert_batch, checkpoint_path, interval)
