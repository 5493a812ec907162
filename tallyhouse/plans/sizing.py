"""Helpers for sizing tasks and embedding small amounts of data in a query plan as literals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, to_json
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.columns import ColumnNames, columns

ROWS_PER_TASK_SETTING = "spark.tallyhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Spark's JSON defaults would truncate timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def repartition_for_fanout(
    df: DataFrame, by: ColumnNames, at_least: int = 1
) -> DataFrame:
    """Repartition to a fixed number of partitions before a fan-out step.

    Otherwise, AQE sizes partitions by input bytes and would coalesce them into too few tasks.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        at_least, shuffle_partitions, spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *columns(by))


def ensure_min_partitions(df: DataFrame, by: ColumnNames) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    Input that already has enough partitions is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *columns(by))
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def encode_record(record: Column) -> Column:
    """Serialize a struct to JSON for `record_literals`, avoiding conversion to Python objects."""
    return to_json(record, _LOSSLESS_JSON_OPTIONS)


def record_literals(json_records: Sequence[str], record_type: StructType) -> Column:
    """Build a constant array of structs from records serialized by `encode_record`."""
    return from_json(
        lit(f"[{','.join(json_records)}]"),
        ArrayType(record_type),
        _LOSSLESS_JSON_OPTIONS,
    )
