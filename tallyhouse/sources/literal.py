"""Small lookup tables defined in code."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_columns(
    spark: SparkSession,
    columns: Mapping[str, Sequence],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Create a DataFrame from a mapping of column names to equal-length lists of values."""
    lengths = {name: len(values) for name, values in columns.items()}
    if len(set(lengths.values())) != 1:
        raise ValueError(
            f"expected one or more lists of equal length, got lengths {lengths}"
        )
    return spark.createDataFrame(pa.table(dict(columns)), schema)
