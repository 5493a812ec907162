"""Read and write tab-, pipe- or comma-delimited files with a header row and RFC 4180 quoting.

Empty fields are read as null. All other strings, including `NA`, are preserved; `null_markers`
apply only to non-string columns. Line endings (LF or CRLF) are detected per file from the header
row. If no value contains a line break, pass `multiline=False` so that Spark can split large files
across tasks.
"""

import re
from collections import defaultdict
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    octet_length,
    raise_error,
    replace,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from tallyhouse.columns import to_column, value_of
from tallyhouse.functions.values import map_values
from tallyhouse.sources.storage import StoragePath

# Multiline files are not splittable, so cap the rows per exported file to keep reads parallel.
ROWS_PER_FILE = 1_000_000

_QUOTING_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_HEADER_BYTES = 64 * 1024
_MAX_CONCURRENT_HEADER_READS = 16

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = (
    r"(?i)\A[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)(e[+-]?[0-9]+)?|inf|infinity)\z"
)
_BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"
# First letters of the literals matched above: inf, infinity, true and false.
_INF_AND_BOOLEAN_PREFIXES = list("iItTfF")
# Any integer of up to this many characters fits in 64 bits.
_SAFE_INTEGER_LENGTH = 18

# Each value sets one type flag; the bitwise OR of the flags determines the column's type.
_IS_INTEGER = 1
_IS_NUMBER = 2
_IS_BOOLEAN = 4
_IS_TEXT = 8
_TYPE_BY_BITMASK = {
    _IS_INTEGER: "bigint",
    _IS_NUMBER: "double",
    _IS_INTEGER | _IS_NUMBER: "double",
    _IS_BOOLEAN: "boolean",
}


def default_column_name(position: int) -> str:
    """Return the default name for a column with a blank header."""
    return f"Unnamed: {position}"


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a DataFrame to a new directory of delimited files with header rows.

    Nulls, NaNs and empty strings are written as empty fields. Columns named by
    `default_column_name` are written with a blank header.
    """
    output_cols = [
        value_of(df, name).alias(_format_header(name, position))
        for position, name in enumerate(df.columns)
    ]
    df.select(*output_cols).write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path,
        sep=sep,
        header=True,
        **_QUOTING_OPTIONS,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | str | None = None,
    multiline: bool = True,
    null_markers: Collection[str] = (),
) -> DataFrame:
    """Read delimited text with a header row from a file or directory.

    If a schema is given, headers must match it and a value of the wrong type fails the read.
    Otherwise, a full scan infers each column's type as bigint, double, boolean or string.
    """
    if schema is None:
        raw_df = read_as_text(spark, path, sep, multiline)
        cleaned_df = raw_df.select(
            [
                _nullify_markers(name, null_markers).alias(name)
                for name in raw_df.columns
            ]
        )
        column_types = (
            infer_column_types(cleaned_df)
            .select("column_name", "data_type")
            .take(len(raw_df.columns))
        )
        return raw_df.select(
            [
                _try_cast_column(name, dtype, null_markers).alias(name)
                for name, dtype in column_types
            ]
        )
    column_types = _parse_column_types(schema)
    if not null_markers:
        parsed_df = _read_with_schema(
            spark, path, sep, multiline, column_types, "FAILFAST"
        )
        return parsed_df.drop("_malformed", "_file")
    raw_df = _read_with_schema(
        spark, path, sep, multiline, dict.fromkeys(column_types, "string"), "FAILFAST"
    )

    def cast_or_raise(name: str, dtype: str) -> Column:
        bad_value = _bad_value(name, dtype, null_markers)
        error_message = concat("_file", lit(f": {name} is no {dtype}: "), bad_value)
        value = _try_cast_column(name, dtype, null_markers)
        return (
            when(bad_value.isNotNull(), raise_error(error_message))
            .otherwise(value)
            .alias(name)
        )

    return raw_df.select([cast_or_raise(*item) for item in column_types.items()])


def read_delimited_permissive(
    spark: SparkSession,
    path: str,
    sep: str,
    schema: StructType | str,
    multiline: bool = True,
    null_markers: Collection[str] = (),
) -> DataFrame:
    """Read delimited text with a header row, flagging schema violations instead of failing.

    Values that fail to cast become null, and `bad_value` holds the first such value in each row.
    `raw_line` holds the text of those rows and of rows with too few or too many fields. Both
    columns are null for valid rows.
    """
    column_types = _parse_column_types(schema)
    raw_df = _read_with_schema(
        spark, path, sep, multiline, dict.fromkeys(column_types, "string"), "PERMISSIVE"
    )
    bad_value = coalesce(
        *[_bad_value(*item, null_markers) for item in column_types.items()]
    )
    reconstructed_line = concat_ws(
        sep, *[_format_csv_field(to_column(name), sep) for name in column_types]
    )
    return raw_df.select(
        *[
            _try_cast_column(name, dtype, null_markers).alias(name)
            for name, dtype in column_types.items()
        ],
        bad_value.alias("bad_value"),
        coalesce("_malformed", when(bad_value.isNotNull(), reconstructed_line)).alias(
            "raw_line"
        ),
    )


def read_as_text(
    spark: SparkSession, path: str, sep: str = ",", multiline: bool = True
) -> DataFrame:
    """Read all columns as strings, using the header row for column names."""
    raw_df = _read(spark, path, sep=sep, multiLine=multiline, mode="FAILFAST").drop(
        "_file"
    )
    names = [
        default_column_name(i) if name == f"_c{i}" else name
        for i, name in enumerate(raw_df.columns)
    ]
    return raw_df.toDF(*names)


def infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Infer the narrowest `data_type` for each string column in a single scan.

    Each result row also has `column_no`, `column_name`, `filled_count` (non-null values) and the
    table's `row_count`.
    """
    column_stats = [
        struct(
            lit(position).alias("column_no"),
            lit(name).alias("column_name"),
            _infer_narrowest_type(to_column(name)).alias("data_type"),
            count(to_column(name)).alias("filled_count"),
            count("*").alias("row_count"),
        )
        for position, name in enumerate(raw_df.columns)
    ]
    return raw_df.agg(array(*column_stats).alias("found")).select(inline("found"))


def _read(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read the files with one scan per line ending style, adding the source path as `_file`."""
    dfs = [
        spark.read.csv(
            files, header=True, lineSep=line_ending, **_QUOTING_OPTIONS, **options
        )
        for line_ending, files in _group_files_by_line_ending(spark, path).items()
    ]
    file_path = F.col("_metadata.file_path")
    return reduce(
        DataFrame.unionByName, [df.withColumn("_file", file_path) for df in dfs]
    )


def _read_with_schema(
    spark: SparkSession,
    path: str,
    sep: str,
    multiline: bool,
    column_types: dict[str, str],
    mode: str,
) -> DataFrame:
    fields = [
        StructField(_format_header(name, position), DataType.fromDDL(dtype))
        for position, (name, dtype) in enumerate(
            {**column_types, "_malformed": "string"}.items()
        )
    ]
    return _read(
        spark,
        path,
        schema=StructType(fields),
        sep=sep,
        multiLine=multiline,
        mode=mode,
        enforceSchema=False,
        columnNameOfCorruptRecord="_malformed",
    ).toDF(*column_types, "_malformed", "_file")


def _group_files_by_line_ending(spark: SparkSession, path: str) -> dict[str, list[str]]:
    def detect_line_ending(file: str) -> str:
        header = StoragePath(spark, file).read_first_line(_HEADER_BYTES)
        return "\r\n" if header.endswith(b"\r") else "\n"

    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    groups = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        for file, line_ending in zip(
            files, pool.map(detect_line_ending, files), strict=True
        ):
            groups[line_ending].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", file))
    return groups if len(groups) > 1 else {next(iter(groups), "\n"): [path]}


def _parse_column_types(schema: StructType | str) -> dict[str, str]:
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return {field.name: field.dataType.simpleString() for field in parsed_schema}


def _nullify_markers(name: str, null_markers: Collection[str]) -> Column:
    col = to_column(name)
    return when(~col.isin(list(null_markers)), col) if null_markers else col


def _try_cast_column(name: str, dtype: str, null_markers: Collection[str]) -> Column:
    return (
        to_column(name)
        if dtype == "string"
        else _nullify_markers(name, null_markers).try_cast(dtype)
    )


def _bad_value(name: str, dtype: str, null_markers: Collection[str]) -> Column:
    return when(
        _try_cast_column(name, dtype, null_markers).isNull(),
        _nullify_markers(name, null_markers),
    )


def _format_csv_field(col: Column, sep: str) -> Column:
    quoted = concat(lit('"'), replace(col, lit('"'), lit('""')), lit('"'))
    needs_quotes = col.contains(sep) | col.rlike('["\r\n]')
    return coalesce(when(needs_quotes, quoted), col, lit(""))


def _infer_narrowest_type(col: Column) -> Column:
    # Regex matching costs more than reading the file, so rule out most text by its first character.
    # Values starting with a sign, decimal point or digit sort between "+" and ":".
    may_match = col.between("+", ":") | col.substr(1, 1).isin(_INF_AND_BOOLEAN_PREFIXES)
    fits_bigint = (octet_length(col) <= _SAFE_INTEGER_LENGTH) | col.try_cast(
        "bigint"
    ).isNotNull()
    type_flag = (
        when(~may_match, _IS_TEXT)
        .when(col.rlike(_INTEGER_PATTERN) & fits_bigint, _IS_INTEGER)
        .when(col.rlike(_NUMBER_PATTERN), _IS_NUMBER)
        .when(col.rlike(_BOOLEAN_PATTERN), _IS_BOOLEAN)
        .when(col.isNotNull(), _IS_TEXT)
    )
    return coalesce(map_values(bit_or(type_flag), _TYPE_BY_BITMASK), lit("string"))


def _format_header(name: str, position: int) -> str:
    return "" if name == default_column_name(position) else name
