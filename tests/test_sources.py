"""Tests for delimited text, output table and folder I/O. The malformed text is synthetic."""

import gzip
import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, when

from tallyhouse.jobs import profiles
from tallyhouse.jobs.exports import SEPARATORS, run_text_load
from tallyhouse.sources.catalog import SCHEMAS
from tallyhouse.sources.delimited import (
    infer_column_types,
    read_as_text,
    read_delimited,
    write_delimited,
)
from tallyhouse.sources.folders import list_files, write_files
from tallyhouse.sources.literal import from_columns
from tallyhouse.sources.tables import (
    MAX_LAYERS,
    compact_table,
    merge_into,
    read_table,
    write_split_tables,
    write_table,
)
from tallyhouse.sources.versions import get_latest_version
from tests.support import (
    assert_rows,
    frame,
    physical_plan,
    read_records,
    override_settings,
)

KEY_VALUE_SCHEMA = "key int, value string"
MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("sep", ["\t", "|", ","])
def test_delimited_round_trip_preserves_arbitrary_text(spark, tmp_path, sep):
    rng = Random(5)
    tokens = [*"\"'\\\t\n\r ,|#aé😀\ufeff\u2028\x85\x1a\x00", "\r\n", "NA", "null"]
    rows = [
        (row_id, *["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3)])
        for row_id in range(3_000)
    ] + [(-1, None, "x" * 2_000_000, None)]
    schema = "n bigint, a string, b string, c string"
    write_delimited(frame(spark, rows, schema), str(tmp_path / "text"), sep)
    result_df = read_delimited(spark, str(tmp_path / "text"), sep, schema)
    assert_rows(
        result_df,
        [tuple(None if value == "" else value for value in row) for row in rows],
    )


def test_types_are_inferred_from_all_fields(spark, tmp_path):
    path = tmp_path / "mixed.csv"
    path.write_text(
        ",big,mixed,flag,na,none,date,flag.or.int\n"
        "1,9223372036854775808,1,true,NA,,2025-01-01,true\n"
        "-2,1,2.5e1,FALSE,3,,2025-01-02,1\n"
    )
    df = read_delimited(spark, str(path))
    assert df.columns[0] == "Unnamed: 0"
    dtypes = [dtype for _, dtype in df.dtypes]
    assert dtypes == ["bigint", "double", "double", "boolean", *["string"] * 4]
    assert_rows(
        df.select("mixed", "flag", "na"), [(1.0, True, "NA"), (25.0, False, "3")]
    )


def test_type_inference_edge_cases(spark):
    values_by_type = {
        "bigint": ["0", "+7", "9" * 18, "0" * 30, str(2**63 - 1), str(-(2**63))],
        "double": [
            ".5",
            "9.",
            "1E3",
            "inf",
            "Infinity",
            "-INF",
            str(2**63),
            str(-(2**63) - 1),
        ],
        "boolean": ["true", "True", "false", "FALSE"],
        "string": [
            "",
            "+",
            ":",
            ",5",
            " 1",
            "1\n",
            "٣",
            "İnf",
            "NaN",
            "$1",
            "tea",
            "9:30",
            None,
        ],
    }
    values, dtypes = zip(
        *[
            (value, dtype)
            for dtype in values_by_type
            for value in values_by_type[dtype]
        ],
        strict=True,
    )
    schema = ", ".join(f"c{index} string" for index in range(len(values)))
    text_df = frame(spark, [values, values, [None] * len(values)], schema)
    expected = [
        (n, dtype, 0 if values[n] is None else 2, 3) for n, dtype in enumerate(dtypes)
    ]
    assert_rows(infer_column_types(text_df).drop("column_name"), expected)


def test_type_inference_scans_once_and_skips_regex_for_plain_text(spark, tmp_path):
    (tmp_path / "words.csv").write_text("word\nsoup\n")
    plan = physical_plan(infer_column_types(read_as_text(spark, str(tmp_path))))
    assert plan.count("FileScan") == 1
    assert " THEN " in plan.partition("RLIKE")[0]


@pytest.mark.parametrize("multiline", [True, False])
def test_line_endings_are_detected_per_file(spark, tmp_path, multiline):
    (tmp_path / "from windows.csv").write_bytes(b"key,value\r\n1,a\r\n2,b\r\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"key,value\r\n3,c\r\n"))
    (tmp_path / "unix.csv").write_bytes(b"key,value\n4,d\n")
    for schema in (KEY_VALUE_SCHEMA, None):
        df = read_delimited(spark, str(tmp_path), schema=schema, multiline=multiline)
        assert df.columns == ["key", "value"]
        assert_rows(df, [(1, "a"), (2, "b"), (3, "c"), (4, "d")])


def test_quoted_line_breaks_are_preserved_in_crlf_files(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(b'key,value\r\n1,"a\r\nb\nc\r"\r\n2,\r\n')
    assert_rows(
        read_delimited(spark, str(tmp_path), schema=KEY_VALUE_SCHEMA),
        [(1, "a\r\nb\nc\r"), (2, None)],
    )


def test_line_ending_is_detected_after_long_header(spark, tmp_path):
    name = "v" * 3_000
    (tmp_path / "wide.csv").write_bytes(f"key,{name}\r\n1,a\r\n".encode())
    df = read_delimited(spark, str(tmp_path))
    assert df.columns == ["key", name]
    assert_rows(df, [(1, "a")])


def test_null_markers_do_not_apply_to_string_columns(spark, tmp_path):
    (tmp_path / "marked.csv").write_text("key,value\nNA,NA\n2,b\n")
    for schema in (KEY_VALUE_SCHEMA, None):
        df = read_delimited(spark, str(tmp_path), schema=schema, null_markers=["NA"])
        assert_rows(df, [(None, "NA"), (2, "b")])


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    source_path = tmp_path / "untidy.csv"
    output_path = str(tmp_path / "output")
    source_path.write_text('key,value\n1,a\ntwo,"b,c"\n3,d,e\n')
    loaded_df = run_text_load(spark, str(source_path), output_path, KEY_VALUE_SCHEMA)
    expected = [
        (1, "a", "ok", None),
        (None, "b,c", "mistyped", "two"),
        (3, "d", "mistyped", None),
    ]
    assert_rows(loaded_df, expected)
    raw_lines_df = read_table(spark, f"{output_path}/quarantine").select("raw_line")
    assert_rows(raw_lines_df, [('two,"b,c"',), ("3,d,e",)])


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_bytes(b"key,value\r\n" + b"1,a\r\n" * 20_000)
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": 9_999}):
        df = read_delimited(
            spark, str(tmp_path), schema=KEY_VALUE_SCHEMA, multiline=False
        )
        assert df.rdd.getNumPartitions() >= 10
        assert_rows(df, [(1, "a")] * 20_000)


@pytest.mark.parametrize("text", ["value,key\n1,2\n", "key,value\none,a\n"])
def test_read_delimited_rejects_schema_mismatch(spark, tmp_path, text):
    path = tmp_path / "wrong.csv"
    path.write_text(text)
    with pytest.raises(Exception, match="wrong.csv"):
        read_delimited(spark, str(path), schema=KEY_VALUE_SCHEMA).collect()


def is_present(value) -> bool:
    return value is not None and not (isinstance(value, float) and math.isnan(value))


def declared_columns(table: str) -> list[list[str]]:
    return [field.split() for field in SCHEMAS[table].split(",")]


def test_schema_inference_on_exported_files(spark, data_dir):
    expected = []
    for table in SEPARATORS:
        records = read_records(data_dir, table)
        for index, (name, dtype) in enumerate(declared_columns(table)):
            non_empty_count = sum(
                is_present(r[name]) and r[name] != "" for r in records
            )
            header = "Unnamed: 0" if (table, index) == ("baby_names", 0) else name
            inferred_type = (
                {"int": "bigint"}.get(dtype, dtype) if non_empty_count else "string"
            )
            expected.append(
                (table, index, header, inferred_type, non_empty_count, len(records))
            )
    assert_rows(profiles.delimited_schema_inference(spark, data_dir), expected)


def test_table_profiles(spark, odd_folder, empty_folder):
    for folder in (odd_folder, empty_folder):
        expected = []
        for table in profiles.PROFILED_TABLES:
            records, fields = read_records(folder, table), declared_columns(table)
            for index, (name, dtype) in enumerate(fields):
                present_count = sum(is_present(record[name]) for record in records)
                expected.append(
                    (
                        table,
                        name,
                        index,
                        dtype,
                        present_count,
                        len(records),
                        len(fields),
                    )
                )
        assert_rows(profiles.table_schema_profiles(spark, folder), expected)


def test_from_columns_requires_equal_length_lists(spark):
    assert_rows(
        from_columns(spark, {"a": [1, None], "b": ["x", "y"]}), [(1, "x"), (None, "y")]
    )
    with pytest.raises(ValueError, match="equal length"):
        from_columns(spark, {"a": [1, 2], "b": ["x"]})


def test_merge_upserts_whole_rows_and_compaction_preserves_them(spark, tmp_path):
    table_path = str(tmp_path / "a table")
    batches = [
        [(1, "a"), (2, "a"), (None, "a")],
        [(2, "b"), (None, "b")],
        [(2, None), (3, "c")],
    ]
    for batch in [*batches, batches[-1]]:
        merge_into(frame(spark, batch, KEY_VALUE_SCHEMA), table_path, "key")
    expected = [(1, "a"), (2, None), (3, "c"), (None, "b")]
    assert_rows(read_table(spark, table_path), expected)

    compact_table(spark, table_path)
    assert_rows(
        pq.read_table(get_latest_version(spark, table_path).path.removeprefix("file:")),
        expected,
    )
    merge_into(frame(spark, [(4, "d")], KEY_VALUE_SCHEMA), table_path, "key")
    assert_rows(read_table(spark, table_path), [*expected, (4, "d")])


def test_repeated_merges_keep_layer_count_bounded(spark, tmp_path):
    table_path = str(tmp_path)
    expected = {key: "first" for key in range(100)}
    write_table(frame(spark, expected.items(), KEY_VALUE_SCHEMA), table_path)
    base_layer = get_latest_version(spark, table_path).path.rpartition("/")[2]
    for index in range(2 * MAX_LAYERS + 1):
        expected[97 + index % 5] = str(index)
        merge_into(
            frame(spark, [(97 + index % 5, str(index))], KEY_VALUE_SCHEMA),
            table_path,
            "key",
        )
    layers = {
        Path(file).parent.name for file in read_table(spark, table_path).inputFiles()
    }
    assert base_layer in layers
    assert len(layers) <= MAX_LAYERS
    assert_rows(read_table(spark, table_path), expected.items())

    paths_before = sorted(tmp_path.rglob("*"))
    merge_into(frame(spark, [], KEY_VALUE_SCHEMA), table_path, "key")
    assert sorted(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("broadcast_limit", ["10m", "20k"])
def test_reading_merged_layers_does_not_shuffle_values(
    spark, tmp_path, broadcast_limit
):
    table_path = str(tmp_path)
    rng = Random(1)
    expected = {}
    for start_key in range(3):
        batch = {
            key: rng.randbytes(50_000).hex() for key in range(start_key, start_key + 3)
        }
        merge_into(frame(spark, batch.items(), KEY_VALUE_SCHEMA), table_path, "key")
        expected |= batch
    with override_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        stored_df = read_table(spark, table_path)
        assert "Exchange hashpartitioning" not in physical_plan(stored_df)
        assert_rows(stored_df, expected.items())


def test_merge_rejects_mismatched_columns_or_keys(spark, tmp_path):
    table_path = str(tmp_path)
    df = frame(spark, [(1, "a")], KEY_VALUE_SCHEMA)
    merge_into(df, table_path, "key")
    with pytest.raises(ValueError, match="cannot merge"):
        merge_into(df.withColumn("extra", lit(1)), table_path, "key")
    with pytest.raises(ValueError, match="is merged by"):
        merge_into(df, table_path, "value")
    assert_rows(read_table(spark, table_path), [(1, "a")])


def test_split_write_commits_empty_tables(spark, tmp_path):
    tables = {"some": "value", "none": ["key", "value"]}
    write_split_tables(
        frame(spark, [(1, "a")], KEY_VALUE_SCHEMA), str(tmp_path), lit("some"), tables
    )
    assert_rows(read_table(spark, f"{tmp_path}/some"), [("a",)])
    assert_rows(read_table(spark, f"{tmp_path}/none"), [])


def test_split_write_raises_on_rows_without_destination(spark, tmp_path):
    df = frame(spark, [(1, "known"), (2, None)], KEY_VALUE_SCHEMA)
    with pytest.raises(ValueError, match="rows were sent to"):
        write_split_tables(df, str(tmp_path), col("value"), {"known": "key"})


def test_split_write_routes_duplicates_and_nulls_without_sorting(
    spark, tmp_path, monkeypatch
):
    captured_writes = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        # DataFrameWriter has no explain(), so EXPLAIN an insert into a table with the same layout.
        spark.sql(
            f"CREATE TABLE twin ({writer._df.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({kwargs['partitionBy']}) LOCATION '{tmp_path}/twin'"
        )
        explain_df = spark.sql(
            "EXPLAIN INSERT INTO twin SELECT * FROM {rows}", rows=writer._df
        )
        captured_writes.append(
            (explain_df.first().plan, int(spark.conf.get(MAX_WRITERS_SETTING)))
        )
        spark.sql("DROP TABLE twin")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    df = frame(
        spark, [(1, "a"), (None, None), (1, "a"), (None, "")], KEY_VALUE_SCHEMA
    ).coalesce(1)
    destination = when(col("key").isNull(), "keyless").otherwise("keyed")
    tables = {"keyed": ["key", "value"], "keyless": "value"}
    keyed_df, null_key_df = write_split_tables(df, str(tmp_path), destination, tables)
    assert_rows(keyed_df, [(1, "a"), (1, "a")])
    assert_rows(null_key_df, [(None,), ("",)])
    [(plan, max_writers)] = captured_writes
    assert "WriteFiles" in plan
    assert "Sort [" not in plan
    assert max_writers > len(tables)


@pytest.mark.parametrize("own", [{}, {MAX_WRITERS_SETTING: "0"}])
def test_failed_split_write_restores_session_config(spark, tmp_path, own):
    df = frame(spark, [(1, "a")], KEY_VALUE_SCHEMA)
    failing_expr = raise_error("disk on fire").cast("string")
    with override_settings(spark, own):
        with pytest.raises(Exception, match="disk on fire"):
            write_split_tables(df, str(tmp_path), failing_expr, {"some": "key"})
        assert spark.conf.get(MAX_WRITERS_SETTING, None) == own.get(MAX_WRITERS_SETTING)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table_path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_table(spark, table_path)
    initial_df = write_table(frame(spark, [(1, "a")], KEY_VALUE_SCHEMA), table_path)
    failing_df = initial_df.withColumn(
        "value", raise_error("disk on fire").cast("string")
    )
    with pytest.raises(Exception, match="disk on fire"):
        merge_into(failing_df, table_path, "key")
    assert_rows(read_table(spark, table_path), [(1, "a")])

    write_table(frame(spark, [(2, "b")], KEY_VALUE_SCHEMA), table_path)
    assert_rows(read_table(spark, table_path), [(2, "b")])
    assert_rows(initial_df, [(1, "a")])


def test_files_are_written_only_inside_target_folder(spark, tmp_path):
    folder = tmp_path / "new folder" / "files"
    valid_files = {
        "a.txt": b"abc",
        "empty.txt": b"",
        "plain.gz": b"not compressed",
        "é %.txt": b"1",
    }
    invalid_names = ["../escape.txt", "sub/a.txt", "..", "", None, "é" * 128]
    rows = [*valid_files.items(), *[(name, b"x") for name in invalid_names]]
    files_df = frame(spark, rows, "name string, data binary")
    assert write_files(files_df, str(folder), "name", "data") == len(valid_files)
    written_files = {
        p.relative_to(tmp_path): p.read_bytes()
        for p in tmp_path.rglob("*")
        if p.is_file()
    }
    assert written_files == {
        Path("new folder/files", name): data for name, data in valid_files.items()
    }

    (folder / "subfolder").mkdir()
    (folder / "subfolder" / "deep.txt").touch()
    (folder / "_SUCCESS").touch()
    assert_rows(
        list_files(spark, str(folder)),
        [(name, len(data)) for name, data in valid_files.items()],
    )
