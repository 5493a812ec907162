"""Jobs that combine the two overlapping rosters of test takers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tallyhouse.operators.aggregates import group_rows
from tallyhouse.operators.anagrams import signature_join
from tallyhouse.operators.joins import inner_merge, outer_merge, zip_columns
from tallyhouse.operators.sets import dedup_keep_first, union_rows
from tallyhouse.plans.scratch import materialize, scratch_path
from tallyhouse.sources.catalog import load_input, read_input, table_path
from tallyhouse.sources.tables import merge_into, read_table, write_table


def run_test_merge(
    spark: SparkSession, rosters_path: str, tests_path: str, output_path: str
) -> DataFrame:
    """Write the union of both rosters to `stacked` and its join with test sittings to `merged`."""
    rosters = _split_rosters(read_input(spark, rosters_path, "subjects"))
    subjects = write_table(union_rows(*rosters), f"{output_path}/stacked")
    tests = read_input(spark, tests_path, "subject_tests").select(
        "subject_id", "test_id"
    )
    return write_table(
        inner_merge(subjects, tests, "subject_id"), f"{output_path}/merged"
    )


def run_upsert(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write roster 1 to the `subjects` table, upsert roster 2, and report each `outcome`.

    Each roster is deduplicated by subject, keeping the first row. Null ids go to `quarantine`.
    """
    subjects = read_input(spark, input_path, "subjects")
    write_table(
        subjects.filter(col("subject_id").isNull()), f"{output_path}/quarantine"
    )
    base_roster, incoming_roster = _split_rosters(subjects)
    write_table(_deduplicate_subjects(base_roster), f"{output_path}/subjects")
    return merge_roster(incoming_roster, f"{output_path}/subjects")


def merge_roster(roster: DataFrame, location: str) -> DataFrame:
    """Upsert a roster into an existing subjects table, writing only new and changed records.

    Returns the merged table with each subject's `outcome`: kept, inserted, unchanged or updated.
    """
    spark = roster.sparkSession
    name_struct = struct("first_name", "last_name")
    existing = read_table(spark, location).select(
        "subject_id", name_struct.alias("stored")
    )
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == name_struct, "unchanged")
        .otherwise("updated")
    )
    joined = _deduplicate_subjects(roster).join(existing, "subject_id", "left")
    incoming = materialize(
        joined.withColumn("outcome", outcome).drop("stored"), "subjects"
    )
    changes = incoming.filter(col("outcome") != "unchanged").drop("outcome")
    merge_into(changes, location, "subject_id")

    outcomes = incoming.select("subject_id", "outcome")
    merged = read_table(spark, location).join(outcomes, "subject_id", "left")
    return merged.fillna("kept", "outcome")


def subject_test_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the rows of both rosters with test sittings on subject id."""
    rosters_path = table_path(data_dir, "subjects")
    tests_path = table_path(data_dir, "subject_tests")
    return run_test_merge(
        spark, rosters_path, tests_path, scratch_path(spark, "subject-tests")
    )


def roster_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert roster 2 into roster 1 and return the current record for each subject."""
    return run_upsert(
        spark, table_path(data_dir, "subjects"), scratch_path(spark, "roster")
    )


def roster_inner_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the two rosters on subject id."""
    return _move_key_first(inner_merge(*_load_rosters(spark, data_dir), "subject_id"))


def roster_outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the two rosters on subject id."""
    return _move_key_first(outer_merge(*_load_rosters(spark, data_dir), "subject_id"))


def roster_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the rosters by row position, padding the shorter one with nulls."""
    return zip_columns(*_load_rosters(spark, data_dir), "row_no", "row_no").drop(
        "row_no_x", "row_no_y"
    )


def anagram_surname_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match surnames that are anagrams across the two rosters to catch transposed letters."""
    left, right = (
        group_rows(roster, "last_name").count()
        for roster in _load_rosters(spark, data_dir)
    )
    matches = signature_join(
        materialize(left.toDF("left_name", "left_rows"), "surnames"),
        materialize(right.toDF("right_name", "right_rows"), "surnames"),
        "left_name",
        "right_name",
    )
    return matches.select("left_name", "right_name", "left_rows", "right_rows")


def _load_rosters(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return _split_rosters(load_input(spark, data_dir, "subjects"))


def _split_rosters(subjects: DataFrame) -> list[DataFrame]:
    return [
        subjects.filter(col("roster") == roster_id).drop("roster")
        for roster_id in (1, 2)
    ]


def _deduplicate_subjects(roster: DataFrame) -> DataFrame:
    rows_with_id = roster.filter(col("subject_id").isNotNull())
    deduplicated = dedup_keep_first(rows_with_id, "subject_id", "row_no")
    return deduplicated.select("subject_id", "first_name", "last_name")


def _move_key_first(df: DataFrame) -> DataFrame:
    return df.select("subject_id", *df.drop("subject_id").columns)
