"""Jobs that process student records and exam seat assignments."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.text import capitalize
from tallyhouse.functions.values import threshold_flag
from tallyhouse.jobs.exports import export_input, read_export
from tallyhouse.jobs.users import OLDEST_MINOR
from tallyhouse.operators.joins import swap_adjacent
from tallyhouse.operators.projection import (
    filter_rows,
    nan_to_null,
    scale_integer_columns,
    slice_columns,
)
from tallyhouse.plans.scratch import scratch_path
from tallyhouse.sources.catalog import load_input
from tallyhouse.sources.tables import write_table

LONG_COMMUTE_KM = 10


def run_cleanup(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    factor: int = 10,
    multiline: bool = True,
    null_markers: Collection[str] = (),
) -> DataFrame:
    """Clean the student CSV file and write the result as a table.

    Selects `seat_id` and the columns from `school` through `guardian`, capitalises the parents'
    jobs, flags adults by unscaled age, then scales integer columns except `seat_id` by `factor`.
    """
    students = nan_to_null(
        read_export(spark, input_path, "students", multiline, null_markers)
    )
    projected = slice_columns(students, "school", "guardian", keep="seat_id")
    cleaned = projected.withColumns(
        {
            "mjob": capitalize("mjob"),
            "fjob": capitalize("fjob"),
            "legal_drinker": threshold_flag("age", OLDEST_MINOR),
        }
    )
    return write_table(
        scale_integer_columns(cleaned, factor, exclude="seat_id"), output_path
    )


def student_table_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students with capitalised jobs, an adult flag and non-key integers scaled by ten."""
    input_path = export_input(spark, data_dir, "students")
    return run_cleanup(spark, input_path, scratch_path(spark, "students"))


def long_commute_day_pupils(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-boarding students who commute more than 10 km, excluding missing distances."""
    is_long_commuter = ~col("boarder") & (col("commute_km") > LONG_COMMUTE_KM)
    students = filter_rows(
        load_input(spark, data_dir, "students"), is_long_commuter, "commute_km"
    )
    return students.select("seat_id", "student", "school", "commute_km")


def seat_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap adjacent seat pairs and return them in seat order, leaving an odd last seat as is."""
    seats = load_input(spark, data_dir, "students").select("seat_id", "student")
    swapped = swap_adjacent(seats, "seat_id", "new_seat_id")
    return swapped.select("seat_id", "new_seat_id", "student")
