"""Input table schemas and helpers for loading the tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "baby_names": (
        "row_no bigint, record_id bigint, baby_name string, birth_year bigint, gender string, "
        "state_code string, births bigint"
    ),
    "departments": "department_id bigint, department_name string, city string, state_code string",
    "employees": (
        "employee_id bigint, employee_name string, salary int, manager_id bigint, "
        "department_id bigint"
    ),
    "grid_cells": "grid_id bigint, row_no int, col_no int, cell string",
    "log_entries": "log_id bigint, series_id bigint, num int, price bigint, symbol string",
    "order_lines": (
        "line_no bigint, order_id bigint, customer_id bigint, quantity bigint, item_name string, "
        "choice_description string, item_price string"
    ),
    "site_users": (
        "user_id bigint, user_name string, email string, age bigint, gender string, "
        "occupation string"
    ),
    "students": (
        "seat_id bigint, student string, school string, sex string, age bigint, siblings int, "
        "commute_km double, boarder boolean, mjob string, fjob string, guardian string, "
        "absences bigint"
    ),
    "subject_tests": (
        "subject_id string, test_id bigint, score double, started_at timestamp_ntz, "
        "ended_at timestamp_ntz"
    ),
    "subjects": "row_no bigint, roster int, subject_id string, first_name string, last_name string",
    "web_requests": (
        "request_id bigint, received_at timestamp_ntz, route string, file_name string, "
        "content_length bigint, file_bytes binary, json_body string"
    ),
    "wine_samples": (
        "sample_id bigint, alcohol double, malic_acid double, ash double, "
        "alcalinity_of_ash double, proanthocyanins double, color_intensity double, hue double, "
        "od280_od315 double, proline double, tannin double, residual_sugar double, "
        "sulphates double, bottle_litres double, target bigint"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data at `path` with the declared schema for `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a data directory."""
    return read_input(spark, table_path(data_dir, table_name), table_name)
