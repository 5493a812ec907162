"""Analytics jobs for employee salaries, departments and reporting hierarchies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.operators.hierarchy import detect_cycles, path_sums, resolve_roots
from tallyhouse.operators.joins import exceeds_parent
from tallyhouse.operators.ordering import second_highest
from tallyhouse.operators.ranking import (
    group_max_rows,
    register_nth_highest,
    top_values,
)
from tallyhouse.operators.statistics import exact_median
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import lookup_join
from tallyhouse.sources.catalog import load_input

SALARY_RANKS = (-1, 0, 1, 2, 3, 10, 100, 1_000, 50_000, 1_000_000_000)
PATH_SALARY_TARGET = 150_000


def employee_work_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every employee with their department's city and state, or nulls if unmatched."""
    employees = _load_employees(spark, data_dir).select(
        "employee_id", "employee_name", "department_id"
    )
    addresses = _load_departments(spark, data_dir).drop("department_name")
    return lookup_join(employees, addresses, "department_id", "left").drop(
        "department_id"
    )


def second_highest_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second-highest distinct salary, or null if there is none."""
    return second_highest(_load_employees(spark, data_dir), "salary").toDF(
        "second_highest_salary"
    )


def nth_highest_salary_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL function `nth_highest_salary(n)` and call it for each of `SALARY_RANKS`."""
    _load_employees(spark, data_dir).select("salary").createOrReplaceTempView(
        "staff_salaries"
    )
    register_nth_highest(spark, "nth_highest_salary", "staff_salaries", "salary")
    return spark.sql(
        "SELECT n, nth_highest_salary(n) AS salary FROM (SELECT explode(:ranks) AS n)",
        args={"ranks": list(SALARY_RANKS)},
    )


def employees_above_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees who earn more than their direct manager."""
    employees = _load_employees(spark, data_dir).drop("department_id")
    return _filter_paid_above_manager(employees).select("employee_id", "employee_name")


def department_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-paid employees in each department, including ties."""
    employees = _load_employees(spark, data_dir).drop("manager_id")
    top_earners = materialize(
        group_max_rows(employees, "department_id", "salary"), "best-paid"
    )
    departments = _load_departments(spark, data_dir).select(
        "department_id", "department_name"
    )
    return lookup_join(top_earners, departments, "department_id").select(
        "employee_id", "department_id", "department_name", "employee_name", "salary"
    )


def department_pay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise pay by department.

    Reports headcount, median salary, the top two distinct salaries, and the number of employees
    who earn more than their manager.
    """
    employees = _load_employees(spark, data_dir).drop("employee_name")
    salary_counts = employees.groupBy("department_id", "salary").agg(
        count("*").alias("earners")
    )
    salary_counts = materialize(salary_counts, "salaries")
    median = exact_median(salary_counts, "salary", "department_id", weight="earners")
    above_manager_counts = (
        _filter_paid_above_manager(employees).groupBy("department_id").count()
    )
    top_two_salaries = (
        top_values(salary_counts, "department_id", "salary", 2)
        .groupBy("department_id")
        .agg(
            F.max("salary").alias("top_salary"),
            F.max(when(col("rank") == 2, col("salary"))).alias("second_salary"),
        )
    )
    summary = _load_departments(spark, data_dir).select(
        "department_id", "department_name"
    )
    for metrics in (
        salary_counts.groupBy("department_id").agg(
            F.sum("earners").alias("staff_count")
        ),
        median.toDF("department_id", "median_salary"),
        top_two_salaries,
        above_manager_counts.toDF("department_id", "above_manager_count"),
    ):
        summary = summary.join(metrics, "department_id", "left")
    return summary.fillna(0, ["staff_count", "above_manager_count"])


def manager_cycle_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each employee's management chain reaches a cycle."""
    return detect_cycles(_load_employees(spark, data_dir), "employee_id", "manager_id")


def reporting_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's root manager, depth and total salary along the path to the root."""
    hierarchy = resolve_roots(
        _load_employees(spark, data_dir), "employee_id", "manager_id", "salary"
    )
    return hierarchy.withColumnRenamed("path_total", "path_salary")


def salary_path_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each reporting tree for a root-to-leaf path whose salaries sum to the target."""
    employees = _load_employees(spark, data_dir)
    return path_sums(
        employees, "employee_id", "manager_id", "salary", PATH_SALARY_TARGET
    )


def _load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "employees")


def _load_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "departments")


def _filter_paid_above_manager(employees: DataFrame) -> DataFrame:
    return exceeds_parent(employees, "employee_id", "manager_id", "salary")
