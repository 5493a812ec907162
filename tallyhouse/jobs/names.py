"""Jobs that analyze birth counts by baby name, year, gender and state."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, max_by, struct

from tallyhouse.columns import descending_sort_key
from tallyhouse.jobs.exports import export_input, read_export
from tallyhouse.operators.aggregates import group_sum, most_frequent, with_share
from tallyhouse.operators.anagrams import signature_groups
from tallyhouse.operators.ordering import argmax_row, top_group
from tallyhouse.operators.projection import drop_columns
from tallyhouse.operators.ranking import group_max_rows, top_ranked_rows, with_row_index
from tallyhouse.operators.sequences import consecutive_runs, max_gain
from tallyhouse.operators.sets import union_rows
from tallyhouse.operators.statistics import (
    exact_quantiles,
    rows_at_statistic,
    sample_stddev,
)
from tallyhouse.plans.scalars import combine_results
from tallyhouse.plans.scratch import materialize, scratch_path
from tallyhouse.sources.catalog import load_input
from tallyhouse.sources.delimited import default_column_name
from tallyhouse.sources.tables import write_table

TOP_NAME_RANKS = 10
MIN_YEARS_ON_TOP = 3

_COHORT = ["state_code", "gender", "birth_year"]
_QUARTILES = {"q1_total": 0.25, "median_total": 0.5, "q3_total": 0.75}


def run_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    multiline: bool = True,
    null_markers: Collection[str] = (),
) -> DataFrame:
    """Read the baby names CSV and write the `name_totals` and `report` tables.

    The report is a single row with the peak year, the most frequent gender by row count, and exact
    statistics of the births per name.
    """
    records = read_export(spark, input_path, "baby_names", multiline, null_markers)
    records = drop_columns(records, [default_column_name(0), "record_id"])
    records = materialize(records.drop("state_code"), "births")
    totals = write_table(_name_totals(records), f"{output_path}/name_totals")
    total_births = col("total_births")
    statistics = combine_results(
        top_group(records, "birth_year", "births")
        .select("birth_year")
        .toDF("top_year"),
        most_frequent(records, "gender").select("gender").toDF("top_gender"),
        totals.agg(count("*").alias("name_count")),
        argmax_row(totals, "total_births", "baby_name")
        .select("baby_name")
        .toDF("top_name"),
        totals.agg(avg(total_births).alias("mean_total")),
        sample_stddev(totals, "total_births").toDF("stddev_total"),
        totals.agg(F.min(total_births).alias("min_total")),
        exact_quantiles(
            totals, "total_births", _QUARTILES, attained={"exact_median": 0.5}
        ),
        totals.agg(F.max(total_births).alias("max_total")),
    )
    statistics = materialize(statistics, "name-statistics")
    match_counts = totals.select(
        (total_births == statistics.select("min_total").scalar()).alias("at_min"),
        (total_births == statistics.select("exact_median").scalar()).alias("at_median"),
    ).agg(
        count_if("at_min").alias("names_at_min"),
        count_if("at_median").alias("names_at_median"),
    )
    report = combine_results(statistics.drop("exact_median"), match_counts)
    return write_table(report, f"{output_path}/report")


def baby_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak year, most frequent gender and exact statistics of the births per name."""
    export_path = export_input(spark, data_dir, "baby_names")
    return run_report(spark, export_path, scratch_path(spark, "name-report"))


def baby_names_reindexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex the records in file order and drop the original index and id columns."""
    indexed_df = with_row_index(_load_baby_names(spark, data_dir), "row_no")
    result_df = drop_columns(indexed_df, ["row_no", "record_id"])
    return result_df.select("row_index", *result_df.columns[:-1])


def names_at_minimum_and_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names whose total births equal the minimum or median across all names."""
    totals = materialize(_name_totals(_load_baby_names(spark, data_dir)), "name-totals")
    matches = [
        rows_at_statistic(totals, "total_births", stat).select(
            lit(stat).alias("statistic"), "*"
        )
        for stat in ("minimum", "median")
    ]
    return union_rows(*matches)


def leading_names_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular names per state, gender and year, with their share of births."""
    totals = _cohort_totals(spark, data_dir)
    top_names = group_max_rows(totals, _COHORT, "total")
    shares = with_share(
        top_names, group_sum(totals, _COHORT, "total"), _COHORT, "total"
    )
    return shares.withColumnRenamed("total", "total_births")


def top_name_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each name's streaks of three or more years in the top ten for a state and gender."""
    top_df = top_ranked_rows(
        _cohort_totals(spark, data_dir), _COHORT, "total", TOP_NAME_RANKS
    )
    keys = ["state_code", "gender", "baby_name"]
    runs = consecutive_runs(
        materialize(top_df, "top-names"), keys, "birth_year", MIN_YEARS_ON_TOP
    )
    return runs.toDF(*keys, "first_year", "last_year")


def name_popularity_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's peak year and largest increase in births from any year to a later one."""
    yearly_df = group_sum(
        _load_baby_names(spark, data_dir), ["baby_name", "birth_year"], "births"
    )
    yearly_df = materialize(yearly_df, "yearly-totals")
    earliest_peak_key = struct("total", descending_sort_key(yearly_df, "birth_year"))
    peaks = yearly_df.groupBy("baby_name").agg(
        count("*").alias("year_count"),
        max_by("birth_year", earliest_peak_key).alias("peak_year"),
        F.max("total").alias("peak_births"),
    )
    gains = max_gain(yearly_df, "baby_name", "birth_year", "total")
    return peaks.join(
        gains.select("baby_name", col("max_gain").alias("max_rise")), "baby_name"
    )


def anagram_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a group of names that are anagrams of one another."""
    records = _load_baby_names(spark, data_dir).select("row_no", "baby_name")
    return signature_groups(records, "baby_name", "row_no")


def _load_baby_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "baby_names")


def _name_totals(records: DataFrame) -> DataFrame:
    return group_sum(records, "baby_name", "births").toDF("baby_name", "total_births")


def _cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = group_sum(
        _load_baby_names(spark, data_dir), [*_COHORT, "baby_name"], "births"
    )
    return materialize(totals, "cohort-totals")
