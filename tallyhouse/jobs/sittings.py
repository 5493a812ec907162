"""Analytics jobs for test sittings: participation, time intervals and scores."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.intervals import merge_intervals
from tallyhouse.operators.ranking import dense_rank_rows
from tallyhouse.operators.sets import distinct_rows
from tallyhouse.operators.sketches import approx_quantiles
from tallyhouse.operators.statistics import QUARTILES
from tallyhouse.sources.catalog import load_input


def distinct_subject_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (subject_id, test_id) pairs."""
    return distinct_rows(
        _load_subject_tests(spark, data_dir), ["subject_id", "test_id"]
    )


def score_dense_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sitting's score with its dense rank across all scores."""
    scores = _load_subject_tests(spark, data_dir).select(
        "subject_id", "test_id", "score"
    )
    return dense_rank_rows(scores, "score").withColumnRenamed("rank", "score_rank")


def merged_test_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each subject's overlapping or back-to-back sittings into continuous intervals."""
    intervals = merge_intervals(
        _load_subject_tests(spark, data_dir), "subject_id", "started_at", "ended_at"
    )
    return intervals.toDF("subject_id", "period_start", "period_end", "sitting_count")


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's approximate score quartiles and exact count, minimum and maximum."""
    estimates = approx_quantiles(
        _load_subject_tests(spark, data_dir), "test_id", "score", QUARTILES
    )
    return estimates.toDF(
        "test_id", "score_count", "min_score", *QUARTILES, "max_score"
    )


def _load_subject_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "subject_tests")
