"""Sequence analysis jobs for ordered series interleaved in a single log table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import sequences
from tallyhouse.operators.aggregates import has_duplicates
from tallyhouse.operators.reconciliation import match_pair_sum, match_zero_sum_triples
from tallyhouse.sources.catalog import load_input

RUN_LENGTH = 3
FORGIVEN_INTERRUPTIONS = 2
DROPPED_FROM_END = 3
PAIR_TARGET = 100


def consecutive_log_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbers that appear at three or more consecutive ids across the whole log."""
    return sequences.consecutive_values(
        _load_log_entries(spark, data_dir), "log_id", "num", RUN_LENGTH
    )


def series_max_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price series' maximum gain from buying once and selling later."""
    gains = sequences.max_gain(
        _load_log_entries(spark, data_dir), "series_id", "log_id", "price"
    )
    return gains.withColumnRenamed("value_count", "quote_count")


def series_best_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum subarray sum of each series' signed amounts."""
    return sequences.max_segment_sum(
        _load_log_entries(spark, data_dir), "series_id", "log_id", "num"
    )


def series_longest_distinct_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each series' longest run of events with no repeated symbol."""
    return sequences.longest_distinct_run(
        _load_log_entries(spark, data_dir), "series_id", "log_id", "symbol"
    )


def series_tolerant_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each series' longest single-symbol streak, allowing two mismatches."""
    return sequences.longest_tolerant_streak(
        _load_log_entries(spark, data_dir),
        "series_id",
        "log_id",
        "symbol",
        FORGIVEN_INTERRUPTIONS,
    )


def series_bracket_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each series' brackets are balanced and correctly nested by type."""
    return sequences.validate_nesting(
        _load_log_entries(spark, data_dir), "series_id", "log_id", "symbol"
    )


def series_drop_nth_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log without the third-latest entry of each series."""
    log_entries = _load_log_entries(spark, data_dir)
    return sequences.drop_nth_from_end(
        log_entries, "series_id", "log_id", DROPPED_FROM_END
    )


def series_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series for duplicate amounts."""
    return has_duplicates(_load_log_entries(spark, data_dir), "series_id", "num")


def series_pair_sum_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first pair of entries in each series whose amounts sum to the target."""
    pairs = match_pair_sum(
        _load_log_entries(spark, data_dir), "series_id", "log_id", "num", PAIR_TARGET
    )
    return pairs.toDF(
        "series_id", "first_log_id", "first_num", "second_log_id", "second_num"
    )


def series_zero_sum_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all distinct triples of amounts in each series that sum to zero."""
    triples = match_zero_sum_triples(
        _load_log_entries(spark, data_dir), "series_id", "num"
    )
    return triples.toDF("series_id", "low_num", "mid_num", "high_num")


def _load_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "log_entries")
