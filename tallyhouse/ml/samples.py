"""Feature selection and train/test splitting for labelled samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tallyhouse.columns import ColumnNames, all_of, as_list, to_column, numeric_columns
from tallyhouse.functions.values import is_finite, threshold_flag
from tallyhouse.operators.correlation import correlations

CORRELATION_THRESHOLD = 0.4
TEST_FRACTION = 0.2


def select_features(
    df: DataFrame,
    label_col: str,
    threshold: float = CORRELATION_THRESHOLD,
    candidates: ColumnNames | None = None,
) -> DataFrame:
    """Return each candidate `feature` with its `correlation` to the label.

    A feature is `selected` if its absolute correlation is strictly above the threshold. By
    default, all numeric columns except the label are candidates.
    """
    candidate_cols = numeric_columns(df) if candidates is None else as_list(candidates)
    correlations_df = correlations(
        df, [(name, label_col) for name in candidate_cols if name != label_col]
    )
    return correlations_df.select(
        col("column_a").alias("feature"),
        "correlation",
        threshold_flag(F.abs("correlation"), threshold).alias("selected"),
    )


def has_features(features: Sequence[str]) -> Column:
    """Check that all features are finite, so that a model can score the row."""
    return all_of(is_finite(name) for name in features)


def is_usable(features: Sequence[str], label_col: str) -> Column:
    """Check that a row is valid for training: finite features and a non-null label."""
    return has_features(features) & to_column(label_col).isNotNull()


def is_holdout(id_col: str, seed: int, test_fraction: float = TEST_FRACTION) -> Column:
    """Flag test rows by hashing the seed and id, independent of row order and partitioning."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"test_fraction must lie between 0 and 1, got {test_fraction}")
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), to_column(id_col)), 11)
    return hash_bits / 2**53 < test_fraction


def train_test_split(
    df: DataFrame, id_col: str, seed: int, test_fraction: float = TEST_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into disjoint training and test sets that together contain every row."""
    is_test = is_holdout(id_col, seed, test_fraction)
    return df.filter(~is_test), df.filter(is_test)
