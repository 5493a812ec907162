"""Model evaluation metrics and feature drift between training samples and incoming requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.columns import to_column
from tallyhouse.functions.values import is_finite
from tallyhouse.plans.sizing import repartition_for_fanout


def accuracy(
    scored_df: DataFrame, label_col: str, prediction_col: str = "prediction"
) -> DataFrame:
    """Return one row with the `accuracy` over labelled, scored rows; null if there are none."""
    is_correct = (to_column(prediction_col) == to_column(label_col)).cast("int")
    return scored_df.agg(avg(is_correct).alias("accuracy"))


def confusion_counts(
    scored_df: DataFrame,
    labelled_df: DataFrame,
    label_col: str,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Return the confusion matrix as a `sample_count` per ordered class pair in `labelled_df`."""
    classes_df = labelled_df.agg(
        collect_set(to_column(label_col).cast("bigint")).alias("_classes")
    )
    exploded_class = explode("_classes")
    labels_df = repartition_for_fanout(
        classes_df.select(exploded_class.alias(label_col)), label_col
    )
    # Add the class list after the shuffle; otherwise one task would write a copy for each label.
    with_classes_df = labels_df.withColumn("_classes", classes_df.scalar())
    class_pairs_df = with_classes_df.select(
        label_col, exploded_class.alias(prediction_col)
    )
    counts_df = scored_df.groupBy(to_column(label_col), to_column(prediction_col)).agg(
        count("*").alias("sample_count")
    )
    return class_pairs_df.join(counts_df, [label_col, prediction_col], "left").fillna(
        0, "sample_count"
    )


def feature_ranges(
    samples: DataFrame, requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare the request values of each `feature` with its range and mean in the samples.

    `outside_count` counts request values strictly outside the samples' range. Each input is
    scanned once.
    """
    stats_exprs = []
    for name in features:
        finite_value = when(is_finite(name), to_column(name))
        stats_exprs.append(
            struct(
                F.min(finite_value).alias("sample_min"),
                F.max(finite_value).alias("sample_max"),
                avg(finite_value).alias("sample_mean"),
            )
        )
    comparison_exprs = []
    for name, stats_row in zip(
        features, samples.agg(*stats_exprs).first(), strict=True
    ):
        value = to_column(name)
        sample_stats = {
            key: lit(stat).cast("double") for key, stat in stats_row.asDict().items()
        }
        is_out_of_range = ~value.between(
            sample_stats["sample_min"], sample_stats["sample_max"]
        )
        comparison_exprs.append(
            struct(
                lit(name).alias("feature"),
                *[stat.alias(key) for key, stat in sample_stats.items()],
                count(value).alias("request_count"),
                avg(value).alias("request_mean"),
                count_if(is_out_of_range).alias("outside_count"),
            )
        )
    return requests.agg(array(*comparison_exprs).alias("features")).select(
        inline("features")
    )
