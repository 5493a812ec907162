"""Jobs that compute statistics and train the classifier on wine laboratory measurements."""

from collections.abc import Collection, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyhouse.ml.evaluation import accuracy, confusion_counts
from tallyhouse.ml.forest import (
    MAX_DEPTH,
    MAX_TRAINING_ROWS,
    persist_model,
    predict_batch,
    save_model,
    train_classifier,
)
from tallyhouse.ml.samples import (
    CORRELATION_THRESHOLD,
    TEST_FRACTION,
    has_features,
    is_holdout,
    is_usable,
    select_features,
    train_test_split,
)
from tallyhouse.operators.correlation import correlation_matrix
from tallyhouse.operators.sets import union_rows
from tallyhouse.operators.statistics import describe_numeric
from tallyhouse.plans.scalars import combine_results
from tallyhouse.plans.scratch import scratch_path, scratch_scope
from tallyhouse.plans.sizing import ensure_min_partitions
from tallyhouse.sources.catalog import load_input, read_input, table_path
from tallyhouse.sources.tables import write_split_tables, write_table

# The model's features, in the order in which prediction requests list them.
FEATURES = (
    "alcohol",
    "malic_acid",
    "ash",
    "alcalinity_of_ash",
    "proanthocyanins",
    "color_intensity",
    "hue",
    "od280_od315",
    "proline",
)
SAMPLE_ID, LABEL = "sample_id", "target"
DEFAULT_SEED = 42
# Candidates range from very shallow trees to the maximum depth Spark supports.
CANDIDATE_DEPTHS = (2, 6, 30)

_CONFUSION_SCHEMA = "target bigint, prediction bigint, sample_count bigint"
_DEPTH_TRIAL_SCHEMA = (
    "max_depth int, sample_id bigint, target bigint, held_out boolean, prediction bigint, "
    "accuracy double, chosen boolean"
)


def fit_wine_model(
    samples: DataFrame,
    seed: int = DEFAULT_SEED,
    features: Sequence[str] = FEATURES,
    max_depth: int = MAX_DEPTH,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
    as_table: bool = False,
) -> PipelineModel:
    """Fit the classifier on the usable samples in the 80% training split."""
    train_df, _ = train_test_split(samples, SAMPLE_ID, seed)
    return train_classifier(
        train_df,
        features,
        LABEL,
        seed,
        max_depth=max_depth,
        max_training_rows=max_training_rows,
        as_table=as_table,
    )


def run_split(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Write disjoint `train` and `test` tables and return their union with a `held_out` flag."""
    samples = read_input(spark, input_path, "wine_samples")
    split_name = when(is_holdout(SAMPLE_ID, seed, test_fraction), "test").otherwise(
        "train"
    )
    columns_by_table = dict.fromkeys(["train", "test"], samples.columns)
    train_df, test_df = write_split_tables(
        samples, output_path, split_name, columns_by_table
    )
    return union_rows(
        train_df.withColumn("held_out", lit(False)),
        test_df.withColumn("held_out", lit(True)),
    )


def run_training(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Train and save the classifier; return each usable sample's prediction and the accuracy.

    Writes the tables `unusable` (samples with a missing label or a missing or non-finite feature),
    `predictions`, and `report` (one row with sample counts and holdout accuracy).
    """
    samples = read_input(spark, input_path, "wine_samples")
    usable_condition = is_usable(FEATURES, LABEL)
    unusable = write_table(samples.filter(~usable_condition), f"{output_path}/unusable")
    model = fit_wine_model(samples, seed, max_depth=max_depth)
    save_model(spark, model, model_path)

    scored = write_table(
        _predict_usable_samples(model, samples, seed), f"{output_path}/predictions"
    )
    report = combine_results(
        unusable.agg(count("*").alias("unusable_count")),
        scored.agg(
            count("*").alias("usable_count"),
            count_if("held_out").alias("held_out_count"),
        ),
        accuracy(scored.filter("held_out"), LABEL),
    )
    report = write_table(report, f"{output_path}/report")
    return scored.withColumn("accuracy", report.select("accuracy").scalar())


def run_depth_selection(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    depths: Collection[int] = CANDIDATE_DEPTHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a forest for each candidate depth and save the one with the best holdout accuracy.

    Ties are broken by smallest depth. Returns each depth's predictions with its `accuracy` and a
    `chosen` flag. With no usable training samples, returns an empty DataFrame and saves no model.
    """
    samples = read_input(spark, input_path, "wine_samples")
    train_df, _ = train_test_split(samples, SAMPLE_ID, seed)
    if train_df.filter(is_usable(FEATURES, LABEL)).isEmpty():
        return spark.createDataFrame([], _DEPTH_TRIAL_SCHEMA)
    models, trials, accuracies = {}, [], {}
    for depth in sorted(set(depths)):
        models[depth] = fit_wine_model(
            samples, seed, max_depth=depth, max_training_rows=None, as_table=True
        )
        with scratch_scope():
            predictions = _predict_usable_samples(models[depth], samples, seed)
            scored = write_table(predictions, scratch_path(spark, "predictions"))
        accuracies[depth] = accuracy(scored.filter("held_out"), LABEL).first()[0]
        accuracy_col = lit(accuracies[depth]).cast("double").alias("accuracy")
        trials.append(scored.select(lit(depth).alias("max_depth"), "*", accuracy_col))
    best_depth = max(accuracies, key=lambda depth: accuracies[depth] or 0)
    save_model(spark, models[best_depth], model_path)
    return union_rows(*trials).withColumn("chosen", col("max_depth") == best_depth)


def run_reload_check(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Train, save and reload the classifier, then write both models' predictions per sample."""
    samples = read_input(spark, input_path, "wine_samples")
    fitted = fit_wine_model(samples, seed, max_depth=max_depth)
    loaded = persist_model(spark, fitted, model_path)
    predictions = predict_batch(
        fitted, ensure_min_partitions(samples, SAMPLE_ID), "fitted_prediction"
    )
    predictions = predict_batch(loaded, predictions, "loaded_prediction").select(
        SAMPLE_ID,
        LABEL,
        has_features(FEATURES).alias("scorable"),
        "fitted_prediction",
        "loaded_prediction",
    )
    return write_table(predictions, output_path)


def run_selected_feature_training(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    seed: int = DEFAULT_SEED,
    threshold: float = CORRELATION_THRESHOLD,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Train and save a classifier on the features that correlate with the label.

    Returns confusion matrix counts for the holdout set. If no features are selected, skips
    training and returns an empty DataFrame.
    """
    samples = read_input(spark, input_path, "wine_samples")
    candidate_features = _feature_columns(samples)
    selection = select_features(samples, LABEL, threshold, candidate_features).filter(
        "selected"
    )
    selected = {row.feature for row in selection.take(len(candidate_features))}
    features = [name for name in candidate_features if name in selected]
    usable = samples.filter(is_usable(features, LABEL))
    if features:
        model = fit_wine_model(samples, seed, features, max_depth)
        save_model(spark, model, model_path)
        _, test_df = train_test_split(usable, SAMPLE_ID, seed)
        counts = confusion_counts(predict_batch(model, test_df), usable, LABEL)
    else:
        counts = spark.createDataFrame([], _CONFUSION_SCHEMA)
    return counts.withColumns(
        {
            "features": lit(",".join(features)),
            "usable_count": usable.agg(count("*")).scalar(),
        }
    )


def wine_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum, mean, standard deviation, min, max and exact quartiles per feature."""
    samples = load_input(spark, data_dir, "wine_samples")
    return describe_numeric(samples, _feature_columns(samples))


def wine_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix using pairwise complete observations."""
    return correlation_matrix(
        load_input(spark, data_dir, "wine_samples").drop(SAMPLE_ID)
    )


def wine_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's correlation with the label and whether it passes the threshold."""
    return select_features(
        load_input(spark, data_dir, "wine_samples").drop(SAMPLE_ID), LABEL
    )


def wine_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's assignment in a deterministic 80/20 train/test split."""
    split = run_split(spark, _samples_path(data_dir), scratch_path(spark, "split"))
    return split.select(SAMPLE_ID, LABEL, "held_out")


def wine_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and return each usable sample's prediction with the holdout accuracy."""
    output_path = scratch_path(spark, "training")
    return run_training(
        spark, _samples_path(data_dir), f"{output_path}/model", output_path
    )


def wine_depth_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable sample's prediction at three tree depths and flag the best depth."""
    return run_depth_selection(
        spark, _samples_path(data_dir), scratch_path(spark, "model")
    )


def wine_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sample before and after a model save/load round trip; predictions must match."""
    output_path = scratch_path(spark, "reload")
    return run_reload_check(
        spark, _samples_path(data_dir), f"{output_path}/model", f"{output_path}/classes"
    )


def wine_selected_feature_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout confusion matrix of a forest trained on the selected features."""
    model_path = scratch_path(spark, "model")
    return run_selected_feature_training(spark, _samples_path(data_dir), model_path)


def _predict_usable_samples(
    model: PipelineModel, samples: DataFrame, seed: int
) -> DataFrame:
    usable = ensure_min_partitions(
        samples.filter(is_usable(FEATURES, LABEL)), SAMPLE_ID
    )
    held_out = is_holdout(SAMPLE_ID, seed).alias("held_out")
    return predict_batch(model, usable).select(SAMPLE_ID, LABEL, held_out, "prediction")


def _samples_path(data_dir: str) -> str:
    return table_path(data_dir, "wine_samples")


def _feature_columns(samples: DataFrame) -> list[str]:
    return [name for name in samples.columns if name not in (SAMPLE_ID, LABEL)]
