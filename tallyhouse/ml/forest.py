"""Train, persist and apply the random-forest classifier.

A model is a Spark pipeline that stores its feature order and class labels, so scoring only
requires the model's location.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from tallyhouse.columns import to_column, columns
from tallyhouse.ml.samples import has_features, is_usable
from tallyhouse.ml.table_forest import ROWS_PER_BLOCK, fit_table_forest
from tallyhouse.sources.versions import commit_version, get_latest_version

TREE_COUNT = 100
MAX_DEPTH = 6
MAX_TRAINING_ROWS = 2_000_000

_ROWS_PER_PARTITION = 5_000


def train_classifier(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    seed: int,
    tree_count: int = TREE_COUNT,
    max_depth: int = MAX_DEPTH,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
    as_table: bool = False,
) -> PipelineModel:
    """Fit a random forest to the valid rows, treating each distinct integer label as a class.

    Trees are trained on bootstrap samples with Gini impurity, considering the square root of the
    number of features at each split. Larger inputs are downsampled by row hash to about
    `max_training_rows`; None disables downsampling. The same rows and seed produce the same
    model regardless of partitioning or row order.

    Spark ML builds its forest as a single object in one process, which only suits shallow trees.
    With `as_table`, trees are trained and stored across the cluster and can be of any size.
    """
    training_cols = [*features, label_col]
    valid_df = df.filter(is_usable(features, label_col))
    row_count = valid_df.count()
    if row_count == 0:
        raise ValueError("there is no row with a label and finite features to train on")
    sample_size = (
        row_count if max_training_rows is None else min(row_count, max_training_rows)
    )
    partition_count = ceil(
        sample_size / (ROWS_PER_BLOCK if as_table else _ROWS_PER_PARTITION)
    )
    hash_bucket = pmod(xxhash64(lit(seed), *columns(df.columns)), lit(row_count))
    # Bootstrap weights depend on partitioning and row order, so derive both from the row values.
    training_df = (
        valid_df.filter(hash_bucket < sample_size)
        .select(*columns(training_cols))
        .repartition(partition_count, *columns(training_cols))
        .sortWithinPartitions(*columns(training_cols))
    )
    indexer = StringIndexer(
        inputCol=label_col, outputCol="_class", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(valid_df)

    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    prepared_df = assembler.transform(indexer_model.transform(training_df))
    if as_table:
        column_names = ("_features", "_class", "_predicted_class")
        class_count = len(indexer_model.labels)
        forest = fit_table_forest(
            prepared_df, *column_names, class_count, tree_count, max_depth, seed
        )
    else:
        forest = RandomForestClassifier(
            featuresCol="_features",
            labelCol="_class",
            predictionCol="_predicted_class",
            probabilityCol="",
            rawPredictionCol="",
            numTrees=tree_count,
            maxDepth=max_depth,
            impurity="gini",
            bootstrap=True,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=seed,
        ).fit(prepared_df)
        _drop_training_summary(df.sparkSession, forest)
    decoder = IndexToString(
        inputCol="_predicted_class", outputCol="_label", labels=indexer_model.labels
    )
    return PipelineModel([assembler, forest, decoder])


def model_features(model: PipelineModel) -> list[str]:
    """Return the model's feature names in the order expected in requests."""
    return model.stages[0].getInputCols()


def predict_batch(
    model: PipelineModel, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add each row's predicted label, or null if any feature isn't finite.

    Supports streaming DataFrames, but a table-backed forest must be applied per micro-batch.
    """
    features = model_features(model)
    is_scorable = has_features(features)
    # Zero-fill unscorable rows and pass them through the model to avoid a second scan.
    filled_cols = [
        when(is_scorable, to_column(name)).otherwise(0.0).alias(name)
        for name in features
    ]
    prepared_df = df.select(
        struct("*").alias("_row"), is_scorable.alias("_scorable"), *filled_cols
    )
    prediction = when(col("_scorable"), col("_label").cast("bigint"))
    return model.transform(prepared_df).select("_row.*", prediction.alias(output_col))


def save_model(spark: SparkSession, model: PipelineModel, location: str) -> str:
    """Save the model as the latest version at `location` and return that version's path."""
    return commit_version(spark, location, model.save).path


def model_path(spark: SparkSession, location: str) -> str:
    """Return the path of the latest model version at `location`."""
    version = get_latest_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no model has been saved at {location}")
    return version.path


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    """Load the latest model version saved at `location`."""
    return PipelineModel.load(model_path(spark, location))


def persist_model(
    spark: SparkSession, model: PipelineModel, location: str
) -> PipelineModel:
    """Save a model and return it reloaded from storage."""
    save_model(spark, model, location)
    return load_model(spark, location)


def _drop_training_summary(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> None:
    """Clear the training summary.

    A binary classification summary references the SparkSession, which can break task serialization.
    """
    forest._java_obj.setSummary(spark._jvm.scala.Option.empty())
