"""Jobs that process JSON prediction requests for the wine classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.jobs.uploads import filter_by_route
from tallyhouse.jobs.wine import FEATURES, LABEL, fit_wine_model
from tallyhouse.ml.evaluation import feature_ranges
from tallyhouse.ml.forest import load_model, save_model
from tallyhouse.ml.scoring import REJECTED, parse_requests, score_requests
from tallyhouse.operators.sets import union_rows
from tallyhouse.plans.scratch import scratch_path
from tallyhouse.sources.catalog import load_input, read_input, table_path
from tallyhouse.sources.tables import write_split_tables


def run_scoring(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> DataFrame:
    """Batch-score requests with a saved model and return one response per request.

    Writes the `predictions` and `quarantine` tables; the latter retains rejected request bodies.
    """
    requests = _distinct_prediction_requests(
        read_input(spark, input_path, "web_requests")
    )
    responses = score_requests(load_model(spark, model_path), requests)
    is_rejected = col("status") == REJECTED
    responses = responses.withColumn("json_body", when(is_rejected, col("json_body")))
    destination = when(is_rejected, "quarantine").otherwise("predictions")
    table_columns = {
        "predictions": responses.drop("json_body").columns,
        "quarantine": responses.columns,
    }
    scored, quarantined = write_split_tables(
        responses, output_path, destination, table_columns
    )
    return union_rows(scored, quarantined.drop("json_body"))


def train_scratch_model(spark: SparkSession, data_dir: str) -> str:
    """Train the classifier on the samples in `data_dir` and return the saved model's path."""
    model_path = scratch_path(spark, "model")
    save_model(
        spark, fit_wine_model(load_input(spark, data_dir, "wine_samples")), model_path
    )
    return model_path


def prediction_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class or a rejection for each prediction request."""
    model_path = train_scratch_model(spark, data_dir)
    input_path = table_path(data_dir, "web_requests")
    return run_scoring(spark, model_path, input_path, scratch_path(spark, "scoring"))


def prediction_request_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's JSON array into named feature columns, flagging invalid requests."""
    requests = _distinct_prediction_requests(
        load_input(spark, data_dir, "web_requests")
    )
    return parse_requests(requests, FEATURES).drop("json_body")


def request_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature in the valid requests with its range in the labelled samples."""
    labelled = load_input(spark, data_dir, "wine_samples").filter(
        col(LABEL).isNotNull()
    )
    return feature_ranges(
        labelled, prediction_request_parsing(spark, data_dir), FEATURES
    )


def _distinct_prediction_requests(requests: DataFrame) -> DataFrame:
    return (
        filter_by_route(requests, "predict")
        .select("request_id", "json_body")
        .distinct()
    )
