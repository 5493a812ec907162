"""Score JSON prediction requests from a batch or streaming DataFrame."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when

from tallyhouse.columns import columns
from tallyhouse.functions.requests import parse_feature_json
from tallyhouse.ml.forest import model_features, predict_batch

SCORED, REJECTED = "scored", "rejected"


def parse_requests(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse `json_body` into `is_valid` and one column per feature (null for an invalid body)."""
    # Explode a single-element array so that downstream filters don't re-evaluate the parse.
    parse_expr = explode(array(parse_feature_json("json_body", features)))
    parsed_df = requests.withColumn("_parsed", parse_expr)
    is_valid = col("_parsed").isNotNull().alias("is_valid")
    return parsed_df.select("*", is_valid, "_parsed.*").drop("_parsed")


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Add `status` and `prediction` to each request, rejecting invalid bodies without raising."""
    features = model_features(model)
    scored_df = predict_batch(model, parse_requests(requests, features))
    status = when(col("is_valid"), SCORED).otherwise(REJECTED)
    return scored_df.select(
        *columns(requests.columns), status.alias("status"), "prediction"
    )
