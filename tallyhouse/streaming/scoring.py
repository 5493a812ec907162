"""Streaming model inference for prediction requests."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.ml.forest import model_path
from tallyhouse.ml.scoring import score_requests
from tallyhouse.sources.storage import StoragePath
from tallyhouse.sources.tables import merge_into
from tallyhouse.streaming.runtime import process_batches


def load_pinned_model(
    spark: SparkSession, model_location: str, checkpoint_path: str
) -> PipelineModel:
    """Load the model version that the stream started with, even if a newer one exists.

    The first call pins the current version by recording it in the checkpoint directory.
    """
    version_file = StoragePath(spark, checkpoint_path).child("model-version")
    if not version_file.exists():
        version_file.create_text(model_path(spark, model_location))
    return PipelineModel.load(version_file.read_text())


def score_stream(
    model: PipelineModel,
    requests_df: DataFrame,
    responses_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming requests and upsert one response per `request_id`.

    The query is stateless: a redelivered request produces the same response under the same key.
    """

    def score_batch(batch_df: DataFrame) -> None:
        responses_df = score_requests(model, batch_df.distinct()).drop("json_body")
        merge_into(responses_df, responses_path, "request_id")

    payloads_df = requests_df.select("request_id", "json_body")
    return process_batches(payloads_df, score_batch, checkpoint_path, interval)
