"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns,
regardless of their names. Null text is treated as empty, ids may be null or duplicated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.privacy import replace_personal_data
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.plans.scratch import materialize


def filter_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of being low quality exceeds 0.5; no-op without labels."""
    return filter_by_quality(
        docs, jobs.train_quality_model(spark, sf_dir), min_grade=jobs.OFFENSIVE
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, jobs.load_table(spark, sf_dir, "benchmark"))


def pseudonymize_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and update `n_chars` for modified documents."""
    return replace_personal_data(
        docs, jobs.get_surrogate_key(spark), length_col="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids."""
    return pack_documents(docs, jobs.build_packing_encoder(spark), jobs.SEQUENCE_LENGTH)


STAGES = [
    ("quality", filter_low_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", pseudonymize_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing the output of each."""
    docs = jobs.load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
