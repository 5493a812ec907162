"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text), `labels` for a subset of them (doc_id, quality
and toxic as 0 or 1), a `benchmark` that must not leak into training data (item_id, text), and
`embeddings` (vec_id, embedding).
"""

import os
import warnings
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from tallyhouse.llm.decontamination import mark_leaks
from tallyhouse.llm.license_rules import FAMILY_MENTION_RULES, RULES
from tallyhouse.llm.licenses import license_score, scan_licenses, unsuppressed_labels
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.privacy import replace_personal_data
from tallyhouse.llm.quality import QualityModel, quality_scores, train_quality
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizing import TextEncoder
from tallyhouse.llm.toxicity import toxicity_score, train_toxicity
from tallyhouse.plans.scratch import scratch_path
from tallyhouse.sources.catalog import table_path

JUNK, OFFENSIVE, SOUND = GRADES = (0, 1, 2)
SEQUENCE_LENGTH = 1024
SURROGATE_KEY_SETTING = "spark.tallyhouse.surrogateSecret"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(doc_id: Column) -> Column:
    """Flag the 20% holdout set, whose labels are excluded from training; null for a null id."""
    return crc32(doc_id.cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model with three grades: junk, well-formed but toxic, and clean text."""
    prose_grade = when(col("toxic") == 1, OFFENSIVE).otherwise(SOUND)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, prose_grade)
    ratings = _load_training_labels(spark, data_dir).select(
        "doc_id", grade.alias("grade")
    )
    return train_quality(_load_texts(spark, data_dir), ratings, GRADES)


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate secret, or warn and use a public key meant for trial runs."""
    secret = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret:
        message = f"without {SURROGATE_KEY_SETTING}, anyone can test guesses against the surrogates"
        warnings.warn(message, stacklevel=2)
    return (secret or "trial run").encode()


def build_packing_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Build a byte-level BPE encoder that uses id 0 as the end-of-document token."""
    return TextEncoder(
        spark, _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), end_id=0
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `contaminated` flag and its benchmark matches as `leaks`."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    marked = mark_leaks(docs.select("doc_id", "text"), benchmark)
    return marked.select("doc_id", (size("leaks") > 0).alias("contaminated"), "leaks")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's MIT, Apache and GPL family mentions, license labels and score.

    `n_base`, `first_word`, `last_word` and `base_labels` cover all family mentions, including those
    suppressed by a more specific rule. Labels are comma-separated, and empty if there are none.
    """
    scanned = scan_licenses(_load_texts(spark, data_dir))
    detections = col("detections")
    family_rule_ids = [*map(RULES.index, FAMILY_MENTION_RULES)]
    mentions = F.filter(
        detections, lambda detection: detection["rule"].isin(family_rule_ids)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["first_word"]).alias("first_word"),
        array_max(mentions["first_word"]).alias("last_word"),
        format_labels(mentions["label"]).alias("base_labels"),
        format_labels(concat(mentions["label"], unsuppressed_labels(detections))).alias(
            "labels"
        ),
        license_score(detections).alias("score"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum id and the size of each document's near-duplicate cluster."""
    return cluster_near_duplicates(_load_texts(spark, data_dir))


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    encoder = TextEncoder(
        spark, _tokenizer_path(tokenizer_dir, "word_bpe_49k.json"), end_id=1
    )
    output_dir = scratch_path(spark, "token-ids")
    write_token_files(_load_texts(spark, data_dir), encoder, output_dir)
    stored = read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings; report per-document counts and a hash of the rest."""
    cleaned = remove_repeats(_load_texts(spark, data_dir), min_bytes=200)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    encoder = build_packing_encoder(spark, tokenizer_dir)
    id_type = encoder.id_type

    @arrow_udf("bigint")
    def checksum(pieces: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(ids.as_buffer(), id_type).astype("<u4") for ids in pieces
        )
        return pa.array(list(map(zlib.crc32, uint32_ids)), pa.int64())

    pieces = pack_documents(_load_texts(spark, data_dir), encoder, SEQUENCE_LENGTH)
    digest = checksum("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = _load_texts(spark, data_dir)
    model = train_toxicity(docs, _load_training_labels(spark, data_dir))
    held_out = is_held_out(col("doc_id")).alias("held_out")
    scored = docs.select(
        "doc_id", held_out, toxicity_score(model, "text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates and return each document's text and replaced spans."""
    docs = _load_texts(spark, data_dir)
    scrubbed = replace_personal_data(
        docs, get_surrogate_key(spark), spans_col="replaced"
    )
    return scrubbed.select(
        "doc_id", "text", size("replaced").alias("n_replaced"), "replaced"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of not being junk, and `keep` flag."""
    docs = _load_texts(spark, data_dir)
    scores = quality_scores(
        train_quality_model(spark, data_dir), "text", min_grade=OFFENSIVE
    )
    held_out = is_held_out(col("doc_id")).alias("held_out")
    scored = docs.withColumn("scores", scores).select("doc_id", held_out, "scores.*")
    return scored.withColumn("keep", col("tail_probability") >= 0.5)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by cosine similarity for every 50th embedding, excluding itself."""
    vectors = load_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )
    return neighbours.toDF("query_id", "rank", "vec_id", "score")


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
