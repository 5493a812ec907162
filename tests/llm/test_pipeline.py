"""Test the pipeline end to end on a small corpus with one synthetic case per stage."""

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.jobs import SURROGATE_KEY_SETTING
from tallyhouse.plans.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_rows, random_text, tokenizer_path
from tests.support import assert_rows, frame, collect_rows, override_settings

SURROGATE_KEY_CONFIG = {SURROGATE_KEY_SETTING: "made up for the test"}


def write_input_tables(spark, folder, rows: list, labels: list, items: list) -> str:
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = frame(spark, labels, "doc_id bigint, quality int, toxic int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    frame(spark, items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    item = random_text(500, 30)
    email = "kim.lee@example.org"
    high_quality = [(n, random_text(n, 80)) for n in range(40)]
    low_quality = [
        (n, random_text(n, 80).upper().replace(" ", "!! ")) for n in range(40, 60)
    ]
    stage_cases = [
        (60, f"{high_quality[0][1]} more"),
        (61, f"{random_text(61, 40)} {item}"),
        (62, f"{random_text(62, 80)} {email}"),
    ]
    labels = (
        [(n, 1, 0) for n, _ in high_quality]
        + [(n, 0, None) for n, _ in low_quality]
        + [(None, None, None)]
    )
    folder = write_input_tables(
        spark,
        tmp_path,
        high_quality + low_quality + stage_cases + make_edge_case_rows(),
        labels,
        [(1, item)],
    )

    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    with override_settings(spark, SURROGATE_KEY_CONFIG):
        for name, stage in corpus_pipeline.STAGES:
            stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    ids = [
        {n for (n,) in collect_rows(df.select("doc_id")) if n in range(100)}
        for df in stage_dfs
    ]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:], strict=False)]
    assert dropped_ids == [set(range(40, 60)), {60}, {61}, set(), set()]

    scrubbed = stage_dfs[-2].filter("doc_id = 62").first()
    assert email not in scrubbed.text
    assert scrubbed.n_chars == len(scrubbed.text)
    pieces = sorted(
        collect_rows(stage_dfs[-1].filter("doc_id = 62").select("start", "ids"))
    )
    token_ids = np.frombuffer(b"".join(piece for _, piece in pieces), "<u2").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    assert tokenizer.decode(token_ids[:-1]) == scrubbed.text


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    with override_settings(spark, SURROGATE_KEY_CONFIG):
        assert_rows(
            corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], [], [])),
            [],
        )
