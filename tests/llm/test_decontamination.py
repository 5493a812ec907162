"""Test benchmark contamination detection against a brute-force edit-distance reference."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs, qgrams
from tallyhouse.llm.decontamination import LeakPolicy, drop_contaminated, mark_leaks
from tallyhouse.llm.texts import normalize_texts
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_extra_columns,
)
from tests.support import assert_rows, data_folder, frame, read_records, collect_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def substring_edit_distance(passage: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def add_typos(text: str, count: int, rng: Random) -> str:
    for _ in range(count):
        pos = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("x", 0), ("x", 1), ("", 1)])
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@pytest.mark.parametrize("hits_at_once", [40, 500_000])
def test_qgram_filter_finds_all_matches_within_edit_budget(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(1)

    def random_letters(count: int) -> str:
        return "".join(rng.choices("abcdé", k=count))

    passages = [random_letters(length) for length in (9, 25, 40, 40)]
    texts = [
        random_letters(rng.choice([0, 7, 20]))
        + add_typos(passage, typos, rng)
        + random_letters(typos % 3)
        for passage in passages * 4
        for typos in range(9)
    ]
    index = qgrams.PassageIndex(pa.array(passages), edit_rate=0.15, q=4)
    actual = {}
    for row, passage, _, _, edits in index.search(
        normalize_texts(pa.array(texts))
    ).tolist():
        actual[row, passage] = min(edits, actual.get((row, passage), edits))
    expected = {
        (row, passage_idx): edits
        for row, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := substring_edit_distance(passage, text))
        <= index.budgets[passage_idx]
    }
    assert actual == expected
    assert 0 < len(expected) < len(texts)
    assert np.all(index.needed_hits > 0)


@pytest.mark.parametrize("hits_at_once", [40, 500_000])
def test_finds_closest_passage_at_any_offset(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng, size = Random(3), 20
    # Synthetic benchmark items, and excerpts of them with random typos.
    items = ["".join(rng.choices("abcdé", k=length)) for length in (12, 21, 45)] + [
        "abc" * 12
    ]
    texts = [
        add_typos(item[start : start + size], typos, rng)
        for item in items
        for start in range(0, len(item) - 10, 2)
        for typos in range(6)
    ]
    index = qgrams.PassageIndex(
        pa.array(items), edit_rate=0.15, q=4, passage_chars=size
    )
    actual, expected = {}, {}
    for row, item_idx, _, _, edits in index.search(
        normalize_texts(pa.array(texts))
    ).tolist():
        actual[row, item_idx] = min(edits, actual.get((row, item_idx), edits))
    for item_idx, item in enumerate(items):
        passages = {
            item[start : start + size] for start in range(max(1, len(item) - size + 1))
        }
        for row, text in enumerate(texts):
            edits = min(substring_edit_distance(passage, text) for passage in passages)
            if edits <= index.budgets[item_idx]:
                expected[row, item_idx] = edits
    assert actual == expected
    assert 0 < len(expected) < len(texts)


@pytest.mark.parametrize(("put", "taken"), [("0", 1), ("0", 0), ("", 1)])
def test_detects_excerpt_at_every_offset_of_long_item(spark, put, taken):
    # A synthetic benchmark item, excerpted with evenly spaced typos.
    item = "".join(
        Random(4).choices([chr(code) for code in range(0x4E00, 0x9000)], k=2_300)
    )

    def make_excerpt(start: int, edits: int) -> str:
        text = item[start : start + 100]
        for pos in range(8 * edits, 0, -8):
            text = text[:pos] + put + text[pos + taken :]
        return f"before {text} after"

    cases = [(start, edits) for start in range(len(item) - 99) for edits in (0, 10, 11)]
    docs_df = documents(
        spark, [(doc_id, make_excerpt(*case)) for doc_id, case in enumerate(cases)]
    )
    marked_df = mark_leaks(docs_df, frame(spark, [(1, item)], BENCHMARK_SCHEMA))
    expected = [
        (doc_id, [edits] * (edits <= 10)) for doc_id, (_, edits) in enumerate(cases)
    ]
    assert_rows(marked_df.select("doc_id", "leaks.edits"), expected)


@pytest.mark.parametrize(
    "policy",
    [LeakPolicy(), LeakPolicy(passages_per_block=5), LeakPolicy(passages_per_block=1)],
)
def test_drops_only_contaminated_documents(spark, policy):
    long_item = random_text(1, 60)
    short_item = random_text(2, 8)
    items = [
        (1, long_item),
        (2, short_item),
        (2, short_item),
        (3, None),
        (4, "one"),
        (None, ""),
    ]
    contaminated = [
        (1, f"{random_text(3, 40)} {long_item} {random_text(4, 40)}"),
        (2, short_item.upper().replace(" ", ",\n")),
        (3, add_typos(long_item, 15, Random(2))),
        (None, f"{random_text(5, 50_000)} {long_item[70:230]}"),
    ]
    clean = [
        (5, f"{random_text(6, 30)} {long_item[100:150]} {random_text(7, 30)}"),
        *make_edge_case_rows(),
    ]
    benchmark_df = frame(spark, items, BENCHMARK_SCHEMA)
    decontaminated_df = drop_contaminated(
        documents(spark, contaminated + clean), benchmark_df, policy
    )
    assert_rows(decontaminated_df, with_extra_columns(clean))


def test_leak_offsets_refer_to_original_text(spark):
    item = random_text(1, 50)
    prefix = "İ 😀 --  intro:  "
    docs_df = documents(spark, [(1, f"{prefix}{item.upper()}!!"), (2, None)])
    marked_df = mark_leaks(docs_df, frame(spark, [(7, item)], BENCHMARK_SCHEMA))
    leak = {
        "item_id": 7,
        "start": len(prefix),
        "end": len(prefix) + len(item),
        "edits": 0,
    }
    assert marked_df.columns == docs_df.columns
    assert dict(collect_rows(marked_df.select("doc_id", "leaks"))) == {1: [leak], 2: []}


def test_handles_empty_input(spark):
    rows = [(1, random_text(1, 30))]
    benchmark_df = frame(spark, [(1, random_text(1, 30))], BENCHMARK_SCHEMA)
    assert_rows(
        drop_contaminated(documents(spark, rows), benchmark_df.limit(0)),
        with_extra_columns(rows),
    )
    assert_rows(mark_leaks(documents(spark, []), benchmark_df), [])


def test_flags_supplied_documents_containing_benchmark_items(spark):
    folder = data_folder("sf0.01")
    items = [item["text"].lower() for item in read_records(folder, "benchmark")]
    expected = [
        (doc["doc_id"], any(item in text for item in items))
        for doc in read_records(folder, "documents")
        for text in [doc["text"].lower()]
    ]
    assert_rows(jobs.benchmark_leaks(spark, folder).drop("leaks"), expected)
