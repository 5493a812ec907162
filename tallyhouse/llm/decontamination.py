"""Detect benchmark contamination in documents using exact and fuzzy substring matching.

A passage may start at any character offset of a benchmark item, so both partial and full matches
are detected. Items are searched in blocks of bounded size; see `qgrams` for the algorithm. The
corpus is scanned once per block, and is not shuffled if the benchmark fits in a single block.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    size,
    xxhash64,
)

from tallyhouse.columns import to_column
from tallyhouse.llm.arrays import to_struct_list_array
from tallyhouse.llm.frames import (
    unwrap_rows,
    wrap_rows,
    fingerprint,
    map_texts,
    sanitize_text,
)
from tallyhouse.llm.qgrams import PassageIndex, merge_overlaps
from tallyhouse.llm.texts import chunk_batches, normalize_texts
from tallyhouse.plans.scratch import materialize

_LEAKS_TYPE = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)
_STARTS_PER_SECTION = 2_000


class LeakPolicy(NamedTuple):
    """Settings for leak detection. Matching ignores case, whitespace and punctuation.

    A document is contaminated if it contains `passage_chars` consecutive characters of an item, or
    all of a shorter item, with at most `edit_rate` edits per character. Items under `min_chars` are
    too short to indicate contamination and are skipped. `q` is the q-gram size of the filter.
    Each search block holds about `passages_per_block * passage_chars` characters.
    """

    passage_chars: int = 100
    min_chars: int = 20
    edit_rate: float = 0.1
    q: int = 8
    passages_per_block: int = 20_000


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    policy: LeakPolicy = LeakPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a `leaks` column with the spans that match `benchmark`, a table of `item_id, text`.

    Each leak has an `item_id`, zero-based `start` and `end` character offsets, and `edits`, the
    edit distance of its closest passage. The array is empty for null or empty text, or an empty
    benchmark. Duplicate rows are preserved, and an existing `leaks` column is replaced.
    """
    marked = _with_leaks(wrap_rows(docs, id_col, text_col), benchmark, policy)
    return unwrap_rows(marked, {"leaks": col("leaks")})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    policy: LeakPolicy = LeakPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which `mark_leaks` finds a leak and return the rest unchanged."""
    marked = _with_leaks(wrap_rows(docs, id_col, text_col), benchmark, policy)
    return marked.filter(size("leaks") == 0).select("row.*")


def _with_leaks(
    wrapped: DataFrame, benchmark: DataFrame, policy: LeakPolicy
) -> DataFrame:
    if not 2 <= policy.q <= policy.min_chars <= policy.passage_chars:
        raise ValueError("the policy needs 2 <= q <= min_chars <= passage_chars")
    sections = materialize(_split_benchmark(benchmark, policy), "sections")
    passage_count = sections.agg(
        F.sum(F.ceil(length("section") / policy.passage_chars))
    ).first()[0]
    block_count = ceil((passage_count or 1) / policy.passages_per_block)
    block_col = pmod(xxhash64("item_id", "section"), lit(block_count))

    def search_block(block_id: int) -> DataFrame:
        block_sections = sections.filter(block_col == block_id).toArrow()
        return wrapped.withColumn("leaks", _find_block_leaks(block_sections, policy))

    marked = search_block(0)
    if block_count == 1:
        return marked
    join_key = fingerprint("id", "text").alias("key")
    block_leaks = [
        materialize(
            search_block(block_id).select(join_key, explode("leaks").alias("leak")),
            "leaks",
        )
        for block_id in range(1, block_count)
    ]
    extra_leaks = (
        reduce(DataFrame.union, block_leaks)
        .groupBy("key")
        .agg(collect_set("leak").alias("more"))
    )
    merged_leaks = array_sort(array_union("leaks", coalesce("more", array())))
    return (
        marked.select("*", join_key)
        .join(extra_leaks, "key", "left")
        .withColumn("leaks", merged_leaks)
    )


def _split_benchmark(benchmark: DataFrame, policy: LeakPolicy) -> DataFrame:
    """Normalize items and split them into deduplicated sections so that no item overflows a block.

    Adjacent sections overlap by `passage_chars - 1`, so every passage is fully contained in one.
    """
    overlap = policy.passage_chars - 1
    section_size = _STARTS_PER_SECTION + overlap

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            normalized = normalize_texts(batch["text"])
            rows = []
            sections = []
            for row, chars in enumerate(
                np.split(normalized.chars, normalized.offsets[1:-1])
            ):
                item = chars[1:-1].tobytes().decode("utf-32-le")
                if len(item) >= policy.min_chars:
                    starts = range(0, max(1, len(item) - overlap), _STARTS_PER_SECTION)
                    rows += [row] * len(starts)
                    sections += [item[start : start + section_size] for start in starts]
            item_ids = batch["item_id"].take(pa.array(rows, pa.int64()))
            yield pa.record_batch(
                {"item_id": item_ids, "section": pa.array(sections, pa.string())}
            )

    items = benchmark.select(
        to_column("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    return items.mapInArrow(split_items, "item_id bigint, section string").distinct()


def _find_block_leaks(block: pa.Table, policy: LeakPolicy) -> Column:
    """Build an expression that matches the `text` column against one block of sections."""
    if block.num_rows == 0:
        return array().cast(_LEAKS_TYPE)
    block = block.sort_by([("item_id", "ascending"), ("section", "ascending")])
    sections = block["section"].combine_chunks()
    index = PassageIndex(sections, policy.edit_rate, policy.q, policy.passage_chars)
    items = block["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")

    def find_leaks(texts: pa.Array) -> pa.Array:
        normalized = normalize_texts(texts)
        matches = index.search(normalized)
        matches[:, 1] = items.indices.to_numpy()[matches[:, 1]]
        rows, item_indices, starts, ends, edits = merge_overlaps(matches).T
        first, last = normalized.origins(rows, np.stack([starts, ends - 1]))
        item_ids = items.dictionary.take(item_indices)
        return to_struct_list_array(
            rows, len(texts), item_id=item_ids, start=first, end=last + 1, edits=edits
        )

    return map_texts("text", find_leaks, _LEAKS_TYPE)
