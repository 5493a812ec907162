"""Pseudonymize personal data with surrogates that preserve readability and referential integrity.

Each entity maps to the same surrogate across the corpus, distinct entities map to distinct
surrogates, and no surrogate collides with a real entity in the corpus. Given names are the
exception to the last rule: they are substituted for one another. Only documents that contain
an entity are shuffled.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    inline,
    length,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
)

from tallyhouse.llm.arrays import to_struct_list_array
from tallyhouse.llm.entities import find_mentions
from tallyhouse.llm.frames import (
    unwrap_rows,
    wrap_rows,
    fingerprint,
    map_texts,
    sanitize_text,
)
from tallyhouse.llm.surrogates import (
    ATTEMPTS_PER_LENGTH,
    generate_surrogate,
    render_surrogate,
)
from tallyhouse.llm.texts import chunk_slices
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import lookup_join

_MAX_ATTEMPTS = 10 * ATTEMPTS_PER_LENGTH
# Use large chunks: the prefilters are recompiled per chunk and need no intermediate arrays.
_SCAN_BYTES = 8 << 20
_MENTIONS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, kind: string, value: string>>"
)
_REPLACED_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, kind: string>>"
_ENTITY_KEYS = ["kind", "value"]


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str | None = None,
    length_col: str | None = None,
) -> DataFrame:
    """Replace personal data with surrogates that are deterministic for a given `key` and corpus.

    Covers email, IP and street addresses; phone, card, bank account and social security numbers;
    credentials; and names that follow a title, an introduction or a known given name.
    If `spans_col` is set, that column is added or overwritten with the `start`, `end` and `kind`
    of each replaced span in the original text.
    If `docs` has a column named `length_col`, it is updated with the length of each changed text.

    Texts without entities, including null and empty texts, are unchanged. Duplicate rows and all
    other columns are preserved. IDs may be null or duplicated.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    scanned = wrap_rows(docs, id_col, text_col).withColumn(
        "mentions", map_texts("text", _extract_mentions, _MENTIONS_SCHEMA, _SCAN_BYTES)
    )
    has_entities = size("mentions") > 0
    pii_docs = scanned.filter(has_entities).select(
        fingerprint("id", "text").alias("document"), "row", "mentions"
    )
    pii_docs = materialize(pii_docs, "personal")
    mentions = pii_docs.select("document", inline("mentions"))

    resolved = lookup_join(mentions, assign_surrogates(mentions, key), _ENTITY_KEYS)
    edit = struct("start", "end", *_ENTITY_KEYS, "surrogate")
    edits = resolved.groupBy("document").agg(
        sort_array(collect_set(edit)).alias("edits")
    )
    rewritten = arrow_udf(_rewrite_texts, "string")(
        sanitize_text(col("row")[text_col]), "edits"
    )
    changed = pii_docs.join(edits, "document").withColumn("text", rewritten)

    spans = transform("mentions", lambda mention: mention.dropFields("value")).cast(
        _REPLACED_SPANS_SCHEMA
    )
    output_cols = {spans_col: spans} if spans_col else {}
    unchanged = unwrap_rows(scanned.filter(~has_entities), output_cols)
    if length_col in docs.columns:
        output_cols[length_col] = length("text").cast(docs.schema[length_col].dataType)
    return unchanged.union(unwrap_rows(changed, {text_col: col("text"), **output_cols}))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each distinct `kind` and canonical `value`.

    Each round generates a candidate for every pending entity. An entity is retried if its
    candidate collides with a real value, an assigned surrogate, or the candidate of an entity
    that sorts before it.
    """

    @arrow_udf("string")
    def generate(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = zip(
            kinds.to_pylist(), values.to_pylist(), attempts.to_pylist(), strict=True
        )
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    pending = entities.select(_ENTITY_KEYS).distinct()
    # A row with a null value only reserves its surrogate: it sorts ahead of any candidate.
    null_value = lit(None).cast("string").alias("value")
    real_entities = pending.filter(col("kind") != "given_name")
    reserved = real_entities.select("kind", null_value, col("value").alias("surrogate"))
    is_first = (
        row_number().over(Window.partitionBy("surrogate", "kind").orderBy("value")) == 1
    )
    assigned = []
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.select(
            *_ENTITY_KEYS, generate(*_ENTITY_KEYS, lit(attempt)).alias("surrogate")
        )
        ranked = candidates.union(reserved).withColumn("won", is_first)
        ranked = materialize(ranked.filter(col("value").isNotNull()), "surrogates")
        assigned.append(ranked.filter("won").drop("won"))
        pending = ranked.filter(~col("won"))
        if pending.count() == 0:
            return reduce(DataFrame.union, assigned)
        reserved = reserved.union(assigned[-1].select("kind", null_value, "surrogate"))
    raise RuntimeError(
        "the corpus leaves too few unused values for distinct surrogates"
    )


def _extract_mentions(texts: pa.Array) -> pa.Array:
    records = [
        (row, *mention)
        for row, mentions in find_mentions(texts)
        for mention in mentions
    ]
    rows, starts, ends, kinds, values = (
        zip(*records, strict=True) if records else [()] * 5
    )
    return to_struct_list_array(
        np.array(rows, np.int64),
        len(texts),
        start=pa.array(starts, pa.int64()),
        end=pa.array(ends, pa.int64()),
        kind=pa.array(kinds, pa.string()),
        value=pa.array(values, pa.string()),
    )


def _rewrite_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, edits in batches:
        for chunk in chunk_slices(texts):
            rewritten = map(
                _apply_edits, texts[chunk].to_pylist(), edits[chunk].to_pylist()
            )
            yield pa.array(list(rewritten), pa.string())


def _apply_edits(text: str, edits: list[dict]) -> str:
    parts, cursor = [], 0
    for start, end, kind, value, surrogate in map(dict.values, edits):
        parts += [
            text[cursor:start],
            render_surrogate(kind, text[start:end], value, surrogate),
        ]
        cursor = end
    return "".join([*parts, text[cursor:]])
