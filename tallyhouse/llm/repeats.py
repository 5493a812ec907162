"""Exact substring deduplication: use suffix arrays to remove every long string that repeats.

A single suffix array would be many times the size of the corpus. Instead, byte windows are
bucketed by content so that identical windows are co-located, and each bucket gets its own suffix
array (see `segments` and `suffix_sorting`):

1. Adjacent windows with the same anchor are shuffled together as one segment.
2. Only anchor hashes are shuffled at first. A segment whose anchor is unique in the corpus
   can't repeat, which filters out most of the text.
3. Identical segments are deduplicated within their bucket and carry a copy count.
4. A bucket that is still oversized, e.g. at the boundary of a common passage, is split by the
   anchor's position in the window and by the bytes that all such windows share. Only its distinct
   segments are split. Each is the parent (`holder`) of its parts, as a document is of its segments.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    md5,
    sequence,
    size,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from tallyhouse.columns import to_column
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    portions,
    concat_ranges,
    to_struct_list_array,
    find_runs,
)
from tallyhouse.llm.frames import unwrap_rows, fingerprint, map_texts
from tallyhouse.llm.segments import (
    WORD_BYTES,
    count_anchor_positions,
    split_into_segments,
    merge_periodic_segments,
    repeated_spans,
    merge_spans,
)
from tallyhouse.llm.texts import chunk_slices, chunk_batches
from tallyhouse.plans.scratch import materialize, release
from tallyhouse.plans.sizing import repartition_for_fanout
from tallyhouse.plans.skew import lookup_join

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_COUNT_BATCH_BYTES = 4 << 20
_SORT_BATCH_BYTES = 400_000


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_segments: int = 16,
) -> DataFrame:
    """Add `repeats` (byte ranges from `start` to `end`) and `kept` (remaining bytes) to each row.

    A byte is repeated if it lies in a substring of `min_bytes` bytes that also occurs at another
    position in any row, including its own. All occurrences are removed. Ranges are maximal and
    may split a UTF-8 character. `kept` is empty for null and empty texts, and duplicate rows count
    as repeats of each other. IDs may be null or duplicated. Existing `repeats` and `kept` columns
    are overwritten.

    `bucket_segments` limits the distinct segments per suffix array and does not affect the result.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"repeats must be at least {WORD_BYTES} bytes long")
    text = coalesce(to_column(text_col).cast("binary"), lit(b""))
    keyed = docs.select(
        fingerprint(id_col, text_col).alias("document"),
        text.alias("text"),
        struct("*").alias("row"),
    )
    texts = keyed.drop("row")
    anchored = texts.join(
        materialize(_find_repeated_anchors(texts, min_bytes), "anchors"), "document"
    )
    levels, buckets = _split_oversized_buckets(
        _extract_segments(anchored, min_bytes), min_bytes, bucket_segments
    )
    spans = materialize(_segment_spans(buckets, min_bytes), "spans")
    for level in reversed(levels[1:]):
        spans = spans.union(materialize(_document_spans(level, spans), "spans"))
    merged = arrow_udf(_merge_span_lists, _SPANS_SCHEMA)("spans")
    repeats = (
        _document_spans(levels[0], spans)
        .select("holder", merged)
        .toDF("document", "repeats")
    )
    repeats = materialize(repeats, "repeats")
    release(*levels)

    repeats_col = coalesce("repeats", array())
    joined = keyed.join(repeats, "document", "left")
    return unwrap_rows(
        joined,
        {"repeats": repeats_col, "kept": _remove_spans(col("text"), repeats_col)},
    )


def _find_repeated_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return the `anchors` of each `document` that occur more than once in the corpus."""

    def count_anchors_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, _COUNT_BATCH_BYTES):
            chunks = list(chunk_slices(batch["text"]))
            segments = [
                split_into_segments(batch["text"][chunk], window) for chunk in chunks
            ]
            rows = np.concatenate(
                [
                    seg.rows + chunk.start
                    for seg, chunk in zip(segments, chunks, strict=True)
                ]
            )
            anchors = np.concatenate([seg.anchors for seg in segments])
            order = anchors.argsort(kind="stable")
            rows, anchors = rows[order], anchors[order]
            _, counts = find_runs(anchors)
            occurrence_idx = concat_ranges(0, counts)
            is_first_in_doc = (occurrence_idx == 0) | (rows != np.roll(rows, 1))
            yield pa.record_batch(
                {
                    "document": batch["document"].take(rows[is_first_in_doc]),
                    "anchor": anchors[is_first_in_doc],
                    "earlier": occurrence_idx[is_first_in_doc],
                    "repeats_nearby": (counts > 1).repeat(counts)[is_first_in_doc],
                }
            )

    # Only each batch's first occurrence must be co-located, which reduces skew from hot anchors.
    in_multiple_batches = count("*").over(Window.partitionBy("anchor", "earlier")) > 1
    output_schema = (
        "document binary, anchor bigint, earlier bigint, repeats_nearby boolean"
    )
    return (
        texts.mapInArrow(count_anchors_per_batch, output_schema)
        .withColumn("is_shared", in_multiple_batches | col("repeats_nearby"))
        .filter("is_shared")
        .groupBy("document")
        .agg(collect_set("anchor").alias("anchors"))
    )


def _extract_segments(anchored: DataFrame, window: int) -> DataFrame:
    """Extract the distinct segments and their `starts` for each document's (`holder`) `anchors`."""
    arrow_schema = pa.schema(
        {
            "holder": pa.binary(),
            "bucket": pa.int64(),
            "segment": pa.binary(),
            "starts": pa.list_(pa.int32()),
        }
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            segments = merge_periodic_segments(
                split_into_segments(batch["text"], window), window
            )
            is_candidate = np.isin(
                segments.anchors, batch["anchors"].flatten().to_numpy()
            )
            documents = batch["document"].to_pylist()
            texts = batch["text"].to_pylist()
            starts = defaultdict(list)
            for row, start, end, _, anchor in np.transpose(segments)[
                is_candidate
            ].tolist():
                starts[documents[row], anchor, texts[row][start:end]].append(start)
            if starts:
                columns = [*zip(*starts, strict=True), list(starts.values())]
                yield pa.record_batch(columns, schema=arrow_schema)

    output_schema = "holder binary, bucket bigint, segment binary, starts array<int>"
    return anchored.mapInArrow(extract, output_schema).withColumn(
        "holder_copies", lit(1)
    )


def _split_oversized_buckets(
    segments: DataFrame, window: int, bucket_segments: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the `holder`-to-`digest` mapping at each split level, and the size-bounded buckets.

    Only an unsplit (`whole`) segment can contain its anchor twice, and so repeat within itself.
    """
    levels, final_buckets = [], []

    def add_level(df: DataFrame) -> DataFrame:
        levels.append(
            materialize(df.withColumn("digest", unhex(md5("segment"))), "segments")
        )
        return levels[-1]

    def deduplicate(df: DataFrame) -> DataFrame:
        copies = F.sum(size("starts") * col("holder_copies")).alias("copies")
        segment_counts = df.groupBy("bucket", "digest", "segment").agg(copies)
        return segment_counts.withColumn("whole", lit(len(levels) == 1))

    segments = add_level(segments)
    # Once each anchor position has its own buckets, every bucket contains one distinct window.
    for bin_width in (ceil(sqrt(count_anchor_positions(window))), 1):
        sizes = segments.groupBy("bucket").agg(count_distinct("digest").alias("size"))
        oversized = materialize(sizes.filter(col("size") > bucket_segments), "crowded")
        if oversized.count() == 0:
            break
        final_buckets.append(
            deduplicate(segments.join(oversized, "bucket", "left_anti"))
        )
        to_split = deduplicate(segments.join(oversized, "bucket", "left_semi"))
        segments = add_level(
            _split_segments(
                repartition_for_fanout(to_split, "digest"), window, bin_width
            )
        )
    return levels, reduce(DataFrame.union, final_buckets, deduplicate(segments))


def _split_segments(segments: DataFrame, window: int, bin_width: int) -> DataFrame:
    """Split segments by anchor position in the window, in bins of `bin_width`, and rebucket."""

    def split_by_anchor(texts: pa.Array) -> pa.Array:
        rows, starts, ends, anchor_offsets, _ = np.array(
            split_into_segments(texts, window)
        ).astype(np.int32)
        return to_struct_list_array(
            rows,
            len(texts),
            first=starts,
            last=ends - window,
            at=starts + anchor_offsets,
        )

    subsegments = map_texts(
        "segment", split_by_anchor, "array<struct<first: int, last: int, at: int>>"
    )
    # Within a bin, the anchor lies `min_offset` to `max_offset` bytes after each window's start.
    anchor_pos = col("at")
    min_offset = col("nearest")
    max_offset = least(min_offset + bin_width, lit(count_anchor_positions(window))) - 1
    first = greatest("first", anchor_pos - max_offset)
    last = least("last", anchor_pos - min_offset)
    shared_bytes = substring(
        "segment", anchor_pos - min_offset + 1, window - (max_offset - min_offset)
    )
    lower = anchor_pos - col("last")
    upper = anchor_pos - col("first")
    bin_starts = sequence(lower - lower % bin_width, upper, lit(bin_width))
    return (
        segments.select("*", inline(subsegments))
        .withColumn("nearest", explode(bin_starts))
        .select(
            col("digest").alias("holder"),
            col("copies").alias("holder_copies"),
            xxhash64("bucket", min_offset, shared_bytes).alias("bucket"),
            substring("segment", first + 1, last - first + window).alias("segment"),
            array(first).alias("starts"),
        )
    )


def _segment_spans(distinct_segments: DataFrame, window: int) -> DataFrame:
    """Find the repeated `spans` in each distinct segment, omitting segments that have none."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in portions(batch["bytes"].to_numpy(), _SORT_BATCH_BYTES):
                buckets = batch["members"][chunk]
                digests, texts, copies = buckets.flatten().flatten()
                offsets = lengths_to_offsets(buckets.value_lengths().to_numpy())
                rows, starts, ends = repeated_spans(
                    texts, copies.to_numpy(), offsets, window
                )
                spans = to_struct_list_array(rows, len(texts), start=starts, end=ends)
                yield pa.record_batch({"digest": digests, "spans": spans}).take(
                    np.unique(rows)
                )

    buckets = (
        repartition_for_fanout(distinct_segments, "bucket")
        .groupBy("bucket")
        .agg(
            collect_list(struct("digest", "segment", "copies")).alias("members"),
            F.sum(length("segment")).alias("bytes"),
            ((F.sum("copies") > 1) | bool_or("whole")).alias("can_repeat"),
        )
    )
    # Batch buckets of similar size, since suffix sorting a batch takes as long as its largest.
    sorted_buckets = buckets.filter("can_repeat").sortWithinPartitions("bytes")
    return sorted_buckets.mapInArrow(
        find_spans, f"digest binary, spans {_SPANS_SCHEMA}"
    )


def _document_spans(segments: DataFrame, spans: DataFrame) -> DataFrame:
    """Collect segment `spans` per `holder`, as offsets into that holder. Spans may overlap."""

    def shift_spans(offset: Column) -> Column:
        return transform(
            "spans",
            lambda span: struct(
                *[(offset + span[field]).alias(field) for field in ("start", "end")]
            ),
        )

    joined = lookup_join(segments.select("holder", "digest", "starts"), spans, "digest")
    shifted_spans = flatten(transform("starts", shift_spans))
    return joined.groupBy("holder").agg(
        flatten(collect_set(shifted_spans)).alias("spans")
    )


def _merge_span_lists(lists: pa.Array) -> pa.Array:
    starts, ends = (values.to_numpy() for values in lists.flatten().flatten())
    rows, starts, ends = merge_spans(
        row_indices(lists.value_lengths().to_numpy()), starts, ends
    )
    return to_struct_list_array(rows, len(lists), start=starts, end=ends)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted `spans`. Casting to string and back is lossless."""
    gaps = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(text)),
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
