"""Cluster near-duplicate documents with LSH over banded DartMinHash signatures; see `darts`.

Texts whose signatures match in a whole band share a bucket, and are linked if their exact
similarity meets the threshold. No link within a bucket is lost, although its pairs are never
enumerated:

1. Deduplicate identical texts.
2. Compare each text with its bucket's pivot (the smallest node id). This merges almost all of a
   large group of near-duplicates.
3. Combine buckets whose pivots are now in the same component into a candidate group (the `circle`
   column). If a group still spans several components, compare the texts outside its largest
   component with the whole group, in tiles.
4. Before that comparison, prune large groups of texts with too many unique shingles to match any
   other member. These are false positives caused by shared boilerplate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    inline,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import splitmix64, lengths_to_offsets
from tallyhouse.llm.darts import (
    dart_minhash_signatures,
    paired_similarity,
    similarity_matrix,
    build_weighted_sets,
)
from tallyhouse.llm.frames import wrap_rows, fingerprint, map_texts
from tallyhouse.llm.texts import chunk_batches
from tallyhouse.operators.components import connected_components
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.sizing import repartition_for_fanout
from tallyhouse.plans.skew import lookup_join

# Target load for one side of a tile. A text's load is its size in bytes plus a fixed overhead.
_TILE_LOAD = 2 << 20
_TEXT_LOAD = 8 << 10
_ROUNDING = 1e-9


class SimilarityConfig(NamedTuple):
    """Settings for linking texts whose weighted Jaccard similarity is at least `threshold`.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands. With
    the defaults that is 1 in 330,000 at the threshold, and less than 1 in 10^12 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, cluster id (`class_id`) and cluster row count (`class_size`).

    A cluster is a connected component of linked texts, identified by its smallest document id
    (nulls last). A text shorter than one shingle is treated as a single shingle. Texts without
    words match only if they are identical, with null treated as empty. Duplicate rows are
    preserved, and other columns are ignored.
    """
    doc_digests, clusters = _assign_clusters(
        _with_document_keys(docs, id_col, text_col), config
    )
    return lookup_join(doc_digests, clusters, "digest").select(
        col("id").alias("doc_id"), col("keeper.id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one unmodified row with the smallest id per cluster; see `cluster_near_duplicates`."""
    keyed = _with_document_keys(docs, id_col, text_col)
    _, clusters = _assign_clusters(keyed, config)
    representatives = clusters.filter(col("keeper.digest") == col("digest"))
    is_first = (
        row_number().over(Window.partitionBy("document").orderBy("document")) == 1
    )
    return (
        keyed.select("document", "row", is_first.alias("is_first"))
        .filter("is_first")
        .join(
            representatives.select(_document_key(col("keeper"))),
            "document",
            "left_semi",
        )
        .select("row.*")
    )


def _document_key(record: Column) -> Column:
    return fingerprint(record["id"], record["digest"]).alias("document")


def _with_document_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    with_digest = wrap_rows(docs, id_col, text_col).withColumn("digest", md5("text"))
    return with_digest.select("*", _document_key(struct("id", "digest")))


def _assign_clusters(
    keyed: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Cluster the texts and return two DataFrames.

    The first has each row's `id` and `digest`. The second maps each digest to its cluster's
    representative (`keeper`) and row count (`class_size`).
    """
    buckets = map_texts(
        "text", lambda texts: _lsh_buckets(texts, config), "array<bigint>"
    )
    sketches = materialize(
        keyed.select("id", "digest", buckets.alias("buckets")), "sketches"
    )
    nodes = sketches.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "texts"
    )

    pairs = materialize(_pivot_candidate_pairs(nodes), "pairs")
    candidates = nodes.join(pairs, "node", "left_semi")
    candidates = candidates.select("node", _document_key(struct("id", "digest")))
    node_texts = (
        keyed.join(candidates, "document")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    node_texts = materialize(
        node_texts.withColumn("load", octet_length("text") + _TEXT_LOAD), "bodies"
    )

    components = connected_components(
        _verify_pivot_pairs(pairs, node_texts, config), "pivot", "node"
    )
    node_components = node_texts.join(components, "node", "left").select(
        "node", "load", coalesce("component", "node").alias("component")
    )
    node_components = materialize(node_components, "components")
    unresolved = _prune_dissimilar_members(
        _multi_component_members(_candidate_group_members(pairs, node_components)),
        node_texts,
        config,
    )
    if not unresolved.isEmpty():
        links = _tile_links(unresolved, node_texts, config)
        merged = connected_components(links, "component", "linked").toDF(
            "component", "merged"
        )
        node_components = lookup_join(node_components, merged, "component", "left")
        node_components = node_components.withColumn(
            "component", coalesce("merged", "component")
        )
    return sketches.select("id", "digest"), _select_representatives(
        nodes, node_components
    )


def _lsh_buckets(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    """Hash each band of each text's signature to a bucket key. Texts without words get none."""
    sets = build_weighted_sets(texts, config.shingle_words)
    has_words = sets.totals > 0
    signatures = dart_minhash_signatures(sets, config.bands * config.band_size)[
        has_words
    ]
    keys = np.zeros(len(signatures) * config.bands, np.uint64)
    for minhashes in signatures.view(np.uint64).reshape(-1, config.band_size).T:
        keys = splitmix64(keys ^ minhashes)
    offsets = lengths_to_offsets(has_words * config.bands).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, keys.view(np.int64))


def _pivot_candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Pair each `node` in a shared bucket with that bucket's smallest node, the `pivot`."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    pivots = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    pivots = materialize(pivots.filter(col("n") > 1).drop("n"), "pivots")
    return (
        lookup_join(node_buckets, pivots, "bucket").select("pivot", "node").distinct()
    )


def _verify_pivot_pairs(
    pairs: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(chunk_batches(batches), text_col="pivot_text"):
            sides = (batch[name] for name in ("text", "pivot_text"))
            similarities = paired_similarity(
                *[build_weighted_sets(s, config.shingle_words) for s in sides]
            )
            yield batch.select(["pivot", "node"]).filter(
                similarities >= config.threshold - _ROUNDING
            )

    texts = node_texts.select("node", "text")
    members = pairs.filter(col("pivot") != col("node")).join(texts, "node")
    text_pairs = members.join(texts.toDF("pivot", "pivot_text"), "pivot")
    return text_pairs.mapInArrow(filter_similar_pairs, "pivot bigint, node bigint")


def _candidate_group_members(pairs: DataFrame, node_components: DataFrame) -> DataFrame:
    """Return the members of each candidate group (`circle`), with their `component` and `load`."""
    pivot_groups = node_components.select(
        col("node").alias("pivot"), col("component").alias("circle")
    )
    members = (
        lookup_join(pairs, pivot_groups, "pivot").select("circle", "node").distinct()
    )
    return materialize(members.join(node_components, "node"), "circles")


def _multi_component_members(members: DataFrame) -> DataFrame:
    """Return the members of candidate groups that span multiple components.

    Adds the group's largest component (`host`) and the number of tile slices needed for all
    members (`slices`) and for those outside the largest component (`guest_slices`).
    """
    component_loads = members.groupBy("circle", "component").agg(
        F.sum("load").alias("load")
    )
    group_stats = component_loads.groupBy("circle").agg(
        max_by("component", "load").alias("host"),
        ceil(F.sum("load") / _TILE_LOAD).alias("slices"),
        ceil((F.sum("load") - F.max("load")) / _TILE_LOAD).alias("guest_slices"),
    )
    group_stats = materialize(group_stats.filter(col("guest_slices") > 0), "hosts")
    return materialize(lookup_join(members, group_stats, "circle"), "contested")


def _prune_dissimilar_members(
    members: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members of large groups that can't reach the threshold with any other member."""
    large_group_members = members.filter(col("guest_slices") > 1).select(
        "circle", "node"
    )
    if large_group_members.isEmpty():
        return members

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            sets = build_weighted_sets(batch["text"], config.shingle_words)
            key_columns = {
                name: batch[name].take(sets.rows) for name in ("circle", "node")
            }
            normalized_weights = sets.weights / sets.totals[sets.rows]
            yield pa.record_batch(
                {**key_columns, "shingle": sets.shingles, "share": normalized_weights}
            )

    dissimilar_members = (
        large_group_members.join(node_texts, "node")
        .mapInArrow(
            explode_shingles, "circle bigint, node bigint, shingle bigint, share double"
        )
        .groupBy("circle", "shingle")
        .agg(
            count("*").alias("n"),
            F.min("node").alias("node"),
            F.min("share").alias("share"),
        )
        .filter(col("n") == 1)
        .groupBy("circle", "node")
        .agg(F.sum("share").alias("own_share"))
        .filter(col("own_share") > 1 - config.threshold + 2 * _ROUNDING)
    )
    remaining = members.join(dissimilar_members, ["circle", "node"], "left_anti")
    return _multi_component_members(
        materialize(remaining.drop("host", "slices", "guest_slices"), "circles")
    )


def _tile_links(
    members: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect all components that share a similar pair in any group."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        sides = tile.filter(tile["is_guest"]), tile.filter(pc.invert(tile["is_guest"]))
        components = [side["component"].to_numpy() for side in sides]
        min_labels = components
        if all(side.num_rows for side in sides):
            texts = (side["text"].combine_chunks() for side in sides)
            similarities = similarity_matrix(
                *[build_weighted_sets(t, config.shingle_words) for t in texts]
            )
            min_labels = _min_connected_labels(
                similarities >= config.threshold - _ROUNDING, *components
            )
        return pa.table(
            {
                "component": np.concatenate(components),
                "linked": np.concatenate(min_labels),
            }
        )

    def assign_tiles(
        is_probe: bool, slice_count_col: str, other_slice_count_col: str
    ) -> Column:
        """Hash a member to one slice of its side and pair it with every slice of the other side."""
        slice_id = pmod(xxhash64("node"), col(slice_count_col))
        return transform(
            sequence(lit(0), col(other_slice_count_col) - 1),
            lambda other_slice_id: struct(
                lit(is_probe).alias("is_guest"),
                (slice_id if is_probe else other_slice_id).alias("guest_slice"),
                (other_slice_id if is_probe else slice_id).alias("slice"),
            ),
        )

    probe_tiles = when(
        col("component") != col("host"), assign_tiles(True, "guest_slices", "slices")
    )
    all_tiles = concat(
        assign_tiles(False, "slices", "guest_slices"), probe_tiles.otherwise(array())
    )
    replicated = members.join(node_texts, "node").select(
        "circle", "component", "text", inline(all_tiles)
    )
    tile_keys = ["circle", "guest_slice", "slice"]
    by_tile = repartition_for_fanout(replicated, tile_keys).groupBy(tile_keys)
    return by_tile.applyInArrow(compare_tile, "component bigint, linked bigint")


def _min_connected_labels(
    adjacency: np.ndarray, row_labels: np.ndarray, column_labels: np.ndarray
) -> list[np.ndarray]:
    """Return the smallest label reachable from each row and column of a biadjacency matrix."""
    while True:
        edge_labels = np.where(
            adjacency, np.minimum.outer(row_labels, column_labels), np.iinfo(int).max
        )
        new_row_labels = np.minimum(row_labels, edge_labels.min(axis=1))
        new_column_labels = np.minimum(column_labels, edge_labels.min(axis=0))
        if np.array_equal(new_row_labels, row_labels) and np.array_equal(
            new_column_labels, column_labels
        ):
            return [new_row_labels, new_column_labels]
        row_labels = new_row_labels
        column_labels = new_column_labels


def _select_representatives(nodes: DataFrame, node_components: DataFrame) -> DataFrame:
    sort_key = struct(col("id").isNull().alias("is_unnamed"), "id", "digest")
    members = nodes.drop("buckets").join(
        node_components.select("node", "component"), "node", "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "node")), "texts"
    )
    clusters = members.groupBy("component").agg(
        F.min(sort_key).alias("keeper"), F.sum("copies").alias("class_size")
    )
    assignments = lookup_join(members, materialize(clusters, "classes"), "component")
    return materialize(assignments.select("digest", "keeper", "class_size"), "keepers")
