"""Resolve roots in parent-child hierarchies where each row has at most one parent.

Node IDs must be unique. A root is a row whose parent is null or not in the table. Paths are
resolved by pointer jumping, so the number of passes is logarithmic in the depth, and each pass
processes only the unresolved rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from tallyhouse.columns import to_column, value_of
from tallyhouse.operators.sets import union_rows
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import counted_lookup, lookup_join

_JUMPS_PER_PASS = 3

# A path runs from `node` to its ancestor `top` over `depth` edges; `total` is its value sum.
# `next` is the parent ID of `top`, or null once `top` is known to be a root.
_PATH_COLUMNS = ["node", "top", "next", "depth", "total"]


def resolve_roots(df: DataFrame, node: str, parent: str, value: str) -> DataFrame:
    """Return `root_id`, `depth`, `path_total` and `is_leaf` for each node.

    `path_total` sums `value` from the node to its root inclusive, treating null as 0. Root, depth
    and total are null for nodes in a cycle and their descendants.
    """
    paths = _initial_paths(df, node, parent, value)
    internal_paths = _resolve_internal_paths(paths)
    resolved = _final_pointer_jump(paths, internal_paths)
    has_root = col("next").isNull()
    internal_nodes = internal_paths.select("node", lit(True).alias("has_children"))
    return resolved.join(internal_nodes, "node", "left").select(
        col("node").alias(node),
        when(has_root, col("top")).alias("root_id"),
        when(has_root, col("depth")).alias("depth"),
        when(has_root, col("total")).alias("path_total"),
        col("has_children").isNull().alias("is_leaf"),
    )


def find_roots(df: DataFrame, node: str, parent: str) -> DataFrame:
    """Return each node's `root_id`, which is null for nodes in a cycle and their descendants."""
    paths = _initial_paths(df, node, parent)
    resolved = _final_pointer_jump(paths, _resolve_internal_paths(paths))
    root = when(col("next").isNull(), col("top"))
    return resolved.select(col("node").alias(node), root.alias("root_id"))


def detect_cycles(df: DataFrame, node: str, parent: str) -> DataFrame:
    """Return `reaches_cycle` for each node: true if its parent chain leads into a cycle."""
    roots = find_roots(df, node, parent)
    return roots.select(to_column(node), col("root_id").isNull().alias("reaches_cycle"))


def path_sums(
    df: DataFrame, node: str, parent: str, value: str, target: float
) -> DataFrame:
    """Return `leaf_count`, the min and max root-to-leaf totals, and `has_target` per `root_id`."""
    resolved = resolve_roots(df, node, parent, value)
    total = col("path_total")
    return (
        resolved.filter(col("is_leaf") & col("root_id").isNotNull())
        .groupBy("root_id")
        .agg(
            count("*").alias("leaf_count"),
            F.min(total).alias("min_total"),
            F.max(total).alias("max_total"),
            bool_or(total == target).alias("has_target"),
        )
    )


def _initial_paths(
    df: DataFrame, node: str, parent: str, value: str | None = None
) -> DataFrame:
    zero = lit(0).cast("bigint")
    return df.select(
        to_column(node).alias("node"),
        to_column(node).alias("top"),
        to_column(parent).alias("next"),
        zero.alias("depth"),
        (zero if value is None else coalesce(value_of(df, value), zero)).alias("total"),
    )


def _resolve_internal_paths(paths: DataFrame) -> DataFrame:
    """Resolve paths for internal nodes. Most nodes are leaves, which need only one final jump."""
    parents = paths.select(col("next").alias("node")).distinct()
    return _extend_to_roots(paths.join(parents, "node", "left_semi"))


def _extend_to_roots(paths: DataFrame) -> DataFrame:
    """Extend every path to its root. Paths left with a non-null `next` lead into a cycle."""
    is_pending = col("next").isNotNull()
    resolved_dfs, path_length, max_depth = [], 1, 0
    paths = paths.withColumn("is_new", lit(True))
    while True:
        paths = materialize(paths, "paths")
        key_stats = paths.groupBy("next").agg(
            count("*").alias("count"), F.max("depth").alias("depth")
        )
        max_key_count, depth = key_stats.agg(
            F.max(when(is_pending, col("count"))),
            F.max(when(~is_pending, col("depth"))),
        ).first()
        resolved_dfs.append(
            paths.filter(col("is_new") & ~is_pending).select(_PATH_COLUMNS)
        )
        pending = paths.filter(is_pending).select(_PATH_COLUMNS)
        max_depth = max(max_depth, depth or 0)
        # Each pending path spans `path_length` nodes. If it led to a root, one of its ancestors
        # would be at depth `path_length - 2` and would already be resolved.
        if max_key_count is None or max_depth < path_length - 2:
            return union_rows(pending, *resolved_dfs)

        # Every jump in this pass joins the same pending paths, so salt them only once.
        join_pending = counted_lookup(
            pending, "next", key_stats.filter(is_pending), max_key_count
        )
        extended = pending
        resolved = paths.filter(~is_pending).select(_PATH_COLUMNS)
        for _ in range(_JUMPS_PER_PASS):
            extended = _pointer_jump(extended.union(resolved), join_pending)
        path_length *= _JUMPS_PER_PASS + 1
        referenced_nodes = pending.select(col("next").alias("node")).distinct()
        referenced_paths = paths.filter(~is_pending).join(
            referenced_nodes, "node", "left_semi"
        )
        paths = union_rows(
            extended.withColumn("is_new", lit(True)),
            referenced_paths.withColumn("is_new", lit(False)),
        )


def _final_pointer_jump(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    return _pointer_jump(
        known_paths, lambda lookup: lookup_join(paths, lookup, "next", "left")
    )


def _pointer_jump(
    known_paths: DataFrame, join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Extend each path with the known path starting at its `next`, or end it if none matches."""
    ancestors = known_paths.selectExpr(
        "node AS next", "struct(top, next, depth, total) AS above"
    )
    return join_fn(ancestors).selectExpr(
        "node",
        "coalesce(above.top, top) AS top",
        "above.next AS next",
        "depth + coalesce(above.depth + 1, 0) AS depth",
        "total + coalesce(above.total, 0) AS total",
    )
