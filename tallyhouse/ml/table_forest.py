"""A random forest stored as a DataFrame, because deep trees grow with the training set size.

A tree's trunk consists of the nodes with too many rows for one task. They are split level by level
using histograms aggregated by Spark. Rows are then shuffled by tree and branch (a subtree below the
trunk), and each branch is trained in a single task. Scoring shuffles rows to their branches in the
same way, so for a deep forest only the trunks are ever collected.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tallyhouse.ml.trees import (
    BIN_COUNT,
    BRANCH,
    LEAF,
    NODE,
    bin_edges,
    bootstrap_weights,
    traverse_tree,
    sample_features,
    grow_branch,
    histograms,
    leaf_votes,
    root_keys,
    rows_by_node,
    split_nodes,
)
from tallyhouse.operators.sets import union_rows
from tallyhouse.plans.scratch import materialize, release
from tallyhouse.plans.sizing import rows_per_task, repartition_for_fanout

# Rows are packed into blocks. A partition of about this many rows forms one block.
ROWS_PER_BLOCK = 50_000

_BLOCK_BITS = 16
_BLOCK_SCHEMA = "block bigint, size bigint, bins binary, classes binary"
_PART_SCHEMA = "tree bigint, branch bigint, nodes binary"
_VOTE_SCHEMA = "block bigint, size bigint, votes binary"
_PART_KEYS = ["tree", "branch"]
_TRUNK = -1
# As in Spark ML's random forest, bin edges are computed from a sample and applied to every row.
_EDGE_SAMPLE_ROWS = 10_000
# Trees up to this depth are small enough to broadcast, regardless of the training set size.
_MAX_BROADCAST_DEPTH = 10
_TASKS_PER_TREE_BATCH = 64
_MIN_TREES_PER_BATCH = 10


class TableForestModel(Model, HasFeaturesCol, HasPredictionCol, MLReadable, MLWritable):
    """A pipeline stage that predicts by majority vote, breaking ties by the smallest class.

    `parts` stores the `nodes` of each `tree`'s trunk and of each `branch`, identified by the trunk
    node it is rooted at. Scoring triggers jobs eagerly, so streaming DataFrames are not supported.
    """

    maxDepth = Param(Params._dummy(), "maxDepth", "the depth at which the trees stop")
    numClasses = Param(Params._dummy(), "numClasses", "the number of classes")
    binEdges = Param(
        Params._dummy(), "binEdges", "the thresholds between each feature's bins"
    )

    def __init__(self, parts: DataFrame | None = None, **params: object) -> None:
        super().__init__()
        self.parts = parts
        self._set(**params)

    def getMaxDepth(self) -> int:
        return self.getOrDefault(self.maxDepth)

    def write(self) -> DefaultParamsWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader[Self]:
        return _ForestReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        class_dtype = np.min_scalar_type(self.getOrDefault(self.numClasses))
        rows = materialize(
            dataset.withColumn("_position", monotonically_increasing_id()), "rows"
        )
        features = vector_to_array(self.getFeaturesCol()).alias("features")
        row_count = rows.count()
        blocks = _pack_blocks(
            rows.select("_position", features, lit(0).alias("class")),
            row_count,
            self.getOrDefault(self.binEdges),
            class_dtype,
        )
        if self.getMaxDepth() <= _MAX_BROADCAST_DEPTH:
            votes = [_vote_by_broadcast(blocks, self.parts, class_dtype)]
        else:
            trunk_rows = self.parts.filter(col("branch") == _TRUNK).collect()
            trunks = {part.tree: np.frombuffer(part.nodes, NODE) for part in trunk_rows}
            votes = []
            for tree_batch, task_count in _batch_trees(blocks, row_count, len(trunks)):
                batch_trunks = {tree: trunks[tree] for tree in tree_batch}
                votes.append(
                    _vote_by_shuffle(
                        blocks, batch_trunks, self.parts, class_dtype, task_count
                    )
                )
        classes = materialize(
            _majority_vote(union_rows(*votes), row_count, class_dtype), "classes"
        )
        release(blocks, *votes)
        predictions = classes.withColumnRenamed("class", self.getPredictionCol())
        return rows.join(predictions, "_position").drop("_position")


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.parts.write.parquet(f"{path}/data")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> TableForestModel:
        model = super().load(path)
        model.parts = self.sparkSession.read.schema(_PART_SCHEMA).parquet(
            f"{path}/data"
        )
        return model


def fit_table_forest(
    train_df: DataFrame,
    features_col: str,
    label_col: str,
    prediction_col: str,
    class_count: int,
    tree_count: int,
    max_depth: int,
    seed: int,
) -> TableForestModel:
    """Fit unpruned trees using Gini impurity, each on a bootstrap sample of all rows.

    `features_col` is a vector column and `label_col` holds zero-based class indices. The result
    depends on the seed and on the input's partitioning and row order, but not on task size.
    """
    if tree_count < 1 or max_depth < 0:
        raise ValueError("tree_count must be at least 1, and max_depth at least 0")
    rows = train_df.select(
        monotonically_increasing_id().alias("_position"),
        vector_to_array(features_col).alias("features"),
        col(label_col).cast("int").alias("class"),
    )
    rows = materialize(rows, "samples")
    row_count = rows.count()
    hash_bucket = pmod(xxhash64(lit(seed), "_position"), lit(row_count))
    sampled_rows = rows.filter(hash_bucket < _EDGE_SAMPLE_ROWS).collect()
    # At depth 0, empty bin edges prevent even the root from splitting.
    values = np.array([row.features for row in sampled_rows])
    edges = [bin_edges(feature) if max_depth else [] for feature in values.T]
    class_dtype = np.min_scalar_type(class_count)
    blocks = _pack_blocks(rows, row_count, edges, class_dtype)
    release(rows)

    trunks, branch_roots = _grow_trunks(
        blocks, row_count, len(edges), class_count, tree_count, max_depth, seed
    )
    trunk_rows = [
        {"tree": t, "branch": _TRUNK, "nodes": n.tobytes()} for t, n in trunks.items()
    ]
    parts = [train_df.sparkSession.createDataFrame(pa.Table.from_pylist(trunk_rows))]
    for tree_batch, task_count in _batch_trees(blocks, row_count, tree_count):
        batch_trunks = {tree: trunks[tree] for tree in tree_batch}
        parts.append(
            _grow_branches(
                blocks, batch_trunks, branch_roots, class_dtype, seed, task_count
            )
        )
    release(blocks)
    return TableForestModel(
        union_rows(*parts),
        featuresCol=features_col,
        predictionCol=prediction_col,
        maxDepth=max_depth,
        numClasses=class_count,
        binEdges=edges,
    )


def _pack_blocks(
    df: DataFrame,
    row_count: int,
    edges: Sequence[Sequence[float]],
    class_dtype: np.dtype,
) -> DataFrame:
    """Pack consecutive rows into one row per `block`, binning each feature value into a byte."""

    def pack_block(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("_position")
        values = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        bins = (
            np.column_stack([*map(np.searchsorted, edges, values.T)])
            .astype(np.uint8)
            .tobytes()
        )
        classes = table["class"].to_numpy().astype(class_dtype).tobytes()
        block = {
            "block": key[0].as_py(),
            "size": len(table),
            "bins": bins,
            "classes": classes,
        }
        return pa.Table.from_pylist([block])

    keyed_df = df.withColumn("block", shiftright("_position", _BLOCK_BITS))
    grouped = repartition_for_fanout(
        keyed_df, "block", ceil(row_count / ROWS_PER_BLOCK)
    ).groupBy("block")
    return materialize(grouped.applyInArrow(pack_block, _BLOCK_SCHEMA), "blocks")


def _map_blocks(
    blocks: DataFrame,
    trees: Sequence[int],
    func: Callable[..., Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply `func(tree, block, bins, classes)` to every tree and block and return its records."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in zip(*batch.columns, strict=True):
                block, size, bins, classes = (value.as_py() for value in packed)
                bins = np.frombuffer(bins, np.uint8).reshape(size, -1)
                classes = np.frombuffer(classes, f"u{len(classes) // size}")
                for tree in trees:
                    if records := list(func(tree, block, bins, classes)):
                        yield pa.RecordBatch.from_pylist(records)

    return blocks.mapInArrow(map_batches, schema)


def _batch_trees(
    blocks: DataFrame, row_count: int, tree_count: int
) -> Iterator[tuple[list[int], int]]:
    """Yield batches of tree IDs with the task count for each batch.

    Every tree shuffles a copy of the rows, so batching limits shuffle disk usage on large tables.
    """
    tasks_per_tree = max(row_count, 1) / rows_per_task(blocks.sparkSession)
    batch_size = max(_MIN_TREES_PER_BATCH, _TASKS_PER_TREE_BATCH // tasks_per_tree)
    for tree_batch in np.array_split(
        np.arange(tree_count), ceil(tree_count / batch_size)
    ):
        yield tree_batch.tolist(), ceil(len(tree_batch) * tasks_per_tree)


def _grow_trunks(
    blocks: DataFrame,
    row_count: int,
    feature_count: int,
    class_count: int,
    tree_count: int,
    max_depth: int,
    seed: int,
) -> tuple[dict[int, np.ndarray], dict[tuple[int, int], tuple[int, int]]]:
    """Return each tree's trunk, and the RNG key and remaining depth at each branch root."""
    max_rows = rows_per_task(blocks.sparkSession)
    trunks = {tree: np.array([(BRANCH, 0, 0)], NODE) for tree in range(tree_count)}
    keys = root_keys(seed, tree_count).tolist()
    branch_roots = {(tree, 0): (key, max_depth) for tree, key in enumerate(keys)}
    large_nodes = (
        {tree: {0: key} for tree, key in enumerate(keys)}
        if row_count > max_rows
        else {}
    )
    while large_nodes:
        splits = _split_large_nodes(
            blocks, trunks, large_nodes, feature_count, class_count, seed
        ).collect()
        large_nodes = {}
        for tree, node, nodes, child_keys, weights, is_impure in sorted(splits):
            remaining_depth = branch_roots.pop((tree, node))[1] - 1
            nodes = np.frombuffer(nodes, NODE)
            first_child = len(trunks[tree])
            trunk = trunks[tree] = np.concatenate([trunks[tree], nodes[1:]])
            trunk[node] = nodes[0]
            if trunk["feature"][node] != LEAF:
                trunk["next"][node] = first_child
            for side, key in enumerate(np.frombuffer(child_keys, np.uint64).tolist()):
                if is_impure[side] and remaining_depth:
                    trunk["feature"][first_child + side] = BRANCH
                    branch_roots[tree, first_child + side] = key, remaining_depth
                    if weights[side] > max_rows:
                        large_nodes.setdefault(tree, {})[first_child + side] = key
    return trunks, branch_roots


def _split_large_nodes(
    blocks: DataFrame,
    trunks: dict[int, np.ndarray],
    large_nodes: dict[int, dict[int, int]],
    feature_count: int,
    class_count: int,
    seed: int,
) -> DataFrame:
    """Find the best split for each node in `large_nodes`, a mapping of tree to node to RNG key."""

    def build_histograms(
        tree: int, block: int, bins: np.ndarray, classes: np.ndarray
    ) -> Iterator[dict]:
        weights = bootstrap_weights(seed, tree, block, len(bins))
        for node, rows in rows_by_node(trunks[tree], bins):
            if node in large_nodes[tree]:
                features = sample_features(
                    np.array([large_nodes[tree][node]], np.uint64), feature_count
                )
                row_nodes = np.zeros_like(rows)
                counts = histograms(
                    bins, rows, row_nodes, classes, weights, features, class_count
                )
                cells = np.flatnonzero(counts)
                yield {
                    "tree": tree,
                    "node": node,
                    "cell": cells,
                    "weight": counts.take(cells),
                }

    def find_best_split(key: tuple, table: pa.Table) -> pa.Table:
        tree, node = (value.as_py() for value in key)
        keys = np.array([large_nodes[tree][node]], np.uint64)
        features = sample_features(keys, feature_count)
        counts = np.zeros((len(features), BIN_COUNT, class_count, 1))
        counts.put(table["cell"].to_numpy(), table["weight"].to_numpy())
        split = split_nodes(counts, features, keys, 0)
        nodes = split.parents.tobytes() + split.children.tobytes()
        child_info = {
            "keys": split.keys.tobytes(),
            "weights": split.weights,
            "mixed": split.mixed,
        }
        return pa.Table.from_pylist(
            [{"tree": tree, "node": node, "nodes": nodes, **child_info}]
        )

    key_schema = "tree bigint, node bigint"
    histogram_schema = f"{key_schema}, cell array<bigint>, weight array<double>"
    schema = f"{key_schema}, nodes binary, keys binary, weights array<double>, mixed array<boolean>"
    return (
        _map_blocks(blocks, list(large_nodes), build_histograms, histogram_schema)
        .select("tree", "node", inline(arrays_zip("cell", "weight")))
        .groupBy("tree", "node", "cell")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("tree", "node")
        .applyInArrow(find_best_split, schema)
    )


def _grow_branches(
    blocks: DataFrame,
    trunks: dict[int, np.ndarray],
    branch_roots: dict[tuple[int, int], tuple[int, int]],
    class_dtype: np.dtype,
    seed: int,
    task_count: int,
) -> DataFrame:
    """Route each tree's bootstrap sample through its trunk, then grow and materialize branches."""

    def route_rows(
        tree: int, block: int, bins: np.ndarray, classes: np.ndarray
    ) -> Iterator[dict]:
        weights = bootstrap_weights(seed, tree, block, len(bins))
        fields = {"bins": bins, "classes": classes, "weights": weights}
        for node, rows in rows_by_node(trunks[tree], bins):
            rows = rows.compress(weights.take(rows))
            if (tree, node) in branch_roots and len(rows):
                packed = {
                    name: arr.take(rows, axis=0).tobytes()
                    for name, arr in fields.items()
                }
                yield {"tree": tree, "branch": node, **packed}

    def fit_branch(key: tuple, table: pa.Table) -> pa.Table:
        tree, branch = (value.as_py() for value in key)
        bins, classes, weights = (
            np.frombuffer(b"".join(table[name].to_pylist()), dtype)
            for name, dtype in [
                ("bins", np.uint8),
                ("classes", class_dtype),
                ("weights", np.uint8),
            ]
        )
        nodes = grow_branch(
            bins.reshape(len(classes), -1),
            classes,
            weights,
            *branch_roots[tree, branch],
        )
        return pa.Table.from_pylist(
            [{"tree": tree, "branch": branch, "nodes": nodes.tobytes()}]
        )

    schema = "tree bigint, branch bigint, bins binary, classes binary, weights binary"
    chunks = repartition_for_fanout(
        _map_blocks(blocks, list(trunks), route_rows, schema), _PART_KEYS, task_count
    )
    return materialize(
        chunks.groupBy(*_PART_KEYS).applyInArrow(fit_branch, _PART_SCHEMA), "branches"
    )


def _vote_by_broadcast(
    blocks: DataFrame, parts: DataFrame, class_dtype: np.dtype
) -> DataFrame:
    """Compute `votes` per block and tree by sending the whole forest to every task."""
    nodes = {
        (part.tree, part.branch): np.frombuffer(part.nodes, NODE)
        for part in parts.collect()
    }

    def score_block(
        tree: int, block: int, bins: np.ndarray, _classes: np.ndarray
    ) -> Iterator[dict]:
        trunk = nodes[tree, _TRUNK]
        votes = np.zeros(len(bins), class_dtype)
        for node, rows in rows_by_node(trunk, bins):
            branch = nodes.get((tree, node), trunk[[node]])
            votes[rows] = leaf_votes(branch, bins.take(rows, axis=0))
        yield {"block": block, "size": len(bins), "votes": votes.tobytes()}

    trees = [tree for tree, branch in nodes if branch == _TRUNK]
    return materialize(_map_blocks(blocks, trees, score_block, _VOTE_SCHEMA), "votes")


def _vote_by_shuffle(
    blocks: DataFrame,
    trunks: dict[int, np.ndarray],
    parts: DataFrame,
    class_dtype: np.dtype,
    task_count: int,
) -> DataFrame:
    """Compute the given trees' `votes` per block by cogrouping rows with their branches."""

    def count_rows(
        tree: int, _block: int, bins: np.ndarray, _classes: np.ndarray
    ) -> Iterator[dict]:
        sizes = np.bincount(traverse_tree(trunks[tree], bins))
        for node in np.flatnonzero(sizes):
            yield {"tree": tree, "branch": node, "size": sizes[node]}

    def route_rows(
        tree: int, block: int, bins: np.ndarray, _classes: np.ndarray
    ) -> Iterator[dict]:
        for node, rows in rows_by_node(trunks[tree], bins):
            metadata = {"tree": tree, "branch": node, "block": block, "size": len(bins)}
            packed = bins.take(rows, axis=0).tobytes()
            yield {**metadata, "rows": rows.astype(np.uint16).tobytes(), "bins": packed}

    def score_branch(key: tuple, chunks: pa.Table, part: pa.Table) -> pa.Table:
        metadata = chunks.select(["tree", "block", "size", "rows"])
        if not len(chunks):
            return metadata.append_column("votes", pa.array([], pa.binary()))
        ends = np.cumsum([rows.as_buffer().size // 2 for rows in chunks["rows"]])
        tree, node, _ = (value.as_py() for value in key)
        branch = (
            np.frombuffer(part["nodes"][0].as_py(), NODE)
            if part
            else trunks[tree][[node]]
        )
        bins = np.frombuffer(b"".join(chunks["bins"].to_pylist()), np.uint8)
        votes = leaf_votes(branch, bins.reshape(ends[-1], -1))
        packed = [
            arr.tobytes() for arr in np.split(votes.astype(class_dtype), ends[:-1])
        ]
        return metadata.append_column("votes", [packed])

    def merge_votes(key: tuple, table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        tree_index = {tree: i for i, tree in enumerate(trunks)}
        votes = np.zeros((size, len(trunks)), class_dtype)
        for chunk in table.to_pylist():
            rows = np.frombuffer(chunk["rows"], np.uint16)
            votes[rows, tree_index[chunk["tree"]]] = np.frombuffer(
                chunk["votes"], class_dtype
            )
        return pa.table(
            {"block": [key[0].as_py()], "size": [size], "votes": [votes.tobytes()]}
        )

    # Salt skewed branches: replicate each to several tasks and distribute the blocks among them.
    sizes = _map_blocks(
        blocks, list(trunks), count_rows, "tree bigint, branch bigint, size bigint"
    )
    salt_count = F.ceil(F.sum("size") / rows_per_task(blocks.sparkSession)).alias(
        "shares"
    )
    salt_counts = materialize(sizes.groupBy(*_PART_KEYS).agg(salt_count), "shares")
    salts = explode(sequence(lit(0), col("shares") - 1))
    batch_parts = parts.filter(col("tree").isin(*trunks))
    branches = batch_parts.join(broadcast(salt_counts), _PART_KEYS).withColumn(
        "share", salts
    )
    schema = "tree bigint, branch bigint, block bigint, size bigint, rows binary, bins binary"
    chunks = _map_blocks(blocks, list(trunks), route_rows, schema).join(
        broadcast(salt_counts), _PART_KEYS
    )
    chunks = chunks.withColumn("share", pmod(xxhash64("block"), col("shares")))

    salted_keys = [*_PART_KEYS, "share"]
    grouped_chunks = repartition_for_fanout(
        chunks.drop("shares"), salted_keys, task_count
    ).groupBy(salted_keys)
    grouped_branches = repartition_for_fanout(
        branches.drop("shares"), salted_keys, task_count
    ).groupBy(salted_keys)
    chunk_votes = grouped_chunks.cogroup(grouped_branches).applyInArrow(
        score_branch,
        "tree bigint, block bigint, size bigint, rows binary, votes binary",
    )
    by_block = repartition_for_fanout(
        chunk_votes, "block", ceil(task_count / 4)
    ).groupBy("block")
    votes = materialize(by_block.applyInArrow(merge_votes, _VOTE_SCHEMA), "votes")
    release(salt_counts)
    return votes


def _majority_vote(
    votes: DataFrame, row_count: int, class_dtype: np.dtype
) -> DataFrame:
    """Return the `class` with the most votes for each `_position`."""

    def predict_classes(key: tuple, table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        batches = [
            np.frombuffer(batch, class_dtype) for batch in table["votes"].to_pylist()
        ]
        vote_matrix = np.hstack([batch.reshape(size, -1) for batch in batches])
        predictions = np.zeros(size)
        max_count = np.zeros(size, np.intp)
        for class_id in range(vote_matrix.max()):
            count = np.count_nonzero(vote_matrix == class_id + 1, axis=1)
            predictions[count > max_count] = class_id
            max_count = np.maximum(max_count, count)
        positions = (key[0].as_py() << _BLOCK_BITS) + np.arange(size)
        return pa.table({"_position": positions, "class": predictions})

    by_block = repartition_for_fanout(
        votes, "block", ceil(row_count / ROWS_PER_BLOCK)
    ).groupBy("block")
    return by_block.applyInArrow(predict_classes, "_position bigint, class double")
