"""Tests for training, persistence and scoring of table-backed random forests."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.jobs import wine
from tallyhouse.ml import forest, trees
from tallyhouse.plans.sizing import ROWS_PER_TASK_SETTING
from tallyhouse.sources.catalog import table_path
from tallyhouse.streaming.scoring import load_pinned_model
from tests.support import (
    assert_rows,
    frame,
    collect_rows,
    override_settings,
    write_rows,
)

FEATURES = ["a", "b", "c", "d"]
SCHEMA = "id bigint, a double, b double, c double, d double, label bigint"


def make_noisy_samples(count: int) -> list[tuple]:
    """Generate synthetic samples labeled from two features, with noise that only deep trees fit."""
    rng = np.random.default_rng(5)
    features = rng.normal(size=(count, len(FEATURES)))
    signal = features[:, 0] + features[:, 1] + rng.normal(size=count)
    labels = np.array([-4, 10, 25])[np.digitize(signal, [-1, 1])]
    return list(zip(range(count), *features.T.tolist(), labels.tolist(), strict=True))


def weighted_gini_impurity(classes: np.ndarray, weights: np.ndarray) -> float:
    """Return the Gini impurity multiplied by the total sample weight."""
    counts = np.bincount(classes, weights)
    return counts.sum() - (counts**2).sum() / max(counts.sum(), 1)


def train(
    train_df: DataFrame, seed: int, tree_count: int, max_depth: int
) -> PipelineModel:
    return forest.train_classifier(
        train_df, FEATURES, "label", seed, tree_count, max_depth, as_table=True
    )


def test_spark_job_count_does_not_scale_with_tree_depth(spark, tmp_path):
    rows = [
        (n, *(values * 4)[:13], label) for n, *values, label in make_noisy_samples(600)
    ]
    path = write_rows(tmp_path / "samples.parquet", "wine_samples", rows)
    context, job_counts = spark.sparkContext, {}
    for depth in (11, 30):
        context.setLocalProperty(
            "spark.jobGroup.id", job_group := f"selection at depth {depth}"
        )
        try:
            trials_df = wine.run_depth_selection(
                spark, path, str(tmp_path / "model"), [depth]
            )
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        job_counts[depth] = len(context.statusTracker().getJobIdsForGroup(job_group))
    assert 0 < job_counts[30] <= job_counts[11] + 2
    predictions = trials_df.collect()
    assert sorted(row.sample_id for row in predictions) == list(range(600))
    assert (
        np.mean(
            [row.target == row.prediction for row in predictions if not row.held_out]
        )
        >= 0.99
    )


@pytest.mark.parametrize("max_depth", [3, 30])
def test_every_split_minimizes_impurity_over_sampled_features(monkeypatch, max_depth):
    monkeypatch.setattr(trees, "_CELLS_PER_STEP", 2_000)
    rng = np.random.default_rng(3)
    bins = rng.integers(trees.BIN_COUNT, size=(300, 9), dtype=np.uint8)
    classes = rng.integers(3, size=300, dtype=np.uint8)
    weights = rng.integers(1, 4, size=300, dtype=np.uint8)
    nodes = trees.grow_branch(bins, classes, weights, 7, max_depth)
    leaf_indices = trees.traverse_tree(nodes, bins)

    def compute_split_impurity(rows: np.ndarray, feature: int, threshold: int) -> float:
        left_mask = bins[rows, feature] <= threshold
        return sum(
            weighted_gini_impurity(classes[side], weights[side])
            for side in (rows[left_mask], rows[~left_mask])
        )

    def check_subtree(node: int, key: np.ndarray, rows: np.ndarray, depth: int) -> None:
        feature, threshold, child_or_class = nodes[node].tolist()
        sampled_features = set(trees.sample_features(key, 9).ravel().tolist())
        min_impurity = min(
            compute_split_impurity(rows, candidate, bin_index)
            for candidate in sampled_features
            for bin_index in range(trees.BIN_COUNT)
        )
        assert len(sampled_features) == 3 and depth <= max_depth
        if feature == trees.LEAF:
            node_impurity = weighted_gini_impurity(classes[rows], weights[rows])
            assert depth == max_depth or min_impurity == pytest.approx(node_impurity)
            assert child_or_class == np.bincount(classes[rows], weights[rows]).argmax()
            assert set(leaf_indices[rows]) == {node}
            return
        assert feature in sampled_features and compute_split_impurity(
            rows, feature, threshold
        ) == pytest.approx(min_impurity)
        for side, child_key in enumerate(trees._derive_keys(key, range(2)).T):
            check_subtree(
                child_or_class + side,
                child_key,
                rows[(bins[rows, feature] > threshold) == side],
                depth + 1,
            )

    check_subtree(0, np.array([7], np.uint64), np.arange(300), 0)


@pytest.mark.parametrize("max_depth", [3, 30])
def test_distributed_training_matches_single_task_training(spark, max_depth):
    rows = make_noisy_samples(3_000)
    # Duplicate one sample's features to create a large node that cannot be split.
    duplicates = [(3_000 + n, *rows[0][1:-1], 10 if n % 3 else 25) for n in range(400)]
    train_df = frame(spark, rows[:1_000] + duplicates, SCHEMA)
    scoring_df = frame(spark, rows, SCHEMA)
    single_task_model = train(train_df.coalesce(1), -1, 14, max_depth)
    expected = collect_rows(forest.predict_batch(single_task_model, scoring_df))
    with override_settings(spark, {ROWS_PER_TASK_SETTING: 280}):
        distributed_model = train(train_df.repartition(7), -1, 14, max_depth)
        assert_rows(
            forest.predict_batch(distributed_model, scoring_df.repartition(5)), expected
        )
        assert_rows(
            forest.predict_batch(single_task_model, scoring_df.repartition(5)), expected
        )
    assert distributed_model.stages[1].parts.filter(col("branch") == 0).isEmpty()


def test_saved_table_forest_scores_every_row(spark, tmp_path):
    rows = make_noisy_samples(300)
    model_path = str(tmp_path / "model")
    fitted_model = train(frame(spark, rows[:200], SCHEMA), 1, 9, 20)
    forest.save_model(spark, fitted_model, model_path)
    loaded_model = load_pinned_model(spark, model_path, str(tmp_path / "progress"))
    assert (
        forest.model_features(loaded_model),
        loaded_model.stages[1].getMaxDepth(),
    ) == (FEATURES, 20)
    scoring_df = frame(spark, [*rows, rows[0], (None, 1.0, None, 1.0, 1.0, 10)], SCHEMA)
    expected = collect_rows(forest.predict_batch(fitted_model, scoring_df))
    assert len(expected) == 302
    assert all((row[0] is None) == (row[-1] is None) for row in expected)
    assert_rows(forest.predict_batch(loaded_model, scoring_df), expected)
    assert_rows(forest.predict_batch(loaded_model, scoring_df.limit(0)), [])


def test_depth_selection_uses_all_training_rows(
    spark, odd_folder, monkeypatch, tmp_path
):
    row_limits = []

    def capture_limit_and_train(
        *args, max_training_rows=forest.MAX_TRAINING_ROWS, **kwargs
    ):
        row_limits.append(max_training_rows)
        return forest.train_classifier(
            *args, max_training_rows=max_training_rows, **kwargs
        )

    monkeypatch.setattr(wine, "train_classifier", capture_limit_and_train)
    wine.run_depth_selection(
        spark, table_path(odd_folder, "wine_samples"), str(tmp_path), [0, 2]
    )
    assert row_limits == [None, None]
