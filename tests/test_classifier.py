"""Tests for the wine classifier: train/test split, training, persistence and scoring."""

import math
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyhouse.jobs import predictions, wine
from tallyhouse.jobs.wine import FEATURES
from tallyhouse.ml import forest
from tallyhouse.ml.evaluation import accuracy, confusion_counts
from tallyhouse.ml.samples import is_holdout, train_test_split
from tallyhouse.sources.catalog import load_input, table_path
from tallyhouse.sources.tables import read_table
from tests.definitions import get_ordered_requests, parse_request_features
from tests.support import assert_rows, data_folder, frame, read_records, collect_rows


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def read_valid_samples(data_dir: str, features=FEATURES) -> list[dict]:
    return [
        sample
        for sample in read_records(data_dir, "wine_samples")
        if sample["target"] is not None
        and all(is_finite(sample[name]) for name in features)
    ]


def read_request_features(data_dir: str) -> dict[int, tuple | None]:
    requests = get_ordered_requests(read_records(data_dir, "web_requests"), "predict")
    return {
        request["request_id"]: parse_request_features(request["json_body"])
        for request in requests
    }


def assert_about_20_percent(count: int, total: int) -> None:
    assert abs(count - 0.2 * total) <= 2 * math.sqrt(total)


def test_split_is_uniform_across_ids_and_classes(spark):
    data_dir = data_folder("sf0.1")
    rows = sorted(collect_rows(wine.wine_train_test_split(spark, data_dir)))
    samples = read_records(data_dir, "wine_samples")
    assert [row[:2] for row in rows] == sorted(
        (s["sample_id"], s["target"]) for s in samples
    )
    midpoint = len(rows) // 2
    rows_by_class = [
        [row for row in rows if row[1] == target] for target in (None, 0, 1, 2)
    ]
    for subset in [rows, rows[:midpoint], rows[midpoint:], *rows_by_class]:
        assert_about_20_percent(sum(held_out for *_, held_out in subset), len(subset))


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    def holdout_ids(df, seed, fraction=0.2):
        return set(collect_rows(train_test_split(df, "id", seed, fraction)[1]))

    ids = spark.range(1_000)
    assert (
        holdout_ids(ids, 1) == holdout_ids(ids.repartition(7), 1) != holdout_ids(ids, 2)
    )
    assert (len(holdout_ids(ids, 1, 0)), len(holdout_ids(ids, 1, 1))) == (0, 1_000)
    with pytest.raises(ValueError, match="test_fraction"):
        holdout_ids(ids, 1, 20)


def test_holdout_accuracy(spark):
    data_dir = data_folder("sf0.01")
    rows = collect_rows(wine.wine_classifier_training(spark, data_dir))
    valid_samples = read_valid_samples(data_dir)
    assert sorted(row[:2] for row in rows) == sorted(
        (s["sample_id"], s["target"]) for s in valid_samples
    )
    is_correct = [
        target == prediction for _, target, held_out, prediction, _ in rows if held_out
    ]
    assert_about_20_percent(len(is_correct), len(rows))
    assert all(row[-1] == pytest.approx(fmean(is_correct)) for row in rows[:10])
    assert fmean(is_correct) >= 0.9


def test_training_writes_report_and_model_with_arbitrary_labels(
    spark, odd_folder, tmp_path
):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "output")
    scored = wine.run_training(
        spark, table_path(odd_folder, "wine_samples"), model_path, output_path, seed=3
    )
    assert {row[3] for row in collect_rows(scored)} == {-4, 10, 25}
    report = read_table(spark, f"{output_path}/report").first()
    usable_count = len(read_valid_samples(odd_folder))
    assert report.usable_count == usable_count
    assert (
        report.unusable_count
        == len(read_records(odd_folder, "wine_samples")) - usable_count
    )
    assert report.accuracy >= 0.9
    assert forest.model_features(forest.load_model(spark, model_path)) == list(FEATURES)


def test_holdout_samples_do_not_leak_into_training(spark, odd_folder):
    samples = load_input(spark, odd_folder, "wine_samples")
    holdout_flag = is_holdout("sample_id", wine.DEFAULT_SEED).cast("bigint")
    relabelled = samples.withColumns(
        {"target": holdout_flag, "alcohol": holdout_flag.cast("double")}
    )
    scored = forest.predict_batch(wine.fit_wine_model(relabelled), relabelled)
    assert set(collect_rows(scored.select("prediction"))) == {(0,), (None,)}


def test_binary_classifier_scores_in_session_with_observed_metrics(spark):
    samples = spark.range(40).selectExpr("double(id % 2) AS x", "id % 2 AS label")
    samples.observe(Observation(), F.count("*")).count()
    model = forest.train_classifier(samples, ["x"], "label", seed=1, tree_count=3)
    assert_rows(accuracy(forest.predict_batch(model, samples), "label"), [(1.0,)])


def test_training_raises_without_valid_samples(spark, empty_folder):
    with pytest.raises(ValueError, match="no row"):
        wine.fit_wine_model(load_input(spark, empty_folder, "wine_samples"))


def test_model_save_and_load_preserves_predictions(spark, data_dir):
    samples = {
        sample["sample_id"]: sample for sample in read_records(data_dir, "wine_samples")
    }
    rows = collect_rows(wine.wine_saved_model_scoring(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(samples)
    for sample_id, _, scorable, fitted_prediction, loaded_prediction in rows:
        assert scorable == all(is_finite(samples[sample_id][name]) for name in FEATURES)
        assert fitted_prediction == loaded_prediction
        assert scorable == (loaded_prediction is not None)
    assert (
        fmean(row[1] == row[4] for row in rows if row[2] and row[1] is not None) >= 0.9
    )


def test_training_on_selected_features(spark, data_dir):
    selected = {
        row[0]
        for row in collect_rows(wine.wine_feature_selection(spark, data_dir))
        if row[2]
    }
    features = [
        name for name in read_records(data_dir, "wine_samples")[0] if name in selected
    ]
    valid_samples = read_valid_samples(data_dir, features)
    classes = {sample["target"] for sample in valid_samples}
    rows = collect_rows(wine.wine_selected_feature_training(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (a, b) for a in classes for b in classes
    )
    assert {row[3:] for row in rows} == {(",".join(features), len(valid_samples))}
    holdout_count = sum(row[2] for row in rows)
    assert_about_20_percent(holdout_count, len(valid_samples))
    assert sum(row[2] for row in rows if row[0] == row[1]) >= 0.8 * holdout_count


def test_large_confusion_matrix_is_distributed_across_partitions(spark):
    classes = range(120)
    expected_counts = {(1, 1): 2, (1, 7): 1}
    labelled = frame(
        spark, [(label,) for label in [*classes, 1, None]], "target bigint"
    )
    scored = frame(spark, [(1, 1), (1, 1), (1, 7)], "target bigint, prediction bigint")
    matrix = confusion_counts(scored, labelled, "target")
    assert_rows(
        matrix,
        [(a, b, expected_counts.get((a, b), 0)) for a in classes for b in classes],
    )
    partition_ids = [
        row[-1] for row in collect_rows(matrix.withColumn("task", spark_partition_id()))
    ]
    assert np.bincount(partition_ids).max() < len(partition_ids) / 3


def test_training_is_skipped_when_no_features_are_selected(spark, empty_folder):
    assert_rows(wine.wine_selected_feature_training(spark, empty_folder), [])


def test_request_parsing(spark, data_dir):
    expected = [
        (request_id, values is not None, *(values or [None] * len(FEATURES)))
        for request_id, values in read_request_features(data_dir).items()
    ]
    assert_rows(predictions.prediction_request_parsing(spark, data_dir), expected)


def test_feature_ranges(spark, data_dir):
    labelled = [
        s for s in read_records(data_dir, "wine_samples") if s["target"] is not None
    ]
    requests = [values for values in read_request_features(data_dir).values() if values]
    expected = []
    for name, request_values in zip(FEATURES, zip(*requests, strict=True), strict=True):
        sample_values = [sample[name] for sample in labelled if is_finite(sample[name])]
        low, high = min(sample_values), max(sample_values)
        out_of_range = sum(not low <= value <= high for value in request_values)
        expected.append(
            (
                name,
                low,
                high,
                fmean(sample_values),
                len(request_values),
                fmean(request_values),
                out_of_range,
            )
        )
    assert_rows(predictions.request_feature_ranges(spark, data_dir), expected)


def test_feature_ranges_without_samples_or_requests(spark, empty_folder):
    expected = [(name, None, None, None, 0, None, 0) for name in FEATURES]
    assert_rows(predictions.request_feature_ranges(spark, empty_folder), expected)


def test_model_does_not_depend_on_partitioning(spark):
    samples = load_input(spark, data_folder("sf0.01"), "wine_samples")

    def train_and_dump_trees(df):
        model = forest.train_classifier(
            df, FEATURES, "target", 1, 3, max_training_rows=900
        )
        return model.stages[1].toDebugString.partition("\n")[2]

    assert train_and_dump_trees(samples.coalesce(1)) == train_and_dump_trees(
        samples.repartition(40)
    )


def test_depth_selection_saves_most_accurate_model(spark, empty_folder, tmp_path):
    data_dir = data_folder("sf0.001")
    model_path = str(tmp_path)
    trials = wine.run_depth_selection(
        spark, table_path(data_dir, "wine_samples"), model_path, [1, 30]
    )
    rows = trials.collect()
    assert len(rows) == 2 * len(read_valid_samples(data_dir))

    def compute_accuracy(depth: int, held_out: bool) -> float:
        subset = [
            row for row in rows if (row.max_depth, row.held_out) == (depth, held_out)
        ]
        return fmean(row.target == row.prediction for row in subset)

    best_depth = max([1, 30], key=lambda depth: compute_accuracy(depth, True))
    expected = [
        (depth, compute_accuracy(depth, True), depth == best_depth) for depth in (1, 30)
    ]
    assert_rows(trials.select("max_depth", "accuracy", "chosen").distinct(), expected)
    assert compute_accuracy(1, False) < 0.99 <= compute_accuracy(30, False)
    assert forest.load_model(spark, model_path).stages[1].getMaxDepth() == best_depth
    empty_trials = wine.wine_depth_selection(spark, empty_folder)
    assert (empty_trials.dtypes, empty_trials.count()) == (trials.dtypes, 0)
