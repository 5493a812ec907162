"""Tests that streaming matches batch results regardless of arrival order, batch size or restarts."""

import os
from collections.abc import Callable
from pathlib import Path
from random import Random

import pytest
from tallyhouse.ml.forest import save_model, train_classifier
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.gains import merge_quotes
from tests.support import (
    assert_rows,
    frame,
    read_records,
    write_rows,
)


def deliver_with_restarts(
    folder: str,
    table: str,
    work_dir: Path,
    run_stream: Callable,
    before_restart=lambda: None,
):
    """Stream a table as three shuffled files, simulating a crash and restart after the first."""
    rows = [tuple(record.values()) for record in read_records(folder, table)]
    Random(6).shuffle(rows)
    paths = {
        "landing_path": str(work_dir / "landing"),
        "progress_path": str(work_dir / "progress"),
    }
    write_rows(work_dir / "landing" / "0.parquet", table, rows[0::3])
    run_stream(**paths)

    # Simulate a crash after the output is written but before the checkpoint commit.
    for commit_file in ("0", ".0.crc"):
        (work_dir / "progress" / "commits" / commit_file).unlink(missing_ok=True)
    before_restart()
    write_rows(work_dir / "landing" / "1.parquet", table, rows[1::3])
    write_rows(work_dir / "landing" / "2.parquet", table, rows[2::3])
    return run_stream(**paths, files_per_batch=1)


def test_late_quote_updates_max_gain_using_stored_turning_point(spark, tmp_path):
    gains_path = str(tmp_path / "gains")
    points_path = str(tmp_path / "points")

    def merge_batch(*quotes):
        rows = [(1, log_id, price) for log_id, price in quotes]
        merge_quotes(
            frame(spark, rows, "series_id long, log_id long, price long"),
            gains_path,
            points_path,
        )

    merge_batch((10, 90), (20, 40), (25, 42), (30, 45), (40, 5))
    assert_rows(read_table(spark, gains_path), [(1, 5, 5, 5)])
    assert_rows(
        read_table(spark, points_path).select("log_id"), [(10,), (20,), (30,), (40,)]
    )
    merge_batch((15, 10))
    assert_rows(read_table(spark, gains_path), [(1, 5, 5, 35)])
