"""Tests for job outputs and the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.jobs import names, order_files, orders, rosters, users
from tallyhouse.jobs.exports import export_input
from tallyhouse.sources.catalog import load_input, table_path
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versions import get_latest_version
from tests.support import assert_rows, read_records, collect_rows, write_rows

ORDER_LINES_TSV = (
    "line_no\torder_id\tcustomer_id\tquantity\titem_name\tchoice_description\titem_price\n"
    "1\t1\t\t2\tSoup\t[Leek]\t$8.50 \n"
    "2\t1\t\t1\tTea\t\tcomped\n"
    "3\t2\t\t1\tTea\t\t\n"
    "4\t2\tNA\tmany\tTea\t\t$1\n"
)


def test_load_orders_is_idempotent_and_quarantines_bad_records(spark, tmp_path, capsys):
    source = tmp_path / "orders.tsv"
    output = str(tmp_path / "output")
    source.write_text(ORDER_LINES_TSV)
    for options in ([], ["--no-multiline", "--null-markers", "NA"]):
        cli.main(
            [
                "load-orders",
                "--input-path",
                str(source),
                "--output-path",
                output,
                *options,
            ]
        )
    lines = read_table(spark, f"{output}/lines").select("line_no", "revenue", "status")
    assert_rows(lines, [(1, 17, "ok"), (3, None, "missing_price")])
    quarantine = read_table(spark, f"{output}/quarantine").select(
        "item_price", "bad_value"
    )
    assert_rows(quarantine, [("comped", None), ("$1", "many")])
    assert "bad_price" in capsys.readouterr().out


# Synthetic order lines with a duplicate, a return, a malformed price, and null or empty values.
DIRTY_ORDER_LINES = [
    (1, 1, None, 2, "Soup", "[Leek, Rye]", "$8.50"),
    (1, 1, None, 2, "Soup", "[Leek, Rye]", "$8.50"),
    (2, 2, None, -1, "Tea", "[Rye]", "8.5"),
    (3, 9, None, 5, "Tea", "[Mint]", "comped"),
    (4, None, None, 7, None, None, "$1"),
    (5, 3, None, None, "", "", "$2"),
    (6, None, None, None, None, None, None),
]


@pytest.mark.parametrize(
    ("lines", "report"),
    [
        (DIRTY_ORDER_LINES, (7, 15, 32.5, "Soup", 4, "[Mint]", "Rye", 9, 4, 6.375, 3)),
        (
            DIRTY_ORDER_LINES[:1],
            (1, 2, 17, "Soup", 2, "[Leek, Rye]", "Leek", 1, 1, 17.0, 1),
        ),
        (DIRTY_ORDER_LINES[-1:], (1, 0, 0, None, None, None, None, None, 0, None, 1)),
        ([], (0, 0, 0, None, None, None, None, None, 0, None, 0)),
    ],
)
def test_overview_counts_each_line_once(spark, tmp_path, lines, report):
    write_rows(tmp_path / "order_lines.parquet", "order_lines", lines)
    assert_rows(order_files.order_overview_report(spark, str(tmp_path)), [report])


def test_query_command_writes_result_table(spark, odd_folder, tmp_path):
    args = ["--name", "duplicate_emails", "--data-dir", odd_folder]
    cli.main(["query", *args, "--output-path", str(tmp_path)])
    expected = collect_rows(users.duplicate_emails(spark, odd_folder))
    assert_rows(read_table(spark, str(tmp_path)), expected)


def test_cli_options_use_job_parameter_types():
    command = "validate-uploads --input-path a --output-path b --allowed csv tsv --max-bytes 5"
    options = cli.build_parser().parse_args(command.split())
    assert (options.allowed, options.max_bytes) == (["csv", "tsv"], 5)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: tallyhouse {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "table", "outputs"),
    [
        (
            order_files.run_chart_data,
            "order_lines",
            "order_scatter top_mean_price top_quantity",
        ),
        (users.run_occupation_report, "site_users", "by_gender report"),
        (names.run_report, "baby_names", "name_totals report"),
    ],
)
def test_reports_write_all_output_tables(
    spark, odd_folder, tmp_path, job, table, outputs
):
    job(spark, export_input(spark, odd_folder, table), str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == outputs.split()
    assert not any(
        read_table(spark, str(path)).isEmpty() for path in tmp_path.iterdir()
    )


def test_price_list_is_sorted_across_part_files(
    spark, odd_folder, tmp_path, tiny_tasks
):
    orders.run_price_list(spark, table_path(odd_folder, "order_lines"), str(tmp_path))
    version_dir = Path(
        get_latest_version(spark, str(tmp_path)).path.removeprefix("file:")
    )
    files = sorted(version_dir.glob("part-*"))
    ranks = [
        rank for file in files for rank in pq.read_table(file)["place"].to_pylist()
    ]
    assert len(files) > 1
    assert ranks == list(range(1, len(read_records(odd_folder, "order_lines")) + 1))


def test_roster_upsert_is_idempotent(spark, odd_folder, tmp_path):
    merged = collect_rows(
        rosters.run_upsert(spark, table_path(odd_folder, "subjects"), str(tmp_path))
    )
    second_roster = load_input(spark, odd_folder, "subjects").filter("roster = 2")
    expected = [
        (*row[:3], "kept" if row[3] == "kept" else "unchanged") for row in merged
    ]
    assert_rows(rosters.merge_roster(second_roster, f"{tmp_path}/subjects"), expected)
    null_id_records = [
        r for r in read_records(odd_folder, "subjects") if r["subject_id"] is None
    ]
    quarantine = read_table(spark, f"{tmp_path}/quarantine")
    assert_rows(quarantine, [tuple(record.values()) for record in null_id_records])
