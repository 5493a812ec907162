"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import (
    exports,
    maps,
    names,
    order_files,
    orders,
    predictions,
    profiles,
    rosters,
    series,
    sittings,
    staff,
    streams,
    students,
    uploads,
    users,
    wine,
)
from tallyhouse.session import build_session
from tallyhouse.sources.tables import compact_table, read_table, write_table

_JOB_MODULES = (
    maps,
    names,
    order_files,
    orders,
    predictions,
    profiles,
    rosters,
    series,
    sittings,
    staff,
    streams,
    students,
    uploads,
    users,
    wine,
)

_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
_OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Collection[str]: {"nargs": "+"},
    Collection[int]: {"nargs": "+", "type": int},
}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public job functions that match the query signature, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and function.__annotations__ == _QUERY_SIGNATURE
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a named query on a directory of input tables, optionally writing a result table."""
    result_df = available_queries()[name](spark, data_dir)
    return result_df if output_path is None else write_table(result_df, output_path)


COMMANDS = {
    "query": run_query,
    "show-table": read_table,
    "compact-table": compact_table,
    "load-text": exports.run_text_load,
    "load-orders": order_files.run_load,
    "order-overview": order_files.run_overview_report,
    "order-prices": order_files.run_price_report,
    "order-charts": order_files.run_chart_data,
    "price-list": orders.run_price_list,
    "occupation-report": users.run_occupation_report,
    "merge-accounts": users.run_account_merge,
    "clean-students": students.run_cleanup,
    "merge-tests": rosters.run_test_merge,
    "upsert-roster": rosters.run_upsert,
    "name-report": names.run_report,
    "validate-uploads": uploads.run_validation,
    "ingest-files": uploads.run_ingest,
    "compare-policies": uploads.run_policy_impact,
    "fetch-files": uploads.run_downloads,
    "export-folder": uploads.run_folder_export,
    "split-samples": wine.run_split,
    "train": wine.run_training,
    "train-selected": wine.run_selected_feature_training,
    "choose-depth": wine.run_depth_selection,
    "check-reload": wine.run_reload_check,
    "score": predictions.run_scoring,
    "stream-item-totals": streams.run_item_totals,
    "stream-order-totals": streams.run_order_totals,
    "stream-series-gains": streams.run_series_gains,
    "stream-upload-outcomes": streams.run_upload_outcomes,
    "stream-files": streams.run_file_ingest,
    "stream-folder": streams.run_folder_ingest,
    "stream-scores": streams.run_scoring,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with subcommands derived from the function signatures in `COMMANDS`."""
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            command, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = dict(_OPTION_TYPES.get(parameter.annotation, {}))
            if parameter.default is parameter.empty:
                kwargs["required"] = True
            else:
                kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
            if job is run_query and parameter.name == "name":
                kwargs["choices"] = sorted(available_queries())
            subparser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    COMMANDS[command](build_session(f"tallyhouse {command}"), **options).show(
        truncate=40
    )
