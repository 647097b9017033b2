"""Order-fulfillment and customer-sentiment analytics on Spark."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from waybill.cli import commands
from waybill.forecasting.forecasts import FORECASTS
from waybill.jobs.full_build import IncompleteDelivery
from waybill.queries.catalog import all_queries
from waybill.session import build_session
from waybill.streaming import tables as live

log = logging.getLogger("waybill")

Command = Callable[[SparkSession, Arguments], DataFrame]


class Incomplete(RuntimeError):
    """Raised when a job finishes but reports tables that were not loaded."""


# The first line of these errors is self-explanatory, so no traceback is shown.
_USER_ERRORS = (
    Incomplete,
    IncompleteDelivery,
    AnalysisException,
    FileNotFoundError,
    ValueError,
)

_ARGUMENTS = {
    "source": {"help": "the folder of exports"},
    "warehouse": {"help": "the warehouse's root folder"},
    "statement": {"help": "for example: SELECT * FROM analytics.vw_executive_overview"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "table": {
        "choices": live.TABLES,
        "metavar": "table",
        "help": "one of: %(choices)s",
    },
    "forecast": {
        "choices": list(FORECASTS),
        "metavar": "forecast",
        "help": "one of: %(choices)s",
    },
    "layer": {"choices": ["staging", "analytics"], "help": "which tables to copy"},
    "--manifest": {"help": "a JSON file that maps file names to staging tables"},
    "--calendar": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "help": "the days of the date dimension (default: 2016 to 2018)",
    },
    "--fit-calendar": {
        "action": "store_true",
        "help": "cover the years of the orders instead",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse a table that has any offending row",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running at this pace, such as '5 minutes'",
    },
    "--prefix": {
        "default": "",
        "help": "put before the names of the warehouse's databases",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write the result to this new folder, as Parquet",
    },
    "--show": {
        "type": int,
        "default": 100,
        "metavar": "ROWS",
        "help": "print at most this many",
    },
    "--master": {"help": "the Spark master, if spark-submit doesn't give one"},
}

_COMMANDS: dict[Command, Sequence[str]] = {
    commands.audit: ["source"],
    commands.profile: ["source"],
    commands.build: [
        "source",
        "warehouse",
        "--manifest",
        "--calendar",
        "--fit-calendar",
    ],
    commands.ingest: ["source", "warehouse", "--manifest"],
    commands.refresh: ["warehouse", "--calendar", "--fit-calendar", "--strict"],
    commands.rejects: ["warehouse"],
    commands.merge: ["source", "warehouse"],
    commands.dashboard: ["warehouse"],
    commands.train: ["forecast", "warehouse"],
    commands.predict: ["forecast", "warehouse"],
    commands.deliver: ["layer", "warehouse"],
    commands.stream: ["table", "source", "warehouse", "--every"],
    commands.sql: ["warehouse", "statement"],
    commands.compact: ["warehouse"],
    commands.query: ["name", "source"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waybill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        prefix_args = ["--prefix"] if "warehouse" in arg_names else []
        for name in (*arg_names, *prefix_args, "--output", "--show", "--master"):
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def _run_command(arguments: Arguments) -> None:
    result_df = arguments.command(build_session(arguments.master), arguments)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.show, truncate=False)
    if (
        arguments.command in (commands.ingest, commands.refresh)
        and "status" in result_df.columns
    ):
        failed_tables = (
            result_df.filter("status != 'loaded'")
            .select("table_name", "status")
            .collect()
        )
        if failed_tables:
            raise Incomplete(
                ", ".join(f"{table} is {status}" for table, status in failed_tables)
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if it fails or a table is missing or rejected."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _run_command(arguments)
    except _USER_ERRORS as error:
        log.error("%s", str(error).partition("\n")[0])
        return 1
    return 0
