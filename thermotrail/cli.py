"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import csv
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from thermotrail.catalog import all_queries
from thermotrail.jobs import (
    database,
    database_probes,
    database_reports,
    exports,
    hourly,
    late_data,
    probes,
    raw_log,
)
from thermotrail.jobs.retention import expire_readings, import_log
from thermotrail.session import build_session
from thermotrail.sources.versioned import read_table, unused_folders
from thermotrail.streaming import devices as device_streams
from thermotrail.streaming import messages, tracking
from thermotrail.streaming import probes as probe_streams
from thermotrail.streaming.database import feed_database

JOBS = (
    hourly.load_hourly,
    hourly.refresh_hourly,
    hourly.backfill_hourly,
    hourly.import_hourly,
    hourly.compact_hourly,
    late_data.repair_late_data,
    database.sync_databases,
    database_probes.sync_probe_databases,
    database_reports.report_from_database,
    feed_database,
    probes.load_probes,
    probes.load_probe_ten_minutes,
    probes.load_probe_hours,
    probes.catch_up_probes,
    raw_log.append_uplinks,
    raw_log.validate_log,
    raw_log.deduplicate_log,
    raw_log.archive_log,
    import_log,
    expire_readings,
    exports.export_tracks,
    device_streams.land_readings,
    device_streams.keep_hours_current,
    device_streams.keep_sliding_windows,
    probe_streams.keep_probe_windows,
    probe_streams.update_daily_totals,
    messages.drop_resends,
    messages.route_uplinks,
    tracking.track_positions,
    tracking.track_legs,
    tracking.watch_for_silence,
    read_table,
    unused_folders,
)

_OPTION_OF_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": "store_true"},
    Sequence[int]: {"type": int, "nargs": "+"},
    datetime: {"type": datetime.fromisoformat, "metavar": "UTC_TIME"},
    datetime | None: {"type": datetime.fromisoformat, "metavar": "UTC_TIME"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and named queries."""
    parser = argparse.ArgumentParser(
        prog="thermotrail", description="Telemetry jobs and queries on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in all_queries().items():
        _add_command(query_subparsers.add_parser, name, function)
    for job in JOBS:
        _add_command(subparsers.add_parser, job.__name__.replace("_", "-"), job)
    return parser


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], name: str, function: Callable
) -> None:
    description = inspect.getdoc(function)
    type_hints = typing.get_type_hints(function)
    command = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        if option_kwargs := _OPTION_OF_TYPE.get(type_hints[parameter.name]):
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                command.add_argument(flag, required=True, **option_kwargs)
            else:
                command.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **option_kwargs,
                )
    if type_hints["return"] is DataFrame:
        command.add_argument(
            "--rows", type=int, help="print only so many rows instead of all"
        )
        command.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write all rows to a new Parquet folder instead",
        )


def print_rows(df: DataFrame) -> None:
    """Print all rows in order as TSV with a header, fetching one partition at a time to the driver."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(
        df.select(*(df[name].cast("string") for name in df.columns)).toLocalIterator()
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job or query."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    row_limit = options.pop("rows", None)
    output_path = options.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    result = function(build_session(options.pop("master")), **options)
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        print_rows(result if row_limit is None else result.limit(row_limit))
    elif isinstance(result, list):
        for line in result:
            print(line)
