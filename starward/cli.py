"""Command-line interface, callable from any scheduler. Exits with 1 if a load or step failed."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

import starward
from starward import commands
from starward.catalog import discover_jobs, get_job_description
from starward.session import build_session

_HOME_ARGS = {
    "--home": {"required": True, "help": "folder of the stored tables and reports"}
}
_DATA_ARGS = {"--data": {"required": True, "help": "folder of the input tables"}}
_DATE_ARGS = {
    "--date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "run date (today)",
    }
}
_DROP_FOLDER_ARGS = {
    "--drops": {
        "required": True,
        "help": "folder with a subfolder of daily files per clinic",
    },
    "--layouts": {
        "help": "JSON file with the header, and if need be clinic_id, of each folder"
    },
    "--undated-as": {
        "type": date.fromisoformat,
        "help": "date for files without one in the name",
    },
}
_POLICY_ARGS = {
    "--strict": {
        "action": "store_true",
        "help": "fail a dimension that has incomplete rows",
    },
    "--protect-used-rows": {
        "action": "store_true",
        "help": "never delete a row that facts use",
    },
    "--overnight-hours": {
        "action": "store_true",
        "help": "count night shifts as positive hours",
    },
    "--last-year": {
        "type": int,
        "help": "last calendar year (the one after the run's)",
    },
}
_OUTPUT_ARGS = {
    "--output": {
        "help": "new folder to write the whole result to as Parquet, instead of showing"
    },
    "--show": {"type": int, "default": 40, "help": "number of rows to show"},
}
_TRIGGER_ARGS = {
    "--every": {"help": "keep running and look for files this often, like '1 minute'"}
}
_SOURCE_ARGS = {
    "source": {"help": "folder of Parquet extracts, or JSON file describing a database"}
}
_STREAM_ARGS = {
    "stream": {"choices": list(commands.STREAMS)},
    "--inbox": {"required": True, "help": "folder that the Parquet files land in"},
    "--data": {
        "help": "folder of the input tables, which visit-report takes its names from"
    },
}


def build_parser() -> ArgumentParser:
    """Build a subcommand for each function in `starward.commands`, using its name and docstring."""
    job_args = {"job": {"choices": list(discover_jobs()), "metavar": "job"}}
    args_by_command = {
        commands.run_day: _DROP_FOLDER_ARGS
        | _DATA_ARGS
        | _HOME_ARGS
        | _DATE_ARGS
        | _POLICY_ARGS,
        commands.load_files: _DROP_FOLDER_ARGS | _DATA_ARGS | _HOME_ARGS | _OUTPUT_ARGS,
        commands.load_whole_days: _DROP_FOLDER_ARGS
        | _DATA_ARGS
        | _HOME_ARGS
        | _OUTPUT_ARGS,
        commands.reload_visits: _DROP_FOLDER_ARGS
        | _DATA_ARGS
        | _HOME_ARGS
        | _OUTPUT_ARGS,
        commands.split_patients: _DROP_FOLDER_ARGS | _HOME_ARGS,
        commands.land_files: _DROP_FOLDER_ARGS | _DATA_ARGS,
        commands.land_extracts: _SOURCE_ARGS | _DATA_ARGS | _DATE_ARGS,
        commands.sync_warehouse: _DATA_ARGS | _HOME_ARGS | _DATE_ARGS | _POLICY_ARGS,
        commands.backfill_warehouse: _DATA_ARGS | _HOME_ARGS | _POLICY_ARGS,
        commands.rebuild_warehouse: _DATA_ARGS
        | _HOME_ARGS
        | _POLICY_ARGS
        | _OUTPUT_ARGS,
        commands.check_warehouse: _HOME_ARGS,
        commands.compact_tables: _HOME_ARGS,
        commands.export_reports: _HOME_ARGS | _DATE_ARGS,
        commands.query_warehouse: {"statement": {}} | _HOME_ARGS | _OUTPUT_ARGS,
        commands.run_job: job_args | _DATA_ARGS | _OUTPUT_ARGS,
        commands.run_stream: _STREAM_ARGS | _HOME_ARGS | _TRIGGER_ARGS | _OUTPUT_ARGS,
        commands.watch_drops: _DROP_FOLDER_ARGS
        | _DATA_ARGS
        | _HOME_ARGS
        | _TRIGGER_ARGS,
    }
    parser = ArgumentParser(prog="starward", description=starward.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in args_by_command.items():
        name = command.__name__.replace("_", "-")
        summary = get_job_description(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option, settings in options.items():
            subparser.add_argument(option, **settings)
    list_parser = subparsers.add_parser(
        "list-jobs", help="Name the jobs that `run-job` can run."
    )
    list_parser.set_defaults(command=None)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in `spark` or a new session, and return its exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, job in discover_jobs().items():
            print(f"{name:30} {get_job_description(job)}")
        return 0
    if getattr(args, "stream", None) == "visit-report" and not args.data:
        parser.error("visit-report needs --data")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(starward.__name__).setLevel(logging.INFO)
    return 0 if args.command(spark or build_session(), args) else 1
