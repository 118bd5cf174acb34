"""Command-line interface: ``python -m sparehouse JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from sparehouse.plans.catalog import JOBS, Job
from sparehouse.session import build_session
from sparehouse.sources.csv_files import write_csv
from sparehouse.sources.scratch import staging_scope


def parse_percentage(text: str) -> int | float:
    """Parse a percentage, keeping integer input as ``int`` because the value appears in labels."""
    return int(text) if text.isdigit() else float(text)


def parse_key_value(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a ``(key, value)`` tuple."""
    key, value = text.split("=", maxsplit=1)
    return key, value


# argparse settings for each optional job parameter.
_JOB_OPTIONS = {
    "output_dir": {
        "required": True,
        "help": "folder for the tables that the job stores",
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "last day of the reporting period (default: %(default)s)",
    },
    "release": {
        "help": "name of this run; what is stored under it is skipped (default: taken from the input)"
    },
    "database": {
        "help": "database of Spark's catalog to show the tables in (default: the folder's name)"
    },
    "strict": {
        "action": "store_true",
        "help": "load nothing if any record is rejected",
    },
    "months": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "rebuild only the months that start on these days",
    },
    "cutoff": {
        "type": parse_percentage,
        "help": "running revenue share that ends the first segment (default: %(default)s)",
    },
    "cutoffs": {
        "type": parse_percentage,
        "nargs": 2,
        "help": "running shares that end the top tiers (default: %(default)s)",
    },
    "guardrail": {
        "type": parse_percentage,
        "help": "lowest acceptable fill rate (default: %(default)s)",
    },
    "top_n": {"type": int, "help": "number of accounts (default: %(default)s)"},
    "rate": {
        "type": float,
        "help": "fraction of all lines to draw (default: %(default)s)",
    },
    "seed": {
        "type": int,
        "help": "decides which lines are drawn (default: %(default)s)",
    },
    "interval": {
        "help": "keep running and look for new files this often, as in '1 minute' (default: stop when done)"
    },
    "tokenizer_dir": {
        "help": "folder of the tokenizer file (default: the variable TOKENIZER_DIR)"
    },
}


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("data_dir", help="folder that holds the input tables")
    common_parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new folder"
    )
    common_parser.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="format of a saved result",
    )
    common_parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print when not saving",
    )
    common_parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        type=parse_key_value,
        action="append",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(
        prog="sparehouse", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=parameter.default, **_JOB_OPTIONS[parameter.name]
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job, and print or save its result."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job_name, output_path, file_format, show_rows, settings = (
        arguments.pop(name) for name in ("job", "save", "format", "show", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(settings=dict(settings or ()))
    with staging_scope(spark):
        result = jobs[job_name](spark, **arguments)
        if not output_path:
            result.show(show_rows, truncate=False)
        elif file_format == "csv":
            write_csv(result, output_path)
        else:
            result.write.parquet(output_path)
