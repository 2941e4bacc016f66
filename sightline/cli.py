"""Command-line interface: ``python -m sightline JOB --data-dir FOLDER [options]``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from sightline.catalogue import FILE_JOBS, JOBS
from sightline.session import session_builder
from sightline.sources.store import Output

_COMMANDS = JOBS | FILE_JOBS


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    if parameter.name == "position":
        option_kwargs = {"type": float, "nargs": 3, "metavar": ("X", "Y", "Z")}
    elif parameter.name == "scene":
        option_kwargs = {"type": int, "metavar": "ID"}
    elif isinstance(default, tuple):
        option_kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        option_kwargs = {
            "type": (
                datetime.fromisoformat
                if isinstance(default, datetime)
                else type(default)
            )
        }
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        default=default,
        help="default: %(default)s",
        **option_kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="sightline", description="Line-of-sight analytics over scenes of boxes."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        if name in FILE_JOBS:
            subparser.add_argument(
                "--path", required=True, help="a file, or a folder of files"
            )
        else:
            subparser.add_argument(
                "--data-dir", required=True, help="folder of the input tables"
            )
        subparser.add_argument(
            "--out-dir",
            required=True,
            help="folder for the job's tables and its result",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "data_dir", "path", "out_dir"):
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, write its output to the ``result`` table, and print the table's directory."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    spark = spark or session_builder(f"sightline {job_name}").getOrCreate()
    result_table = Output(spark, options["out_dir"]).table("result")
    if "out_dir" not in inspect.signature(_COMMANDS[job_name]).parameters:
        del options["out_dir"]
    result_table.replace(_COMMANDS[job_name](spark, **options))
    print(result_table.latest_folder())
