"""Command-line interface: ``python -m claimbook <job> --input <folder> --output <folder>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import SparkSession

from claimbook.errors import JobError, MissingInputError
from claimbook.jobs import JOBS
from claimbook.session import build_session
from claimbook.sources.inputs import register_views
from claimbook.sources.outputs import Outputs

log = logging.getLogger(__name__)

# Job parameters supplied by the CLI itself. All others are exposed as command-line options.
_COMMON_JOB_PARAMS = ("spark", "data_dir", "output_dir", "strict")


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        action="append",
        required=True,
        help="folder of tables; repeat to search several",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print (default: 20)"
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    _add_input_options(parser)
    parameters = inspect.signature(job).parameters
    if "output_dir" in parameters:
        parser.add_argument(
            "--output", required=True, help="folder for the tables that the job writes"
        )
    else:
        parser.add_argument(
            "--output", help="folder in which to keep the result, under reports/"
        )
    for name, parameter in parameters.items():
        if name in _COMMON_JOB_PARAMS:
            continue
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            parser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default!r}"
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with ``sql``, ``locate`` and one subcommand per job, using job docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="claimbook", description="Claims expenses of health-plan operators."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        _add_job_options(job_parser, job)
        job_parser.set_defaults(run=_run_job)

    sql_parser = subparsers.add_parser(
        "sql", help="Run one Spark SQL statement on the tables in the input folders."
    )
    sql_parser.add_argument("statement")
    _add_input_options(sql_parser)
    sql_parser.set_defaults(run=_run_sql)

    locate_parser = subparsers.add_parser(
        "locate", help="Print the folders that hold a written table's current files."
    )
    locate_parser.add_argument("table", help="such as export, clean or reports/growth")
    locate_parser.add_argument(
        "--output", required=True, help="the output folder of the job that wrote it"
    )
    locate_parser.add_argument(
        "--superseded",
        action="store_true",
        help="print the folders no longer in use instead",
    )
    locate_parser.set_defaults(run=_print_table_paths)
    return parser


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.command]
    available_args = dict(
        vars(arguments),
        spark=spark,
        data_dir=arguments.input,
        output_dir=arguments.output,
        strict=True,
    )
    parameters = inspect.signature(job).parameters
    result_df = job(**{name: available_args[name] for name in parameters})
    if arguments.output and "output_dir" not in parameters:
        result_df = Outputs(spark, arguments.output).publish(
            f"reports/{arguments.command}", result_df
        )
    if arguments.show:
        result_df.show(arguments.show, truncate=60)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    register_views(spark, arguments.input)
    spark.sql(arguments.statement).show(arguments.show, truncate=60)


def _print_table_paths(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table = Outputs(spark, arguments.output).table(arguments.table)
    if not table.exists():
        raise MissingInputError(f"Nothing has been written to {table.path}.")
    for folder in (
        table.superseded_folders() if arguments.superseded else table.folders()
    ):
        print(folder)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimbook").setLevel(logging.INFO)
    try:
        arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
