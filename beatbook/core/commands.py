"""Generate CLI subcommands from job functions, using parameters as options and docstrings as help text."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.core.folders import create_scratch_dir
from beatbook.core.session import build_session


class CommandLine:
    """Builder for an argument parser with one subcommand per job."""

    def __init__(self, program: str, description: str):
        self.parser = argparse.ArgumentParser(prog=program, description=description)
        self._commands = self.parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )

    def add_command(
        self, name: str, description: str, rows_to_show: int = 0
    ) -> argparse.ArgumentParser:
        """Add a subcommand with only the ``--show`` option. The first line of ``description`` is its summary."""
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = self._commands.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=rows_to_show,
            metavar="ROWS",
            help="print rows of the result",
        )
        return subparser

    def add_job(self, name: str, job: Callable) -> argparse.ArgumentParser:
        """Add a subcommand with an option for each parameter of ``job`` after the Spark session."""
        subparser = self.add_command(name, inspect.getdoc(job))
        _add_parameters(subparser, job)
        return subparser


def run_command(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None,
    handler: Callable[[SparkSession, str, dict], object],
) -> None:
    """Parse ``argv``, start a Spark session and pass the command and its options to ``handler``."""
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("beatbook").setLevel(logging.INFO)
    spark = build_session(f"beatbook {command}")
    # Use a scratch directory so that checkpoints are deleted when the application exits.
    spark.sparkContext.setCheckpointDir(create_scratch_dir(spark))

    result = handler(spark, command, options)
    if rows_to_show and isinstance(result, DataFrame):
        result.show(rows_to_show, truncate=False)


def _add_parameters(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for param in list(inspect.signature(job).parameters.values())[1:]:
        flag = "--" + param.name.replace("_", "-")
        default = param.default
        kwargs = (
            {"required": True}
            if default is param.empty
            else {"default": default, "help": f"default: {default}"}
        )
        value_type, *_ = typing.get_args(param.annotation) or [param.annotation]
        subparser.add_argument(flag, type=value_type, **kwargs)
