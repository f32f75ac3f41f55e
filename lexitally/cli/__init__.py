"""Command-line interface. Exits with status 2 on invalid arguments and 1 on a failed run."""

from __future__ import annotations

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lexitally.cli import passengers, tables, text, updates
from lexitally.plans.scratch import scratch_scope
from lexitally.session import recommended_settings, session_builder, using_settings


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit status."""
    options = build_parser().parse_args(argv)
    spark = session_builder(f"lexitally {options.command}").getOrCreate()
    try:
        with using_settings(spark, recommended_settings(spark)), scratch_scope():
            options.run(spark, options)
    except (
        PySparkException,
        Py4JJavaError,
        OSError,
        RuntimeError,
        ValueError,
    ) as error:
        print(f"lexitally {options.command}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = ArgumentParser(
        prog="lexitally",
        description="Word frequency, co-occurrence and passenger statistics.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (text, passengers, tables, updates):
        for name, command in module.COMMANDS.items():
            command.configure(
                subparsers.add_parser(
                    name, help=command.summary, description=command.summary
                )
            )
    return parser
