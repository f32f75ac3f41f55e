"""Helpers for declaring subcommands, and shared argument definitions."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from lexitally.operators.corpus.report import DEFAULT_REPORT_SPEC


class Argument:
    """An argument name and the keyword arguments to pass to ``ArgumentParser.add_argument``."""

    def __init__(self, name: str, help_text: str, **kwargs: Any) -> None:
        self.name = name
        self.settings = {"help": help_text, **kwargs}


class Command:
    """A subcommand whose handler, ``run``, takes the Spark session and the parsed arguments.

    The help text is the first docstring line of ``about`` if given, otherwise of ``run``.
    """

    def __init__(
        self,
        run: Callable[[SparkSession, Namespace], object],
        *arguments: Argument,
        about: Callable | None = None,
    ) -> None:
        self.summary = inspect.getdoc(about or run).splitlines()[0].replace("``", "")
        self._run = run
        self._arguments = arguments

    def configure(self, parser: ArgumentParser) -> None:
        parser.set_defaults(run=self._run)
        for argument in self._arguments:
            parser.add_argument(argument.name, **argument.settings)


INPUTS = Argument("inputs", "comma list of files, folders or globs")
OUTPUT = Argument("output", "folder to write")
ROOT = Argument("root", "folder tree of text files")
SHARDS = Argument(
    "shards", "ordered comma list of shard folders", type=lambda names: names.split(",")
)
DATA_DIR = Argument("data_dir", "folder of Parquet tables")
K = Argument("--k", "length of the top lists", type=int, default=DEFAULT_REPORT_SPEC.k)
WINDOW = Argument(
    "--window",
    "how many tokens ahead a pair reaches",
    type=int,
    default=DEFAULT_REPORT_SPEC.window,
)


def make_path_command(job: Callable[[SparkSession, str, str], object]) -> Command:
    """Create a subcommand for a job that takes only input paths and an output directory."""
    return Command(
        lambda spark, options: job(spark, options.inputs, options.output),
        INPUTS,
        OUTPUT,
        about=job,
    )
