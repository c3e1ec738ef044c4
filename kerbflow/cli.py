"""CLI that exposes each job and named query as a subcommand, with its parameters as options."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbflow import plans, streaming
from kerbflow.session import build_session
from kerbflow.streaming.runtime import StreamOptions


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in (streaming, plans):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _iter_public_functions(modules: Sequence[ModuleType]) -> Iterator[Callable]:
    for module in modules or _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                yield function


def discover_commands(modules: Sequence[ModuleType] = ()) -> dict[str, Callable]:
    """Find the jobs and named queries in ``modules`` (by default, the trip and ride modules).

    A command is a public function that takes ``spark`` as its first parameter and is annotated to
    return a DataFrame, a StreamingQuery or None.
    """
    commands = {}
    for function in _iter_public_functions(modules):
        signature = inspect.signature(function)
        takes_session = next(iter(signature.parameters), None) == "spark"
        if takes_session and signature.return_annotation in (
            DataFrame,
            StreamingQuery,
            None,
        ):
            commands[function.__name__] = function
    return commands


def discover_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the commands that only require a dataset directory."""
    return {
        name: function
        for name, function in discover_commands().items()
        if "data_dir" in inspect.signature(function).parameters
    }


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(function).parameters.values() if p.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        flag = f"--{parameter.name.replace('_', '-')}"
        if param_type is StreamOptions:
            _add_options(parser, StreamOptions)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            converter = datetime.fromisoformat if param_type is datetime else param_type
            if parameter.default is parameter.empty:
                parser.add_argument(flag, type=converter, required=True)
            else:
                help_text = (
                    None if parameter.default is None else "default: %(default)s"
                )
                parser.add_argument(
                    flag, type=converter, default=parameter.default, help=help_text
                )


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function found by :func:`discover_commands`."""
    parser = argparse.ArgumentParser(
        "kerbflow", description="Run a job or a named query."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, function in sorted(discover_commands(modules).items()):
        description = inspect.getdoc(function)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
        if inspect.signature(function).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="a new folder for the result, as Parquet"
            )
            subparser.add_argument(
                "--show", type=int, help="print only this many rows, as a table"
            )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, then await its streaming query or write or print its result."""

    def resolve_argument(parameter: inspect.Parameter):
        if parameter.annotation is StreamOptions:
            field_names = [field.name for field in dataclasses.fields(StreamOptions)]
            return StreamOptions(**{name: getattr(args, name) for name in field_names})
        return getattr(args, parameter.name)

    result = args.function(
        spark, *map(resolve_argument, _get_cli_parameters(args.function))
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None and args.show is not None:
        result.show(args.show, truncate=False)
    elif result is not None:
        print(*result.columns, sep="\t")
        for row in result.toLocalIterator(prefetchPartitions=True):
            print(*row, sep="\t")


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Parse the arguments and run the command in the session configured by spark-submit."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbflow").setLevel(logging.INFO)
    execute(build_session(f"kerbflow {args.function.__name__}"), args)
