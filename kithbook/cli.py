"""Running any query or job from the command line."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from importlib import import_module
from typing import get_type_hints

from pyspark.sql import DataFrame

from kithbook.session import build_session
from kithbook.sources.publishing import resolve_published_source
from kithbook.streaming.runner import CATCH_UP_TRIGGER, Pace

_PACKAGES = """
analytics extracts matching models plans quality reports sources streaming writes
""".split()

# Parsers for --set values, keyed by parameter type. Durations are given in hours.
_OPTION_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    bool: {"true": True, "false": False}.__getitem__,
    Decimal: Decimal,
    datetime: datetime.fromisoformat,
    timedelta: lambda hours: timedelta(hours=float(hours)),
}


def find_commands() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that require only ``spark`` and ``source`` and return a DataFrame."""
    return {
        name: function
        for package in (import_module(f"kithbook.{name}") for name in _PACKAGES)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and _is_command(function)
    }


def _is_command(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kithbook", description=__doc__)
    parser.add_argument("command", help="a query or job, or 'list' to see them all")
    parser.add_argument("--input", help="the folder of the tables")
    parser.add_argument(
        "--after",
        action="append",
        default=[],
        metavar="FOLDER",
        help="see the tables as the job with this output left them; repeat it, oldest first",
    )
    parser.add_argument("--output", help="the folder that a job publishes in")
    parser.add_argument(
        "--clock", help="the instant of the run, like 2025-01-01T00:00:00Z"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="any other parameter",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=CATCH_UP_TRIGGER.files_per_batch,
        help="bound the micro-batches of a stream",
    )
    parser.add_argument(
        "--interval", help="keep a stream running, every '1 minute' for example"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result there, as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    return parser


def _parse_parameters(
    command: Callable[..., DataFrame], options: argparse.Namespace
) -> dict:
    raw_values = dict(setting.split("=", 1) for setting in options.set)
    raw_values |= {
        name: value for name in ("output", "clock") if (value := getattr(options, name))
    }
    type_hints = get_type_hints(command)
    unknown = [
        name for name in raw_values if type_hints.get(name) not in _OPTION_PARSERS
    ]
    if unknown:
        raise ValueError(f"it has no parameter {', '.join(unknown)}")
    if {"clock", "output"} <= set(type_hints) and "clock" not in raw_values:
        raise ValueError("what it writes depends on the time, so it needs --clock")
    parameters = {
        name: _OPTION_PARSERS[type_hints[name]](value)
        for name, value in raw_values.items()
    }
    trigger = Pace(options.files_per_batch, options.interval)
    if trigger != CATCH_UP_TRIGGER:
        if "pace" not in type_hints:
            raise ValueError("it is no stream")
        parameters["pace"] = trigger
    return parameters


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    commands = find_commands()
    if options.command == "list":
        for name, command in commands.items():
            print(f"{name:31} {inspect.getdoc(command).splitlines()[0]}")
        return
    if options.command not in commands:
        parser.error(f"there is no command {options.command}; 'list' shows them all")
    if not options.input:
        parser.error("--input is required")
    command = commands[options.command]
    try:
        parameters = _parse_parameters(command, options)
    except (ArithmeticError, KeyError, ValueError) as error:
        parser.error(f"bad options for {options.command}: {error}")

    spark = build_session(f"kithbook {options.command}")
    source = options.input
    for upstream_output in options.after:
        source = resolve_published_source(spark, source, upstream_output)
    result = command(spark, source, **parameters)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=60)
