"""Command-line interface with one command per streaming job, backfill, dashboard query and plan.

Each command's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import re
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from enum import Enum
from types import ModuleType, UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillflow import backfills, dashboard
from tillflow.functions.days import Days
from tillflow.functions.times import SHOP_ZONE
from tillflow.operators.orders import Bounds
from tillflow.operators.skew import Spread
from tillflow.plans import changes as change_plans
from tillflow.plans import dashboard as dashboard_plans
from tillflow.plans import logs as log_plans
from tillflow.plans import models, rebuilds, sales, search, trade, traffic
from tillflow.plans import warehouse as warehouse_plans
from tillflow.session import build_session
from tillflow.sources.day_table import DayTable
from tillflow.sources.dimension_store import DimensionStore
from tillflow.sources.dimensions import DimensionSource
from tillflow.sources.shop_tables import ShopTables
from tillflow.sources.snapshots import replace_snapshot
from tillflow.streaming import changes, logs, orders, summaries, views, warehouse
from tillflow.streaming.runtime import Run, advance_clock, end_input

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}
_TABLE_FOLDER_PREFIX = "tables:"
_MAX_DISPLAY_ROWS = 50


def _get_public_functions(*modules: ModuleType) -> list[Callable]:
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def _filter_by_parameter(parameter: str, functions: list[Callable]) -> list[Callable]:
    return [f for f in functions if parameter in inspect.signature(f).parameters]


COMMAND_GROUPS: Mapping[str, tuple[str, Sequence[Callable]]] = {
    "job": (
        "Start a streaming job, or a chain of them.",
        _filter_by_parameter(
            "run", _get_public_functions(logs, changes, orders, summaries, warehouse)
        )
        + [views.sql_job],
    ),
    "clock": ("Move a streaming job's event time on.", [advance_clock, end_input]),
    "backfill": (
        "Build or repair a stored layer from a folder of shop tables.",
        _get_public_functions(backfills),
    ),
    "dashboard": (
        "Answer a question from a stored summary.",
        _get_public_functions(dashboard),
    ),
    "plan": (
        "Run a ready-made plan over a folder of shop tables.",
        _get_public_functions(
            log_plans, traffic, search, change_plans, trade, warehouse_plans
        )
        + _get_public_functions(rebuilds, dashboard_plans, sales, models),
    ),
}


def parse_duration(text: str) -> timedelta:
    """Parse a duration string such as ``500ms``, ``-5s``, ``15m``, ``24h`` or ``7d``."""
    match = re.fullmatch(r"(-?[0-9]+)(ms|s|m|h|d)", text)
    if not match:
        raise ValueError(
            f"{text!r} is not a duration such as 500ms, 10s, 15m, 24h or 7d"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


# Maps each parameter type to its metavar in the help text and its parser.
_OPTION_TYPES: Mapping[object, tuple[str, Callable[[SparkSession, str], object]]] = {
    str: ("TEXT", lambda _, text: text),
    int: ("N", lambda _, text: int(text)),
    Sequence[str]: ("A,B", lambda _, text: text.split(",")),
    date: ("YYYY-MM-DD", lambda _, text: date.fromisoformat(text)),
    datetime: (
        "SHOP_TIME",
        lambda _, text: datetime.fromisoformat(text).replace(tzinfo=SHOP_ZONE),
    ),
    timedelta: ("DURATION", lambda _, text: parse_duration(text)),
    Bounds: (
        "LOWER,UPPER",
        lambda _, text: Bounds(*map(parse_duration, text.split(","))),
    ),
    Days: (
        "FIRST,LAST",
        lambda _, text: Days(*map(date.fromisoformat, text.split(",", 1))),
    ),
    Spread: ("SALTS", lambda _, text: Spread(int(text))),
    StructType: ("DDL", lambda _, text: StructType.fromDDL(text)),
    DayTable: ("FOLDER", DayTable),
    DimensionStore: ("FOLDER", DimensionStore),
    ShopTables: ("FOLDER", ShopTables),
    DimensionSource: (
        f"STORE|{_TABLE_FOLDER_PREFIX}FOLDER",
        lambda _, text: DimensionSource(
            text.removeprefix(_TABLE_FOLDER_PREFIX),
            is_store=not text.startswith(_TABLE_FOLDER_PREFIX),
        ),
    ),
}

# Parameters of these types are expanded into one option per field.
_EXPANDED_TYPES = (Run, warehouse.Warehouse)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillflow", description=__doc__.splitlines()[0]
    )
    group_subparsers = parser.add_subparsers(required=True, metavar="GROUP")
    for group, (help_text, functions) in COMMAND_GROUPS.items():
        group_parser = group_subparsers.add_parser(group, help=help_text)
        command_subparsers = group_parser.add_subparsers(required=True, metavar="NAME")
        for function in functions:
            doc = inspect.getdoc(function)
            command_parser = command_subparsers.add_parser(
                function.__name__.replace("_", "-"),
                help=doc.splitlines()[0],
                description=doc,
            )
            command_parser.set_defaults(function=function, save_to=None)
            _add_options(command_parser, function)
            if typing.get_type_hints(function)["return"] is DataFrame:
                command_parser.add_argument(
                    "--save-to", metavar="FOLDER", help="store the whole result"
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command to completion. A live streaming job runs until it is interrupted or fails."""
    options = build_parser().parse_args(argv)
    spark = spark or build_session(f"tillflow {options.function.__name__}")
    result = _call_with_options(options.function, spark, options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, warehouse.Jobs):
        result.await_all()
    elif isinstance(result, DataFrame) and options.save_to:
        replace_snapshot(result, options.save_to)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _get_parameters(function: Callable) -> list[tuple[str, object, object]]:
    """Return each parameter's name, type and default. A union resolves to its first member."""
    hints = typing.get_type_hints(function)
    param_types = {
        n: typing.get_args(t)[0] if isinstance(t, UnionType) else t
        for n, t in hints.items()
    }
    return [
        (n, param_types[n], p.default)
        for n, p in inspect.signature(function).parameters.items()
    ]


def _is_enum(param_type: object) -> bool:
    return isinstance(param_type, type(Enum))


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, param_type, default in _get_parameters(function):
        if param_type is SparkSession:
            continue
        if param_type in _EXPANDED_TYPES:
            _add_options(parser, param_type)
            continue
        if param_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif _is_enum(param_type):
            kwargs = {"choices": [member.value for member in param_type]}
        else:
            kwargs = {"metavar": _OPTION_TYPES[param_type][0]}
        required = default is inspect.Parameter.empty
        help_text = (
            None
            if required or default is None
            else f"default: {_format_default(default)}"
        )
        parser.add_argument(_to_flag(name), required=required, help=help_text, **kwargs)


def _format_default(default: object) -> str:
    """Format a default value in command-line syntax."""
    match default:
        case timedelta() if default.microseconds:
            return f"{default // timedelta(milliseconds=1)}ms"
        case timedelta():
            return f"{default // timedelta(seconds=1)}s"
        case Bounds(lower, upper):
            return f"{_format_default(lower)},{_format_default(upper)}"
        case Spread(num_salts):
            return str(num_salts)
        case Enum():
            return default.value
        case tuple():
            return ",".join(default)
    return str(default)


def _call_with_options(
    function: Callable, spark: SparkSession, options: argparse.Namespace
) -> object:
    kwargs = {}
    for name, param_type, _ in _get_parameters(function):
        if param_type is SparkSession:
            kwargs[name] = spark
        elif param_type in _EXPANDED_TYPES:
            kwargs[name] = _call_with_options(param_type, spark, options)
        elif (value := getattr(options, name)) is not None:
            kwargs[name] = _parse_option(spark, name, param_type, value)
    return function(**kwargs)


def _parse_option(
    spark: SparkSession, name: str, param_type: type, value: str | bool
) -> object:
    if param_type is bool or _is_enum(param_type):
        return param_type(value)
    _, parse = _OPTION_TYPES[param_type]
    try:
        return parse(spark, value)
    except (TypeError, ValueError) as error:
        raise SystemExit(f"{_to_flag(name)}: {error}") from error


def _to_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")
