"""Command-line interface with one subcommand per query or job and an option for each parameter."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException

from slotstar import catalog
from slotstar.session import build_session
from slotstar.sources.database import Connection
from slotstar.sources.outputs import OutputFolder


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add an option, inferring its type from `default`. Dataclasses such as `Limits` get one option per field."""
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, field, value)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help=f"default: {default}",
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def _load_connection_file(path: str) -> Connection:
    """Load connection settings from a JSON file, which keeps passwords out of process listings."""
    try:
        return Connection(**json.loads(Path(path).read_text("utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_query_parameters(query: catalog.Query) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the Spark session and input directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def build_parser(queries: Mapping[str, catalog.Query]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slotstar", description="Run one query or job."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in queries.items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="folder of the input tables",
        )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            help="folder for a job's tables or a query's result",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print (default: 20)"
        )
        for parameter in _get_query_parameters(query):
            if parameter.name == "connection":
                subparser.add_argument(
                    "--connection",
                    type=_load_connection_file,
                    help="JSON file: url, schema, options",
                )
            elif parameter.name != "output_dir":
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _resolve_parameter_value(
    parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if not dataclasses.is_dataclass(parameter.default):
        return getattr(args, parameter.name)
    fields = dataclasses.asdict(parameter.default)
    return dataclasses.replace(
        parameter.default, **{field: getattr(args, field) for field in fields}
    )


def _run_query(query: catalog.Query, args: argparse.Namespace) -> None:
    kwargs = {
        parameter.name: _resolve_parameter_value(parameter, args)
        for parameter in _get_query_parameters(query)
    }

    spark = build_session()
    result_df = query(spark, args.input_dir, **kwargs)
    if args.output_dir and "output_dir" not in kwargs:
        result_df = OutputFolder(spark, args.output_dir).save(args.name, result_df)
    if args.show:
        result_df.show(args.show, truncate=False)


def main(
    argv: Sequence[str] | None = None,
    queries: Mapping[str, catalog.Query] | None = None,
) -> None:
    """Parse the arguments and run the selected query. `queries` defaults to the catalog's entry points."""
    queries = queries or catalog.entry_points()
    args = build_parser(queries).parse_args(argv)
    try:
        _run_query(queries[args.name], args)
    except (ValueError, AnalysisException) as error:
        raise SystemExit(f"slotstar {args.name}: {error}") from error
