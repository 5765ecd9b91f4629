"""Command-line interface with one subcommand per job and the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from feedweir.plans import (
    browsing,
    catalog,
    endpoints,
    estimates,
    history,
    learning,
    quality,
    records,
    replays,
    streams,
    sync,
)
from feedweir.schema import SCHEMAS
from feedweir.session import build_session
from feedweir.sources import http
from feedweir.sources.store import OutputStore
from feedweir.sources.tables import Inputs
from feedweir.streaming.ledger import read_current_target

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        sync,
        records,
        browsing,
        endpoints,
        quality,
        history,
        catalog,
        streams,
        estimates,
        replays,
        learning,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

# Maps a parameter's type annotation to the function that parses its option value.
_ARGUMENT_CONVERTERS: dict[str, Callable[[str], object]] = {
    "int": int,
    "float": float,
    "str": str,
    "datetime": datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its result. With ``--output``, reports are saved under the job name."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feedweir").setLevel(logging.INFO)
    name = options.pop("job")
    output = options.pop("output")
    job = JOBS[name]
    spark = build_session(settings=dict(options.pop("conf")))
    inputs = _inputs(
        spark, options.pop("inputs"), options.pop("table"), options.pop("target_from")
    )
    if "output" in inspect.signature(job).parameters:
        result = job(spark, inputs, output=output, **options)
    else:
        result = job(spark, inputs, **options)
        result = OutputStore(spark, output).save(name, result) if output else result
    result.show(truncate=60)


def _inputs(
    spark: SparkSession,
    folder: str,
    elsewhere: Sequence[tuple[str, str]],
    target_from: str | None,
) -> Inputs:
    inputs = {table: f"{folder}/{table}.parquet" for table in SCHEMAS} | dict(elsewhere)
    if target_from:
        return inputs | {
            "target_records": read_current_target(OutputStore(spark, target_from))
        }
    return inputs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedweir", description="Sync and audit record feeds."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_common_options(subparser, writes="output" in parameters)
        for parameter in parameters.values():
            if parameter.name not in ("spark", "inputs", "output"):
                _add_option(subparser, parameter)
    return parser


def _add_common_options(parser: argparse.ArgumentParser, writes: bool) -> None:
    parser.add_argument(
        "--inputs", required=True, metavar="FOLDER", help="holds <table>.parquet"
    )
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_table_location,
        metavar="NAME=PATH",
        help="read one table from elsewhere",
    )
    parser.add_argument(
        "--target-from",
        metavar="FOLDER",
        help="start from the target an earlier run published",
    )
    parser.add_argument(
        "--output", required=writes, metavar="FOLDER", help="where to publish"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_assignment,
        metavar="KEY=VALUE",
        help="a Spark setting, which overrides the library's default",
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "transport":
        parser.add_argument(
            "--replay",
            dest="transport",
            action="store_const",
            const=http.replay,
            default=http.http_get,
            help="answer from the recorded responses instead of the network",
        )
        return
    default = datetime.now(UTC) if parameter.name == "run_time" else parameter.default
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_ARGUMENT_CONVERTERS[parameter.annotation.removesuffix(" | None")],
        required=default is parameter.empty,
        default=default,
        help=None if default is parameter.empty else f"default: {default}",
    )


def _assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(f"expected {name}=VALUE")
    return name, value


def _table_location(text: str) -> tuple[str, str]:
    name, location = _assignment(text)
    if name not in SCHEMAS:
        raise argparse.ArgumentTypeError(f"{name} is not one of {', '.join(SCHEMAS)}")
    return name, location
