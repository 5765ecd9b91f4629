"""Run one report over a corpus and store it as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from feedweir.llm import reports
from feedweir.session import build_session

REPORTS = {
    name: report
    for name, report in inspect.getmembers(reports, inspect.isfunction)
    if report.__module__ == reports.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, exposing each report as a subcommand and its parameters as options."""
    parser = argparse.ArgumentParser(prog="python -m feedweir.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="report", required=True, metavar="REPORT")
    for name, report in REPORTS.items():
        description = inspect.getdoc(report)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "folder", help="holds documents, labels or pages as <name>.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
        for param in list(inspect.signature(report).parameters.values())[2:]:
            arg_type = int if param.annotation == "int" else str
            flag = f"--{param.name.replace('_', '-')}"
            subparser.add_argument(flag, type=arg_type, default=param.default)
    options = vars(parser.parse_args(argv))
    report = REPORTS[options.pop("report")]
    output_path = options.pop("output")
    report(build_session(), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
