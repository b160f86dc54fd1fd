"""Command-line interface. Results are printed as JSON lines.

The exit code is 0 on success, 1 if any slice, tile or file failed, and 2 if the request is invalid.
"""

import importlib
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from isohyet.cli.commands import Commands
from isohyet.cli.options import build_parser
from isohyet.plans.requests import RequestError
from isohyet.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = build_parser().parse_args(argv)
    for module in options.plugins:
        importlib.import_module(module)
    try:
        return (
            getattr(Commands(spark or build_session(), options), options.command)() or 0
        )
    except RequestError as error:
        print(f"isohyet: {error}", file=sys.stderr)
        return 2
