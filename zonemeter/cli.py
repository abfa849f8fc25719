"""Command-line interface. Each public function in ``commands`` is a subcommand, and its parameters are the options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from zonemeter import commands
from zonemeter.queries import get_public_functions
from zonemeter.session import build_session

_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    float | None: float,
    datetime: datetime.fromisoformat,
}
_MAX_DISPLAY_ROWS = 40
_MAX_DISPLAY_WIDTH = 60


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="zonemeter", description="Zonal statistics and cache analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in get_public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _, *options = inspect.signature(command).parameters.values()
        for option in options:
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_PARSERS.get(option.annotation, str),
                required=option.default is option.empty,
                default=option.default,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = command(build_session(), **options)
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, _MAX_DISPLAY_WIDTH)
    elif result is not None:
        print(result)
