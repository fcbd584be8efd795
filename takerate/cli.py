"""Run a query, job or stream by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from takerate.catalog import discover_batch_commands, discover_stream_commands
from takerate.functions.commission import OperationTypes
from takerate.session import build_session
from takerate.sinks.csv_sheets import write_sheet
from takerate.sinks.tables import write_table
from takerate.sources.tables import read_table_stream, read_table
from takerate.streaming.live_table import LiveTable

WRITERS = {"parquet": write_table, "csv": write_sheet}

# Maps a parameter's type annotation to the ``add_argument`` kwargs of its CLI option.
OPTION_KWARGS_BY_TYPE = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "+"},
    "OperationTypes": {
        "type": lambda names: OperationTypes(*names.split(",")),
        "metavar": "SALE,RETURN,LOGISTICS",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    run(
        build_parser("takerate", discover_batch_commands(), discover_stream_commands()),
        argv,
    )


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse the arguments, start a Spark session and run the selected command."""
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("takerate").setLevel(logging.INFO)
    options.pop("run")(build_session(), **options)


def _run_batch(
    spark: SparkSession,
    command: Callable[..., DataFrame],
    save_to: str | None,
    save_as: str,
    **options,
) -> None:
    result = command(spark, **options)
    if save_to:
        WRITERS[save_as](result, save_to, command.__name__)
    else:
        result.show()


def _run_stream(
    spark: SparkSession,
    kind: type[LiveTable],
    landing: str,
    every: str | None,
    **options,
) -> None:
    if "source" in options:
        options["barcode_map"] = read_table(spark, options.pop("source"), "barcode_map")
    input_stream = read_table_stream(spark, landing, kind.arrival_table)
    kind(spark, **options).start(input_stream, every).awaitTermination()


def build_parser(
    prog: str,
    batch_commands: Mapping[str, Callable[..., DataFrame]],
    streams: Mapping[str, type[LiveTable]],
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each batch function and each stream."""
    parser = argparse.ArgumentParser(prog=prog, description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for name, command in batch_commands.items():
        subparser = _add_command(subparsers, name, command)
        subparser.add_argument(
            "source", help="FOLDER or catalog:DATABASE, then any ;TABLE=LOCATION"
        )
        if "target" in inspect.signature(command).parameters:
            subparser.add_argument("target", help="folder that the job writes to")
        subparser.add_argument(
            "--save-to", metavar="FOLDER", help="store the result, do not preview it"
        )
        subparser.add_argument("--save-as", choices=WRITERS, default="parquet")
        subparser.set_defaults(run=_run_batch, command=command)

    for name, stream_cls in streams.items():
        subparser = _add_command(subparsers, name, stream_cls)
        subparser.add_argument(
            "landing", help=f"folder in which {stream_cls.arrival_table} files arrive"
        )
        subparser.add_argument(
            "target", help="folder for the result and the stream's checkpoint"
        )
        if "barcode_map" in inspect.signature(stream_cls).parameters:
            subparser.add_argument(
                "--source", required=True, help="where to find barcode_map"
            )
        subparser.add_argument(
            "--every", help='keep running, with a batch every e.g. "5 minutes"'
        )
        subparser.set_defaults(run=_run_stream, kind=stream_cls)
    return parser


def _add_command(subparsers, name: str, runnable: Callable) -> argparse.ArgumentParser:
    """Add a subcommand with the docstring as help and an option per keyword-only parameter."""
    description = inspect.getdoc(runnable)
    summary = description.partition("\n")[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=description)
    for parameter in inspect.signature(runnable).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=is_required,
                default=parameter.default,
                help="required" if is_required else "default: %(default)s",
                **OPTION_KWARGS_BY_TYPE[parameter.annotation.removesuffix(" | None")],
            )
    return subparser
