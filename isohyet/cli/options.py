"""Command-line argument parsing. Each command's help text is the docstring of its method in :class:`Commands`."""

import pkgutil
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import UTC, date, datetime

from isohyet.cli.commands import ORIGINS, STREAM_INPUTS, Commands
from isohyet.operators.cubes import BlockSize
from isohyet.sources.download import HTTP_WORKERS
from isohyet.sources.payloads import DECODERS
from isohyet.sources.raster_folder import DEFAULT_LAYOUT


def named_path(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


def dated_path(text: str) -> tuple[date, str]:
    day, path = named_path(text)
    return date.fromisoformat(day), path


def block_size(text: str) -> tuple[str, BlockSize]:
    dataset_id, dimensions = named_path(text)
    return dataset_id, BlockSize(*map(int, dimensions.split(",")))


def function_name(text: str) -> Callable:
    try:
        return pkgutil.resolve_name(text)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(str(error)) from error


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="isohyet", description="Daily gridded climate data on Spark."
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--store", help="folder for everything that is written (default: DATA/store)"
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    parser.add_argument(
        "--table",
        type=named_path,
        action="append",
        default=[],
        metavar="NAME=PATH",
        dest="tables",
        help="read a table from elsewhere",
    )
    parser.add_argument(
        "--plugin",
        action="append",
        default=[],
        metavar="MODULE",
        dest="plugins",
        help="a module that registers sources",
    )
    parser.add_argument(
        "--show", type=int, default=200, metavar="N", help="how many rows to print"
    )
    parser.add_argument(
        "--save", metavar="DIR", help="also save each result whole, as Parquet"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, *parents: ArgumentParser) -> ArgumentParser:
        summary = getattr(Commands, name).__doc__
        return subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )

    scope, date_range, source, bbox, output, decoder, compaction = _shared_options()
    init = add_command("init")
    init.add_argument(
        "--datasets",
        required=True,
        dest="datasets_json",
        metavar="JSON",
        help="a list of dataset settings",
    )
    init.add_argument(
        "--scenes",
        required=True,
        dest="scenes_json",
        metavar="JSON",
        help="a list of scenes",
    )
    init.add_argument(
        "--grib-codes",
        dest="codes_json",
        metavar="JSON",
        help="how GRIB2 files mark each field",
    )
    add_command("datasets")
    add_command("scenes")
    add_command("plan", scope, date_range, source, output)
    add_command("run", scope, date_range, source, output, compaction)
    add_command("refresh", scope, source, compaction).add_argument(
        "--look-back", type=int, metavar="DAYS"
    )
    add_command("backfill", scope, date_range, source, compaction).add_argument(
        "--name", help="continue the backfill of this name"
    )
    add_command("repair", scope, source, compaction).add_argument(
        "--backfill-empty", action="store_true", help="also fill series without data"
    )
    verify = add_command("verify", scope, output)
    verify.add_argument(
        "--respect-end",
        action="store_true",
        help="count no lateness after a dataset's end date",
    )
    add_command("catalog", scope).add_argument(
        "--export", metavar="DIR", help="also publish it as CSV and JSON"
    )
    add_command("runs", scope, output)
    ledgers = add_command("ledgers")
    ledgers.add_argument("direction", choices=["export", "import"])
    ledgers.add_argument("folder")
    download = add_command("download", scope, date_range)
    download.add_argument(
        "--workers",
        type=int,
        default=HTTP_WORKERS,
        metavar="N",
        help="parallel requests",
    )
    download.add_argument(
        "--queue-url", help="where to send the queued service's requests"
    )
    add_command("decode", scope, date_range, decoder)
    add_command("ingest", decoder).add_argument("source_kind", choices=DECODERS)
    put = add_command("put", scope)
    put.add_argument(
        "maps",
        type=dated_path,
        nargs="+",
        metavar="DAY=PATH",
        help="a Parquet table of one day's cells",
    )
    put.add_argument("--px-deg", type=float, required=True, help="the side of a cell")
    add_command("compact")
    add_command("rechunk").add_argument(
        "--block",
        type=block_size,
        action="append",
        default=[],
        metavar="DATASET=DAYS,LATS,LONS",
    )
    add_command("relist")
    series = add_command("series", scope, date_range, bbox)
    series.add_argument("--lat", type=float)
    series.add_argument("--lon", type=float)
    scan = add_command("scan", scope, date_range, bbox, decoder)
    scan.add_argument("folder")
    scan.add_argument(
        "--layout",
        default=DEFAULT_LAYOUT,
        help="the files' paths (default: %(default)s)",
    )
    scan.add_argument(
        "--nodata", type=float, help="the sentinel, if not the files' own"
    )
    add_command("peek", scope, date_range, bbox).add_argument(
        "name", help="of the source"
    )
    stream = add_command("stream", compaction)
    stream.add_argument("job", choices=STREAM_INPUTS)
    stream.add_argument(
        "--landing", required=True, metavar="DIR", help="the folder that files land in"
    )
    stream.add_argument(
        "--interval", help="keep running and look this often, as in '5 minutes'"
    )
    query = add_command("query", scope, date_range, bbox)
    query.add_argument("name")
    query.add_argument(
        "--with",
        type=named_path,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        dest="settings",
        help="another argument of the query, as in n_zones=6 or old=drizzle/rain",
    )
    return parser


def _shared_options() -> list[ArgumentParser]:
    """Build the parent parsers for shared options. Most ``dest`` names match ``RunRequest`` fields."""
    scope, date_range, decoder, bbox, compaction = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    decoder.add_argument(
        "--decoder",
        type=function_name,
        metavar="MODULE:FUNCTION",
        help="read files with this",
    )
    source = ArgumentParser(add_help=False, parents=[decoder])
    scope.add_argument("-d", "--dataset", dest="dataset_id")
    scope.add_argument("-x", "--scene", action="append", default=[], dest="scenes")
    scope.add_argument(
        "--all-scenes",
        action="store_true",
        help="every scene, whether or not it has a cube yet",
    )
    scope.add_argument(
        "-v",
        "--variable",
        action="append",
        default=[],
        dest="variables",
        help="default: all",
    )
    date_range.add_argument(
        "-s",
        "--start",
        type=date.fromisoformat,
        dest="first_day",
        help="default: the last day",
    )
    date_range.add_argument(
        "-e",
        "--end",
        type=date.fromisoformat,
        dest="final_day",
        help="default: the last published day",
    )
    date_range.add_argument(
        "--from-start", action="store_true", help="start on the dataset's first day"
    )
    source.add_argument("--source", help="use this source instead of the dataset's own")
    source.add_argument(
        "--overwrite", action="store_true", help="redo what is already settled"
    )
    source.add_argument(
        "--retry-missing",
        action="store_true",
        help="ask again for days that the source lacked",
    )
    source.add_argument(
        "--workers", type=int, metavar="N", help="parallel requests to a source"
    )
    source.add_argument(
        "--retry-wait",
        type=float,
        metavar="SECONDS",
        help="before the second try; it then doubles",
    )
    source.add_argument(
        "--keep-downloads",
        action="store_true",
        help="keep the fetched files after the run",
    )
    source.add_argument(
        "--origin",
        choices=ORIGINS,
        default="web",
        help="where daily and forecast files come from",
    )
    bbox.add_argument(
        "--bbox",
        type=float,
        nargs=4,
        metavar=("W", "S", "E", "N"),
        help="default: the globe",
    )
    output = ArgumentParser(add_help=False, parents=[bbox])
    output.add_argument("--format", choices=["cube", "tiles"], default="cube")
    compaction.add_argument(
        "--compact-after",
        type=int,
        metavar="N",
        help="compact the cubes once N loads are waiting; no other job may be writing to them",
    )
    return [scope, date_range, source, bbox, output, decoder, compaction]
