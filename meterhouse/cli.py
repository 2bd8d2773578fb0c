"""Load monthly taxi trip files into a star schema, and query it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from meterhouse import catalog, commands
from meterhouse.errors import MeterhouseError
from meterhouse.months import parse_months
from meterhouse.session import start_session

log = logging.getLogger("meterhouse")

_SOURCE_HELP = "folders such as 2024/01/, or Parquet data with src_year and src_month, or one month's file"
_ARRIVALS_HELP = "folder of Parquet files with src_year and src_month, or named like trips_2024-01.parquet"
_MONTH_HELP = "1 to 12; a leading zero is fine"


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if the data, the storage or the settings are not as they must be."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if "months" in args:
        try:
            args.months = (
                None
                if args.year is None
                else parse_months(args.year, args.months or range(1, 13))
            )
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(start_session(dict(args.conf)), args)
    except MeterhouseError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *argument_groups: Callable) -> argparse.ArgumentParser:
        added = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(command=command)
        added.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, as KEY=VALUE",
        )
        for add_arguments in argument_groups:
            add_arguments(added)
        return added

    add(commands.run, _lake, _months, _run_options)
    add(commands.ingest, _lake, _source, _months)
    add(commands.validate, _file_and_year)
    add(commands.clean, _lake, _months).add_argument(
        "--quarantine", action="store_true", help="keep the dropped rows"
    )
    add(commands.transform, _lake, _months)
    add(commands.star, _lake, _months)
    add(commands.publish, _lake)
    add(commands.reissue, _lake, _source, _months)
    add(commands.update, _lake).add_argument(
        "data_dir", help="folder with source_files.parquet and the trip tables"
    )
    add(commands.merge, _lake, _source, _merge_options, _months)
    add(commands.recover, _lake)
    add(commands.summarise, _lake, _months)
    add(commands.verify, _lake, _optional_months)
    add(commands.compact, _lake).add_argument(
        "--target-mb", type=int, default=128, help="the file size to aim at"
    )
    add(commands.stream, _lake, _stream_options)
    add(commands.sql, _lake, _result).add_argument("statement")
    add(commands.report, _lake, _report_name, _optional_months, _result)
    add(commands.query, _query_and_folder, _result)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _lake(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="root folder of the layers")


def _source(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help=_SOURCE_HELP)


def _months(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("year", type=int)
    parser.add_argument(
        "months", type=int, nargs="+", metavar="month", help=_MONTH_HELP
    )


def _optional_months(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("year", type=int, nargs="?", help="by default, all years")
    parser.add_argument(
        "months",
        type=int,
        nargs="*",
        metavar="month",
        help=f"{_MONTH_HELP}; by default, all",
    )


def _result(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows to print if there is no --output"
    )


def _run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source", help=f"ingest first, from {_SOURCE_HELP}")
    parser.add_argument(
        "--validate",
        action="store_true",
        help="load only months that pass; exit 1 if any fails",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip months that the warehouse has finished",
    )
    parser.add_argument(
        "--publish", action="store_true", help="load the SQL database afterwards"
    )


def _file_and_year(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("file")
    parser.add_argument("year", type=int)


def _merge_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--into", required=True, choices=commands.MERGES)
    parser.add_argument(
        "--revision", type=int, default=0, help="for a source without a revision column"
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table", choices=commands.STREAMS)
    parser.add_argument("--source", required=True, help=_ARRIVALS_HELP)
    parser.add_argument("--zones", help="Parquet list of zones, for demand_updates")
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, such as '1 minute'",
    )


def _report_name(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=catalog.lake_report_names(),
        metavar="name",
        help="one of: %(choices)s",
    )


def _query_and_folder(parser: argparse.ArgumentParser) -> None:
    queries = catalog.all_queries()
    parser.add_argument("name", choices=queries, metavar="name")
    parser.add_argument(
        "data_dir", help="folder with trips.parquet and the other delivered tables"
    )
    parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
