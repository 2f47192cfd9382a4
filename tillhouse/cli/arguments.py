"""The commands and their options."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from tillhouse.catalog import all_queries
from tillhouse.cli import commands
from tillhouse.cli.analyses import ANALYSES
from tillhouse.plans.refresh import TABLES
from tillhouse.rules import RuleSet


def parse_args(argv: Sequence[str] | None) -> Namespace:
    """The parsed arguments. ``run`` is the chosen command, to be called with a session and these arguments."""
    parser = ArgumentParser(
        "tillhouse",
        description="Turn retail order and customer files into trusted tables.",
    )
    choices = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    choices.add_parser("list", help=commands.list_queries.__doc__)

    def command(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        options = choices.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for add_group in (*option_groups, _session_options):
            add_group(options)
        return options

    refresh = command(commands.refresh, _warehouse_options, _rule_options)
    refresh.add_argument("--orders", required=True, help="folder of order CSV files")
    refresh.add_argument(
        "--customers", required=True, help="folder of customer CSV files"
    )
    refresh.add_argument(
        "--stop-after", choices=TABLES, default=TABLES[-1], help="last table to build"
    )
    refresh.add_argument(
        "--resume",
        action="store_true",
        help="carry on the latest refresh instead of starting over",
    )

    command(commands.status, _warehouse_options, _output_options)
    command(commands.reconcile, _warehouse_options, _rule_options, _output_options)
    command(commands.star, _warehouse_options)
    export = command(commands.export, _warehouse_options, _output_options)
    export.add_argument(
        "--to",
        required=True,
        help="folder of the export; an earlier one there is replaced",
    )

    report = command(
        commands.report, _warehouse_options, _rule_options, _output_options
    )
    report.add_argument(
        "name", choices=ANALYSES, metavar="NAME", help="one of: %(choices)s"
    )
    report.add_argument(
        "--merged",
        action="store_true",
        help="read the silver tables of merges and streams",
    )
    report.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        metavar="DAY",
        help="day that recency is counted from and predictions start on; today by default",
    )

    inspect = command(commands.inspect, _output_options)
    inspect.add_argument("files", help="CSV file or folder")
    inspect.add_argument("--separator", default=",", help="what stands between fields")
    command(commands.audit, _source_options, _output_options)
    command(commands.append, _source_options, _warehouse_options, _output_options)

    merge = command(commands.merge, _warehouse_options, _rule_options)
    merge.add_argument(
        "--orders", required=True, help="Parquet file or folder of bronze orders"
    )
    merge.add_argument(
        "--customers", required=True, help="Parquet file or folder of bronze customers"
    )

    stream = command(commands.stream, _warehouse_options, _rule_options)
    stream.add_argument(
        "name", choices=commands.STREAMS, metavar="NAME", help="one of: %(choices)s"
    )
    stream.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--every",
        help="interval between batches, such as '1 minute'; without it, catch up and stop",
    )

    query = command(commands.query, _output_options)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--data", required=True, help="dataset folder with the six input tables"
    )
    return parser.parse_args(argv)


def _session_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("Spark session")
    group.add_argument("--master", help="leave out under spark-submit")
    group.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="repeatable",
    )


def _warehouse_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("warehouse")
    group.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    group.add_argument(
        "--namespace",
        help="prefix of the layers' namespaces; by default derived from the folder",
    )
    group.add_argument(
        "--format",
        default="parquet",
        help="table format, if the cluster has another installed",
    )
    group.add_argument("--catalog", help="catalog of the namespaces")


def _rule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules",
        type=_rule_file,
        default=RuleSet(),
        help="TOML file that extends the cleaning rules",
    )


def _source_options(parser: ArgumentParser) -> None:
    parser.add_argument("source", choices=RuleSet._fields)
    parser.add_argument("files", help="folder of CSV files")


def _output_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("result")
    group.add_argument("--output", help="new folder for the whole result, as Parquet")
    group.add_argument(
        "--rows", type=int, default=20, help="rows to print if there is no --output"
    )


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _rule_file(path: str) -> RuleSet:
    try:
        return RuleSet.from_file(Path(path))
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error
