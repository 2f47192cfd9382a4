"""The ``tillhouse`` command-line interface."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tillhouse.cli import commands
from tillhouse.cli.arguments import parse_args
from tillhouse.errors import DataCheckError
from tillhouse.scratch import clear_scratch
from tillhouse.session import build_session

log = logging.getLogger("tillhouse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit code is 1 for missing input or a failed data check, and 2 for a usage error."""
    args = parse_args(argv)
    if args.command == "list":
        commands.list_queries()
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        args.run(spark, args)
    except (DataCheckError, FileNotFoundError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    finally:
        clear_scratch(spark)
    return 0
