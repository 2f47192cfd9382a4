"""A resumable full refresh of all six tables from two folders of CSV files."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, when

from tillhouse.errors import DataCheckError
from tillhouse.folders import Folder
from tillhouse.operators.joins import union_all
from tillhouse.plans import bronze, gold, silver
from tillhouse.rules import RuleSet
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each layer's tables depend only on tables in earlier layers.
LAYER_TABLES = (
    ("bronze_orders", "bronze_customers"),
    ("silver_orders", "silver_customers"),
    ("gold_dim_customer", "gold_fact_sales"),
)
TABLES = tuple(table for layer in LAYER_TABLES for table in layer)

_INPUTS_MARKER = "_inputs"


@dataclass(frozen=True)
class RefreshJournal:
    """The persistent state of one refresh: a folder per run, with a marker file for each table the run completed.

    The marker is written after its table, so a partially written table is never treated as complete.
    """

    folder: Folder

    @classmethod
    def latest(cls, warehouse: Warehouse) -> Self:
        """Return the journal of the warehouse's most recent refresh, or an empty journal if there is none."""
        journal_root = warehouse.root / "journal"
        return cls(
            journal_root
            / max(journal_root.names(), default=_format_numbered_name("refresh", 1))
        )

    @classmethod
    def begin(cls, warehouse: Warehouse) -> Self:
        """Create an empty journal. Tables from earlier refreshes no longer count as complete."""
        return cls(_create_next_numbered_folder(warehouse.root / "journal", "refresh"))

    def begin_run(self, inputs: dict) -> Folder:
        """Create a new run's marker folder. Raises :class:`DataCheckError` if an earlier run had different inputs."""
        if not (self.folder / _INPUTS_MARKER).exists():
            self.folder.write_note(_INPUTS_MARKER, inputs)
        recorded = self.folder.read_note(_INPUTS_MARKER)
        if mismatches := [
            name
            for name, value in json.loads(json.dumps(inputs)).items()
            if value != recorded[name]
        ]:
            raise DataCheckError(
                f"cannot resume a refresh that was begun with other {' and '.join(mismatches)}"
            )
        return _create_next_numbered_folder(self.folder, "run")

    def finished(self) -> dict[str, int]:
        """Map each completed table to the number of the run that wrote it."""
        return {
            table: _parse_sequence_number(run)
            for run in self.folder.names()
            for table in (self.folder / run).names()
        }


def refresh(
    warehouse: Warehouse,
    orders_folder: str,
    customers_folder: str,
    rules: RuleSet = RuleSet(),
    *,
    stop_after: str = TABLES[-1],
    resume: bool = False,
) -> None:
    """Rebuild :data:`TABLES`, in order, up to and including ``stop_after``.

    Each table is built from the stored tables of the previous layer. With ``resume``, the warehouse's
    latest refresh continues and its completed tables are skipped. Resuming with different
    folders or rules raises an error, as it would leave the tables inconsistent with each other.
    """
    builders: dict[str, Callable[[], DataFrame]] = {
        "bronze_orders": partial(bronze.load_orders, warehouse, orders_folder),
        "bronze_customers": partial(bronze.load_customers, warehouse, customers_folder),
        "silver_orders": partial(silver.publish, warehouse, rules.orders),
        "silver_customers": partial(silver.publish, warehouse, rules.customers),
        "gold_dim_customer": partial(gold.publish_customer_dimension, warehouse),
        "gold_fact_sales": partial(gold.publish_sales_fact, warehouse),
    }
    target_tables = set(TABLES[: TABLES.index(stop_after) + 1])
    journal = (
        RefreshJournal.latest(warehouse) if resume else RefreshJournal.begin(warehouse)
    )
    pending = target_tables - journal.finished().keys()
    folders = [
        Folder(warehouse.spark, folder).absolute().path
        for folder in (orders_folder, customers_folder)
    ]
    run_folder = journal.begin_run(
        {"folders": folders, "rules": [asdict(source_rules) for source_rules in rules]}
    )

    def build_table(table: str) -> None:
        builders[table]()
        run_folder.write_note(table, {"finished_at": datetime.now(UTC).isoformat()})
        log.info("finished %s", warehouse.full_name(table))

    for layer in LAYER_TABLES:
        run_concurrently(
            warehouse.spark,
            *[partial(build_table, table) for table in layer if table in pending],
        )


def refresh_status(warehouse: Warehouse, tables: Sequence[str] = TABLES) -> DataFrame:
    """Return each table's row count and the run that wrote it in the latest refresh, or nulls if it is incomplete."""
    completed = RefreshJournal.latest(warehouse).finished()

    def get_table_status(table: str) -> DataFrame:
        df = warehouse.read(table) if table in completed else warehouse.spark.range(0)
        return df.agg(
            lit(table).alias("table_name"),
            when(lit(table in completed), count("*")).alias("row_count"),
            lit(completed.get(table)).cast("int").alias("written_in_run"),
        )

    return union_all(get_table_status(table) for table in tables)


def _format_numbered_name(prefix: str, number: int) -> str:
    return f"{prefix}-{number:08d}"


def _parse_sequence_number(name: str) -> int:
    return int(name.rpartition("-")[2])


def _create_next_numbered_folder(parent: Folder, prefix: str) -> Folder:
    number = max(map(_parse_sequence_number, parent.names()), default=0) + 1
    return (parent / _format_numbered_name(prefix, number)).create()
