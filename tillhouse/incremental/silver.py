"""Silver tables that merge bronze batches incrementally and always match a full rebuild."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, struct

from tillhouse.rules import CleaningRules
from tillhouse.session import required_shuffle_partitions, repartition_if_needed
from tillhouse.sources.keyed_table import SIGN_COLUMN, KeyedTable, build_changeset
from tillhouse.sources.warehouse import Warehouse


class MergedSilver:
    """An incrementally merged silver table: ``silver_merged_orders`` or ``silver_merged_customers``.

    Each row also stores the raw text of its converted fields, to break ties with rows that arrive later.
    Rejected versions are kept as tombstones, with ``accepted`` set to false, so that replaying an older
    version cannot restore the key. Merges are therefore idempotent and independent of batch order.
    """

    def __init__(self, warehouse: Warehouse, rules: CleaningRules):
        self.rules = rules
        self.table = KeyedTable(warehouse, f"silver_merged_{rules.source}", [rules.key])

    def merge(self, bronze: DataFrame) -> None:
        """Insert, update or delete the rows whose version in ``bronze`` takes precedence.

        Only those rows are written, each with the row it replaces, so downstream tables can consume
        the changes without scanning this table.
        """
        rules = self.rules
        metadata_columns = {
            "accepted": rules.accepts(),
            "raw": struct(*rules.converted_fields),
        }
        incoming = rules.convert(rules.latest(bronze).withColumns(metadata_columns))
        if self.table.version is None:
            self.table.commit(incoming)
            return

        # Each key has at most two rows here. The stored row has sign -1, so it sorts ahead of an incoming duplicate.
        precedence_window = Window.partitionBy(rules.key).orderBy(
            *rules.precedence(self._raw_text), SIGN_COLUMN
        )
        candidates = build_changeset(
            removed=self.table.read(keys_in=rules.prepare(bronze)), added=incoming
        )
        candidates = repartition_if_needed(
            candidates, [rules.key], required_shuffle_partitions(bronze)
        )
        self.table.commit(
            candidates.withColumn("winner", first(SIGN_COLUMN).over(precedence_window))
            .filter("winner > 0")
            .drop("winner")
        )

    def read(
        self, version: int | None = None, keys_in: DataFrame | None = None
    ) -> DataFrame:
        """Read the silver rows at ``version`` (latest by default), optionally filtered to the keys in ``keys_in``."""
        return (
            self.table.read(version, keys_in)
            .filter("accepted")
            .select(*self.rules.silver_columns)
        )

    def since(self, version: int | None) -> "Advance":
        """Return the increment from ``version`` to the current version. Later merges do not affect it."""
        return Advance(self, version, self.table.version)

    def _raw_text(self, name: str) -> Column:
        return col(f"raw.{name}" if name in self.rules.converted_fields else name)


@dataclass(frozen=True)
class Advance:
    """The increment of a silver table between versions ``start`` and ``end``."""

    silver: MergedSilver
    start: int | None
    end: int

    def after(self, keys_in: DataFrame | None = None) -> DataFrame:
        """Read the silver rows at version ``end``, optionally filtered to the keys in ``keys_in``."""
        return self.silver.read(self.end, keys_in)

    def movements(self) -> DataFrame:
        """Return the changelog: every silver row removed (``sign`` -1) or added (+1) between the two versions."""
        return self.silver.table.changes(self.start, self.end).filter("accepted")

    def changes(self, columns: Sequence[str]) -> DataFrame:
        """Return the net changes to ``columns`` by key, with ``sign`` -1 for old values and +1 for new values."""
        key = self.silver.rules.key
        changelog = self.movements()
        net_changes = (
            repartition_if_needed(
                changelog, [key], required_shuffle_partitions(changelog)
            )
            .groupBy(key, *columns)
            .agg(F.sum(SIGN_COLUMN).alias(SIGN_COLUMN))
        )
        return net_changes.filter(col(SIGN_COLUMN) != 0)
