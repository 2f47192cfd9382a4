"""Catalog tables organised into one namespace per layer."""

import hashlib
import threading
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import Folder
from tillhouse.scratch import scratch_folder

LAYERS = ("bronze", "silver", "gold", "quarantine")

# Non-transactional file formats, where an overwrite deletes the existing data before writing.
_PLAIN_FORMATS = ("parquet", "orc", "avro", "json", "csv")

_namespace_lock = threading.Lock()


class Warehouse:
    """The catalog tables under one root directory, where all jobs write their output.

    Table names are prefixed with their layer: ``silver_orders`` is registered as ``<name>_silver.silver_orders``
    and stored in ``<root>/silver/silver_orders``. By default ``name`` is derived from the root
    path, so two warehouses never share tables by accident. ``table_format`` may be any format
    installed on the cluster, and ``catalog`` any configured catalog.

    For plain file formats, writes alternate between two copies, and a view points to the last committed one.
    Other formats are assumed to support atomic overwrites.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        table_format: str = "parquet",
        catalog: str | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root).absolute()
        self.name = (
            name or f"retail_{hashlib.sha256(self.root.path.encode()).hexdigest()[:12]}"
        )
        self.table_format = table_format
        self.catalog = catalog
        self._shown: dict[str, int] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in a scratch directory."""
        return cls(spark, scratch_folder(spark, "warehouse").path)

    def full_name(self, table: str) -> str:
        """Return the fully qualified table name."""
        return f"{self._namespace(table)}.{table}"

    def location(self, table: str) -> Folder:
        """Return the table's storage directory."""
        return self.root / _get_layer(table) / table

    def write(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Atomically overwrite the table and return it as a DataFrame.

        Readers see the previous version until the write commits, and continue to see it if the write fails.
        """
        self._create_namespace(table)
        version = self._show_latest(table) + 1
        writer = rows.write
        if partition_by:
            writer = rows.hint("rebalance", partition_by).write.partitionBy(
                partition_by
            )
            writer = writer.option("partitionOverwriteMode", "static")
        name, folder = self._copy(table, version)
        writer.saveAsTable(name, self.table_format, "overwrite", path=folder.path)
        (self.location(table) / "versions").write_note(str(version), {})
        self._show(table, version)
        return self.spark.read.table(self.full_name(table))

    def read(self, table: str) -> DataFrame:
        """Read a table by name, restoring its catalog entry from storage if it is missing or stale."""
        if not self._show_latest(table):
            raise FileNotFoundError(f"there is no table {table} in {self.root.path}")
        return self.spark.read.table(self.full_name(table))

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        column: str,
        to_truncate: Sequence[str | None] = (),
    ) -> None:
        """Overwrite the partitions present in ``rows`` and empty those in ``to_truncate``; leave the rest unchanged."""
        rows = rows.select(self.read(table).columns)
        name, folder = self._copy(table, self._shown[table])
        writer = rows.hint("rebalance", column).write.partitionBy(column)
        writer.save(
            folder.path,
            self.table_format,
            "overwrite",
            partitionOverwriteMode="dynamic",
        )
        self.spark.catalog.recoverPartitions(name)
        for value in to_truncate:
            literal = "NULL" if value is None else _quote_sql_string(value)
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({column} = {literal}) SELECT * FROM {{nothing}}",
                nothing=self.spark.createDataFrame([], rows.drop(column).schema).limit(
                    0
                ),
            )
        self.spark.catalog.refreshTable(name)

    def _copy(self, table: str, version: int) -> tuple[str, Folder]:
        """Return the catalog name and directory of the backing table for ``version``."""
        if self.table_format not in _PLAIN_FORMATS:
            return self.full_name(table), self.location(table) / "rows"
        return (
            f"{self.full_name(table)}_copy{version % 2}",
            self.location(table) / f"copy{version % 2}",
        )

    def _show_latest(self, table: str) -> int:
        """Publish the latest committed version to the catalog and return its number, or 0 if there is none."""
        version = max(map(int, (self.location(table) / "versions").names()), default=0)
        if version != self._shown.get(table, 0):
            (name, folder), catalog = self._copy(table, version), self.spark.catalog
            self._create_namespace(table)
            if not catalog.tableExists(name):
                catalog.createTable(name, folder.path, self.table_format)
            if any("=" in entry for entry in folder.names()):
                catalog.recoverPartitions(name)
            catalog.refreshTable(name)
            self._show(table, version)
        return version

    def _show(self, table: str, version: int) -> None:
        name, (backing_table, _) = self.full_name(table), self._copy(table, version)
        if backing_table != name:
            # ALTER VIEW is atomic in the catalog, whereas replacing a view drops it first.
            command = "ALTER" if self.spark.catalog.tableExists(name) else "CREATE"
            self.spark.sql(f"{command} VIEW {name} AS SELECT * FROM {backing_table}")
        self._shown[table] = version

    def _namespace(self, table: str) -> str:
        namespace = f"{self.name}_{_get_layer(table)}"
        return f"{self.catalog}.{namespace}" if self.catalog else namespace

    def _create_namespace(self, table: str) -> None:
        location = _quote_sql_string((self.root / _get_layer(table)).path)
        with _namespace_lock:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self._namespace(table)} LOCATION {location}"
            )


def _get_layer(table: str) -> str:
    layer = table.partition("_")[0]
    if layer not in LAYERS:
        raise ValueError(f"table name {table!r} must start with one of {LAYERS}")
    return layer


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
