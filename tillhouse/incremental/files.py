"""Incremental file ingestion into bronze, with a load log that records each file's outcome."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, when
from pyspark.sql.types import StructType

from tillhouse.operators.joins import skew_join
from tillhouse.plans.bronze import with_ingest_timestamp
from tillhouse.rules import CleaningRules
from tillhouse.schemas import bronze_schema_with_file_id
from tillhouse.scratch import materialize
from tillhouse.sources.batch_table import BATCH_COLUMN, BatchTable
from tillhouse.sources.csv_files import (
    escape_glob,
    list_part_files,
    read_csv,
    with_file_id,
    with_path,
)
from tillhouse.sources.file_lines import fingerprint_folder
from tillhouse.sources.warehouse import Warehouse

LOG_SCHEMA = "file_id bigint, run_no int, outcome string, rows_loaded bigint, fingerprint string, path string"
FILES_PER_BATCH = 10_000


class FileLoader:
    """Loads each file into ``bronze_appended_<source>`` exactly once, even if it is resent under another id.

    A run processes new files in batches of ``files_per_batch``, by ascending id. Each batch writes its data before
    its log entries, and rows are visible only once the batch is logged, so an interruption creates no duplicates
    and loses at most one batch of work. Files must arrive in the input directory complete and never change.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rules: CleaningRules,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self.spark = warehouse.spark
        self.fields = rules.fields
        self.files_per_batch = files_per_batch
        self._rows = warehouse.location(f"bronze_appended_{rules.source}")
        self._log = BatchTable(warehouse.location(f"bronze_load_log_{rules.source}"))

    def load_new_files(self, input_dir: str) -> None:
        """Process the files in ``input_dir`` that are not yet in the load log. Logged files are not opened."""
        last_batch_id = self._log.last_batch()
        run_no = (
            1 if last_batch_id is None else self._log.note(last_batch_id)["run_no"] + 1
        )
        part_files = materialize(
            list_part_files(self.spark, input_dir).join(self.log(), "file_id", "anti")
        )
        for paths in self._in_batches(part_files):
            self._load(paths, part_files, run_no)

    def log(self) -> DataFrame:
        """Return one row per processed file with its run, ``outcome``, loaded row count, fingerprint and path."""
        if not self._log.batches():
            return self.spark.createDataFrame([], LOG_SCHEMA).limit(0)
        return self._log.read().drop(BATCH_COLUMN)

    def bronze(self) -> DataFrame:
        """Return all loaded rows with their file id and load time."""
        return self._rows_of(self._log.batches())

    def _in_batches(self, part_files: DataFrame) -> Iterator[list[str]]:
        """Yield the paths for each batch of files, keeping all parts of a file in the same batch."""
        files = pending_files = part_files.groupBy("file_id").agg(
            collect_list("path").alias("paths")
        )
        while batch := pending_files.orderBy("file_id").take(self.files_per_batch):
            yield [escape_glob(path) for file in batch for path in file.paths]
            pending_files = files.filter(col("file_id") > batch[-1].file_id)

    def _load(self, paths: list[str], part_files: DataFrame, run_no: int) -> None:
        batch_id = len(self._log.batches())
        files = materialize(
            self._with_outcome(
                with_path(fingerprint_folder(self.spark, paths), part_files)
            )
        )
        ids_to_load = files.filter(col("outcome") == "loaded").select("file_id")
        rows = skew_join(
            with_file_id(read_csv(self.spark, paths, self.fields)),
            ids_to_load,
            ["file_id"],
            "semi",
        )
        with_ingest_timestamp(rows).write.parquet(
            self._batch_path(batch_id), mode="overwrite"
        )

        row_counts = (
            self._rows_of([batch_id])
            .groupBy("file_id")
            .agg(count("*").alias("rows_loaded"))
        )
        entries = (
            files.join(row_counts, "file_id", "left")
            .fillna(0, "rows_loaded")
            .withColumn("run_no", lit(run_no))
        )
        self._log.write(
            batch_id,
            entries.select(StructType.fromDDL(LOG_SCHEMA).names),
            run_no=run_no,
        )

    def _with_outcome(self, files: DataFrame) -> DataFrame:
        """Mark the first file with each fingerprint across all runs as ``loaded``, and the rest as ``skipped_copy``."""
        loaded_fingerprints = (
            self.log()
            .filter(col("outcome") == "loaded")
            .select("fingerprint", lit(True).alias("seen"))
        )
        is_first = col("file_id") == F.min("file_id").over(
            Window.partitionBy("fingerprint")
        )
        outcome = when(is_first & col("seen").isNull(), "loaded").otherwise(
            "skipped_copy"
        )
        return files.join(loaded_fingerprints, "fingerprint", "left").withColumn(
            "outcome", outcome
        )

    def _rows_of(self, batch_ids: Iterable[int]) -> DataFrame:
        return self.spark.read.schema(bronze_schema_with_file_id(self.fields)).parquet(
            *map(self._batch_path, batch_ids)
        )

    def _batch_path(self, batch_id: int) -> str:
        return (self._rows / f"{BATCH_COLUMN}={batch_id}").path
