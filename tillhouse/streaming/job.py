"""Shared source, checkpoint and trigger handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.schemas import bronze_schema
from tillhouse.sources.warehouse import Warehouse


def read_bronze_stream(
    spark: SparkSession,
    input_dir: str,
    fields: Sequence[str],
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read the Parquet files arriving under ``input_dir`` as a stream of bronze rows."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(bronze_schema(fields)).parquet(input_dir)


class StreamJob(ABC):
    """A streaming query that writes to the warehouse table ``name`` and resumes from its checkpoint on restart."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self.location = warehouse.location(name)

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process ``feeds`` at trigger interval ``every`` (e.g. ``"1 minute"``); if unset, process available data and stop."""
        checkpoint = self.warehouse.root / "checkpoints" / self.name
        writer = self._writer(*feeds).option("checkpointLocation", checkpoint.path)
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored output as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, *feeds: DataFrame) -> DataStreamWriter:
        """Build the query and its sink. The sink must be idempotent, as a restart may replay the last micro-batch."""
