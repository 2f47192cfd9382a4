"""An append-only Parquet table with exactly-once writes per batch ID."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from tillhouse.folders import Folder

BATCH_COLUMN = "batch"


class BatchTable:
    """A table that writes each batch to ``rows/batch=<n>/``, then commits it with a marker file in ``finished/``.

    Readers never see a partial batch, an interrupted batch is overwritten on retry, and a duplicate
    batch is ignored. Batch IDs must be consecutive, and only one writer may be active at a time.
    """

    def __init__(self, folder: Folder):
        self._rows = folder / "rows"
        self._finished = folder / "finished"
        self._known = range(0)

    def batches(self) -> range:
        """Return the committed batch IDs. The directory listing is cached, as a stream may write many batches."""
        if not self._known:
            batch_ids = [int(name) for name in self._finished.names()]
            self._known = (
                range(min(batch_ids), max(batch_ids) + 1) if batch_ids else range(0)
            )
        while self._known and self.has(self._known.stop):
            self._known = range(self._known.start, self._known.stop + 1)
        return self._known

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or ``None`` if there is none."""
        batches = self.batches()
        return batches[-1] if batches else None

    def has(self, batch: int) -> bool:
        """Return whether the batch is committed."""
        return (self._finished / str(batch)).exists()

    def write(self, batch: int, rows: DataFrame, **metadata) -> None:
        """Write and commit ``rows`` with JSON-serialisable ``metadata``, unless the batch is already committed."""
        if not self.has(batch):
            rows.write.parquet(self.folder(batch).path, mode="overwrite")
            self.finish(batch, rows.schema, **metadata)

    def finish(self, batch: int, schema: StructType, **metadata) -> None:
        """Commit the files in the batch's :meth:`folder` by writing its marker file."""
        self._finished.write_note(
            str(batch), {**metadata, "schema": schema.jsonValue()}
        )

    def note(self, batch: int) -> dict:
        """Return the batch's commit metadata."""
        return self._finished.read_note(str(batch))

    def schema(self, batch: int) -> StructType:
        """Return the schema the batch was written with."""
        return StructType.fromJson(self.note(batch)["schema"])

    def folder(self, batch: int) -> Folder:
        """Return the batch's partition directory."""
        return self._rows / f"{BATCH_COLUMN}={batch}"

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default, with the batch ID in column ``batch``."""
        batches = list(self.batches() if batches is None else batches)
        if not batches:
            raise FileNotFoundError(f"nothing has been stored in {self._rows.path} yet")
        reader = self._rows.spark.read.schema(
            self.schema(batches[-1]).add(BATCH_COLUMN, LongType())
        )
        return reader.option("basePath", self._rows.path).parquet(
            *[self.folder(batch).path for batch in batches]
        )
