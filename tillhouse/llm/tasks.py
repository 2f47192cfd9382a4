"""Utilities for running Arrow and NumPy code inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.scratch import shared_folder

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays are many times larger than the input text, so tasks process text in chunks of about this size.
CHUNK_BYTES = 4 << 20
_REUSED_BLOCK_BYTES = 24 << 20

_contexts_with_library = WeakSet()
_ship_library_lock = Lock()


def map_arrow_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield lists of columns in ``schema`` order."""
    ship_library_to_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        # Once a block this large has been freed, glibc reuses smaller ones instead of mapping new pages for each.
        np.empty(_REUSED_BLOCK_BYTES, np.uint8)
        yield from (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_arrow_groups(
    df: DataFrame,
    key: str,
    func: Callable[..., Iterable[list]],
    schema: str,
    cogroup_df: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`map_arrow_partitions`, but pass ``func`` a table per ``key``, plus one from ``cogroup_df`` if given."""
    ship_library_to_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(*tables: pa.Table) -> pa.Table:
        np.empty(_REUSED_BLOCK_BYTES, np.uint8)
        batches = [
            pa.record_batch(columns, schema=arrow_schema) for columns in func(*tables)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    if cogroup_df is None:
        return df.groupBy(key).applyInArrow(lambda table: process_group(table), schema)
    return (
        df.groupBy(key)
        .cogroup(cogroup_df.groupBy(key))
        .applyInArrow(lambda left, right: process_group(left, right), schema)
    )


def split_batches_by_text_size(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``chunk_bytes`` bytes of ``text`` each. Rows are never split."""
    for batch in batches:
        for row_slice in slices_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized element gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    prefix_sums, prefix_sums[start] + max_weight, side="right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given ``lengths``, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run id and position within its run, given the run ``lengths``."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def find_indices(table: pa.Array, distinct_values: pa.Array) -> np.ndarray:
    """Return the index in ``table`` of each distinct value, or -1 if absent. The larger ``table`` is the probe side."""
    value_indices = pc.index_in(table, distinct_values).fill_null(-1).to_numpy()
    table_indices = np.full(len(distinct_values), -1)
    matches = np.flatnonzero(value_indices >= 0)
    table_indices[value_indices[matches]] = matches
    return table_indices


def sum_batch_counts(
    df: DataFrame, count_func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum ``count_func`` over all batches of ``df``. Only the total, of fixed ``shape``, is collected to the driver."""

    def count_partition(batches: Batches) -> Iterator[list]:
        counts = sum(map(count_func, batches), np.zeros(shape, np.int64)).ravel()
        nonzero_indices = np.flatnonzero(counts)
        yield [nonzero_indices, counts[nonzero_indices]]

    partial_counts_df = map_arrow_partitions(
        df, count_partition, "cell long, count long"
    )
    cell_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    total = np.zeros(shape, np.int64)
    total.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return total


def ship_library_to_executors(spark: SparkSession) -> None:
    """Distribute this library to the executors once per application, so it does not need to be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(tillhouse.__file__).parent
    with _ship_library_lock:
        # If the package is not a directory, it was imported from an archive that spark-submit already distributed.
        if sc in _contexts_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        # Executors that start later also fetch the archive, so it must not be cleaned up with the scratch files.
        folder = shared_folder(spark).absolute() / f"library-{uuid.uuid4().hex}"
        folder.write_file("tillhouse-library.zip", buffer.getvalue())
        sc.addPyFile((folder / "tillhouse-library.zip").path)
        _contexts_with_library.add(sc)
