"""Working space that outlives any executor: this process's own folder under ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import threading
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import Folder

_PROCESS_FOLDER_NAME = f"tillhouse-{uuid.uuid4().hex}"
_root_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> Folder:
    """Return the directory shared by all executors. Data written directly to it survives :func:`clear_scratch`."""
    return Folder(spark, _shared_root(spark))


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named directory in this process's scratch storage."""
    return _process_folder(spark) / f"{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to scratch storage as Parquet and reading it back.

    This truncates lineage in a way that survives executor loss. It also enables downstream column
    pruning and lets Spark choose join strategies based on the actual data size.
    """
    path = scratch_folder(df.sparkSession, "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch data, invalidating any DataFrames that read from it."""
    _process_folder(spark).remove()


def _process_folder(spark: SparkSession) -> Folder:
    return shared_folder(spark) / _PROCESS_FOLDER_NAME


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    with _root_lock:
        return _local_root()


@cache
def _local_root() -> str:
    """Create a temporary root for local-mode sessions with no checkpoint directory, leaving their config unchanged."""
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
