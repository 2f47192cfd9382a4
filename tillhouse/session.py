"""SparkSession setup and helpers for size estimation, partition sizing and concurrent actions."""

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

# Performance tuning only; results never depend on these settings.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark records only average block sizes above 2,000 partitions, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join when one side's partitions are small, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # This data decompresses to about 20x its size on disk, so small inputs benefit from more tasks than usual.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # Batches and restarts of a job generate the same classes; these three settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM never JIT-compiles larger methods. Stages that need one (e.g. for many date formats) are split up instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Target on-disk bytes per shuffle task. Kept small because rows decompress to many times their stored size.
TASK_BYTES = 8 << 20

# Skip the job that measures a DataFrame if it could still be broadcast at this multiple of its estimated size.
_SAFETY_MARGIN = 128

# Spark reports sizes above this value when statistics are unavailable.
_UNKNOWN_SIZE_BYTES = 1 << 50


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session from :data:`DEFAULT_SPARK_CONF` plus any overrides. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_bytes(stored_bytes: float) -> int:
    """Return the number of partitions needed to keep each within :data:`TASK_BYTES`, with a minimum of one."""
    return max(math.ceil(stored_bytes / TASK_BYTES), 1)


def required_shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count for ``rows`` based on :func:`input_bytes`, at least the session default."""
    return max(
        partitions_for_bytes(input_bytes(rows)), shuffle_partitions(rows.sparkSession)
    )


def repartition_if_needed(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by ``keys`` if ``num_partitions`` exceeds the session's shuffle partition count.

    This replaces the shuffle of the next window, aggregation or join on ``keys``. All rows for a key go to
    one partition, so there must be no hot keys.
    """
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > shuffle_partitions(rows.sparkSession)
        else rows
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the sources in the query plan of ``rows``, or 0 if unknown.

    Unlike :func:`estimated_bytes`, this is not inflated by joins.
    """
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return size if size < _UNKNOWN_SIZE_BYTES else 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(rows) <= _broadcast_threshold(rows.sparkSession)


def fits_broadcast_uncompressed(rows: DataFrame) -> bool:
    """Like :func:`fits_broadcast`, but check the uncompressed size, which may require scanning ``rows``.

    The optimizer uses compressed file sizes and assumes a fixed string length, so its estimate can be far too low.
    """
    estimate = estimated_bytes(rows)
    limit = _broadcast_threshold(rows.sparkSession)
    if estimate > limit or estimate * _SAFETY_MARGIN <= limit:
        return estimate <= limit
    lengths = [
        coalesce(octet_length(c), lit(0))
        for c, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(lengths, lit(8 * (len(rows.columns) + 1)).cast("long"))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns results in input order. Waits for all steps to finish before raising any error.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
