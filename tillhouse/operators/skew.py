"""Hot key detection and salting for skewed data."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    desc,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.session import estimated_bytes, shuffle_partitions

# A key is hot if its row count exceeds this fraction of the average rows per task.
_HOT_KEY_THRESHOLD = 0.5

# Salt buckets hash to arbitrary tasks, so several small buckets per task balance the load better than one large one.
_SALT_BUCKETS_PER_TASK = 8

_MIN_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_BYTES = 1 << 20


def salt_bucket_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the salt bucket count for each row's key: proportional to row count for hot keys, else 1. Never null.

    Counts are estimated eagerly in one pass over the key columns. At most two keys per task can be hot, which bounds
    the data collected to the driver. Salting only affects partitioning, so a bad estimate cannot change results.
    """
    key_hash = xxhash64(*keys)
    hot_keys = find_hot_keys(df, keys)
    return coalesce(
        *[
            when(key_hash.isin(hashes), num_salts)
            for num_salts, hashes in hot_keys.items()
        ],
        lit(1)
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> dict[int, list[int]]:
    """Return the hot key hashes, grouped by the number of salt buckets they need. See :func:`salt_bucket_count`.

    ``num_tasks`` is the number of tasks that will process the rows. It defaults to the session's shuffle partitions.
    """
    num_tasks = num_tasks or shuffle_partitions(df.sparkSession)
    hashes = df.select(xxhash64(*keys).alias("hash"))
    fraction = min(
        max(_MIN_SAMPLE_BYTES / max(estimated_bytes(hashes), 1), _MIN_SAMPLE_FRACTION),
        1.0,
    )
    sample_counts = hashes.sample(fraction, seed=0).rollup("hash").count()
    top_counts = dict(
        sample_counts.orderBy(desc("count"), "hash").take(
            int(num_tasks / _HOT_KEY_THRESHOLD) + 1
        )
    )
    rows_per_task = top_counts.pop(None, 0) / num_tasks

    hot_keys = defaultdict(list)
    for key_hash, count in top_counts.items():
        if count - 3 * math.sqrt(count) > _HOT_KEY_THRESHOLD * rows_per_task:
            hot_keys[
                1
                << math.ceil(math.log2(_SALT_BUCKETS_PER_TASK * count / rows_per_task))
            ].append(key_hash)
    return hot_keys


def salt_bucket(num_salts: Column, columns: Sequence[str] = ()) -> Column:
    """Return a zero-based salt by hashing ``columns`` and the input partition id, which spreads even duplicate rows.

    Unlike a random salt, it stays the same when a task is retried after executor loss.
    """
    return when(
        num_salts > 1, pmod(xxhash64(spark_partition_id(), *columns), num_salts)
    ).otherwise(0)
