"""Generate member pairs between groups of any size, in chunks distributed across the cluster."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.operators.joins import skew_join
from tillhouse.scratch import materialize
from tillhouse.session import shuffle_partitions

CHUNK_SIZE = 128


def expand_member_pairs(
    group_pairs: DataFrame, members: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return every distinct pair ``id_a < id_b`` with one member from each side of a group pair.

    ``group_pairs`` has ``group_a`` and ``group_b``, which may be equal. ``members`` has ``group`` and ``id`` and
    should be materialized. Groups are split into chunks, and each chunk pair is expanded independently.
    """
    chunk_counts = materialize(
        members.groupBy("group").agg(ceil(count("*") / chunk_size).alias("chunks"))
    )
    chunks = materialize(
        skew_join(members, chunk_counts, ["group"], scatter_by=["id"])
        .groupBy("group", pmod(xxhash64("id"), col("chunks")).alias("chunk"))
        .agg(collect_set("id").alias("ids"))
    )
    # Chunk pairs are small until exploded, so set the partition count to stop AQE from coalescing them.
    num_partitions = shuffle_partitions(group_pairs.sparkSession)
    join_keys = ["group_b", "chunk_b"]
    chunk_pairs = (
        group_pairs.join(chunk_counts.toDF("group_b", "chunks_b"), "group_b")
        .join(chunks.toDF("group_a", "chunk_a", "ids_a"), "group_a")
        .withColumn("chunk_b", explode(sequence(lit(0), col("chunks_b") - 1)))
        .repartition(num_partitions, *join_keys)
        .join(chunks.toDF(*join_keys, "ids_b"), join_keys)
    )
    pairs = chunk_pairs.select(explode("ids_a").alias("one"), "ids_b").select(
        "one", explode("ids_b").alias("other")
    )
    pair_cols = least("one", "other").alias("id_a"), greatest("one", "other").alias(
        "id_b"
    )
    return pairs.filter("one != other").select(*pair_cols).distinct()
