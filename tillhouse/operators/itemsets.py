"""Exact frequent itemsets of bounded size, for baskets of any size.

Uses level-wise Apriori mining (Agrawal and Srikant, "Fast algorithms for mining association rules"): an
itemset is counted only where its subsets are already known to be frequent. Spark's FP-growth has no
itemset size limit, so a few large identical baskets would make it enumerate all of their subsets.

The input is a materialized DataFrame of distinct (``basket``, ``item``) rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from tillhouse.operators.joins import join_pair_attributes, skew_join, union_all
from tillhouse.scratch import materialize
from tillhouse.session import shuffle_partitions

# Limits how many items of a basket a single row holds or expands during pair counting.
CHUNK_SIZE = 64
MAX_DEFERRED_BASKETS = 4096


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` whose support count, ``baskets``, is at least ``min_baskets``.

    Infrequent items are pruned first, and the rest are encoded as integers. Large baskets are split into chunks
    whose combinations are distributed across the cluster. Infrequent pairs are dropped as soon as they are counted.

    With a high threshold, the largest baskets (at most ``min_baskets // 4``) are deferred and never expanded: a
    frequent pair must reach the rest of the threshold without them, so only those candidates are checked against them.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    item_codes = materialize(
        frequent_items.select("item", monotonically_increasing_id().alias("code"))
    )
    large_baskets = materialize(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > chunk_size)
    )
    encoded_items = skew_join(basket_items, item_codes, ["item"], "inner").select(
        "basket", col("code").alias("item")
    )
    if large_baskets.isEmpty():
        pairs = _count_pairs(
            _pairs_within_chunks(_chunk_baskets(encoded_items, lit(1))), min_baskets
        )
    else:
        pairs = _pairs_with_large_baskets(
            materialize(encoded_items), large_baskets, min_baskets, chunk_size
        )
    decoded_pairs = join_pair_attributes(
        materialize(pairs), item_codes.toDF("name", "item"), "item"
    )
    pair_cols = least("name_a", "name_b").alias("item_a"), greatest(
        "name_a", "name_b"
    ).alias("item_b")
    return decoded_pairs.select(*pair_cols, "baskets")


def frequent_sets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return the itemsets of 2 to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    The result has the sorted ``items`` and their support count, ``baskets``.

    For itemsets larger than pairs, baskets are pruned to items in frequent pairs, so the threshold bounds their size.
    Each basket is represented as rows of a ``prefix`` and a ``tail`` of items that could extend it to a frequent set.
    """
    pairs = materialize(frequent_pairs(basket_items, min_baskets, chunk_size))
    levels = [
        pairs.select(
            array("item_a").alias("prefix"), col("item_b").alias("item"), "baskets"
        )
    ]
    item_extensions = pairs.groupBy(col("item_a").alias("item")).agg(
        collect_list("item_b").alias("allowed")
    )
    paired_items = pairs.select(
        explode(array("item_a", "item_b")).alias("item")
    ).distinct()

    def prune_tails(
        df: DataFrame, allowed_items: DataFrame, join_key: str
    ) -> DataFrame:
        tail = array_intersect("tail", "allowed")
        return (
            skew_join(df, allowed_items, [join_key], "inner")
            .select("prefix", tail.alias("tail"))
            .filter("size(tail) > 0")
        )

    def extend_prefixes(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("item", explode("tail"))
        return prune_tails(
            exploded.withColumn("prefix", array_append("prefix", col("item"))),
            item_extensions,
            "item",
        )

    pruned_items = skew_join(basket_items, paired_items, ["item"], "semi")
    baskets = pruned_items.groupBy("basket").agg(collect_list("item").alias("tail"))
    candidates = extend_prefixes(
        baskets.filter("size(tail) > 2").select(
            F.slice("tail", 1, 0).alias("prefix"), "tail"
        )
    )
    for _ in range(3, max_size + 1):
        if levels[-1].isEmpty():
            break
        candidates = extend_prefixes(candidates)
        grouped = candidates.select("prefix", explode("tail").alias("item")).groupBy(
            "prefix", "item"
        )
        levels.append(
            materialize(
                grouped.agg(count("*").alias("baskets")).filter(
                    col("baskets") >= min_baskets
                )
            )
        )
        candidates = prune_tails(
            candidates,
            levels[-1].groupBy("prefix").agg(collect_list("item").alias("allowed")),
            "prefix",
        )
    return union_all(levels).select(
        array_append("prefix", col("item")).alias("items"), "baskets"
    )


def _pairs_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, min_baskets: int, chunk_size: int
) -> DataFrame:
    max_deferred = min(min_baskets // 4, MAX_DEFERRED_BASKETS)
    deferred_baskets = large_baskets.orderBy(desc("size"), "basket").limit(max_deferred)
    deferred_items, items_to_expand = (
        basket_items.join(broadcast(deferred_baskets), "basket", how)
        for how in ("semi", "anti")
    )
    chunk_count = coalesce(ceil(col("size") / chunk_size), lit(1))
    chunks = materialize(
        _chunk_baskets(
            skew_join(items_to_expand, large_baskets, ["basket"]), chunk_count
        )
    )
    pairs = _count_pairs(
        _pairs_within_chunks(chunks).union(_pairs_across_chunks(chunks)),
        min_baskets - max_deferred,
    )
    if not max_deferred:
        return pairs

    deferred_by_item = materialize(
        deferred_items.groupBy("item").agg(collect_list("basket").alias("withheld"))
    )
    deferred_support = coalesce(
        array_size(array_intersect("withheld_a", "withheld_b")), lit(0)
    )
    return (
        join_pair_attributes(materialize(pairs), deferred_by_item, "item")
        .select(
            "item_a", "item_b", (col("baskets") + deferred_support).alias("baskets")
        )
        .filter(col("baskets") >= min_baskets)
    )


def _chunk_baskets(basket_items: DataFrame, chunk_count: Column) -> DataFrame:
    chunk = pmod(xxhash64("item"), chunk_count)
    grouped = basket_items.groupBy(
        "basket", chunk_count.alias("chunk_count"), chunk.alias("chunk")
    )
    return grouped.agg(collect_list("item").alias("items"))


def _pairs_within_chunks(chunks: DataFrame) -> DataFrame:
    later_items = F.slice("items", col("index") + 2, size("items"))
    return chunks.select("items", posexplode("items").alias("index", "one")).select(
        "one", explode(later_items).alias("other")
    )


def _pairs_across_chunks(chunks: DataFrame) -> DataFrame:
    """Generate item pairs from different chunks of a basket. Each chunk pair has its own join key."""
    join_keys = ["basket", "low", "high"]
    chunk = col("chunk")
    last_chunk = col("chunk_count") - 1
    low_chunks = chunks.filter(chunk < last_chunk).select(
        "basket",
        chunk.alias("low"),
        explode(sequence(chunk + 1, last_chunk)).alias("high"),
        "items",
    )
    high_chunks = chunks.filter(chunk > 0).select(
        "basket",
        explode(sequence(lit(0), chunk - 1)).alias("low"),
        chunk.alias("high"),
        col("items").alias("others"),
    )
    # Chunk pairs are small until exploded, so set the partition count to stop AQE from coalescing them.
    num_partitions = shuffle_partitions(chunks.sparkSession)
    chunk_pairs = low_chunks.repartition(num_partitions, *join_keys).join(
        high_chunks.repartition(num_partitions, *join_keys), join_keys
    )
    return chunk_pairs.select(explode("items").alias("one"), "others").select(
        "one", explode("others").alias("other")
    )


def _count_pairs(pairs: DataFrame, min_count: int) -> DataFrame:
    pair_cols = [
        least("one", "other").alias("item_a"),
        greatest("one", "other").alias("item_b"),
    ]
    return (
        pairs.groupBy(*pair_cols)
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_count)
    )
