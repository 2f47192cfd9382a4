"""Test the DataFrame operators against brute-force reference implementations on skewed data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    sequence,
    when,
)

from tests.support import (
    LARGE_SCALE_CONF,
    assert_data_equal,
    make_df,
    max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
    create_session_with_conf,
    shuffled_rows,
    watching_writes,
)
from tillhouse.operators import ordered
from tillhouse.operators.components import connected_components
from tillhouse.operators.days import as_of_join, fill_missing_days
from tillhouse.operators.dedup import (
    flag_first_per_key,
    deduplicate,
    repartition_and_deduplicate,
)
from tillhouse.operators.itemsets import frequent_pairs, frequent_sets
from tillhouse.operators.joins import (
    having_keys,
    lacking_keys,
    narrowed_to,
    null_safe_join,
    skew_join,
)
from tillhouse.operators.pairs import expand_member_pairs
from tillhouse.operators.similarity import find_similar_texts
from tillhouse.operators.skew import salt_bucket_count
from tillhouse.scratch import materialize
from tillhouse.session import input_bytes


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture
def timeline(chance):
    """Return (key, time, value) rows with long runs of equal values. About half have the key ``hot``."""
    keys = chance.choices(["hot", None, *"abcdefgh"], [9, *[1] * 9], k=400)
    return [
        (key, time, chance.choice([1, 2, None]) if time % 150 < 30 else 1)
        for time, key in enumerate(keys)
    ]


def make_timeline_df(spark, timeline):
    return make_df(spark, timeline, "key string, time int, value int")


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame (one third null keys) with broadcast joins and partition coalescing disabled."""
    session = create_session_with_conf(
        spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "32"}
    )
    return session.range(0, 30_000, numPartitions=32).select(
        when(expr("id % 3 > 0"), col("id")).alias("key")
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_regular_join(any_size, timeline, how, nulls_match):
    left_df = make_timeline_df(any_size, timeline * 3)
    right_df = make_df(
        any_size,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)],
        "key string, partner int",
    )
    expected_df = (
        null_safe_join(left_df, right_df, ["key"], how)
        if nulls_match
        else left_df.join(right_df, "key", how)
    )
    assert_data_equal(
        skew_join(left_df, right_df, ["key"], how, nulls_match=nulls_match), expected_df
    )


def test_skew_join_distributes_hot_key_across_partitions(lopsided):
    right_df = lopsided.sparkSession.range(30_000).select(
        col("id").alias("key"), col("id").alias("partner")
    )
    assert max_partition_fraction(lopsided.join(right_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(skew_join(lopsided, right_df, ["key"])) < 0.12


def test_chained_skew_joins_keep_hot_key_distributed(lopsided):
    joined_df = base_df = lopsided.withColumn("id", monotonically_increasing_id())
    for step in range(3):
        right_df = lopsided.sparkSession.range(9).selectExpr(
            "id AS key", f"id AS partner_{step}"
        )
        joined_df = skew_join(
            joined_df, right_df, ["key"], skewed_like=base_df, scatter_by=["id"]
        )
    assert max_partition_fraction(joined_df) < 0.06


def test_salts_all_hot_keys_and_no_others(spark):
    session = create_session_with_conf(spark, {"spark.sql.shuffle.partitions": "1000"})

    def get_bucket_counts(key_expr):
        df = session.range(120_000).selectExpr(f"{key_expr} AS key")
        return dict(
            collect_sorted_rows(
                df.distinct().select("key", salt_bucket_count(df, ["key"]))
            )
        )

    assert set(get_bucket_counts("id % 5000").values()) == {1}
    bucket_counts = get_bucket_counts(
        "CASE WHEN id < 30000 THEN -1 WHEN id < 90000 THEN id % 300 ELSE id END"
    )
    assert {key for key, count in bucket_counts.items() if count > 1} == set(
        range(-1, 300)
    )
    assert (bucket_counts[-1], bucket_counts[0]) == (2048, 16)


def test_semi_and_anti_joins_split_rows_by_key(any_size, timeline):
    df = make_timeline_df(any_size, timeline)
    keys = [("hot", 1), ("hot", 1), (None, None), ("a", 1), ("z", 2)]
    keys_df = make_df(any_size, keys, "key string, value int")
    for operator, should_match in ((having_keys, True), (lacking_keys, False)):
        expected = [row for row in timeline if (row[::2] in keys) == should_match]
        assert_data_equal(operator(df, keys_df), make_timeline_df(any_size, expected))


def test_keys_are_not_broadcast_when_uncompressed_size_exceeds_threshold(spark):
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}
    )
    df = materialize(
        session.range(2000).select(
            "id", lpad(col("id").cast("string"), 200, "0").alias("key")
        )
    )
    keys_df = materialize(df.filter("id < 1000").select("key"))
    results = [
        having_keys(df, keys_df),
        having_keys(df, keys_df, may_be_hot=False),
        lacking_keys(df, keys_df),
    ]
    for result_df, first_id in zip(results, (0, 0, 1000), strict=True):
        assert all(
            "_word" in line
            for line in get_physical_plan(result_df).splitlines()
            if "BroadcastHashJoin" in line
        )
        assert collect_sorted_rows(result_df, "id") == [
            (row_id,) for row_id in range(first_id, first_id + 1000)
        ]
    assert "_word" not in get_physical_plan(
        having_keys(df, materialize(keys_df.limit(300)))
    )


def test_expand_member_pairs_returns_all_pairs_for_large_group(as_if_large):
    members_df = make_df(
        as_if_large,
        [*[(1, n) for n in range(40)], (2, 39), (2, 50), (3, 6), (3, 61)],
        "group int, id int",
    )
    links_df = make_df(as_if_large, [(1, 1), (2, 1)], "group_a int, group_b int")
    assert collect_sorted_rows(
        expand_member_pairs(links_df, members_df, chunk_size=4)
    ) == list(combinations([*range(40), 50], 2))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="different types"):
        skew_join(spark.range(3), make_df(spark, [(1,)], "id int"), ["id"])


def test_skew_join_respects_broadcast_threshold(spark, as_if_large):
    def get_join_plan(session):
        return get_physical_plan(
            skew_join(session.range(100), session.range(10), ["id"], "semi")
        )

    assert "Broadcast" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(as_if_large)


def test_skew_join_does_not_broadcast_input_with_underestimated_size(spark):
    exploded_df = spark.range(1).select(explode(sequence("id", lit(10**7))).alias("id"))
    large_df = spark.range(2_000_000)
    assert "Broadcast" not in get_physical_plan(
        skew_join(exploded_df, large_df, ["id"], "inner", skewed_like=spark.range(1))
    )


def test_large_table_is_prefiltered_by_key_only_for_small_batches(spark):
    small_df = make_df(spark, [(7,), (7,), (-1,), (None,)], "id bigint")
    large_df = spark.range(2_000_000)
    assert collect_sorted_rows(narrowed_to(large_df, small_df, ["id"])) == [(7,)]
    assert narrowed_to(large_df, large_df, ["id"]) is large_df


def test_flag_first_per_key_matches_deduplicate_with_exact_duplicates(
    as_if_large, timeline
):
    df = make_timeline_df(as_if_large, timeline * 2)
    order_by = [desc("time")]
    flagged_df = flag_first_per_key(df, ["key"], order_by, "is_first")
    assert_data_equal(flagged_df.drop("is_first"), df)
    assert_data_equal(
        flagged_df.filter("is_first").drop("is_first"),
        deduplicate(df, ["key"], order_by),
    )


def test_flag_first_per_key_distributes_hot_key_across_partitions(lopsided):
    flagged_df = flag_first_per_key(lopsided, ["key"], [col("key")], "is_first")
    assert max_partition_fraction(flagged_df.filter("NOT is_first")) < 0.2
    assert flagged_df.filter("is_first").count() == 20_001


def test_flag_first_per_key_distributes_hot_key_from_single_input_partition(
    as_if_large,
):
    df = materialize(
        as_if_large.range(0, 3000, numPartitions=1).selectExpr("1 AS key", "id")
    )
    assert (
        max_partition_fraction(
            flag_first_per_key(df, ["key"], [col("id")], "is_first").filter(
                "NOT is_first"
            )
        )
        < 0.6
    )


@pytest.mark.parametrize(
    "scatter",
    [
        lambda df: skew_join(df, df.sparkSession.range(9).toDF("key"), ["key"]),
        lambda df: flag_first_per_key(df, ["key"], [col("id")], "is_first").drop(
            "is_first"
        ),
    ],
    ids=["join", "flag"],
)
def test_salting_is_deterministic_when_lost_shuffle_output_is_recomputed(
    as_if_large, scatter
):
    df = as_if_large.range(0, 3000, numPartitions=6).selectExpr("id % 2 AS key", "id")
    row_iterator = scatter(df).toLocalIterator()
    first_row = next(row_iterator)
    spark_env = as_if_large._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted([first_row, *row_iterator]) == collect_sorted_rows(df)


def test_running_total_accumulates_across_partitions(spark, timeline):
    totals_df = ordered.running_total(
        make_timeline_df(spark, timeline), ["key"], [col("time")], col("time")
    )
    expected = {}
    for key, rows in group_by_key(timeline).items():
        *prefix_sums, total = accumulate((time for time, _ in rows), initial=0)
        expected[key] = [
            (row_number, prefix_sum, total)
            for row_number, prefix_sum in enumerate(prefix_sums, 1)
        ]
    assert (
        group_by_key(collect_sorted_rows(totals_df, "key", "place", "before", "total"))
        == expected
    )


def test_global_row_numbering_uses_multiple_partitions(lopsided):
    numbered_df = ordered.with_row_number(lopsided.dropna(), [], [desc("key")]).filter(
        "place > 0"
    )
    assert [row_number for _, row_number in collect_sorted_rows(numbered_df)] == list(
        range(20_000, 0, -1)
    )
    assert max_partition_fraction(numbered_df) < 0.2


def test_exact_percentiles(spark, chance):
    rows = [
        (chance.choice(["hot", "hot", "a", None]), float(chance.randint(-20, 60)))
        for _ in range(500)
    ]
    rows.append(("single", 4.5))
    df = make_df(
        spark, [*rows, ("hot", None), ("valueless", None)], "key string, value double"
    )
    quantiles = {"least": 0, "median": 0.5, "p90": 0.9, "most": 1}
    actual = group_by_key(
        collect_sorted_rows(ordered.exact_percentiles(df, ["key"], "value", quantiles))
    )
    expected = {
        key: [pytest.approx(np.quantile(group, list(quantiles.values())))]
        for key, group in group_by_key(rows).items()
    }
    assert actual == expected


def test_consecutive_runs_are_collapsed_across_partitions(spark, timeline):
    session = create_session_with_conf(spark, {"spark.sql.shuffle.partitions": "24"})
    runs_df = ordered.collapse_consecutive_runs(
        make_timeline_df(session, timeline), ["key"], "time", ["value"]
    )
    expected = {}
    for key, rows in group_by_key(timeline).items():
        starts = [next(run) for _, run in groupby(rows, key=lambda row: row[1])]
        next_starts = [*starts[1:], (None, None)]
        expected[key] = [
            (n, *start, *next_start)
            for n, (start, next_start) in enumerate(
                zip(starts, next_starts, strict=True), 1
            )
        ]
    result_df = runs_df.selectExpr(
        "key",
        "run_no",
        "time",
        "value",
        "next_run.time AS until",
        "next_run.value AS next",
    )
    assert group_by_key(collect_sorted_rows(result_df)) == expected


def test_as_of_join_returns_record_effective_on_date(any_size):
    jan_1, jan_10, jan_20 = (date(2024, 1, day) for day in (1, 10, 20))
    prices_df = make_df(
        any_size,
        [("a", jan_10, 1), ("a", jan_20, 2), (None, jan_1, 3)],
        "key string, day date, price int",
    )
    expected_rows = [
        ("a", jan_1, None),
        ("a", jan_10, 1),
        ("a", jan_10, 1),
        ("a", date.max, 2),
        ("a", None, None),
    ]
    expected_df = make_df(
        any_size,
        [*expected_rows, (None, jan_20, None), ("b", jan_20, None)],
        prices_df.schema,
    )
    result_df = as_of_join(expected_df.drop("price"), prices_df, "key", "day", "entry")
    assert_data_equal(result_df.select("key", "day", "entry.price"), expected_df)


def test_missing_days_are_filled(spark):
    days = [date(2024, 2, 28) + timedelta(days=offset) for offset in range(3)]
    daily_df = make_df(
        spark, [(days[0], 1), (days[2], 3), (None, 9)], "day date, value int"
    )
    assert collect_sorted_rows(fill_missing_days(daily_df, "day")) == list(
        zip(days, [1, None, 3], strict=True)
    )


def test_connected_components_handles_chain_star_and_small_graphs(spark, chance):
    chain = chance.sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(1000, leaf) for leaf in range(1001, 1500)],
    ]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000), (4000, None)]
    labels_df = connected_components(make_df(spark, edges, "one int, other int"))
    members = group_by_key(collect_sorted_rows(labels_df, "component", "node")).values()
    components = sorted([node for (node,) in nodes] for nodes in members)
    assert components == [list(range(1000)), list(range(1000, 1500)), [2000, 2001]]


@pytest.fixture
def baskets(chance):
    sizes = [*chance.choices(range(1, 7), k=150), 12, 14, 16, 18, 20]
    return [
        sorted(chance.sample([f"item{number:02}" for number in range(20)], size))
        for size in sizes
    ]


def make_basket_items_df(spark, baskets):
    return make_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket int, item string",
    )


def reference_frequent_itemsets(baskets, sizes, min_baskets):
    counts = Counter(
        items
        for basket in baskets
        for size in sizes
        for items in combinations(basket, size)
    )
    return {items: count for items, count in counts.items() if count >= min_baskets}


@pytest.mark.parametrize(("min_baskets", "chunk_size"), [(3, 64), (3, 4), (1, 4)])
def test_frequent_pairs_does_not_truncate_large_baskets(
    spark, baskets, min_baskets, chunk_size
):
    pairs_df = frequent_pairs(
        make_basket_items_df(spark, baskets), min_baskets, chunk_size
    )
    assert {
        (a, b): count for a, b, count in collect_sorted_rows(pairs_df)
    } == reference_frequent_itemsets(baskets, [2], min_baskets)


def test_frequent_pairs_does_not_materialize_infrequent_pairs(spark, chance):
    baskets = [
        sorted(f"item{number:04}" for number in chance.sample(range(1000), 100))
        for _ in range(20)
    ]
    written_dfs = []
    with watching_writes(written_dfs.append):
        pairs = collect_sorted_rows(
            frequent_pairs(make_basket_items_df(spark, baskets), min_baskets=3)
        )
    assert {(a, b): count for a, b, count in pairs} == reference_frequent_itemsets(
        baskets, [2], min_baskets=3
    )
    assert [df.count() for df in written_dfs if "item_a" in df.columns] == [len(pairs)]


def test_frequent_sets(spark, baskets):
    result_df = frequent_sets(
        make_basket_items_df(spark, baskets), min_baskets=5, max_size=4, chunk_size=8
    )
    expected = reference_frequent_itemsets(baskets, [2, 3, 4], min_baskets=5)
    assert max(map(len, expected)) == 4
    assert {
        tuple(items): count for items, count in collect_sorted_rows(result_df)
    } == expected


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "crowded"), [(2, 10**6), (1, 4096), (2, 4096), (2, 30)]
)
def test_find_similar_texts_returns_all_pairs_within_edit_distance(
    spark, chance, max_edits, crowded
):
    prefixes = ["", "ana ", "𝒳 bell "]
    texts = sorted(
        {
            chance.choice(prefixes)
            + "".join(chance.choices("abñ", k=chance.randint(0, 6)))
            for _ in range(150)
        }
    )
    unmatched_rows = [(2, texts[1]), (None, "a"), (1, None)]
    df = make_df(
        spark,
        [(1, text) for text in texts * 2] + unmatched_rows,
        "block int, name string",
    )
    distances = [
        (1, left, right, edit_distance(left, right))
        for left, right in combinations(texts, 2)
    ]
    result_df = find_similar_texts(df, ["block"], "name", max_edits, crowded)
    assert collect_sorted_rows(result_df) == [
        pair for pair in distances if pair[-1] <= max_edits
    ]


def test_repartition_and_deduplicate_scales_partitions_and_reduces_hot_key_before_shuffle(
    spark, monkeypatch
):
    session = create_session_with_conf(
        spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}
    )
    df = session.range(0, 30_000, numPartitions=4).selectExpr(
        "IF(id % 3 > 0, id, NULL) AS key", "id"
    )
    monkeypatch.setattr("tillhouse.session.TASK_BYTES", input_bytes(df) // 16)
    deduplicated_df = repartition_and_deduplicate(df, ["key"], [desc("id")])
    assert max_partition_fraction(deduplicated_df) < 0.1
    assert shuffled_rows(deduplicated_df) < 20_010
    assert_data_equal(deduplicated_df, deduplicate(df, ["key"], [desc("id")]))
