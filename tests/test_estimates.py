"""Test approximate and sampling queries against exact results."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import (
    assert_data_equal,
    data_dir,
    collect_sorted_rows,
    run_reference_sql,
)
from tillhouse.quality import estimates
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.reports.sales import stratified_sample
from tillhouse.sources.dataset import Dataset


@pytest.fixture(scope="module", params=["sample", "hostile"])
def folder(request, hostile_dir):
    return data_dir("sf0.01") if request.param == "sample" else hostile_dir


@pytest.fixture(scope="module")
def clean(folder):
    return run_reference_sql("silver_orders", folder).to_pandas()


def filter_by_value(df: pd.DataFrame, column: str, value: str | None) -> pd.DataFrame:
    return df[df[column].isna() if value is None else df[column] == value]


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    actual = collect_sorted_rows(quality.approx_column_cardinality(spark, folder))
    assert len(actual) == 24
    for table, column, non_null_count, distinct_count in actual:
        values = pd.read_parquet(f"{folder}/{table}.parquet", columns=[column])[column]
        assert non_null_count == values.count()
        assert distinct_count == pytest.approx(values.nunique(), rel=0.05, abs=2)


def test_finds_all_frequent_keys_and_excludes_rare_keys(spark, folder):
    raw_df = pd.read_parquet(f"{folder}/landed_orders.parquet")
    actual = collect_sorted_rows(quality.approx_frequent_keys(spark, folder))
    for column, value, approx_count, total_count in actual:
        exact_count = len(filter_by_value(raw_df, column, value))
        assert total_count == len(raw_df)
        assert exact_count >= 0.004 * len(raw_df)
        assert approx_count == pytest.approx(exact_count, abs=0.001 * len(raw_df))
    for column in estimates.KEY_COLUMNS:
        frequencies = raw_df[column].value_counts(normalize=True, dropna=False)
        assert set(frequencies[frequencies >= 0.005].index) <= {
            value for name, value, *_ in actual if name == column
        }


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    key = (
        when(row_id % 1000 < 5, "frequent")
        .when(row_id % 1000 < 8, "rare")
        .when(row_id % 3 > 0, F.hex(row_id))
    )
    df = spark.range(0, 600_000, numPartitions=20).select(key.alias("key"))
    actual = dict(
        collect_sorted_rows(
            estimates.estimate_frequent_values(df, ["key"]), "key_value", "approx_rows"
        )
    )
    assert actual == {
        "frequent": pytest.approx(3000, abs=600),
        None: pytest.approx(198_400, abs=600),
    }


def test_approx_buyers_per_period_are_within_five_percent(spark, folder, clean):
    orders_df = clean.dropna(subset=["order_date", "customer_id"])
    expected = {}
    for category, day, customer_id in zip(
        orders_df.category, orders_df.order_date, orders_df.customer_id, strict=True
    ):
        for period in (
            ("month", day.replace(day=1)),
            ("year", day.replace(month=1, day=1)),
            ("all", None),
        ):
            expected.setdefault((category, *period), []).append(customer_id)
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(reports.approx_buyers_rollup(spark, folder))
    }
    assert actual == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for key, ids in expected.items()
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, folder, clean
):
    orders_df = clean.assign(
        store=clean.store_location.str.strip(" ").str.upper().replace("", None)
    )
    orders_df = orders_df.dropna(subset="total_amount")
    actual = collect_sorted_rows(reports.approx_order_value_quantiles(spark, folder))
    assert sum(count for _, count, *_ in actual) == len(orders_df)
    for store, count, *quantiles in actual:
        values = sorted(filter_by_value(orders_df, "store", store).total_amount)
        assert count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            candidates = [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - probability * count) <= 0.005 * count + 1
            ]
            assert pytest.approx(estimate) in candidates


def test_stratified_sample_selects_up_to_100_existing_orders_per_category(
    spark, folder, clean
):
    sample = reports.stratified_order_sample(spark, folder).toArrow().to_pandas()
    assert sample.order_id.is_unique
    for category in clean.category.unique():
        stratum_sample = filter_by_value(sample, "category", category)
        population = filter_by_value(clean, "category", category)
        assert len(stratum_sample) == min(100, len(population))
        assert set(stratum_sample.order_id) <= set(population.order_id)
        assert set(stratum_sample.category_rows) == {len(population)}
        assert stratum_sample.weight.sum() == pytest.approx(len(population))


def test_stratified_sample_is_uniform_and_depends_only_on_seed(spark):
    orders_df = Dataset(spark, data_dir("sf0.01")).clean_orders()
    sample = stratified_sample(orders_df).toArrow()
    assert_data_equal(stratified_sample(orders_df.repartition(5, "product_id")), sample)
    assert collect_sorted_rows(
        stratified_sample(orders_df, seed=1), "order_id"
    ) != collect_sorted_rows(sample, "order_id")

    ids = collect_sorted_rows(orders_df, "order_id")
    in_lower_half = set(ids[: len(ids) // 2]) & set(
        collect_sorted_rows(sample, "order_id")
    )
    assert 0.4 < len(in_lower_half) / sample.num_rows < 0.6
