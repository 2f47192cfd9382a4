"""Customer activity, segmentation and retention reports.

Every report aggregates orders per customer, or per customer and day, before any join or sort. This
avoids downstream skew from hot keys, such as a shared account with a third of all orders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    trunc,
    when,
)

from tillhouse.functions.aggregates import (
    most_frequent_value,
    round_for_comparison,
    distinct_sketch,
    alias_columns,
    sum_or_zero,
)
from tillhouse.functions.dates import month_number, month_start
from tillhouse.operators.ordered import values_at_positions
from tillhouse.reports import REPORT_DATE
from tillhouse.scratch import materialize

ROLLING_DAYS = {"buyers_1_day": 1, "buyers_7_days": 7, "buyers_30_days": 30}


def order_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize lifetime orders, revenue, order dates, longest gap and favourite category per silver customer."""
    # Grouping sets aggregate each customer's orders by day and, separately, by category in a single pass.
    by_day = ["customer_id", "order_date"]
    by_category = ["customer_id", "category"]
    counts = orders.groupingSets(
        [by_day, by_category], "customer_id", "order_date", "category"
    ).agg(
        (grouping("category") == 1).alias("is_day"),
        F.count("*").alias("orders"),
        F.sum("total_amount").alias("spent"),
    )
    previous_order_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    buyer_metrics = (
        counts.withColumn("gap", datediff("order_date", previous_order_date))
        .groupBy("customer_id")
        .agg(
            F.sum(when(col("is_day"), col("orders"))).alias("order_count"),
            F.sum(when(col("is_day"), col("spent"))).alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max("gap").alias("longest_gap_days"),
            most_frequent_value(col("category"), col("orders")).alias(
                "favourite_category"
            ),
        )
    )
    return (
        customers.dropna(subset="customer_id")
        .select("customer_id", "status", "loyalty_points")
        .join(buyer_metrics, "customer_id", "left")
        .fillna(0, ["order_count", "revenue"])
    )


def rfm_measures(orders: DataFrame, report_date: date = REPORT_DATE) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value from orders before ``report_date``."""
    return (
        orders.filter(
            col("customer_id").isNotNull() & (col("order_date") < report_date)
        )
        .groupBy("customer_id")
        .agg(
            datediff(lit(report_date), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            round_for_comparison(sum_or_zero("total_amount")).alias("monetary"),
        )
    )


def rfm_scores(
    orders: DataFrame, report_date: date = REPORT_DATE, num_buckets: int = 5
) -> DataFrame:
    """Score each of the :func:`rfm_measures` from 1 to ``num_buckets`` by the share of buyers who rank strictly lower.

    A buyer outranks at least k/``num_buckets`` of all buyers if and only if their value exceeds the
    threshold at that rank. Only those few thresholds are needed, which avoids a global ranking.
    """
    buyer_metrics = materialize(rfm_measures(orders, report_date))
    score_inputs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    positions = {
        f"bar_{k}": lambda count, k=k: ceil(count * k / num_buckets) - 1
        for k in range(1, num_buckets)
    }
    unpivoted = buyer_metrics.select(*alias_columns(score_inputs)).unpivot(
        [], None, "score", "merit"
    )
    thresholds = {
        row.score: [row[name] for name in positions]
        for row in values_at_positions(
            unpivoted, ["score"], "merit", positions
        ).collect()
    }

    def compute_score(name: str) -> Column:
        return sum(
            (
                (score_inputs[name] > threshold).cast("int")
                for threshold in thresholds.get(name, [])
            ),
            lit(1),
        )

    return buyer_metrics.withColumns(
        {name: compute_score(name) for name in score_inputs}
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute buyers, retention and revenue per monthly registration cohort and month since registration."""
    customer_cohorts = customers.select(
        "customer_id", month_start("registration_date").alias("cohort_month")
    ).dropna()
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        orders.groupBy("customer_id", month_number("order_date").alias("order_month"))
        .agg(F.sum("total_amount").alias("spent"))
        .join(customer_cohorts, "customer_id")
        .withColumn("months_since", col("order_month") - month_number("cohort_month"))
        .filter("months_since >= 0")
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("buyers"), sum_or_zero("spent").alias("revenue"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", col("buyers") / col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "buyers",
            "retention",
            "revenue",
        )
    )


def find_lapsed_customers(
    orders: DataFrame,
    customers: DataFrame,
    report_date: date = REPORT_DATE,
    idle_days: int = 180,
) -> DataFrame:
    """Return customers marked active with no order in the ``idle_days`` before ``report_date``, or no orders at all."""
    last_orders = (
        orders.filter(col("order_date") < report_date)
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
    )
    return (
        customers.filter(col("customer_id").isNotNull() & (col("status") == "ACTIVE"))
        .select("customer_id", "email", "loyalty_points")
        .join(last_orders, "customer_id", "left")
        .withColumn("days_idle", datediff(lit(report_date), "last_order_date"))
        .filter(col("days_idle").isNull() | (col("days_idle") > idle_days))
    )


def rolling_buyer_counts(orders: DataFrame) -> DataFrame:
    """Count, per sales day, first-time buyers and exact distinct buyers over each window in :data:`ROLLING_DAYS`.

    On any day, only a buyer's latest order date counts, so no buyer is counted twice. Distinct
    (customer, date) pairs are aggregated by date and by how many days they remain the latest, and
    only this small aggregate is exploded over the following days.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    days_to_next = datediff(lead("order_date").over(customer_window), "order_date")
    days_as_latest = least(days_to_next, lit(max(ROLLING_DAYS.values())))
    daily_counts = (
        orders.select("customer_id", "order_date")
        .dropna()
        .distinct()
        .select(
            "order_date",
            days_as_latest.alias("days"),
            (row_number().over(customer_window) == 1).alias("is_first"),
        )
        .groupBy("order_date", "days", "is_first")
        .count()
    )
    day_offset = col("age")
    buyer_count = col("count")
    return (
        daily_counts.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("order_date", day_offset).alias("order_date"))
        .agg(
            sum_or_zero(when(col("is_first") & (day_offset == 0), buyer_count)).alias(
                "new_buyers"
            ),
            *[
                sum_or_zero(when(day_offset < days, buyer_count)).alias(name)
                for name, days in ROLLING_DAYS.items()
            ],
        )
        .filter("buyers_1_day > 0")
    )


def monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a mergeable HyperLogLog sketch of buyers per category and month."""
    return (
        orders.dropna(subset=["order_date", "customer_id"])
        .groupBy("category", month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            distinct_sketch("customer_id").alias("buyers"),
        )
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category by month, year and all time by merging the monthly sketches."""
    period = (
        when(grouping("year") == 1, "all")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    dimensions = ["category", "year", "month"]
    return (
        sketches.withColumn("year", trunc("month", "year"))
        .groupingSets([dimensions, dimensions[:2], dimensions[:1]], *dimensions)
        .agg(
            period.alias("period"),
            coalesce("month", "year").alias("period_start"),
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .drop("year", "month")
    )
