"""Load monitoring: daily row volumes and order arrival delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    datediff,
    percentile,
    weekday,
    when,
)

from tillhouse.functions.dates import utc_day
from tillhouse.operators.days import fill_missing_days
from tillhouse.operators.dedup import deduplicate
from tillhouse.operators.ordered import running_total
from tillhouse.rules import ORDERS, OrderRules
from tillhouse.schemas import LOAD_TIME
from tillhouse.scratch import materialize


def daily_volumes(
    bronze: DataFrame, lookback_weeks: int = 8, factor: float = 2
) -> DataFrame:
    """Count rows for every UTC day from the first load to the last, and flag volume anomalies in ``verdict``.

    The baseline, ``usual_rows``, is the median for the same weekday over the previous ``lookback_weeks``. A day is
    ``missing`` if it has no rows, ``low`` or ``high`` if it is more than ``factor`` times below or above the
    baseline, and ``normal`` otherwise.
    """
    daily_counts = materialize(
        bronze.groupBy(utc_day(LOAD_TIME).alias("load_date")).agg(
            F.count("*").alias("row_count")
        )
    )
    lookback_window = (
        Window.partitionBy(weekday("load_date"))
        .orderBy("load_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    count = col("row_count")
    baseline = col("usual_rows")
    status = (
        when(count == 0, "missing")
        .when(count * factor < baseline, "low")
        .when(count > baseline * factor, "high")
    )
    return (
        fill_missing_days(daily_counts, "load_date")
        .fillna(0, "row_count")
        .withColumn("usual_rows", percentile(count, 0.5).over(lookback_window))
        .withColumn("verdict", status.otherwise("normal"))
    )


def arrival_delays(bronze: DataFrame, rules: OrderRules = ORDERS) -> DataFrame:
    """Count orders by days between order date and first load, with the cumulative share that has arrived.

    Use this to decide how long a sales day must stay open for late-arriving data. Orders with no id, no date or a
    date after their load have no meaningful delay and are excluded.
    """
    order_dates = bronze.dropna(subset=rules.key).select(
        rules.key, LOAD_TIME, rules.values()["order_date"].alias("day")
    )
    delays = (
        deduplicate(order_dates, [rules.key], [col(LOAD_TIME), asc_nulls_last("day")])
        .groupBy(datediff(utc_day(LOAD_TIME), "day").alias("days_late"))
        .agg(F.count("*").alias("order_count"))
        .filter("days_late >= 0")
    )
    cumulative_share = (col("before") + col("order_count")) / col("total")
    with_totals = running_total(delays, [], [col("days_late")], col("order_count"))
    return with_totals.select(
        "days_late", "order_count", cumulative_share.alias("share_arrived")
    )
