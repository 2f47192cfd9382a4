"""Customer segmentation and repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    when,
)

from tillhouse.models import CUTOFF_DATE
from tillhouse.models.logistic import with_predicted_probability
from tillhouse.reports import REPORT_DATE
from tillhouse.reports.customers import rfm_measures
from tillhouse.scratch import materialize


def segment_customers(
    orders: DataFrame,
    n_segments: int = 5,
    report_date: date = REPORT_DATE,
    seed: int = 42,
) -> DataFrame:
    """Return z-scores of each buyer's log recency, frequency and monetary value, and their k-means ``segment``."""
    rfm_df = materialize(rfm_measures(orders, report_date))
    log_features = {
        "z_recency": log1p("recency_days"),
        "z_frequency": log1p("frequency"),
        "z_monetary": log1p(greatest("monetary", lit(0.0))),
    }
    stats = rfm_df.agg(
        *[
            array(avg(col), stddev_pop(col)).alias(name)
            for name, col in log_features.items()
        ]
    ).first()

    def standardize(name: str) -> Column:
        mean, stddev = stats[name]
        return ((log_features[name] - mean) / stddev if stddev else lit(0.0)).alias(
            name
        )

    features_df = rfm_df.select("customer_id", *map(standardize, log_features))
    if not any(stddev for _, stddev in stats):
        return features_df.withColumn("segment", lit(0))
    features_df = features_df.withColumn(
        "features", array_to_vector(array(*log_features))
    )
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=60, tol=5e-3, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def repeat_purchases(
    orders: DataFrame,
    cut_off: date = CUTOFF_DATE,
    horizon: timedelta = timedelta(days=92),
) -> DataFrame:
    """Return the probability and actual outcome of a repeat order within ``horizon``, per buyer before ``cut_off``.

    The model is trained on features and labels built one horizon earlier, so all training labels are known
    by the cutoff.
    """
    visits_df = materialize(
        orders.groupBy("customer_id", "order_date")
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("spent"))
        .dropna(subset=["customer_id", "order_date"])
    )
    snapshot_df = _buyer_features_as_of(visits_df, cut_off - horizon, horizon)
    train_df = materialize(
        snapshot_df.select(
            "features", F.col("bought_again").alias("label"), lit(1).alias("count")
        )
    )
    return with_predicted_probability(
        train_df, _buyer_features_as_of(visits_df, cut_off, horizon), penalty=1e-3
    ).drop("features")


def _buyer_features_as_of(
    visits_df: DataFrame, as_of_date: date, horizon: timedelta
) -> DataFrame:
    days_ago = datediff(lit(as_of_date), "order_date")

    def mask_future(value: Column | str) -> Column:
        return when(days_ago > 0, F.col(value) if isinstance(value, str) else value)

    recency = F.min(mask_future(days_ago))
    tenure = F.max(mask_future(days_ago))
    visit_count = count(mask_future(days_ago))
    raw_features = [
        recency,
        tenure,
        visit_count,
        F.sum(mask_future("orders")),
        greatest(F.sum(mask_future("spent")), lit(0.0)),
        # Expected number of visits since the last one, at the buyer's historical visit rate.
        recency * visit_count / tenure,
        *[count_if(days_ago.between(1, days)) for days in (30, 90, 180, 365)],
    ]
    features = array(*map(log1p, raw_features), least(recency / 365, lit(1.0)))
    return (
        visits_df.groupBy("customer_id")
        .agg(
            F.max(mask_future("order_date")).alias("last_order_date"),
            bool_or(days_ago.between(1 - horizon.days, 0)).alias("bought_again"),
            features.alias("features"),
        )
        .dropna(subset="last_order_date")
        .withColumn("features", array_to_vector("features"))
    )
