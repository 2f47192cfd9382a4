"""Logistic regression for binary classification."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.scratch import scratch_folder


def with_predicted_probability(
    train_df: DataFrame, scoring_df: DataFrame, penalty: float
) -> DataFrame:
    """Fit a logistic regression on vector ``features`` and add the ``probability`` of a true ``label`` to ``scoring_df``.

    Rows of ``train_df`` are weighted by ``count``. It is read more than once, so derive it from a materialized
    table. If it does not contain both classes, no model is fitted and every row gets the smoothed
    positive rate.
    """
    total, positives = train_df.agg(
        sum_or_zero("count"), sum_or_zero(when(col("label"), col("count")))
    ).first()
    if not 0 < positives < total:
        return scoring_df.withColumn("probability", lit((positives + 1) / (total + 2)))
    estimator = LogisticRegression(
        regParam=penalty, maxIter=30, tol=1e-4, weightCol="count"
    )
    # Save and reload to drop the training summary: it holds the session, which Spark cannot always serialize for tasks.
    path = scratch_folder(train_df.sparkSession, "model").path
    estimator.fit(
        train_df.select("features", "count", col("label").cast("double"))
    ).save(path)
    predictions_df = LogisticRegressionModel.load(path).transform(scoring_df)
    return predictions_df.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )
