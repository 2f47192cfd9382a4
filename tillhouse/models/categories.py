"""Predict a product's category from its name."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    upper,
    when,
)

from tillhouse.functions.text import empty_to_null
from tillhouse.scratch import materialize

NUM_HASH_FEATURES = 2**16


def predict_categories(products: DataFrame, test_suffix: str = "0") -> DataFrame:
    """Predict a category for every row of the product dimension, using naive Bayes on the words in its name.

    ``role`` is ``unlabelled`` for a product without a category, ``test`` for one whose id ends in
    ``test_suffix``, and ``train`` otherwise. The model is fitted only on ``train`` rows.
    """
    known_category = empty_to_null(col("category"))
    is_held_out = col("product_id").endswith(test_suffix)
    role = (
        when(known_category.isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    casefolded_name = lower(upper(coalesce("product_name", lit(""))))
    words = regexp_extract_all(casefolded_name, lit(r"[\p{L}\p{M}]+"), 0)
    tokenized_df = materialize(
        products.select(
            "product_id",
            role.alias("role"),
            known_category.alias("known_category"),
            words.alias("words"),
        )
    )
    train_df = tokenized_df.filter(col("role") == "train")
    if train_df.isEmpty():
        return tokenized_df.withColumn(
            "predicted_category", lit(None).cast("string")
        ).drop("words")

    label_indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
        train_df
    )
    hasher = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    model = Pipeline(stages=[hasher, NaiveBayes(smoothing=0.01)]).fit(
        label_indexer.transform(train_df)
    )
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=label_indexer.labels,
    )
    return label_converter.transform(model.transform(tokenized_df)).select(
        "product_id", "role", "known_category", "predicted_category"
    )
