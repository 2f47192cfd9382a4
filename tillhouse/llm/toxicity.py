"""Score toxicity by comparing a text's likelihood under toxic and non-toxic language models."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, tanh, xxhash64

from tillhouse.llm.corpus import select_id_and_text
from tillhouse.llm.kneser_ney import ClassModels, fit_class_models
from tillhouse.llm.tasks import (
    Batches,
    map_arrow_partitions,
    split_batches_by_text_size,
)
from tillhouse.operators.dedup import deduplicate
from tillhouse.operators.joins import union_all
from tillhouse.scratch import materialize

# Neutral pseudo-tokens added to each text's length, so a single outlier token cannot dominate a very short text.
_SMOOTHING_TOKENS = 20

_SCORING_CHUNK_BYTES = 1 << 19

# Oversampling margin, so that even a small sample is very unlikely to have too few candidates.
_EXTRA_CANDIDATES = 100

_CALIBRATION_FOLDS = 4
_LABEL_NOISE_RATE = 0.02
# Mean and standard deviation of the Gaussian prior on slope and intercept, which dominates when examples are scarce.
_PRIOR_MEAN = np.array([100.0, -2.0])
_PRIOR_DEVIATION = np.array([100.0, 2.0])


@dataclass(frozen=True)
class ToxicityModel:
    """Two Kneser-Ney models, with logistic calibration of their per-token log-likelihood ratio to a probability."""

    models: ClassModels
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        order: int = 3,
        max_ngrams: int = 200_000,
    ) -> Self:
        """Train on the full text of at most ``max_examples`` documents per class, sampled by id hash.

        ``labels`` has ``doc_id`` and ``toxic`` columns. Null ids and labels other than 0 and 1 are ignored. Duplicate
        texts count as one example, which is toxic if any copy is. Calibration uses a quarter of the examples, held out
        from a preliminary pair of models. With no examples, every text gets the same low score.
        """
        sample_df = sample_labels(labels, max_examples)
        labelled_df = (
            select_id_and_text(docs)
            .join(broadcast(sample_df), "doc_id")
            .withColumn("key", xxhash64("text"))
        )
        examples_df = materialize(deduplicate(labelled_df, ["key"], [desc("label")]))

        is_held_out = pmod("key", lit(_CALIBRATION_FOLDS)) == 0
        calibration_models = fit_class_models(
            examples_df.filter(~is_held_out), order, max_ngrams
        )
        holdout = _compute_log_likelihoods(
            examples_df.filter(is_held_out).select("label", "text"), calibration_models
        )
        holdout = (
            holdout.select(_log_likelihood_ratio_per_token().alias("margin"), "label")
            .toArrow()
            .sort_by("margin")
        )
        slope, intercept = _fit_logistic_calibration(
            holdout["margin"].to_numpy(), holdout["label"].to_numpy()
        )
        return cls(fit_class_models(examples_df, order, max_ngrams), slope, intercept)

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Score each text independently, without a shuffle. ``predicted`` is 1 when ``score >= threshold``.

        Also returns ``doc_id``, ``n_tokens``, ``log_ordinary`` and ``log_toxic``. A null or empty text is scored on
        its end token alone.
        """
        score = (
            1
            + tanh(
                (self.slope * _log_likelihood_ratio_per_token() + self.intercept) / 2
            )
        ) / 2
        df = _compute_log_likelihoods(select_id_and_text(docs), self.models)
        return df.withColumn("score", score).withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the ``limit`` documents with the lowest id hashes in each class.

    The final top-k selection runs in a single task. Prefiltering on the hash sends it only about twice ``limit`` rows
    in total, instead of ``limit`` rows from every partition.
    """
    valid_df = labels.filter(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
    valid_df = materialize(
        valid_df.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    )
    class_counts = dict(valid_df.groupBy("label").count().collect())
    id_hash = xxhash64("doc_id")

    def sample_class(label: int) -> DataFrame:
        fraction = (2 * limit + _EXTRA_CANDIDATES) / class_counts.get(label, 1)
        return (
            valid_df.filter(
                (col("label") == label) & (id_hash / 2.0**64 + 0.5 <= fraction)
            )
            .orderBy(id_hash)
            .limit(limit)
        )

    return union_all(map(sample_class, (0, 1)))


def _compute_log_likelihoods(df: DataFrame, models: ClassModels) -> DataFrame:
    """Replace the ``text`` column with its token count and its log-likelihood under each class model."""
    models_bc = df.sparkSession.sparkContext.broadcast(models)

    def score_partition(batches: Batches) -> Iterator[list]:
        for chunk in split_batches_by_text_size(batches, _SCORING_CHUNK_BYTES):
            log_likelihoods, n_tokens = models_bc.value.log_likelihoods(
                chunk["text"].to_pylist()
            )
            yield [*chunk.drop_columns("text").columns, n_tokens, *log_likelihoods.T]

    passthrough_schema = df.drop("text").schema.toDDL()
    return map_arrow_partitions(
        df,
        score_partition,
        f"{passthrough_schema}, n_tokens long, log_ordinary double, log_toxic double",
    )


def _log_likelihood_ratio_per_token() -> Column:
    return (col("log_toxic") - col("log_ordinary")) / (
        col("n_tokens") + _SMOOTHING_TOKENS
    )


def _fit_logistic_calibration(margins: np.ndarray, labels: np.ndarray) -> list[float]:
    """Return the MAP estimate of a logistic regression's slope and intercept, using damped Newton steps.

    The fit allows for label noise, so a label that its text does not support cannot distort the decision threshold.
    """
    features = np.column_stack([margins, np.ones(len(margins))])
    precision = np.diag(_PRIOR_DEVIATION**-2)
    coefs = np.zeros(2)
    p_label_if_toxic = np.abs(labels - _LABEL_NOISE_RATE)
    for _ in range(200):
        predicted = (1 + np.tanh(features @ coefs / 2)) / 2
        posterior = (
            predicted
            * p_label_if_toxic
            / (predicted * p_label_if_toxic + (1 - predicted) * (1 - p_label_if_toxic))
        )
        gradient = features.T @ (posterior - predicted) - precision @ (
            coefs - _PRIOR_MEAN
        )
        coefs += 0.5 * np.linalg.solve(
            features.T * (predicted * (1 - predicted)) @ features + precision, gradient
        )
    return coefs.tolist()
