"""A pair of interpolated Kneser-Ney language models, one for each class of a labelled corpus.

An n-gram gets per-class counts only if its document frequencies show that it is discriminative. All other n-grams,
including all rare ones, use counts pooled across both classes, which keeps sampling noise out of the likelihood
ratio. Counts of pruned n-grams are added to the next lower order (Siivola, Hirsimäki and Virpioja, 2007).

Each word is tokenized into its first four characters and the remainder, so that inflected forms share statistics.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    log,
)

from tillhouse.llm.tasks import (
    Batches,
    map_arrow_partitions,
    split_batches_by_text_size,
)

UNKNOWN, START, END = range(3)
DISCOUNT = 0.75

# An n-gram is discriminative if its document frequencies reach both this G-statistic and this ratio of class rates.
_MIN_G_STATISTIC, _MIN_RATE_RATIO = 12.0, 4.0
_MIN_SHARED_DOCUMENTS = 20

_COUNT_BATCH_BYTES = 2 << 20
_TOKEN = re.compile(r"\b\w{1,4}|\w+")
_COUNT_COLUMNS = ("uses_0", "uses_1", "docs_0", "docs_1")


@dataclass
class NgramIndex:
    """Maps a model's tokens and n-grams to IDs. An n-gram's code combines its prefix ID and its last token."""

    vocabulary: dict[str, int]
    codes: list[np.ndarray] = field(default_factory=list)

    @property
    def size(self) -> int:
        return len(self.vocabulary) + END + 1

    def tokenize(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs, with each text wrapped in start and end tokens, and each token's text index."""
        encoded = [
            [START, *map(self.vocabulary.get, _tokenize(text), repeat(UNKNOWN)), END]
            for text in texts
        ]
        text_indices = np.repeat(
            np.arange(len(encoded)), [len(tokens) for tokens in encoded]
        )
        return (
            np.fromiter(chain.from_iterable(encoded), np.int64, len(text_indices)),
            text_indices,
        )

    def walk(self, tokens: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each order, the ID of the n-gram ending at each token, or -1 if it is not in the model."""
        ngram_ids = tokens
        yield ngram_ids
        for known_codes in self.codes:
            ngram_ids = (
                pc.index_in(self.extend(ngram_ids, tokens), pa.array(known_codes))
                .fill_null(-1)
                .to_numpy()
            )
            yield ngram_ids

    def extend(self, ngram_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the codes of the next-order n-grams, or -1 where the prefix or suffix is not indexed."""
        prefixes = np.roll(ngram_ids, 1).astype(np.int64)
        return np.where(
            (prefixes >= 0) & (ngram_ids >= 0) & (tokens != START),
            prefixes * self.size + tokens,
            -1,
        )


@dataclass(frozen=True)
class ClassModels:
    """Discounted n-gram probabilities and context backoff weights for each order and class."""

    index: NgramIndex
    discounted: list[np.ndarray]
    backoff: list[np.ndarray]

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's probability given the preceding tokens, with shape (tokens, classes)."""
        probability = 1 / (self.index.size - 1)
        context_ids = 0
        for ngram_ids, discounted, backoff in zip(
            self.index.walk(tokens), self.discounted, self.backoff, strict=True
        ):
            probability = (
                discounted.take(ngram_ids, axis=0)
                + backoff.take(context_ids, axis=0) * probability
            )
            context_ids = np.roll(ngram_ids, 1)
        probability[tokens == START] = 1
        return probability

    def log_likelihoods(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return natural-log likelihoods with shape (texts, classes), and each text's token count including ``END``."""
        tokens, text_indices = self.index.tokenize(texts)
        starts = np.flatnonzero(tokens == START)
        return (
            np.add.reduceat(np.log(self.probabilities(tokens)), starts),
            np.bincount(text_indices) - 1,
        )


def fit_class_models(examples: DataFrame, order: int, max_ngrams: int) -> ClassModels:
    """Fit both models on materialised ``examples`` (``text`` and a ``label`` of 0 or 1), with one pass per order.

    At most ``max_ngrams`` n-grams per order are collected: discriminative ones first, then by document frequency.
    """
    num_docs, num_positive = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    is_discriminative = _is_discriminative((num_positive + 0.5) / (num_docs + 1))
    index = NgramIndex(_build_vocabulary(examples, max_ngrams))
    levels = []
    for length in range(1, order + 1):
        counts_df = _count_ngrams(examples, index, length)
        counts_df = counts_df.withColumn(
            "telling", is_discriminative & (col("code") % index.size != UNKNOWN)
        )
        if length > 1:
            doc_frequency = col("docs_0") + col("docs_1")
            counts_df = counts_df.filter(
                col("telling") | (doc_frequency >= _MIN_SHARED_DOCUMENTS)
            )
            counts_df = counts_df.orderBy(
                desc("telling"), doc_frequency.desc(), "code"
            ).limit(max_ngrams)
        ngrams = counts_df.toArrow().sort_by("code")
        codes = ngrams["code"].to_numpy() if length > 1 else np.arange(index.size)
        level = _Level(codes, np.zeros((len(codes), 2)), np.zeros(len(codes), bool))
        positions = np.searchsorted(codes, ngrams["code"].to_numpy())
        level.uses[positions] = np.column_stack(
            [ngrams["uses_0"].to_numpy(), ngrams["uses_1"].to_numpy()]
        )
        level.telling[positions] = ngrams["telling"].to_numpy()
        levels.append(level)
        index.codes = [level.codes for level in levels[1:]]
    return _build_smoothed_models(index, levels)


@dataclass(frozen=True)
class _Level:
    """Per-class counts and discriminative flags for the n-grams of one order, sorted by code."""

    codes: np.ndarray
    uses: np.ndarray
    telling: np.ndarray


def _tokenize(text: str) -> list[str]:
    return _TOKEN.findall(text.lower())


def _build_vocabulary(examples: DataFrame, max_size: int) -> dict[str, int]:
    """Assign IDs to the top tokens by document frequency, excluding those in one document or over 64 characters."""

    def count_partition(batches: Batches) -> Iterator[list]:
        for chunk in split_batches_by_text_size(batches):
            counts = Counter(
                chain.from_iterable(
                    set(_tokenize(text)) for text in chunk["text"].to_pylist()
                )
            )
            yield [list(counts), list(counts.values())]

    partial_df = map_arrow_partitions(
        examples, count_partition, "token string, docs long"
    )
    counts_df = partial_df.groupBy("token").agg(F.sum("docs").alias("docs"))
    vocab_df = (
        counts_df.filter("docs > 1 AND length(token) <= 64")
        .orderBy(desc("docs"), "token")
        .limit(max_size)
    )
    return {
        token: token_id
        for token_id, token in enumerate(
            sorted(vocab_df.toArrow()["token"].to_pylist()), END + 1
        )
    }


def _count_ngrams(examples: DataFrame, index: NgramIndex, length: int) -> DataFrame:
    """Count occurrences and documents per class for each candidate n-gram ``code`` of the index's next order."""
    broadcast_index = examples.sparkSession.sparkContext.broadcast(index)

    def count_partition(batches: Batches) -> Iterator[list]:
        local_index = broadcast_index.value
        for chunk in split_batches_by_text_size(batches, _COUNT_BATCH_BYTES):
            tokens, text_indices = local_index.tokenize(chunk["text"].to_pylist())
            codes = (
                local_index.extend([*local_index.walk(tokens)][-1], tokens)
                if length > 1
                else tokens
            )
            ngram_doc_keys, counts = np.unique(
                (codes * len(chunk) + text_indices)[codes >= 0], return_counts=True
            )
            distinct_codes, code_indices = np.unique(
                ngram_doc_keys // len(chunk), return_inverse=True
            )
            labels = chunk["label"].to_numpy()[ngram_doc_keys % len(chunk)]
            sums = [
                np.bincount(code_indices, weight * (labels == label))
                for weight in (counts, 1)
                for label in (0, 1)
            ]
            yield [distinct_codes, *[column.astype(np.int64) for column in sums]]

    partial_df = map_arrow_partitions(
        examples,
        count_partition,
        ", ".join(f"{name} long" for name in ("code", *_COUNT_COLUMNS)),
    )
    return partial_df.groupBy("code").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _is_discriminative(positive_prior: float) -> Column:
    docs_0, docs_1 = col("docs_0"), col("docs_1")
    rates = (
        docs_0 / (docs_0 + docs_1) / (1 - positive_prior),
        docs_1 / (docs_0 + docs_1) / positive_prior,
    )
    log_rates = [coalesce(log(rate), lit(0.0)) for rate in rates]
    g_statistic = 2 * (docs_0 * log_rates[0] + docs_1 * log_rates[1])
    return (g_statistic >= _MIN_G_STATISTIC) & (
        greatest(*rates) >= _MIN_RATE_RATIO * least(*rates)
    )


def _build_smoothed_models(index: NgramIndex, levels: list[_Level]) -> ClassModels:
    """Convert counts to probabilities. Each table ends in a sentinel row for ID -1: probability 0, backoff weight 1."""
    class_sizes = np.maximum(levels[0].uses.sum(axis=0), 1)
    discounted, backoff = [], []
    for order, (level, counts) in enumerate(
        zip(levels, _continuation_counts(index, levels), strict=True)
    ):
        counts = np.where(
            level.telling[:, None],
            counts * class_sizes.sum() / class_sizes,
            counts.sum(axis=1)[:, None],
        )
        # Discount the same mass per n-gram in both classes, otherwise unseen words would favour one class.
        counts = np.maximum(counts, DISCOUNT)
        context_ids = level.codes // index.size
        context_counts = (
            levels[order - 1].uses if order else level.uses.sum(axis=0, keepdims=True)
        )
        pruned = (
            context_counts - _sums(context_ids, level.uses, len(context_counts))
        ).sum(axis=1, keepdims=True)
        totals = np.maximum(_sums(context_ids, counts, len(context_counts)) + pruned, 1)
        probabilities = (counts - DISCOUNT) / totals[context_ids]
        discounted.append(np.vstack([probabilities, [0, 0]]))
        backoff.append(
            np.vstack(
                [1 - _sums(context_ids, probabilities, len(context_counts)), [1, 1]]
            )
        )
    return ClassModels(index, discounted, backoff)


def _continuation_counts(index: NgramIndex, levels: list[_Level]) -> list[np.ndarray]:
    """Compute continuation counts: all occurrences within the same higher-order n-gram of the model count once."""
    counts = [level.uses.copy() for level in levels]
    suffixes = np.zeros(index.size, np.int64)
    counts[0][START] = 0
    for lower, lower_counts, level in zip(levels, counts, levels[1:], strict=False):
        prefixes, last_tokens = np.divmod(level.codes, index.size)
        suffixes = np.searchsorted(
            lower.codes, suffixes[prefixes] * index.size + last_tokens
        )
        lower_counts -= _sums(suffixes, np.maximum(level.uses - 1, 0), len(lower.codes))
    return counts


def _sums(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T]
    )
