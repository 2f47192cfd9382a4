"""Score documents by their likelihood under a language model trained on the corpus."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tillhouse.functions.aggregates import alias_columns, sum_or_zero
from tillhouse.llm.context_mixing import symbol_costs
from tillhouse.llm.corpus import select_id_and_text, most_frequent
from tillhouse.llm.hashed_contexts import (
    END,
    Alphabet,
    ContextModel,
    count_contexts,
    lookup_rare_cells,
    split_tokens,
    token_counts,
    token_stream,
)
from tillhouse.llm.tasks import (
    map_arrow_groups,
    lengths_to_offsets,
    find_indices,
    sum_batch_counts,
    split_batches_by_text_size,
)
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import materialize

SMOOTHING = 0.1

# Broadcast the most frequent tokens (at most 8 MB). Counts for all other tokens are looked up with a join.
COMMON_TOKENS, _COMMON_TOKEN_BYTES = 1 << 18, 32

# Target size of a bundle of documents that look up their rare contexts together, and the estimated per-row overhead.
_BUNDLE_BYTES, _ROW_BYTES = 8 << 20, 64

_SCORED_SCHEMA = (
    "doc_id long, held_out boolean, n_bytes long, n_tokens long, context_bits double, "
    "known long, logs double, bits double, rare array<struct<token:binary,token_bits:float>>"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    *,
    max_slot_bits: int = 19,
    vocabulary_weight: float = 0.2,
    common_tokens: int = COMMON_TOKENS,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, then score every row.

    Tokens are the words, with A-Z lowercased, plus an end token. A null or empty text has only the end token. Duplicate
    rows are all counted. Returns ``doc_id``, ``held_out`` (null is treated as false), ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, and two log10 probabilities: ``base_score`` from smoothed unigram counts,
    and ``score`` from context mixing over the tokens' bytes, which is also reported as ``bits_per_byte``.
    With no training rows, every bit has probability 0.5.

    Context counts are exact. At most ``2 ** max_slot_bits`` contexts and ``common_tokens`` tokens are broadcast and the
    rest are joined, so neither setting affects the results. A word seen only a few times produces no known context, so
    each token's probability is interpolated with its unigram probability, weighted by ``vocabulary_weight``.
    ``context_bits_per_byte`` is the value without this interpolation.
    """
    if not 0 <= vocabulary_weight < 1:
        raise ValueError("vocabulary_weight must be at least 0 and below 1")
    texts_df = select_id_and_text(docs, held_out.eqNullSafe(True).alias("held_out"))
    texts_df = texts_df.withColumn("text", col("text").cast("binary"))
    counts = materialize(token_counts(texts_df))
    count = col("count")
    size = col("uses") * when(col("token") == lit(END), _ROW_BYTES).otherwise(
        length("token") + 1
    )
    totals_df = counts.agg(sum_or_zero(count), count_if(count > 0), sum_or_zero(size))
    train_tokens, vocab_size, n_bytes = totals_df.first()
    byte_counts = sum_batch_counts(
        counts.filter(count > 0).drop("uses"), _count_bytes, (256,)
    )
    alphabet = Alphabet(byte_counts)
    slot_bits = min(int(byte_counts.sum()).bit_length(), max_slot_bits)

    sc = docs.sparkSession.sparkContext
    top_tokens_df = most_frequent(
        counts.filter(length("token") <= _COMMON_TOKEN_BYTES), "uses", common_tokens
    )
    counts_bc = sc.broadcast(
        top_tokens_df.select("token", "count").toArrow().combine_chunks()
    )
    model = count_contexts(
        texts_df.filter("NOT held_out").select("text"), alphabet, slot_bits, counts
    )
    model_bc = sc.broadcast(model)
    unigram_scale = vocabulary_weight / max(train_tokens, 1)
    escape_bits = -math.log2(1 - unigram_scale * train_tokens)

    def score_bundle(bundle: pa.Table, rare_cells: pa.Table) -> Iterator[list]:
        full_model = model_bc.value.completed_by(rare_cells)
        for chunk in split_batches_by_text_size(bundle.to_batches()):
            streams = [token_stream(text.as_py()) for text in chunk["text"]]
            token_bits = _token_bits(
                full_model, [alphabet.spell(stream) for stream in streams]
            )
            sums = _aggregate_common_tokens(
                streams, token_bits, counts_bc.value, unigram_scale, escape_bits
            )
            yield [
                chunk["doc_id"],
                chunk["held_out"],
                [len(stream) for stream in streams],
                *sums,
            ]

    n_bundles = max(n_bytes // _BUNDLE_BYTES, 2 * sc.defaultParallelism)
    bundled_df = texts_df.withColumn(
        "bundle", pmod(xxhash64("doc_id", "text"), lit(n_bundles))
    )
    scored_df = map_arrow_groups(
        bundled_df,
        "bundle",
        score_bundle,
        _SCORED_SCHEMA,
        lookup_rare_cells(bundled_df, alphabet, model_bc, model.shards),
    )
    scored_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))
    n_known, log_counts, bits = (
        col(name) + coalesce(f"rare_{name}", lit(0))
        for name in ("known", "logs", "bits")
    )
    log_total = math.log10(train_tokens + SMOOTHING * (vocab_size + 1))
    return scored_df.join(
        _aggregate_rare_tokens(scored_df, counts, unigram_scale, escape_bits),
        "row",
        "left",
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (bits * -math.log10(2)).alias("score"),
        (bits / col("n_bytes")).alias("bits_per_byte"),
        (col("context_bits") / col("n_bytes")).alias("context_bits_per_byte"),
    )


def _count_bytes(counts: pa.RecordBatch) -> np.ndarray:
    token_bytes = np.frombuffer(
        b"".join(counts["token"].to_numpy(zero_copy_only=False)), np.uint8
    )
    weights = np.repeat(
        counts["count"].to_numpy(), pc.binary_length(counts["token"]).to_numpy()
    )
    return np.bincount(token_bytes, weights, 256).astype(np.int64)


def _token_bits(model: ContextModel, encoded_texts: Sequence[bytes]) -> np.ndarray:
    """Return the context-mixing cost in bits of each token in all texts, including its trailing space."""
    is_token_start = np.roll(np.frombuffer(b"".join(encoded_texts), np.uint8) == 0, 1)
    is_token_start[lengths_to_offsets([len(text) for text in encoded_texts])[:-1]] = (
        True
    )
    return np.add.reduceat(
        np.concatenate(symbol_costs(model, encoded_texts)),
        np.flatnonzero(is_token_start),
    )


def _aggregate_common_tokens(
    streams: Sequence[bytes],
    token_bits: np.ndarray,
    common_counts: pa.Table,
    unigram_scale: float,
    escape_bits: float,
) -> list:
    """Return the columns from ``n_tokens`` on: two sums over all tokens, three over common tokens, and the rare tokens."""
    tokens, doc_indices = split_tokens(streams)
    encoded = tokens.dictionary_encode()
    doc_starts = np.searchsorted(doc_indices, np.arange(len(streams)))
    indices = find_indices(common_counts["token"], encoded.dictionary)[
        encoded.indices.to_numpy()
    ]
    is_rare = indices < 0
    count = np.append(common_counts["count"].to_numpy(), 0)[indices]
    with np.errstate(divide="ignore"):
        bits = -np.logaddexp2(
            np.log2(unigram_scale * count), -escape_bits - token_bits.astype(np.float64)
        )

    common_values = [
        values * ~is_rare for values in (count > 0, np.log10(count + SMOOTHING), bits)
    ]
    sums = [
        np.add.reduceat(values, doc_starts)
        for values in (token_bits.astype(np.float64), *common_values)
    ]
    rare_tokens = pa.StructArray.from_arrays(
        [tokens.filter(is_rare), token_bits[is_rare]], ["token", "token_bits"]
    )
    rare_offsets = pa.array(
        lengths_to_offsets(np.add.reduceat(is_rare, doc_starts)), pa.int32()
    )
    return [
        np.bincount(doc_indices),
        *sums,
        pa.ListArray.from_arrays(rare_offsets, rare_tokens),
    ]


def _aggregate_rare_tokens(
    scored_df: DataFrame, counts: DataFrame, unigram_scale: float, escape_bits: float
) -> DataFrame:
    """Compute the three sums from :func:`_aggregate_common_tokens` per ``row`` for tokens that were not broadcast.

    Most are rare, but a long token, such as an address in a footer, can appear in many documents and skew the join.
    """
    count = col("count")
    fallback_bits = col("token_bits").cast("double") + escape_bits
    bits = when(
        unigram_scale * count > 0,
        -log2(unigram_scale * count + F.pow(2.0, -fallback_bits)),
    ).otherwise(fallback_bits)
    log_counts = log10(count + SMOOTHING)
    sums = {
        "rare_known": count_if(count > 0),
        "rare_logs": F.sum(log_counts),
        "rare_bits": F.sum(bits),
    }
    joined_df = skew_join(
        scored_df.select("row", inline("rare")),
        counts.drop("uses"),
        ["token"],
        scatter_by=["row"],
    )
    return joined_df.groupBy("row").agg(*alias_columns(sums))
