"""Test language model scoring against exact counts, probability invariants and held-out text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    documents,
    lower_ascii,
    make_document_rows,
    odd_rows,
    reference_words,
    generate_text,
)
from tests.support import (
    assert_data_equal,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tillhouse.llm import context_mixing, hashed_contexts
from tillhouse.llm.context_mixing import symbol_costs
from tillhouse.llm.hashed_contexts import Alphabet, count_contexts, token_stream
from tillhouse.llm.scoring import score_documents

HOLDOUT_START_ID = 180
MODEL_COLUMNS = ["score", "bits_per_byte", "context_bits_per_byte"]

TRAINING_TEXT = generate_text(random.Random(4), 20_000).encode()
ALPHABET = Alphabet(np.bincount(list(TRAINING_TEXT), minlength=256))


def encode_text(text):
    return ALPHABET.spell(token_stream(text.encode()))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=1000))
    return [
        *odd_rows(),
        *make_document_rows(generate_text(rng, 200) for _ in range(100)),
        (999, noise, "a"),
    ]


def score_rows(spark, rows, **options):
    return score_documents(
        documents(spark, rows), col("doc_id") >= HOLDOUT_START_ID, **options
    ).toArrow()


@pytest.fixture(scope="module")
def scores(spark, corpus):
    return score_rows(spark, corpus)


@pytest.fixture(scope="module")
def model(spark):
    return count_contexts(
        make_df(spark, [(TRAINING_TEXT,)], "text binary"), ALPHABET, slot_bits=16
    )


def test_base_scores_match_exact_training_counts(spark, corpus, scores):
    docs = [
        (doc_id, [*reference_words(lower_ascii(text)), None])
        for doc_id, text, _ in corpus
    ]
    counts = Counter(
        token
        for doc_id, tokens in docs
        if (doc_id or 0) < HOLDOUT_START_ID
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            (doc_id or 0) >= HOLDOUT_START_ID,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in docs
    ]
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double"
    assert_data_equal(
        scores.drop_columns(MODEL_COLUMNS), make_df(spark, expected, schema)
    )


def test_bits_per_byte_is_low_for_held_out_prose_and_high_for_noise(scores):
    for column in ("bits_per_byte", "context_bits_per_byte"):
        bits = dict(collect_sorted_rows(scores, "doc_id", column))
        assert all(bits[doc_id] < 1.8 for doc_id in range(HOLDOUT_START_ID, 200))
        assert bits[999] > 5
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scores, "score")
    )


def test_scores_are_independent_of_partitioning_and_broadcast_tokens(
    as_if_large, corpus, scores
):
    rescored = score_rows(as_if_large, reversed(corpus), common_tokens=20)
    assert_data_equal(
        rescored.drop_columns(MODEL_COLUMNS), scores.drop_columns(MODEL_COLUMNS)
    )
    assert sorted(rescored["score"].to_pylist()) == pytest.approx(
        sorted(scores["score"].to_pylist()), rel=1e-5
    )


def test_contexts_that_overflow_broadcast_table_are_still_used(spark):
    rng = random.Random(7)
    texts = [
        " ".join("".join(rng.choices("abcdefghijkl", k=12)) for _ in range(500))
        for _ in range(30)
    ]
    rows = make_document_rows(texts * 4, start=0)
    overflowed, baseline = (
        score_rows(spark, rows, max_slot_bits=bits).sort_by("doc_id")
        for bits in (16, 19)
    )
    for column in MODEL_COLUMNS:
        assert overflowed[column].to_pylist() == pytest.approx(
            baseline[column].to_pylist(), rel=1e-5
        )
    assert max(overflowed["context_bits_per_byte"].to_pylist()) < 1


@pytest.mark.parametrize("size", [0, 1, 5, 3000])
def test_cell_index_looks_up_cells_by_hash(size):
    hashes = np.random.default_rng(size).integers(1, 1 << 64, 2 * size + 50, np.uint64)
    hashes[0] = 0
    index = hashed_contexts.CellIndex(hashes[:size], np.arange(size, dtype=np.uint32))
    matched_indices, cells = index.find(hashes)
    assert matched_indices.tolist() == cells.tolist() == list(range(size))


def test_extracts_all_observations_and_deduplicates_repeated_texts():
    streams = [
        token_stream(text)
        for text in (TRAINING_TEXT, b"", b"x" * 40, "Größe  7".encode())
    ]
    padded = [
        bytes(hashed_contexts.MAX_CONTEXT_LENGTH) + ALPHABET.spell(stream + b" ")
        for stream in streams
    ]
    ngrams = np.concatenate(
        [hashed_contexts._pack_ngrams(np.frombuffer(text, np.uint8)) for text in padded]
    )
    expected = np.concatenate(hashed_contexts._observation_keys(ngrams))
    single, repeated = (
        np.concatenate(
            list(hashed_contexts.extract_observations(streams * n, ALPHABET))
        )
        for n in (1, 5)
    )
    assert set(single.tolist()) == set(expected.tolist())
    assert len(repeated) == len(single) < len(expected) / 4


def test_frequent_token_too_long_to_broadcast_is_salted(as_if_large):
    docs_df = documents(
        as_if_large,
        make_document_rows(f"{'=' * 80} " * 20 + f"own{i}" for i in range(50)),
    )
    scores_df = score_documents(docs_df, lit(False))
    assert re.search(
        r"Exchange hashpartitioning\(_salt#\w+, token#", get_physical_plan(scores_df)
    )
    assert set(
        collect_sorted_rows(scores_df, "n_tokens", "n_known", "train_tokens")
    ) == {(22, 22, 22 * 50)}


def test_word_too_rare_for_context_model_is_scored_from_exact_counts(spark):
    word = "thequickbrownfoxjumps"
    scores = score_rows(spark, [(1, word, "a"), (500, word, "a")]).to_pylist()[0]
    assert scores["context_bits_per_byte"] > 4
    assert 10 ** scores["score"] == pytest.approx(0.2 / 2 * (0.2 / 2 + 0.8 / 16))


def test_alphabet_encoding_is_prefix_free():
    codes = [
        ALPHABET.spell(bytes([byte])) for byte in set(token_stream(bytes(range(256))))
    ]
    assert (
        sum(other.startswith(code) for code in codes for other in codes)
        == len(codes)
        == 226
    )
    assert len(ALPHABET.spell(TRAINING_TEXT)) < 1.3 * len(TRAINING_TEXT)


@pytest.mark.parametrize("length", [0, 3, 64, 701])
def test_next_symbol_probabilities_sum_to_one(model, length):
    prefix = encode_text(generate_text(random.Random(5), 200))[:length]
    costs = symbol_costs(model, [prefix + bytes([symbol]) for symbol in range(16)])
    assert sum(2 ** -float(bits[-1]) for bits in costs) == pytest.approx(1, abs=1e-5)


def test_chunking_long_text_preserves_symbol_costs(model, monkeypatch):
    texts = [encode_text(generate_text(random.Random(6), 4000).replace("t ", "t" * 20))]
    expected = symbol_costs(model, texts)
    monkeypatch.setattr(context_mixing, "_MATRIX_BYTES", 1024)
    assert np.array_equal(symbol_costs(model, texts), expected)


@pytest.mark.parametrize("rate", ["_MIXER_RATE", "_MAP_RATE"])
def test_each_stage_adapts_online_to_out_of_distribution_text(model, monkeypatch, rate):
    texts = [
        encode_text(
            generate_text(random.Random(6), 3000).replace("a", "o").replace("r", "l")
        )
    ]
    adaptive_cost = np.sum(symbol_costs(model, texts))
    monkeypatch.setattr(context_mixing, rate, 0)
    assert adaptive_cost < np.sum(symbol_costs(model, texts))


def test_probabilities_are_uniform_without_training_rows(spark):
    num_symbols = len(Alphabet(np.zeros(256)).spell(b"two words \n"))
    scores = score_rows(spark, [(500, "two words", "a")])
    assert collect_sorted_rows(scores, "n_known", "train_tokens", "bits_per_byte") == [
        (0, 0, pytest.approx(4 * num_symbols / 11))
    ]


def test_empty_input_returns_no_rows(spark):
    assert score_rows(spark, []).num_rows == 0
