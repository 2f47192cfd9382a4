"""Tests for the corpus queries, run with default settings on the labeled sample documents."""

import pandas as pd
import pytest

from tests.support import data_dir
from tillhouse.llm import queries


@pytest.fixture(scope="module")
def docs():
    documents_pdf, labels_pdf = (
        pd.read_parquet(f"{data_dir('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return documents_pdf.merge(labels_pdf, how="left").drop(columns="source")


@pytest.fixture
def result_of(spark, docs):
    def run_query(query):
        result_pdf = query(spark, data_dir("sf0.01")).toArrow().to_pandas()
        assert set(result_pdf.doc_id) == set(docs.doc_id)
        return result_pdf.merge(docs, on="doc_id")

    return run_query


def test_mix_samples_one_and_a_half_times_the_corpus_word_count(result_of):
    mix_pdf = result_of(queries.curriculum_mix)
    assert mix_pdf.taken.sum() == pytest.approx(1.5 * mix_pdf["size"].sum(), rel=0.02)


def test_held_out_bits_per_byte_is_slightly_above_training(result_of):
    bits_per_byte = (
        result_of(queries.language_model_scores)
        .query("quality == 1")
        .groupby("held_out")
        .bits_per_byte.mean()
    )
    assert bits_per_byte[False] < bits_per_byte[True] < 2.5


def test_documents_without_identifiers_have_no_masked_spans(result_of):
    spans_pdf = result_of(queries.personal_data_spans)
    assert ((spans_pdf.n_email > 0) == spans_pdf.text.str.contains("@")).all()
    assert (
        (spans_pdf.spans == "")
        == (
            spans_pdf.n_email + spans_pdf.n_ip + spans_pdf.n_card + spans_pdf.n_phone
            == 0
        )
    ).all()
    assert spans_pdf.spans.str.contains("term").any()


def test_boilerplate_removal_keeps_almost_all_high_quality_documents(result_of):
    high_quality_pdf = result_of(queries.quality_verdicts).query(
        "quality == 1 and not base_failed"
    )
    assert high_quality_pdf.removed_words.any() and high_quality_pdf.kept.mean() > 0.99


def test_groups_exact_duplicates_and_separates_most_distinct_texts(result_of):
    groups_pdf = result_of(queries.near_duplicate_groups)
    assert (groups_pdf.groupby("text").component_id.nunique() == 1).all()
    assert 0.9 * groups_pdf.text.nunique() < groups_pdf.component_id.nunique()


def test_toxicity_predictions_match_held_out_labels(result_of):
    held_out_pdf = (
        result_of(queries.toxicity_scores).query("held_out").dropna(subset="toxic")
    )
    positive_rates = held_out_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.8


def test_packed_sequences_are_nearly_full(result_of):
    pieces_pdf = result_of(queries.packed_pieces)
    assert pieces_pdf.length.sum() > 0.98 * 2048 * pieces_pdf.sequence_id.nunique()


def test_stored_token_offsets_are_contiguous(result_of):
    stored_pdf = result_of(queries.stored_tokens).sort_values("doc_id")
    assert (
        stored_pdf.start == stored_pdf.n_tokens.cumsum() - stored_pdf.n_tokens
    ).all()
