"""Test toxicity scores against held-out labels. The insults are synthetic words invented for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.support import (
    documents,
    make_document_rows,
    odd_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df
from tillhouse.llm.kneser_ney import START
from tillhouse.llm.toxicity import ToxicityModel, sample_labels

INSULTS = ["grub{}", "Grub{}!", "snarfle", "pale moon"]
TRAINED, TESTED = 1200, 300


def generate_labelled_text(rng, is_toxic):
    """Generate text, adding insults if toxic. Both words of the toxic phrase appear separately in every text."""
    words = [*generate_text(rng, rng.randint(20, 100)).split(), "pale ka", "lo moon"]
    words += [
        insult.format(generate_text(rng, 1))
        for insult in rng.choices(INSULTS, k=2 * is_toxic)
    ]
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, rows):
    return add_conflicting_columns(make_df(spark, rows, "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(16)
    return make_document_rows(
        (generate_labelled_text(rng, i % 8 == 0) for i in range(TRAINED + TESTED)),
        start=1000,
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    train_labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _, _ in corpus[:TRAINED]]
    edge_case_labels = [
        (1, 0),
        (2, 1),
        (7, 0),
        (7, 1),
        (None, 1),
        (9, None),
        (8, 5),
        (-5, 1),
    ]
    return ToxicityModel.fit(
        documents(spark, [*corpus, *odd_rows()]),
        make_labels_df(spark, train_labels + edge_case_labels),
    )


def test_classifies_held_out_documents(spark, corpus, model):
    scored = model.score(documents(spark, corpus[TRAINED:])).collect()
    assert sum(row.predicted != (row.doc_id % 8 == 0) for row in scored) <= 2


def test_flags_toxic_phrase_and_unseen_word_forms_but_not_reordered_phrase(
    spark, model
):
    texts = [
        "ka pale moon lo pale moon",
        "ka moon pale lo moon pale",
        "ka grubbish lo grubling",
    ]
    assert [
        row.predicted
        for row in model.score(documents(spark, make_document_rows(texts))).collect()
    ] == [1, 0, 1]


@pytest.mark.parametrize("context", ["", "ka", "lo pale", "grub", "unheard of"])
def test_both_models_return_valid_probability_distributions(model, context):
    models = model.models
    tokens = models.index.tokenize([context])[0][:-1]
    next_token_probs = [
        models.probabilities(np.append(tokens, token))[-1]
        for token in set(range(models.index.size)) - {START}
    ]
    assert np.min(next_token_probs) > 0
    assert np.sum(next_token_probs, axis=0) == pytest.approx([1, 1])


def test_edge_case_rows_are_scored_from_text_only(spark, model):
    scored = model.score(documents(spark, odd_rows())).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _, _ in odd_rows()]
    assert all(0 <= row.score < 0.7 and row.predicted == 0 for row in scored)
    assert len({row.score for row in scored if row.n_tokens == 1}) == 1


@pytest.mark.parametrize("limit", [1, 50, 3000])
def test_sample_selects_lowest_hashes_per_class(spark, limit):
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(20_000)]
    )
    ranked = labels_df.select("doc_id", "toxic").orderBy(xxhash64("doc_id")).collect()
    expected = [
        row
        for label in (0, 1)
        for row in [row for row in ranked if row.toxic == label][:limit]
    ]
    assert sorted(sample_labels(labels_df, limit).collect()) == sorted(expected)


def test_untrained_model_predicts_non_toxic_and_handles_empty_input(spark):
    untrained = ToxicityModel.fit(documents(spark, []), make_labels_df(spark, []))
    assert {
        row.predicted for row in untrained.score(documents(spark, odd_rows())).collect()
    } == {0}
    assert untrained.score(documents(spark, [])).isEmpty()
