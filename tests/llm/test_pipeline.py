"""End-to-end tests for the corpus pipeline stages. The email address is synthetic."""

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    SCHEMA,
    documents,
    make_document_rows,
    odd_rows,
    check_passthrough_and_collect,
    reference_token_ids,
    reference_words,
    generate_text,
)
from tests.support import make_df, watching_writes
from tillhouse.llm.queries import WORD_TOKENIZER
from tillhouse.scratch import materialize

ORIGINAL, COPY, NEAR_COPY, PRIVATE, JUNK = range(100, 105)


@pytest.fixture(scope="module")
def stages(as_if_large):
    """Map each stage name to its output rows and the physical plans of all DataFrames it wrote."""
    rng = random.Random(22)
    original = generate_text(rng, 2000)
    scenario_texts = [
        original,
        original,
        f"{original} ka",
        f"{generate_text(rng, 50)} ana@shop.example",
        "buy now " * 50,
    ]
    regular_rows = [
        (200 + n, f"{generate_text(rng, 600)}\nAll rights reserved.", "abc"[n % 3])
        for n in range(60)
    ]
    docs = documents(
        as_if_large, [*odd_rows(), *make_document_rows(scenario_texts), *regular_rows]
    ).drop("twice")
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        written_dfs = []
        with watching_writes(written_dfs.append):
            docs = materialize(stage(as_if_large, docs, ""))
        results[name] = docs.collect(), [
            df._jdf.queryExecution().sparkPlan().toString() for df in written_dfs
        ]
    return results


def count_ids_after_stage(stages, name):
    return Counter(row.doc_id for row in stages[name][0])


def test_removes_low_quality_documents_and_boilerplate(stages):
    assert not count_ids_after_stage(stages, "quality_rules").keys() & {
        1,
        2,
        3,
        8,
        9,
        JUNK,
    }
    assert count_ids_after_stage(stages, "quality_rules").keys() >= {
        None,
        ORIGINAL,
        COPY,
        NEAR_COPY,
        *range(200, 260),
    }
    assert not any("reserved" in row.text for row in stages["quality_rules"][0])


def test_deduplication_keeps_one_document_per_group(stages):
    assert count_ids_after_stage(stages, "quality_rules") - count_ids_after_stage(
        stages, "near_duplicates"
    ) == {7: 1, COPY: 1, NEAR_COPY: 1}


def test_masking_only_changes_documents_with_personal_data(stages):
    [changed] = set(stages["personal_data"][0]) - set(stages["near_duplicates"][0])
    assert changed.doc_id == PRIVATE and changed.text.endswith(" [EMAIL]")
    assert count_ids_after_stage(stages, "personal_data") == count_ids_after_stage(
        stages, "near_duplicates"
    )


def test_packs_every_sampled_occurrence_of_each_document(stages):
    sampled_rows = stages["source_mix"][0]
    pieces = stages["packing"][0]
    assert set(sampled_rows) <= set(stages["personal_data"][0]) and set(
        Counter(sampled_rows).values()
    ) == {1, 2}
    expected = Counter(
        (row.doc_id, token)
        for row in sampled_rows
        for token in reference_token_ids(WORD_TOKENIZER, row.text)
    )
    assert (
        Counter((row.doc_id, token) for row in pieces for token in row.ids) == expected
    )
    assert {row.shard for row in pieces} == {0, 1, 2}


@pytest.mark.parametrize("name", ["quality_rules", "personal_data", "source_mix"])
def test_stage_uses_no_python_udfs_or_cross_joins(stages, name):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(stages[name][1])
    )


def test_n_chars_is_updated_only_for_edited_texts(spark):
    rng = random.Random(23)
    texts_to_edit = [
        f"{generate_text(rng, 30)} 😀 ana@shop.example\nAll rights reserved."
        for _ in range(8)
    ]
    rows = [(*row, len(row[1])) for row in make_document_rows(texts_to_edit)]
    unchanged_rows = [
        (1, generate_text(rng, 30), "b", None),
        (2, generate_text(rng, 30), "b", -1),
    ]
    docs = make_df(spark, [*rows, *unchanged_rows], f"{SCHEMA}, n_chars long")
    for stage in (
        corpus_pipeline.apply_quality_rules,
        corpus_pipeline.mask_personal_data,
    ):
        input_docs = docs
        docs = materialize(stage(spark, docs, ""))
        changed = set(docs.collect()) - set(input_docs.collect())
        assert docs.dtypes == input_docs.dtypes and docs.count() == 10
        assert len(changed) == 8 and all(
            row.n_chars == len(row.text) for row in changed
        )


class TestIsolatedStagesOnEdgeCases:
    """The first stage drops null and empty texts, so only these tests run the later stages on such rows."""

    @pytest.fixture
    def result_of(self, spark):
        return lambda stage: stage(spark, documents(spark, odd_rows()), "")

    def test_quality_rules_drop_documents_below_min_word_count(self, result_of):
        actual = check_passthrough_and_collect(
            result_of(corpus_pipeline.apply_quality_rules)
        )
        assert Counter(actual) == Counter(
            row for row in odd_rows() if len(reference_words(row[1])) >= 10
        )

    def test_deduplicates_blank_texts_and_identical_rows(self, result_of):
        actual = check_passthrough_and_collect(
            result_of(corpus_pipeline.remove_near_duplicates)
        )
        assert Counter(actual) == Counter(
            {row for row in odd_rows() if reference_words(row[1]) or row[0] == 1}
        )

    def test_masking_keeps_every_row(self, result_of):
        assert Counter(
            check_passthrough_and_collect(result_of(corpus_pipeline.mask_personal_data))
        ) == Counter(odd_rows())

    def test_mixing_skips_blank_texts_and_samples_rows_at_most_twice(self, result_of):
        sample_counts = Counter(
            check_passthrough_and_collect(result_of(corpus_pipeline.mix_sources))
        )
        assert sample_counts and sample_counts <= Counter(
            2 * [row for row in odd_rows() if reference_words(row[1])]
        )

    def test_packing_emits_all_tokens_and_end_token_for_every_row(self, result_of):
        pieces = result_of(corpus_pipeline.pack_sequences).collect()
        expected = Counter(
            (n, token)
            for n, text, _ in odd_rows()
            for token in reference_token_ids(WORD_TOKENIZER, text)
        )
        assert (
            Counter((row.doc_id, token) for row in pieces for token in row.ids)
            == expected
        )


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
