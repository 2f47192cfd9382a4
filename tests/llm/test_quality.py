"""Tests for the quality rules, checked against a pure-Python reference implementation."""

import random
from collections import Counter

from tests.llm.support import (
    documents,
    make_document_rows,
    odd_rows,
    check_passthrough_and_collect,
    reference_words,
    generate_text,
)
from tillhouse.llm.quality import QualityRules


def reference_metrics(text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 10 or 100 * num_repeated_words > 20 * len(words),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(9)
    fragments = ["a ", "a ", "b ", "ab ", "\n", "\n", "\r\n", "#|", "😀", "\xa0"]
    rows = [
        *odd_rows(),
        *make_document_rows(
            "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)
        ),
    ]
    verdicts = QualityRules().judge(documents(spark, rows)).collect()
    assert Counter(row[:7] for row in verdicts) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text, _ in rows
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_removes_boilerplate_only_from_hosts_where_it_is_frequent(any_size):
    rng = random.Random(10)
    bodies = [generate_text(rng, 30) for _ in range(12)]
    footers = [
        f"Page {n} of  our SHOP" if n % 2 else f" page {n * 100} of our shop\r"
        for n in range(12)
    ]
    hosts = [None] * 6 + ["a"] * 5 + ["b"]
    rows = [
        (n, f"{footers[n]}\n{bodies[n]}\n\n ", host) for n, host in enumerate(hosts)
    ]
    cleaned = {
        n: text
        for n, text, _ in check_passthrough_and_collect(
            QualityRules().clean(documents(any_size, rows))
        )
    }
    assert cleaned == {
        n: text.partition("\n")[2] if host is None else text for n, text, host in rows
    }


def test_drops_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    rng = random.Random(11)
    boilerplate = generate_text(rng, 80)
    duplicate_text = generate_text(rng, 30)
    body_word_counts = [9, 19, 20, 40, 40, 40]
    rows = make_document_rows(
        [
            *[
                f"{generate_text(rng, count)}\n{boilerplate}"
                for count in body_word_counts
            ],
            *[duplicate_text] * 20,
        ]
    )
    verdicts = sorted(
        QualityRules()
        .judge(documents(spark, rows))
        .select("doc_id", "kept", "removed_words")
        .collect()
    )
    assert [row[1:] for row in verdicts] == [(False, 80)] * 2 + [(True, 80)] * 4 + [
        (True, 0)
    ] * 20


def test_boilerplate_must_exceed_max_line_share_of_its_host(spark):
    rng = random.Random(12)
    rows = make_document_rows(
        generate_text(rng, 30) + "\nshared" * (n < 10) + "\ncommon" * (n < 11)
        for n in range(100)
    )
    verdicts_df = (
        QualityRules(max_line_share=0.1)
        .judge(documents(spark, rows))
        .filter("doc_id = 100")
    )
    assert verdicts_df.first().removed_lines == [2]


def test_removes_boilerplate_from_large_host(spark):
    rng = random.Random(13)
    boilerplate = f"\n{generate_text(rng, 60)}\nAll rights reserved.\nYes."
    rows = make_document_rows(
        (
            generate_text(rng, 5 if n < 10 else 40) + boilerplate * (n < 50)
            for n in range(20_000)
        ),
        start=0,
    )
    verdicts = (
        QualityRules()
        .judge(documents(spark, rows))
        .filter("removed_words > 0")
        .collect()
    )
    assert {row.doc_id: (row.removed_lines, row.kept) for row in verdicts} == {
        n: ([1, 2], n >= 10) for n in range(50)
    }


def test_keeps_content_of_one_near_duplicate_and_removes_its_footer(any_size):
    rng = random.Random(14)
    paragraphs = [generate_text(rng, 150) for _ in range(6)]
    footer = "\nAll rights reserved."
    near_duplicates = [
        "\n".join(
            line + f" {'x' * (n + 1)}" * (index == n % 6)
            for index, line in enumerate(paragraphs)
        )
        for n in range(30)
    ]
    unique_texts = [generate_text(rng, 30) for _ in range(40)]
    rows = make_document_rows(
        text + footer for text in [*near_duplicates, *unique_texts]
    )
    cleaned = {
        text
        for _, text, _ in check_passthrough_and_collect(
            QualityRules().clean(documents(any_size, rows))
        )
    }
    [retained_text] = cleaned - set(unique_texts)
    assert retained_text in near_duplicates and cleaned > set(unique_texts)


def test_keeps_valid_edge_case_rows_including_duplicates(spark):
    expected = [row for row in odd_rows() if not reference_metrics(row[1])[-1]]
    assert Counter(
        check_passthrough_and_collect(
            QualityRules().clean(documents(spark, odd_rows()))
        )
    ) == Counter(expected)


def test_empty_input(spark):
    assert QualityRules().judge(documents(spark, [])).isEmpty()
