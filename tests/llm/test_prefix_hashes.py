"""Tests for prefix hashes, checked against direct string comparison."""

from collections import Counter
from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, odd_rows, check_passthrough_and_collect
from tests.support import make_df
from tillhouse.llm.prefix_hashes import (
    BASES,
    PRIMES,
    PrefixHashes,
    extend_matches,
    fingerprint_spans,
    fingerprint_texts,
)

TEXTS = st.text("aaab\x00\U0010ffff", max_size=30)
POSITIONS = st.integers(0, 12)


def reference_polynomial_hash(text):
    def compute_hash(base, prime):
        acc = 0
        for char in reversed(text or ""):
            acc = (acc * base + ord(char) + 1) % prime
        return f"{acc:08x}"

    return "".join(map(compute_hash, BASES, PRIMES))


@settings(database=None, deadline=None, max_examples=400)
@given(TEXTS, POSITIONS, TEXTS, POSITIONS, st.integers(1, 4))
def test_spans_and_extensions_match_string_comparison(
    text, start, other, other_start, length
):
    hashes = PrefixHashes(text)
    other_hashes = PrefixHashes(other)
    prefix_length = len(commonprefix([text[start:], other[other_start:]]))
    assert hashes.extension(start, other_hashes, other_start) == prefix_length
    assert hashes.span_equals(start, other_hashes, other_start, length) == (
        prefix_length >= length
    )
    assert hashes.backward_extension(len(text), other_hashes, len(other)) == len(
        commonprefix([text[::-1], other[::-1]])
    )


def test_finds_first_mismatch_in_long_text():
    text = "\U0010ffff" * 300_000
    assert (
        PrefixHashes(text).extension(
            7, PrefixHashes("shifted" + text[:250_000] + "!"), 7
        )
        == 250_000
    )


def test_hashes_full_text_of_edge_case_rows(spark):
    result_df = fingerprint_texts(documents(spark, odd_rows()))
    assert Counter(check_passthrough_and_collect(result_df.drop("hashes"))) == Counter(
        odd_rows()
    )
    assert all(
        row.hashes.fingerprint == reference_polynomial_hash(row.text)
        for row in result_df.select("text", "hashes").collect()
    )


def test_similarity_is_fraction_of_longer_text_in_common_prefix_and_suffix(spark):
    expected = {
        ("abcdefgh", "abcXefgh"): (3, 4, 7 / 8),
        ("aaaa", "aa"): (2, 0, 0.5),
        ("same", "same"): (4, 0, 1.0),
        ("\x00", ""): (0, 0, 0.0),
        (None, ""): (0, 0, 1.0),
    }
    pairs_df = make_df(spark, expected, "text string, other string")
    for text, other, hashes in fingerprint_texts(pairs_df, "other").collect():
        assert hashes.others == [
            (reference_polynomial_hash(other), *expected[text, other])
        ]


def test_span_fingerprint_matches_substring_hash(spark):
    text = "to be 😀 not to be"
    spans = [[0, 5], [12, 17], [3, 99], [9, 2], [None, 7]]
    df = make_df(
        spark, [(text, spans), (None, None)], "text string, spans array<array<int>>"
    )
    actual = [row.span_fingerprints for row in fingerprint_spans(df, "spans").collect()]
    assert actual == [
        [reference_polynomial_hash(text[start:end]) for start, end in spans],
        [],
    ]


def test_extends_matches_from_arbitrary_anchors(spark):
    rows = [
        (
            "to be or not to be",
            "not to be!",
            [[9, 0], [0, 4], [0, 0], [99, 0], [-1, 0], [None, 1]],
        ),
        (None,) * 3,
    ]
    pairs_df = make_df(
        spark, rows, "text string, other string, anchors array<array<int>>"
    )
    assert [
        row.extensions for row in extend_matches(pairs_df, "other", "anchors").collect()
    ] == [[9, 5, 0, 0, 0, 0], []]


def test_empty_input(spark):
    assert fingerprint_texts(documents(spark, [])).collect() == []
