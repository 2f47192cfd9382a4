"""Tests for detecting and masking personal data (PII). All addresses, numbers and names are synthetic."""

import hashlib
import random
import re
from collections import Counter

from tests.llm.support import (
    documents,
    make_document_rows,
    odd_rows,
    check_passthrough_and_collect,
    generate_text,
)
from tillhouse.llm.sanitising import Sanitiser

CARD = "4111 1111 1111 1111"
COMMON_TEXT = "write to or call the clinic in town and ask for them at home"


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_IDENTIFIER_TYPES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_IDENTIFIER_TYPES.items()
        for match in re.finditer(
            pattern, text if re.search("[@0-9]", text or "") else ""
        )
        if is_valid(match[0])
    ]


def sanitise_texts(spark, texts, **settings):
    """Sanitise ``texts`` in a corpus padded with common-word documents and return their masked versions."""
    rows = make_document_rows([*texts, *[COMMON_TEXT] * 100])
    text_by_id = dict(
        row[:2]
        for row in check_passthrough_and_collect(
            Sanitiser(**settings).sanitise(documents(spark, rows))
        )
    )
    return [text_by_id[doc_id] for doc_id, _, _ in rows[: len(texts)]]


def test_detected_identifiers_match_reference_patterns(spark):
    rng = random.Random(7)
    fragments = [
        CARD,
        "4222222222222",
        "a@b.example",
        "@",
        "_",
        "x",
        ".",
        "-",
        " ",
        " ",
        "😀",
        "\n",
        "+1 (999) 555-0100",
    ]
    fragments += ["+", "7", "192.0.2.1", "256", "0000000000001.2.3.4"]
    rows = [
        *odd_rows(),
        *make_document_rows(
            "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)
        ),
    ]
    rows += [
        rows[-1],
        (None, f"{CARD} twice", None),
        (None, f"{CARD} twice", None),
        (None, "a@b.example", "a"),
    ]
    rows += make_document_rows(
        [
            "1 " * 50_000,
            "a@b" + ".c" * 20_000,
            "+1" + "(" * 50_000,
            "a@b.example " * 3000,
        ],
        start=5000,
    )

    report = Sanitiser().report(documents(spark, rows)).collect()
    expected = Counter()
    for doc_id, text, _ in rows:
        spans = reference_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_IDENTIFIER_TYPES
        ]
        expected[
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            ",".join(spans),
        ] += 1
    assert (
        Counter((*row[:-1], re.sub(",?term:.*", "", row.spans)) for row in report)
        == expected
    )


def test_masks_quasi_identifier_even_where_its_entity_is_absent(any_size):
    with_identifier = [
        f"{word} Quarnby at q@shop.example"
        for word in ("write", "call", "ask", "for", "or")
    ]
    without_identifier = ["ask 😀 for QUARNBY.", "quarry quartz", "quality", "quay"]
    masked = sanitise_texts(any_size, with_identifier + without_identifier)
    assert masked[0] == "write qua* at [EMAIL]"
    assert masked[5:] == ["ask 😀 for qua*.", *without_identifier[1:]]


def test_disclosure_risk_applies_once_term_cooccurs_with_identifiers_twice(spark):
    two_entities = [
        "write Quarnby at q@shop.example",
        "call Quarnby at +1 (999) 555-0100",
    ]
    one_entity = [
        "write Zyxwell at z@shop.example",
        "ask Zyxwell at z@shop.example",
        "ask for Zyxwell",
    ]
    assert sanitise_texts(spark, two_entities + one_entity) == [
        "write [REMOVED] at [EMAIL]",
        "call [REMOVED] at [PHONE]",
        "write [REMOVED] at [EMAIL]",
        "ask [REMOVED] at [EMAIL]",
        "ask for [REMOVED]",
    ]


def test_redacts_term_when_stem_is_equally_identifying_or_equals_term(spark):
    assert sanitise_texts(spark, ["call Zyxwell at 192.0.2.7 or Cli"]) == [
        "call [REMOVED] at [IP] or [REMOVED]"
    ]


def test_cooccurrence_ignores_duplicates_and_terms_outside_context_window(spark):
    duplicate_text = f"Farfield {COMMON_TEXT} Tarnwick +1 (999) 555-0100"
    masked = sanitise_texts(spark, [*[duplicate_text] * 30, "Tarnwick"])
    assert masked[-2:] == [f"Farfield {COMMON_TEXT} Tarnwick [PHONE]", "Tarnwick"]


def test_context_window_is_five_words_regardless_of_whitespace(spark):
    input_template = "{0}far {0}near or call the clinic u{0}@shop.example and ask for them {0}close {0}distant"
    expected_template = "{0}far [REMOVED] or call the clinic [EMAIL] and ask for them [REMOVED] {0}distant"
    separators = {"B": " ", "D": "\n", "G": "\t", "J": "   ", "K": " \r\n"}
    masked = sanitise_texts(
        spark,
        [
            input_template.format(prefix).replace(" ", sep)
            for prefix, sep in separators.items()
        ],
    )
    assert masked == [
        expected_template.format(prefix).replace(" ", sep)
        for prefix, sep in separators.items()
    ]


def test_entity_present_in_every_document_has_no_quasi_identifiers(spark):
    docs = documents(
        spark,
        make_document_rows(
            f"{name} help@shop.example" for name in ("Ulm", "Vik", "Wen")
        ),
    )
    assert {row.spans for row in Sanitiser().report(docs).collect()} == {"email:4:21"}


def test_detects_terms_at_any_offset_in_long_text(spark):
    long_term = "Q" * 700
    texts = [
        f"{'😀' * offset}Zy{chr(0x4E00 + offset)}well u{offset}@shop.example"
        for offset in range(185, 215)
    ]
    filler = generate_text(random.Random(8), 3000)
    masked = sanitise_texts(
        spark,
        [*texts, f"\ufeff{filler} {COMMON_TEXT} {long_term} {CARD}\ufeff", filler],
    )
    assert masked[:-2] == [
        f"{'😀' * offset}[REMOVED] [EMAIL]" for offset in range(185, 215)
    ]
    assert masked[-2] == f"\ufeff{filler} {COMMON_TEXT} [REMOVED] [CARD]\ufeff"


def test_overlapping_identifiers_are_fully_masked(spark):
    texts = [
        "at +4222222222222 or",
        "at a@192.0.2.1 or",
        "at +1 999 555 0100x@shop.example or",
    ]
    assert sanitise_texts(spark, texts, max_confidence=1) == [
        "at [PHONE] or",
        "at [EMAIL] or",
        "at [PHONE][EMAIL] or",
    ]


def test_edge_case_rows_without_personal_data_are_unchanged(spark):
    assert Counter(
        check_passthrough_and_collect(
            Sanitiser().sanitise(documents(spark, odd_rows()))
        )
    ) == Counter(odd_rows())


def test_empty_input(spark):
    assert Sanitiser().report(documents(spark, [])).isEmpty()
