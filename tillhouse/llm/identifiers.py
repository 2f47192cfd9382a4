"""Detect e-mail addresses, IP addresses, card numbers and phone numbers in text."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    forall,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.corpus import ROW_KEY, WHITESPACE_PATTERN, WORD_PATTERN, let, row_key


class IdentifierType(NamedTuple):
    """A detection rule that accepts the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.try_cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    luhn_sum = aggregate(
        transform(split(reverse(_extract_digits(match)), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return length(_extract_digits(match)).between(13, 19) & (luhn_sum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching time linear and stack
# depth constant on very long runs of letters or digits.
IDENTIFIER_TYPES = {
    "email": IdentifierType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    "ip": IdentifierType(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    "card": IdentifierType(r"[0-9](?:[\x20-]?[0-9]){12,}+", _is_card_number),
    "phone": IdentifierType(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(9, 15),
    ),
}
_PREFILTER_PATTERN = "[@0-9]"


def find_identifiers(docs: DataFrame, context_words: int) -> DataFrame:
    """Return one row per identifier in each distinct document, with the document's key and number of ``copies``.

    Each row has the ``kind``, the ``value``, ``start`` and ``end`` offsets in code points (end exclusive), and a
    ``context`` of up to ``context_words`` whitespace-separated words on each side. The context is truncated at
    adjacent matches of the same pattern.
    """
    candidates = (
        docs.filter(col("text").rlike(_PREFILTER_PATTERN))
        .select(*row_key(), "text")
        .select(
            *ROW_KEY,
            inline(
                concat(
                    *[
                        _extract_matches(kind, context_words)
                        for kind in IDENTIFIER_TYPES
                    ]
                )
            ),
        )
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy(*ROW_KEY, "kind").orderBy("number"))
        .cast("int")
    )
    value = col("value")
    is_valid = coalesce(
        *[
            when(col("kind") == name, kind.is_valid(value))
            for name, kind in IDENTIFIER_TYPES.items()
        ]
    )
    return (
        candidates.groupBy(*candidates.columns)
        .agg(count("*").alias("copies"))
        .withColumn("end", end)
        .filter(is_valid)
        .select(
            *ROW_KEY,
            "copies",
            "kind",
            value,
            (col("end") - length(value)).alias("start"),
            "end",
            "context",
        )
    )


def _extract_matches(kind: str, context_words: int) -> Column:
    """Extract the matches in ``text``. ``advance`` is each match's end offset relative to the previous match's end."""
    pattern = IDENTIFIER_TYPES[kind].pattern

    def extract_context(gap: Column) -> Column:
        """Extract the leading words of ``gap``. Text touching the match is included but does not count as a word."""
        return regexp_extract(
            gap,
            f"^(?:{WORD_PATTERN}+)?(?:{WHITESPACE_PATTERN}+{WORD_PATTERN}+){{0,{context_words}}}",
            0,
        )

    def build_matches(gaps: Column) -> Column:
        def build_match_struct(match: Column, index: Column) -> Column:
            context_parts = reverse(
                extract_context(reverse(gaps[index]))
            ), extract_context(gaps[index + 1])
            return struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                match.alias("value"),
                (length(gaps[index]) + length(match)).alias("advance"),
                concat_ws(" ", *context_parts).alias("context"),
            )

        return transform(
            regexp_extract_all("text", lit(pattern), 0), build_match_struct
        )

    return let(split("text", pattern), build_matches)
