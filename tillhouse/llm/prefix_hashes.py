"""Document fingerprints based on polynomial prefix hashes (Karp and Rabin, 1987).

The prefix array is built in one pass over the text. Any two spans can then be compared in constant time, and the
longest common extension of any two positions is found by binary search. The hashes are not cryptographically secure.
"""

from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.tasks import ship_library_to_executors

# The three largest primes below 2**32, each with an arbitrary base, give a 96-bit hash.
PRIMES = (4294967291, 4294967279, 4294967231)
BASES = (2654435761, 2246822519, 3266489917)

_PRIME_COLUMN = np.array(PRIMES, np.uint64)[:, None]
_MIN_POWER_BITS = 16
_COMPARISON_SCHEMA = (
    "struct<fingerprint:string,common_prefix:long,common_suffix:long,likeness:double>"
)


class PrefixHashes:
    """Prefix hashes of a text: entry ``i`` sums ``(code point + 1) * base ** position`` over positions below ``i``."""

    def __init__(self, text: str | None) -> None:
        code_points = np.frombuffer((text or "").encode("utf-32-le"), "<u4")
        self.length = len(code_points)
        self._powers = _powers(max(self.length.bit_length(), _MIN_POWER_BITS))
        # Terms fit in 32 bits, so the sums cannot overflow; the modulus is applied on read.
        self._sums = np.zeros((len(PRIMES), self.length + 1), np.uint64)
        terms = np.multiply(
            self._powers[:, : self.length],
            code_points + np.uint64(1),
            out=self._sums[:, 1:],
        )
        np.cumsum(np.remainder(terms, _PRIME_COLUMN, out=terms), axis=1, out=terms)

    def fingerprint(self, start: int = 0, end: int | None = None) -> str:
        """Return the position-independent hash of ``text[start:end]`` as 24 hexadecimal digits."""
        span = range(self.length)[start:end]
        return "".join(
            f"{self._span_sum(prime_idx, span.start, len(span)) * pow(base, -span.start, prime) % prime:08x}"
            for prime_idx, (base, prime) in enumerate(zip(BASES, PRIMES, strict=True))
        )

    def span_equals(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether the spans of ``length`` code points at the given offsets are both in bounds and equal."""
        if (
            min(start, other_start, length) < 0
            or start + length > self.length
            or other_start + length > other.length
        ):
            return False
        for prime_idx, prime in enumerate(PRIMES):
            # A span's sum is its hash times base ** start, so cross-multiply by the other span's power to compare.
            scaled_sum = self._span_sum(prime_idx, start, length) * other._powers.item(
                prime_idx, other_start
            )
            if (
                scaled_sum
                - other._span_sum(prime_idx, other_start, length)
                * self._powers.item(prime_idx, start)
            ) % prime:
                return False
        return True

    def extension(self, start: int, other: "PrefixHashes", other_start: int) -> int:
        """Return the length, in code points, of the longest match starting at the given offsets."""
        return _longest_match_length(
            lambda length: self.span_equals(start, other, other_start, length),
            self.length,
        )

    def backward_extension(
        self, end: int, other: "PrefixHashes", other_end: int
    ) -> int:
        """Return the length, in code points, of the longest match ending just before the given offsets."""
        return _longest_match_length(
            lambda length: self.span_equals(
                end - length, other, other_end - length, length
            ),
            self.length,
        )

    def _span_sum(self, prime_idx: int, start: int, length: int) -> int:
        return self._sums.item(prime_idx, start + length) - self._sums.item(
            prime_idx, start
        )


def fingerprint_texts(
    docs: DataFrame, *other_cols: str, output_col: str = "hashes"
) -> DataFrame:
    """Add or replace the struct ``output_col`` with the ``fingerprint`` of ``text`` and comparisons to other columns.

    Its ``others`` array has one entry per column in ``other_cols``: the ``fingerprint``, the non-overlapping
    ``common_prefix`` and ``common_suffix`` lengths, and ``likeness``, the fraction of the longer text they cover.
    Equal texts, including empty or null ones, have equal fingerprints and a ``likeness`` of 1. Requires no shuffle.
    """

    def hash_and_compare(text: str | None, *other_texts: str | None) -> tuple:
        hashes = PrefixHashes(text)
        return hashes.fingerprint(), [
            _compare(hashes, PrefixHashes(other_text)) for other_text in other_texts
        ]

    fingerprint_udf = _make_rowwise_udf(
        docs,
        hash_and_compare,
        f"struct<fingerprint:string,others:array<{_COMPARISON_SCHEMA}>>",
    )
    return docs.withColumn(output_col, fingerprint_udf("text", *other_cols))


def fingerprint_spans(
    docs: DataFrame, spans_col: str, output_col: str = "span_fingerprints"
) -> DataFrame:
    """Add or replace the array ``output_col`` with the position-independent fingerprint of each span in ``spans_col``.

    A span is a ``[start, end]`` array with Python slice semantics. A null span covers the whole text, and a null
    array of spans is treated as empty. The fingerprints serve as compact join keys for comparing spans across
    documents without shuffling the text.
    """

    def hash_spans(text: str | None, spans: list | None) -> list[str]:
        hashes = PrefixHashes(text)
        return [hashes.fingerprint(*span or ()) for span in spans or ()]

    return docs.withColumn(
        output_col,
        _make_rowwise_udf(docs, hash_spans, "array<string>")("text", spans_col),
    )


def extend_matches(
    pairs: DataFrame, other_col: str, anchors_col: str, output_col: str = "extensions"
) -> DataFrame:
    """Add or replace the array ``output_col`` with the match length of ``text`` and ``other_col`` from each anchor.

    An anchor is an array of two zero-based offsets, one per text. The length is 0 for a null or out-of-bounds
    offset, and a null array of anchors is treated as empty.
    """

    def compute_match_lengths(
        text: str | None, other_text: str | None, anchors: list | None
    ) -> list[int]:
        hashes = PrefixHashes(text)
        other_hashes = PrefixHashes(other_text)
        return [
            (
                hashes.extension(anchor[0], other_hashes, anchor[1])
                if anchor and None not in anchor
                else 0
            )
            for anchor in anchors or ()
        ]

    return pairs.withColumn(
        output_col,
        _make_rowwise_udf(pairs, compute_match_lengths, "array<long>")(
            "text", other_col, anchors_col
        ),
    )


def _make_rowwise_udf(
    df: DataFrame, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that runs row by row, so only one row's prefix arrays are in memory at a time."""
    ship_library_to_executors(df.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                func(*(value.as_py() for value in row))
                for row in zip(*columns, strict=True)
            ],
            arrow_type,
        )

    return arrow_udf(apply, return_type)


def _compare(hashes: PrefixHashes, other: PrefixHashes) -> tuple:
    min_len, max_len = sorted((hashes.length, other.length))
    prefix_len = hashes.extension(0, other, 0)
    suffix_len = min(
        hashes.backward_extension(hashes.length, other, other.length),
        min_len - prefix_len,
    )
    return (
        other.fingerprint(),
        prefix_len,
        suffix_len,
        (prefix_len + suffix_len) / max_len if max_len else 1.0,
    )


def _longest_match_length(is_match: Callable[[int], bool], limit: int) -> int:
    """Binary search for the greatest length up to ``limit`` that satisfies ``is_match``.

    Most texts differ at the first code point, so that case skips the search.
    """
    return (
        bisect_left(range(1, limit + 1), True, key=lambda length: not is_match(length))
        if is_match(1)
        else 0
    )


@lru_cache(maxsize=2)
def _powers(bits: int) -> np.ndarray:
    """Return the first ``2 ** bits`` powers of each base, modulo its prime."""
    powers = np.ones_like(_PRIME_COLUMN)
    factor = np.array(BASES, np.uint64)[:, None]
    for _ in range(bits):
        powers = np.hstack([powers, powers * factor % _PRIME_COLUMN])
        factor = factor * factor % _PRIME_COLUMN
    return powers
