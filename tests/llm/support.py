"""Small test corpora and shared helpers. All texts, names and numbers are synthetic."""

import random
import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df
from tillhouse.llm.queries import get_tokenizer_path

SCHEMA = "doc_id long, text string, source string"

# Column names the operators use internally, plus a dotted and a duplicated name, which are hard to reference.
CONFLICTING_COLUMNS = """
    row id_key content_key key words size copies positions position kept removed_lines edits kind start end term
    fingerprint component place score label n_tokens shard offset held_out tokens before system a.b twice twice
""".split()

_SYLLABLES = "ka lo mi ren tu sha vo dé ñi ber ost ul".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, where short words are frequent and long ones rare."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        for _ in range(num_words)
    )


@cache
def odd_rows() -> list[tuple]:
    """Return edge-case documents: nulls in every column, empty and very long texts, and duplicate rows and ids."""
    rng = random.Random(1)
    special_chars = "\ufeffÉCOLE İ 𝒳😀 a\xa0b\u2003c \x00 x\x1fy e\u0301 <|endoftext|>"
    duplicate_row = (7, generate_text(rng, 40), "b")
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "a"),
        (None, generate_text(rng, 30), "b"),
        (None, None, None),
        (-(2**63), f"{special_chars} {generate_text(rng, 20)}", "é"),
        (2**63 - 1, "\n".join(generate_text(rng, 100) for _ in range(400)), "a"),
        duplicate_row,
        duplicate_row,
        (7, generate_text(rng, 25), "b"),
        (8, "z" * 30_000, ""),
        (9, "One", None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text, source) rows and append :data:`CONFLICTING_COLUMNS`."""
    return add_conflicting_columns(make_df(spark, rows, SCHEMA).coalesce(2))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit(f"extra {index}").alias(name)
            for index, name in enumerate(CONFLICTING_COLUMNS)
        ],
    )


def make_document_rows(
    texts: Iterable[str | None], source: str = "a", start: int = 100
) -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts, start)]


def check_passthrough_and_collect(result_df: DataFrame) -> list[tuple]:
    """Assert that the passthrough columns are unchanged, then return the (id, text, source) rows in order."""
    assert result_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    rows = result_df.collect()
    assert {row[3:] for row in rows} <= {
        tuple(f"extra {index}" for index in range(len(CONFLICTING_COLUMNS)))
    }
    return [row[:3] for row in rows]


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def reference_token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    """Encode the full text directly with the tokenizer and append the end-of-text token id."""
    return [
        *_tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids,
        0,
    ]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))
