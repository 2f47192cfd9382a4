"""Test CSV parsing against a reference parser on all short synthetic lines of commas, quotes and whitespace."""

from itertools import product

import pytest

from tests.support import make_file_lines_df, collect_sorted_rows
from tillhouse.quality.files import find_malformed_lines, parse_rows_by_header
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.file_lines import restore_files

FIELDS = ["a", "b", "c"]
ESCAPED_QUOTE = '\\"'
TOKENS = ["x", ",", '"', ESCAPED_QUOTE, " ", "\t"]


def reference_parse_line(tokens: tuple[str, ...]) -> tuple[list[str], bool] | None:
    """Return a line's fields and whether it has an unclosed quote, or ``None`` if the dialect leaves it undefined."""
    fields, state = [""], "start"
    for token in tokens:
        if state == "quoted":
            state = "closed" if token == '"' else state
            fields[-1] += {'"': "", ESCAPED_QUOTE: '"'}.get(token, token)
        elif token == ",":
            state = "start"
            fields.append("")
        elif state == "closed" or token == ESCAPED_QUOTE:
            return None
        elif state == "start" and token == '"':
            state = "quoted"
        else:
            state = "plain"
            fields[-1] += token
    if state == "quoted" and not fields[-1]:
        fields[-1] = '"'
    return fields, state == "quoted"


def as_row(fields: list[str]) -> tuple:
    return tuple(value or None for value in [*fields, "", ""][: len(FIELDS)])


@pytest.fixture(scope="module")
def readings():
    token_sequences = (
        tokens for length in range(1, 7) for tokens in product(TOKENS, repeat=length)
    )
    parsed_by_line = {
        "".join(tokens): reference_parse_line(tokens) for tokens in token_sequences
    }
    return {
        line: parsed
        for line, parsed in parsed_by_line.items()
        if parsed and line.strip(" \t")
    }


@pytest.fixture(scope="module")
def lines(spark, readings):
    return make_file_lines_df(spark, {1: [",".join(FIELDS), *readings]})


def test_read_csv_on_restored_files_matches_reference_parser(
    spark, tmp_path, readings, lines
):
    actual_df = read_csv(spark, restore_files(lines, str(tmp_path)), FIELDS)
    assert sorted(collect_sorted_rows(actual_df), key=repr) == sorted(
        (as_row(fields) for fields, _ in readings.values()), key=repr
    )


def test_parse_rows_by_header_matches_reference_parser(readings, lines):
    actual = [
        row[2:] for row in collect_sorted_rows(parse_rows_by_header(lines, FIELDS))
    ]
    assert actual == [as_row(fields) for fields, _ in readings.values()]


def test_reports_exactly_the_malformed_lines(readings, lines):
    field_counts = {
        line: None if has_unclosed_quote else len(fields)
        for line, (fields, has_unclosed_quote) in readings.items()
    }
    actual = dict(
        collect_sorted_rows(find_malformed_lines(lines), "line_text", "field_count")
    )
    assert actual == {
        line: count for line, count in field_counts.items() if count != len(FIELDS)
    }
