"""Line-level CSV parsing for checks that need to detect errors a permissive reader would hide.

Fields are comma-delimited. A field that starts with a double quote extends to its closing quote, or to the end
of the line if unclosed. Inside it, commas are literal and ``\\"`` is an escaped quote. An opening quote at the end
of a line is treated as the field's value, matching Spark's reader. All patterns use possessive quantifiers, so
they run in linear time and constant stack space on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from tillhouse.functions.text import empty_to_null

_INSIDE_QUOTES = r'(?:[^"\\]++|\\"?+)*+'
_WELL_FORMED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")[^,]*+)'
_NEXT_FIELD = rf',("{_INSIDE_QUOTES}|[^,]*+)[^,]*+'


def is_blank(line: Column | str) -> Column:
    """Check whether the line contains only spaces and control characters. Spark's reader skips such lines."""
    return ~regexp_like(line, lit(r"[^\x00-\x20]"))


def has_sound_quotes(line: Column) -> Column:
    """Check whether every quoted field is closed and followed by a comma or the end of the line."""
    return ~line.contains('"') | line.rlike(
        rf"^{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z"
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the line is well-formed except for an unclosed quote in its last field."""
    return line.contains('"') & line.rlike(
        rf'^(?:{_WELL_FORMED_FIELD},)*+"{_INSIDE_QUOTES}\z'
    )


def starts_inside_quotes(line: Column) -> Column:
    """Check whether the line would be well-formed if preceded by an opening quote."""
    return line.contains('"') & line.rlike(
        rf'^{_INSIDE_QUOTES}"(?:,{_WELL_FORMED_FIELD})*+\z'
    )


def normalise_for_spark_csv(line: Column) -> Column:
    """Normalise a customer file line for two edge cases that Spark's CSV reader parses differently.

    In customer files, a line containing only tabs or control characters is a row, and an opening quote at the
    end of a line starts an empty field. Quoting the former and closing the latter preserves their meaning.
    """
    return (
        when(_ends_on_opening_quote(line), concat(line, lit('"')))
        .when(
            line.rlike(r"^ *+[\x00-\x1F][\x00-\x20]*+\z"),
            concat(lit('"'), line, lit('"')),
        )
        .otherwise(line)
    )


def split_fields(line: Column) -> Column:
    """Split the line into raw fields. Quoted fields keep the opening quote and end before the closing quote."""
    quote_suffix = when(_ends_on_opening_quote(line), '\\"').otherwise("")
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line, quote_suffix), lit(_NEXT_FIELD), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def field_value(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_fields`, returning null if it is empty."""
    unquoted = replace(substr(field, lit(2)), lit('\\"'), lit('"'))
    return empty_to_null(when(field.startswith('"'), unquoted).otherwise(field))


def parse_header(header: Column) -> Column:
    """Parse a header line into unquoted, trimmed, lowercase column names."""
    return transform(
        split(replace(header, lit('"')), ","), lambda name: lower(trim(name))
    )


def _ends_on_opening_quote(line: Column) -> Column:
    return line.endswith('"') & line.rlike(rf'^(?:{_WELL_FORMED_FIELD},)*+"\z')
