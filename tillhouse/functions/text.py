"""Column functions for cleaning, recoding and validating strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    create_map,
    length,
    lit,
    nullif,
    regexp_replace,
    substring,
    trim,
    try_element_at,
    upper,
    when,
)

# The format an e-mail address must match to be considered deliverable.
EMAIL_PATTERN = r"^[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"


def trim_upper(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to upper case. Tabs and non-breaking spaces are preserved."""
    return upper(trim(text))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing occurrence of ``suffix``, if present."""
    return when(
        text.endswith(suffix), substring(text, 1, length(text) - len(suffix))
    ).otherwise(text)


def label(text: Column | str) -> Column:
    """Normalise a string for grouping: trim it, upper-case it and return null if the result is empty."""
    return empty_to_null(trim_upper(text))


def is_missing(text: Column | str) -> Column:
    """Check whether the string is null, empty or contains only spaces."""
    return coalesce(trim(text) == "", lit(True))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]", "")


def shape(text: Column) -> Column:
    """Return a format mask with ``9`` per digit and ``a`` per run of letters: ``$47.19 net`` gives ``$99.99 a``."""
    return regexp_replace(regexp_replace(text, "[0-8]", "9"), r"\p{L}+", "a")


def recode(text: Column, mapping: Mapping[str, str | float], default: Column) -> Column:
    """Look up the string in ``mapping``, falling back to ``default``."""
    if not mapping:
        return default
    lookup_map = create_map(*[lit(part) for entry in mapping.items() for part in entry])
    return coalesce(try_element_at(lookup_map, text), default)


def is_email(text: Column) -> Column:
    """Check whether the string is a well-formed e-mail address. Return false for null."""
    return coalesce(text.rlike(EMAIL_PATTERN), lit(False))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
