"""Date parsing and calendar arithmetic, independent of the session time zone."""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    floor,
    month,
    trunc,
    unix_seconds,
    when,
    year,
)

# Date formats used by the source systems. No string matches more than one.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd-MM-yyyy", "dd/MM/yyyy")

SECONDS_PER_DAY = 86_400

_PART_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def parse_date(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse ``text`` with the first format in ``layouts`` that yields a valid date, or return null.

    Each format contains ``yyyy``, ``MM`` and ``dd`` once and must match exactly: zero-padded, with no surrounding
    characters. Strings are checked by regex before casting, since each failed cast incurs the cost of an exception.
    Consecutive formats that differ only in their separators are tried together.
    """
    validate_date_formats(layouts)
    candidates = []
    for offsets, format_group in groupby(layouts, key=_part_offsets):
        matches_format = text.rlike(
            rf"^(?:{'|'.join(map(_format_to_regex, format_group))})\z"
        )
        parts = [
            text.substr(offset + 1, len(part))
            for offset, part in zip(offsets, _PART_PATTERNS, strict=True)
        ]
        candidates.append(when(matches_format, concat_ws("-", *parts).try_cast("date")))
    return coalesce(*candidates)


def validate_date_formats(layouts: Sequence[str]) -> None:
    """Raise ``ValueError`` if any format is not supported by :func:`parse_date`."""
    for layout in layouts:
        if any(layout.count(part) != 1 for part in _PART_PATTERNS):
            raise ValueError(
                f"date layout {layout!r} must hold yyyy, MM and dd exactly once"
            )


def _part_offsets(layout: str) -> list[int]:
    return [layout.index(part) for part in _PART_PATTERNS]


def _format_to_regex(layout: str) -> str:
    return "".join(
        _PART_PATTERNS.get(token, re.escape(token))
        for token in re.split("(yyyy|MM|dd)", layout)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return year(date_col) * 12 + month(date_col) - 1


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in ``yyyyMMdd`` format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in whole years, negative if ``as_of_date`` precedes ``birth_date``.

    A 29 February birthday falls on 1 March in non-leap years.
    """
    return floor((date_key(as_of_date) - date_key(birth_date)) / 10_000).cast("int")
