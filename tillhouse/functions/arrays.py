"""Lookups in large constant arrays."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def count_at_most(sorted_values: Sequence[str], value: Column) -> Column:
    """Count the strings less than or equal to ``value`` by binary search. ``sorted_values`` must be ascending."""
    if not sorted_values:
        return lit(0)
    # Pass the array as a single JSON literal: ``lit`` on a list creates an expression and a JVM call per element.
    sorted_array = from_json(lit(json.dumps(sorted_values)), "array<string>")
    steps = lit(
        [1 << power for power in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
