"""Monetary amounts that can be repeatedly added and subtracted without rounding error.

Amounts are stored as decimals. Values too large for the decimal part can only come from invalid discounts; they
are stored in a separate double column so that overflow does not fail the job. Never subtract the double part from
a sum: doing so would leave rounding error, or NaN if the value is infinite.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tillhouse.functions.aggregates import round_for_comparison

EXACT = "exact_amount"
OUTSIZED = "outsized_amount"

_EXACT_TYPE = "decimal(38,10)"
_EXACT_LIMIT = 1e18


def split_amount(amount: Column) -> list[Column]:
    """Split an amount into the :data:`EXACT` and :data:`OUTSIZED` columns, at least one of which is null."""
    in_range = F.abs(amount) < _EXACT_LIMIT
    return [
        when(in_range, amount).cast(_EXACT_TYPE).alias(EXACT),
        when(~in_range, amount).alias(OUTSIZED),
    ]


def combine_amount_parts(exact_sum: Column, outsized_sum: Column) -> Column:
    """Combine the two sums into a double, rounding the exact part to four decimal places."""
    return round_for_comparison(exact_sum).cast("double") + outsized_sum
