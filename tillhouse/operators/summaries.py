"""Multiple rows of table-level summary statistics, computed in a single pass."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline


def summary_rows(df: DataFrame, summaries: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates in ``summaries``, even if ``df`` is empty."""
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
