"""Date-based operators. Data per task is bounded by the number of calendar days, regardless of row count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    last,
    lit,
    sequence,
    struct,
    unix_date,
)

from tillhouse.operators.joins import skew_join, union_all


def fill_missing_days(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Given one row per date, add a row of nulls for each date missing between the first and last ``date_col``."""
    date_range = daily_df.agg(
        sequence(unix_date(F.min(date_col)), unix_date(F.max(date_col))).alias(
            "numbers"
        )
    )
    calendar = date_range.select(explode("numbers").alias("number")).select(
        date_from_unix_date("number").alias(date_col)
    )
    return calendar.join(daily_df, date_col, "left")


def as_of_join(
    df: DataFrame, timeline: DataFrame, key: str, date_col: str, output_col: str
) -> DataFrame:
    """Add struct ``output_col`` with the latest ``timeline`` entry for each row's key on or before its date.

    ``timeline`` must be unique on ``key`` and ``date_col``, and may have any other columns.
    The struct is null if no entry matches, or if the row's key or date is null.

    Only each key's distinct dates are merged with its timeline, not its full rows. ``df`` is scanned more
    than once, so materialize it first.
    """
    entry = struct(*[name for name in timeline.columns if name != key])
    entries = timeline.select(
        key, date_col, entry.alias(output_col), lit(False).alias("_asked")
    )
    lookup_keys = df.select(key, date_col).distinct().withColumn("_asked", lit(True))
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        union_all([entries, lookup_keys])
        .dropna(subset=[key, date_col])
        .withColumn(output_col, last(output_col, ignorenulls=True).over(as_of_window))
        .filter("_asked")
        .drop("_asked")
    )
    return skew_join(df, matches, [key, date_col])
