"""Running totals, exact percentiles and runs of equal values over groups of any size.

A window function processes each group in one task. These operators instead range-partition the data, process
the similarly sized ranges in parallel, and carry one summary row across each boundary. A boundary splits
at most one group, so there are at most two summary rows per range and they can be broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    floor,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.operators.joins import null_safe_join
from tillhouse.scratch import materialize

_RANGE_ID = "_slice"


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Add, per key, the 1-based row number (``place``), the sum of preceding weights (``before``) and the ``total``.

    ``order_by`` should uniquely order each key's rows. If ``keys`` is empty, the whole DataFrame is one group.
    """
    if not keys:
        return running_total(
            df.withColumn("_table", lit(0)), ["_table"], order_by, weight
        ).drop("_table")

    range_keys = [*keys, _RANGE_ID]
    partitioned = _range_partition(df.withColumn("_weight", weight), keys, order_by)
    range_totals = partitioned.groupBy(*range_keys).agg(
        F.count("*").alias("_rows"), F.sum("_weight").alias("_weight")
    )
    range_offsets = _filter_multi_range_keys(range_totals, keys).select(
        *range_keys,
        F.sum("_rows").over(_preceding_ranges_window(keys)).alias("_earlier_rows"),
        F.sum("_weight").over(_preceding_ranges_window(keys)).alias("_earlier_weight"),
        F.sum("_weight").over(Window.partitionBy(*keys)).alias("_total"),
    )
    local_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    local_cols = {
        "place": row_number().over(local_window),
        "before": F.sum("_weight").over(
            local_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "total": F.sum("_weight").over(
            local_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    zero = lit(0)
    return null_safe_join(
        partitioned.withColumns(local_cols), broadcast(range_offsets), range_keys
    ).select(
        *df.columns,
        (col("place") + coalesce("_earlier_rows", zero)).alias("place"),
        (coalesce("before", zero) + coalesce("_earlier_weight", zero)).alias("before"),
        coalesce("_total", "total").alias("total"),
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each key, ordered by ``order_by``."""
    return running_total(df, keys, order_by, lit(1)).drop("before", "total")


def values_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each key's ``value_count`` and the exact values at the given positions in its sorted non-null values.

    ``positions`` maps each output column name to a function from the value count to a 0-based position.
    """
    histogram = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    ranked = running_total(histogram, keys, [col(value_col)], col("count"))

    def get_value_at(position: Column) -> Column:
        return F.max(
            when(
                (position - col("before")).between(0, col("count") - 1), col(value_col)
            )
        )

    agg_exprs = [
        get_value_at(position_fn(col("total"))).alias(name)
        for name, position_fn in positions.items()
    ]
    return ranked.groupBy(*keys).agg(F.max("total").alias("value_count"), *agg_exprs)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the percentiles named in ``quantiles`` per key, interpolating linearly between adjacent values."""
    positions, percentiles = {}, []
    for name, quantile in quantiles.items():
        positions[f"{name}_below"] = lambda count, quantile=quantile: floor(
            (count - 1) * quantile
        )
        positions[f"{name}_above"] = lambda count, quantile=quantile: ceil(
            (count - 1) * quantile
        )
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        interpolated = lower + (upper - lower) * (
            (col("value_count") - 1) * quantile % 1
        )
        percentiles.append(
            when(lower == upper, lower).otherwise(interpolated).alias(name)
        )
    return values_at_positions(df, keys, value_col, positions).select(
        *keys, *percentiles
    )


def collapse_consecutive_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the first row of each consecutive run of equal ``value_cols`` per key, ordered by ``time_col``.

    Adds the 1-based ``run_no`` and ``next_run``, a struct with the ``time_col`` and ``value_cols`` of the
    next run (null for the last). ``time_col`` must be unique within each key.
    """
    range_keys = [*keys, _RANGE_ID]
    local_window = Window.partitionBy(*range_keys).orderBy(time_col)
    state = struct(*value_cols)
    run_start = struct(time_col, *value_cols)
    run_starts = (
        _range_partition(df.select(*keys, time_col, *value_cols), keys, [col(time_col)])
        .withColumn("_changed", ~state.eqNullSafe(lag(state).over(local_window)))
        .filter("_changed")
        .withColumns(
            {
                "run_no": row_number().over(local_window),
                "next_run": lead(run_start).over(local_window),
            }
        )
    )
    return (
        null_safe_join(
            run_starts,
            broadcast(_runs_across_ranges(run_starts, keys, time_col, value_cols)),
            range_keys,
        )
        .filter((col("run_no") > 1) | ~col("_continues").eqNullSafe(True))
        .select(
            *keys,
            time_col,
            *value_cols,
            (col("run_no") + coalesce("_shift", lit(0))).alias("run_no"),
            coalesce("next_run", "_opened_later").alias("next_run"),
        )
    )


def _runs_across_ranges(
    run_starts: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Compute boundary corrections for keys that span multiple ranges, given each range's ``run_starts``.

    ``_continues`` is true if the previous range ends with the values this one starts with, ``_shift`` is the
    offset to add to its run numbers, and ``_opened_later`` is the first new run that starts in a later range.
    """
    is_first = col("run_no") == 1
    is_last = col("next_run").isNull()
    boundary_runs = (
        run_starts.filter(is_first | is_last)
        .groupBy(*keys, _RANGE_ID)
        .agg(
            F.max(when(is_first, struct(time_col, *value_cols))).alias("first"),
            F.max(when(is_first, col("next_run"))).alias("second"),
            F.max(when(is_last, struct(*value_cols))).alias("closing"),
            F.max("run_no").alias("runs"),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy(_RANGE_ID)
    following_ranges_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(_RANGE_ID))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("_continues")
    prior_run_count = coalesce(
        F.sum(col("runs") - is_continuation.cast("int")).over(
            _preceding_ranges_window(keys)
        ),
        lit(0),
    )
    first_new_run = when(is_continuation, col("second")).otherwise(col("first"))
    return (
        _filter_multi_range_keys(boundary_runs, keys)
        .withColumn(
            "_continues",
            col("first")
            .dropFields(time_col)
            .eqNullSafe(lag("closing").over(key_window)),
        )
        .select(
            *keys,
            _RANGE_ID,
            is_continuation,
            (prior_run_count - is_continuation.cast("int")).alias("_shift"),
            last(first_new_run, ignorenulls=True)
            .over(following_ranges_window)
            .alias("_opened_later"),
        )
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition ``df`` and add the range ID. Materialized because Spark resamples boundaries for every plan."""
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_ID, spark_partition_id()
        )
    )


def _filter_multi_range_keys(
    range_summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return range_summaries.withColumn(
        "_pieces", F.count("*").over(Window.partitionBy(*keys))
    ).filter("_pieces > 1")


def _preceding_ranges_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
