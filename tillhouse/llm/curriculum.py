"""Mix sources according to target weights that change over the course of training.

A schedule gives a source's weight at evenly spaced points from the start of training (0) to the end (1), with linear
interpolation between them. Its integral determines the source's share of the words. Its running integral is the
source's cumulative demand for words, and inverting that gives each document's position in training.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    count,
    element_at,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    raise_error,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    ROW_KEY,
    join_by_row_key,
    let,
    row_key,
    text_or_empty,
    word_count,
)
from tillhouse.operators.joins import null_safe_join, skew_join
from tillhouse.operators.ordered import with_row_number, running_total
from tillhouse.scratch import materialize

# Mean weights are 3, 1 and 2: the first increases at the rate the second decreases, and the third is constant.
DEFAULT_WEIGHT_SCHEDULES = ((2.5, 3.5), (1.5, 0.5), (2.0, 2.0))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_WEIGHT_SCHEDULES
) -> DataFrame:
    """Assign ``weights`` to each ``source`` round-robin, with sources in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    schedule_array = array(
        *[lit([float(weight) for weight in weights]) for weights in schedules]
    )
    return sources.select(
        "source", schedule_array[(col("place") - 1) % len(schedules)].alias("weights")
    )


@dataclass(frozen=True)
class Curriculum:
    """A scheduled data mix. ``schedules`` has one row per ``source``, with two or more non-negative ``weights``.

    The word budget is ``volume`` times the corpus word count. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed to the other sources by weight. Sources without a schedule are not sampled.
    """

    schedules: DataFrame
    volume: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan for each document, sorted by first use, with unused documents last.

        Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the words ``taken``,
        ``source``, and ``positions`` (one value between 0 and 1 per use). Documents are sampled whole, in a seeded
        order, so a source misses its target by at most half a document. Documents with no words are never sampled.
        Duplicate rows all count and are sampled together.
        """
        expanded = self._draw(docs).withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        sampled_words = (col("size") * size("positions")).alias("taken")
        plan = expanded.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "positions",
        )
        return plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the documents, once per use in :meth:`plan`, range-sorted by position with ties broken by hash."""
        sampled = materialize(
            self._draw(docs).filter(size("positions") > 0).select(*ROW_KEY, "positions")
        )
        scheduled_docs = join_by_row_key(docs, sampled, "inner", "source").withColumn(
            "position", explode("positions")
        )
        return scheduled_docs.orderBy("position", *ROW_KEY).select("row.*")

    def _draw(self, docs: DataFrame) -> DataFrame:
        doc_sizes = docs.select(
            *row_key("source"),
            "doc_id",
            "source",
            word_count(text_or_empty()).alias("size")
        )
        distinct_docs = materialize(
            doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("copies"))
        )
        total_words = col("size") * col("copies")
        targets = self._targets(
            distinct_docs.groupBy("source").agg(F.sum(total_words).alias("source_size"))
        )

        sort_key = xxhash64(lit(self.seed), *ROW_KEY)
        doc_offsets = running_total(
            distinct_docs, ["source"], [sort_key, *map(col, ROW_KEY)], total_words
        )
        # Sample a document once for each epoch in which the word offset of its midpoint is below the source's target.
        midpoints = [
            epoch * col("source_size") + col("before") + total_words / 2
            for epoch in range(self.max_epochs)
        ]
        sampled_midpoints = F.filter(
            array(*midpoints),
            lambda midpoint: (midpoint < col("target")) & (total_words > 0),
        )
        positions = transform(
            sampled_midpoints,
            lambda midpoint: _invert_cumulative_demand(midpoint / col("target")),
        )
        with_targets = skew_join(
            doc_offsets,
            targets,
            ["source"],
            nulls_match=True,
            skewed_like=distinct_docs,
            scatter_by=ROW_KEY,
        )
        return with_targets.withColumn("positions", positions)

    def _targets(self, source_sizes: DataFrame) -> DataFrame:
        """Compute each source's ``target``: its weight times a shared scale factor, capped at its capacity."""
        weight = col("weight")
        capacity = col("source_size") * float(self.max_epochs)
        sources = materialize(
            null_safe_join(
                source_sizes, _add_cumulative_demand(self.schedules), ["source"]
            )
        )
        budget = self.volume * (sources.agg(F.sum("source_size")).first()[0] or 0)

        # Water-filling: sources reach capacity in this order. Each gives a candidate scale by assuming that exactly the
        # sources before it are capped. A wrong assumption underestimates the scale, so the maximum is the true value.
        saturation_order = [capacity / weight, col("source")]
        capacity_totals = running_total(
            sources.filter(weight > 0), [], saturation_order, capacity
        ).withColumnRenamed("before", "drained")
        weight_totals = running_total(
            capacity_totals.drop("place", "total"), [], saturation_order, weight
        )
        remaining_weight = greatest(col("total") - col("before"), weight)
        scale = (
            weight_totals.agg(
                F.max((budget - col("drained")) / remaining_weight)
            ).first()[0]
            or 0.0
        )
        return sources.withColumn(
            "target", least(capacity, coalesce(weight, lit(0.0)) * scale)
        )


def _add_cumulative_demand(schedules: DataFrame) -> DataFrame:
    """Add ``demand``, the cumulative integral of the weights at each schedule point, and the mean ``weight``."""
    raw_weights = col("weights").cast("array<double>")
    is_valid = (size(raw_weights) >= 2) & forall(
        raw_weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    validated_weights = when(is_valid, raw_weights).otherwise(
        raise_error("a schedule needs two or more finite weights, all >= 0")
    )
    weights = col("weights")
    n_steps = size("weights") - 1
    demand = aggregate(
        sequence(lit(1), n_steps),
        array(lit(0.0)),
        lambda acc, step: array_append(
            acc, acc[step - 1] + (weights[step - 1] + weights[step]) / 2
        ),
    )
    with_demand = schedules.select(
        "source", validated_weights.alias("weights")
    ).withColumn("demand", demand)
    return with_demand.withColumn("weight", element_at("demand", -1) / n_steps)


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the position at which demand reaches ``fraction`` of its total. Demand is quadratic within each step."""
    weights = col("weights")
    demand = col("demand")
    n_steps = size("weights") - 1
    target_demand = fraction * element_at(demand, -1)

    def solve_within_step(step: Column) -> Column:
        residual = target_demand - demand[step]
        start_weight = weights[step]
        slope = weights[step + 1] - weights[step]
        weight_at_target = sqrt(
            greatest(start_weight * start_weight + 2 * slope * residual, lit(0.0))
        )
        return (
            step
            + coalesce(
                try_divide(2 * residual, start_weight + weight_at_target), lit(0.0)
            )
        ) / n_steps

    return let(
        least(
            size(F.filter(demand, lambda cumulative: cumulative <= target_demand)),
            n_steps,
        )
        - 1,
        solve_within_step,
    )
