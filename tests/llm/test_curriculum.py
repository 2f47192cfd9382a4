"""Tests for mixing sources according to weight schedules."""

import math
import random
from collections import Counter

import pytest

from tests.llm.support import (
    documents,
    make_document_rows,
    odd_rows,
    check_passthrough_and_collect,
    reference_words,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm.curriculum import Curriculum, assign_schedules_round_robin


def schedules(spark, **weights):
    return make_df(spark, weights.items(), "source string, weights array<double>")


def reference_targets(sizes: dict, weights: dict) -> dict:
    """Compute per-source targets, redistributing the excess until no target exceeds its cap."""
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 2 * size
            for s, size in sizes.items()
            if s not in capped and scale * weights[s] > 2 * size
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    sources = rng.choices(["a", "b", "Z", "é", None], [20, 1, 3, 60, 30], k=1200)
    return [
        *odd_rows(),
        *[
            (n, generate_text(rng, rng.randint(1, 90)), source)
            for n, source in enumerate(sources, 100)
        ],
    ]


@pytest.fixture(scope="module")
def plan(spark, corpus):
    docs = documents(spark, corpus)
    return Curriculum(assign_schedules_round_robin(docs)).plan(docs).collect()


def test_each_source_is_within_half_a_document_of_its_redistributed_target(
    corpus, plan
):
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (n, len(reference_words(t))) for n, t, _ in corpus
    )
    weights = {"": 3, "Z": 1, "a": 2, "b": 3, "é": 1, None: 2}
    rows_by_source = {
        source: [row for row in plan if row.source == source] for source in weights
    }
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = reference_targets(sizes, weights)
    assert (
        0 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )
    for source, rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )


def test_document_order_matches_plan_regardless_of_partitioning(
    as_if_large, corpus, plan
):
    docs = documents(as_if_large, reversed(corpus))
    ordered_rows = check_passthrough_and_collect(
        Curriculum(assign_schedules_round_robin(docs)).arrange(docs)
    )
    positions_by_doc = {(row.doc_id, row.size): [] for row in plan}
    for row in plan:
        positions_by_doc[row.doc_id, row.size] = sorted(
            positions_by_doc[row.doc_id, row.size] + row.positions
        )
    positions = [
        positions_by_doc[doc_id, len(reference_words(text))].pop(0)
        for doc_id, text, _ in ordered_rows
    ]
    assert positions == sorted(positions) and not any(positions_by_doc.values())
    assert all(reference_words(text) for _, text, _ in ordered_rows)


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    inverse_cdfs = {
        "rising": math.sqrt,
        "fading": lambda fraction: 1 - math.sqrt(1 - fraction),
        "steady": lambda fraction: fraction,
        "late": lambda fraction: (1 + math.sqrt(fraction)) / 2,
    }
    schedules_df = schedules(
        spark, rising=[0, 2], fading=[2, 0], steady=[1, 1, 1, 1], late=[0, 0, 4]
    )
    docs = documents(
        spark,
        [
            row
            for source in [*inverse_cdfs, "unlisted"]
            for row in make_document_rows(["a b"] * 10, source)
        ],
    )
    plan = Curriculum(schedules_df, volume=0.8).plan(docs).collect()
    for source, inverse_cdf in inverse_cdfs.items():
        actual = sorted(
            position
            for row in plan
            if row.source == source
            for position in row.positions
        )
        assert actual == pytest.approx(
            [inverse_cdf((rank + 0.5) / 10) for rank in range(10)]
        )
    assert {(row.source, row.target, row.taken) for row in plan[-10:]} == {
        ("unlisted", 0, 0)
    }


def test_excess_volume_samples_each_source_up_to_its_cap(spark):
    docs = documents(spark, [(1, "a b c", "x"), (2, "d", "y")])
    plan_df = Curriculum(schedules(spark, x=[1, 1], y=[9, 9]), volume=5).plan(docs)
    assert collect_sorted_rows(plan_df, "doc_id", "target", "taken") == [
        (1, 6.0, 6),
        (2, 2.0, 2),
    ]


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="a schedule needs"):
        Curriculum(schedules(spark, a=[1, -1])).plan(
            documents(spark, make_document_rows(["a"]))
        )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert Curriculum(assign_schedules_round_robin(docs)).plan(docs).isEmpty()
