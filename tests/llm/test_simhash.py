"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    documents,
    lower_ascii,
    make_document_rows,
    odd_rows,
    check_passthrough_and_collect,
    reference_words,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm import pigeonhole
from tillhouse.llm.simhash import NearDuplicates


def reference_simhash(text):
    words = reference_words(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {frozenset(members) for members in components.values()}


def reference_clusters(hashes, max_distance):
    return reference_components(
        hashes,
        [
            (a, b)
            for a in hashes
            for b in hashes
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def flip_random_bits(rng, value, num_bits):
    return (
        value + 2**63 ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    ) - 2**63


def fingerprints(spark, hashes):
    return make_df(spark, [(value,) for value in hashes], "fingerprint long").coalesce(
        2
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(13)
    originals = [generate_text(rng, 400) for _ in range(25)]
    edited = [
        f"{text} {generate_text(rng, rng.randint(0, 8))}"
        for text in rng.choices(originals, k=100)
    ]
    return [
        *odd_rows(),
        *make_document_rows(
            [
                *originals,
                *edited,
                *[originals[0].replace("k", "K")] * 60,
                "ONE",
                "one two",
            ]
        ),
    ]


@pytest.fixture(scope="module")
def expected(corpus):
    hashes = [reference_simhash(text) for _, text, _ in corpus]
    min_id_by_hash = {}
    for group in reference_clusters(set(hashes), 3):
        ids = [
            row[0]
            for row, value in zip(corpus, hashes, strict=True)
            if value in group and row[0] is not None
        ]
        min_id_by_hash |= dict.fromkeys(group, min(ids, default=None))
    return [
        (row[0], f"{value:016x}", min_id_by_hash[value])
        for row, value in zip(corpus, hashes, strict=True)
    ]


def test_groups_match_brute_force_comparison(any_size, corpus, expected):
    assert Counter(
        map(tuple, NearDuplicates().group(documents(any_size, corpus)).collect())
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark, corpus, expected):
    expected_rows = {
        row
        for row, (doc_id, _, min_id) in zip(corpus, expected, strict=True)
        if doc_id == min_id
    }
    assert Counter(
        check_passthrough_and_collect(NearDuplicates().remove(documents(spark, corpus)))
    ) == Counter(expected_rows)


@pytest.mark.parametrize(("distance", "parts"), [(0, 2), (3, 2), (3, 3), (6, 5)])
def test_edges_preserve_connectivity_across_dense_groups_chains_and_tiles(
    spark, monkeypatch, distance, parts
):
    monkeypatch.setattr(pigeonhole, "part_count", lambda *_: parts)
    rng = random.Random(14)
    hashes = [flip_random_bits(rng, 0, rng.randint(0, 9)) for _ in range(500)]
    for _ in range(100):
        hashes.append(rng.getrandbits(64) - 2**63)
        hashes += [
            flip_random_bits(rng, hashes[-1], distance + rng.randint(0, 1))
            for _ in range(3)
        ]
    edges = collect_sorted_rows(
        pigeonhole.find_near_duplicate_edges(
            fingerprints(spark, set(hashes)), distance, tile_size=16
        )
    )
    assert reference_components(hashes, edges) == reference_clusters(
        set(hashes), distance
    )


def test_thresholds_minimize_cost_without_false_negatives():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 50)).cumsum(axis=1)
    for i, allocation in enumerate(pigeonhole.allocate_thresholds(costs).T):
        feasible = [
            thresholds
            for thresholds in product(range(-1, 4), repeat=3)
            if sum(thresholds) == 3 - 3 + 1
        ]
        assert tuple(allocation) == min(
            feasible,
            key=lambda thresholds: costs[[0, 1, 2], np.add(thresholds, 1), i].sum(),
        )


def test_search_plan_groups_correlated_bits_and_skips_their_part(spark):
    rng = random.Random(15)
    correlated_bits = range(0, 63, 3)
    mask = sum(1 << bit for bit in correlated_bits)
    hashes = np.array(
        [rng.getrandbits(63) & ~mask | rng.choice([0, mask]) for _ in range(4000)]
    )
    plan = pigeonhole.SearchPlan.fit(fingerprints(spark, hashes.tolist()), distance=3)
    assert sorted(plan.parts[0]) == list(correlated_bits)
    assert {
        tuple(allocation)
        for allocation in pigeonhole.allocate_thresholds(
            plan.costs(hashes.view(np.uint64))
        ).T
    } == {(-1, 1, 1)}


def test_large_corpus_uses_fewer_parts():
    assert [
        pigeonhole.part_count(count, distance=3) for count in (10**5, 10**10)
    ] == [3, 2]


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicates().group(documents(spark, [])).isEmpty()
