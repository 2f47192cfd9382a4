"""Tests for customer identity resolution. All people and their contact details are synthetic."""

import random
from datetime import date, timedelta
from itertools import combinations

import pytest

from tests.support import evaluate_rule, customer, customers, collect_sorted_rows
from tillhouse.identity.best_known import build_golden_records
from tillhouse.identity.clusters import identity_clusters
from tillhouse.identity.contacts import phone_key
from tillhouse.identity.match_model import match_probabilities


def test_phone_key_is_null_for_short_and_placeholder_numbers(spark):
    expected = {
        "+999 (555) 0001": "9995550001",
        "000-000-0000": None,
        "123456": None,
        "none": None,
        None: None,
    }
    assert evaluate_rule(spark, phone_key, expected) == expected


def test_ids_are_linked_transitively_and_through_older_versions(spark):
    bronze_df = customers(
        spark,
        customer("C3", 0, email="old@shop.example"),
        customer("C3", 1, email="new@shop.example"),
        customer(" C2", email="OLD@shop.example", phone="999-555-0001"),
        customer("C1", email="broken", phone="(999) 5550001"),
        customer("C4", email="broken"),
        customer("", email="new@shop.example"),
    )
    assert collect_sorted_rows(identity_clusters(bronze_df)) == [
        ("C1", "C1", 3),
        ("C2", "C1", 3),
        ("C3", "C1", 3),
        ("C4", "C4", 1),
    ]


def test_golden_record_keeps_latest_valid_value_per_field(spark):
    bronze_df = customers(
        spark,
        customer("C1", 0),
        customer("C1", 1, email="broken", city="Öst", gender="", phone=" "),
    )
    golden_records = collect_sorted_rows(
        build_golden_records(bronze_df), "email", "city", "gender", "phone", "records"
    )
    assert golden_records == [("ana@shop.example", "Öst", "F", None, 2)]


def get_pair_scores(spark, records):
    scored_df = match_probabilities(customers(spark, *records))
    weighted_pairs = collect_sorted_rows(
        scored_df, "customer_id_a", "customer_id_b", "match_weight"
    )
    return {frozenset(ids): weight for *ids, weight in weighted_pairs}


def test_all_pairs_in_a_block_are_scored_regardless_of_id_order(spark):
    def make_person(name, birth_year, **fields):
        return {
            "customer_name": name,
            "date_of_birth": f"19{birth_year}-01-01",
            "email": "none@shop.example",
            **fields,
        }

    birth_years = {"Jo Ker": 50, "Li Mar": 61, "Ed Ost": 72}
    household = [
        make_person(name, birth_year, phone="999 555 0001")
        for name, birth_year in birth_years.items()
    ]
    people = [
        {},
        {},
        {},
        {"customer_name": "Anna Bell"},
        *household,
        make_person("Uma Vik", 83),
    ]
    scores = get_pair_scores(
        spark,
        [
            customer(key, **fields)
            for key, fields in zip("ABCDEFGH", people, strict=True)
        ],
    )
    assert scores.keys() == set(
        map(frozenset, [*combinations("ABCD", 2), *combinations("EFG", 2)])
    )

    id_map = dict(zip("ABCDEFGH", "HGFEDCBA", strict=True))
    rescored = get_pair_scores(
        spark,
        [
            customer(key, **fields)
            for key, fields in zip("HGFEDCBA", people, strict=True)
        ],
    )
    assert {
        frozenset(map(id_map.get, ids)): weight for ids, weight in scores.items()
    } == pytest.approx(rescored)


class SyntheticPopulation:
    """Random customers, including noisy duplicates and distinct people who share a household phone and location."""

    def __init__(self, num_people: int = 1500, seed: int = 3):
        self.chance = random.Random(seed)
        self.given_names, self.family_names = (
            [self._word() for _ in range(count)] for count in (40, 200)
        )
        self.records = [self._person(f"A{n}") for n in range(num_people)]
        self.twins = {(f"A{n}", f"B{n}") for n in range(200)}
        self.records += [self._again(self.records[n], f"B{n}") for n in range(200)]
        self.records += [
            self._housemate(self.records[n], f"H{n}") for n in range(200, 240)
        ]

    def _word(self) -> str:
        return "".join(
            self.chance.choice("bdklmnrst") + self.chance.choice("aeiou")
            for _ in range(3)
        ).title()

    def _person(self, customer_id: str) -> dict:
        rng = self.chance
        city_index = self.chance.randrange(40)
        return customer(
            customer_id,
            customer_name=f"{rng.choice(self.given_names)} {rng.choice(self.family_names)}",
            email=(
                "none@shop.example"
                if rng.random() < 0.05
                else f"{customer_id}@shop.example"
            ),
            phone=f"999{rng.randrange(10**7):07}",
            gender=rng.choice(["Male", "Female"]),
            date_of_birth=str(date(1950, 1, 1) + timedelta(days=rng.randrange(18_000))),
            city=f"City {city_index}",
            state=f"State {city_index % 5}",
        )

    def _again(self, person: dict, customer_id: str) -> dict:
        given, family = person["customer_name"].split()
        name = self.chance.choice(
            [
                f"{family}, {given}",
                f"{given} {family[:-1]}",
                f"{given} {family}".upper(),
            ]
        )
        other_person = self._person(customer_id)
        changed_fields = self.chance.sample(
            ["email", "phone", "city", "date_of_birth"], 2
        )
        overrides = {
            field: None if field == "date_of_birth" else other_person[field]
            for field in changed_fields
        }
        return {
            **person,
            "customer_id": customer_id,
            "customer_name": name,
            **overrides,
        }

    def _housemate(self, person: dict, customer_id: str) -> dict:
        return {
            **self._person(customer_id),
            **{field: person[field] for field in ("phone", "city", "state")},
        }


def test_unsupervised_match_model_finds_duplicates_with_high_precision_and_recall(
    spark,
):
    population = SyntheticPopulation()
    scored_df = match_probabilities(customers(spark, *population.records))
    pairs = collect_sorted_rows(
        scored_df, "customer_id_a", "customer_id_b", "match_probability"
    )
    assert all(
        id_a < id_b and 0 <= probability <= 1 for id_a, id_b, probability in pairs
    )

    predicted_matches = {
        (id_a, id_b) for id_a, id_b, probability in pairs if probability > 0.5
    }
    assert len(predicted_matches & population.twins) >= 0.95 * len(population.twins)
    assert len(predicted_matches & population.twins) >= 0.95 * len(predicted_matches)
