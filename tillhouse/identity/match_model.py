"""Unsupervised probabilistic record linkage for customers.

Implements the Fellegi-Sunter model ("A theory for record linkage", 1969). Each field of a pair has an
agreement level, weighted by how much more often that level occurs among matches than among non-matches.
Non-match rates (u probabilities) are estimated from random pairs. Match rates (m probabilities) and
the number of matches are fitted to the candidate pairs by expectation-maximisation.

Spark aggregates all pairs into counts per agreement pattern, of which there are at most 2,160.
"""

import math
from collections import Counter
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from tillhouse.functions.text import recode
from tillhouse.identity.record_pairs import (
    generate_candidate_pairs,
    build_normalised_profiles,
    compare_pairs,
    sample_random_pairs,
)
from tillhouse.rules import CUSTOMERS, CustomerRules
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently

# Agreement levels for each field, with initial estimates of their m probabilities.
# A field missing from either record has no level and contributes no weight.
INITIAL_MATCH_RATES = {
    "name": {"same": 0.7, "close": 0.2, "shared_word": 0.05, "different": 0.05},
    "birth_date": {"same": 0.9, "close": 0.05, "different": 0.05},
    "place": {"same_city": 0.8, "same_state": 0.1, "different": 0.1},
    "email": {"same": 0.5, "different": 0.5},
    "phone": {"same": 0.5, "different": 0.5},
    "gender": {"same": 0.95, "different": 0.05},
}

Pattern = tuple[str | None, ...]
Rates = dict[str, dict[str, float]]


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter parameters: the prior log odds of a match and an additive weight per field and agreement level."""

    prior: float
    weights: Rates

    @classmethod
    def fit(
        cls,
        candidate_counts: Counter[Pattern],
        random_counts: Counter[Pattern],
        num_records: int,
        iterations: int = 50,
    ) -> Self:
        """Fit the model to the pattern counts of candidate and random pairs drawn from ``num_records`` records.

        Non-candidate pairs are treated as non-matches so that candidate selection does not bias the odds.
        """
        num_pairs = num_records * (num_records - 1) / 2
        u_probs, m_probs, num_matches = (
            _estimate_level_rates(random_counts),
            INITIAL_MATCH_RATES,
            candidate_counts.total() / 2,
        )
        for _ in range(iterations):
            model = cls(
                math.log((num_matches + 1) / (num_pairs - num_matches + 1)),
                {
                    field: {
                        level: math.log(rate / u_probs[field][level])
                        for level, rate in rates.items()
                    }
                    for field, rates in m_probs.items()
                },
            )
            expected = Counter(
                {
                    pattern: count * model.probability(pattern)
                    for pattern, count in candidate_counts.items()
                }
            )
            m_probs, num_matches = (
                _estimate_level_rates(expected, INITIAL_MATCH_RATES),
                expected.total(),
            )
        return model

    def probability(self, pattern: Pattern) -> float:
        """Return the match probability for an agreement pattern."""
        weight = sum(
            weights.get(level, 0)
            for weights, level in zip(self.weights.values(), pattern, strict=True)
        )
        return 1 / (1 + math.exp(-self.prior - weight))

    def score(self, comparisons: DataFrame) -> DataFrame:
        """Add ``match_weight`` (the fields' summed log likelihood ratios) and ``match_probability`` to each pair."""
        weight = sum(
            recode(col(field), weights, default=lit(0.0))
            for field, weights in self.weights.items()
        )
        probability = 1 / (1 + exp(-self.prior - col("match_weight")))
        return comparisons.withColumn("match_weight", weight).withColumn(
            "match_probability", probability
        )


def match_probabilities(
    bronze: DataFrame, rules: CustomerRules = CUSTOMERS
) -> DataFrame:
    """Return candidate pairs of customer ids with their per-field agreement levels and match probability.

    Uses the latest record for each id, whether or not it passes silver validation.
    """
    profiles = materialize(build_normalised_profiles(bronze, rules))
    candidates, random_counts, num_records = run_concurrently(
        bronze.sparkSession,
        lambda: materialize(
            compare_pairs(generate_candidate_pairs(profiles), profiles)
        ),
        lambda: _count_patterns(compare_pairs(sample_random_pairs(profiles), profiles)),
        profiles.count,
    )
    scored = MatchModel.fit(
        _count_patterns(candidates), random_counts, num_records
    ).score(candidates)
    return scored.withColumnsRenamed(
        {field: f"{field}_agreement" for field in INITIAL_MATCH_RATES}
    )


def _count_patterns(comparisons: DataFrame) -> Counter[Pattern]:
    count_rows = comparisons.groupBy(*INITIAL_MATCH_RATES).count().collect()
    return Counter(
        {tuple(pattern): count for *pattern, count in sorted(count_rows, key=repr)}
    )


def _estimate_level_rates(
    pattern_counts: Counter[Pattern], prior_rates: Rates | None = None
) -> Rates:
    """Estimate each agreement level's frequency among the pairs where the field is present.

    Counts are smoothed with one pseudo-observation, distributed by ``prior_rates`` or uniformly if omitted.
    """
    rates = {}
    for index, (field, levels) in enumerate(INITIAL_MATCH_RATES.items()):
        counts = Counter(
            prior_rates[field]
            if prior_rates
            else dict.fromkeys(levels, 1 / len(levels))
        )
        for pattern, count in pattern_counts.items():
            if pattern[index] is not None:
                counts[pattern[index]] += count
        rates[field] = {
            level: count / counts.total() for level, count in counts.items()
        }
    return rates
