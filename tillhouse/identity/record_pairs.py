"""Candidate pair generation (blocking) and field-level comparison of customer records."""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    get,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    upper,
    when,
    xxhash64,
)

from tillhouse.functions.aggregates import alias_columns
from tillhouse.functions.text import empty_to_null, label, recode
from tillhouse.identity.contacts import email_key, phone_key
from tillhouse.operators.joins import join_pair_attributes, skew_join
from tillhouse.operators.ordered import with_row_number
from tillhouse.operators.pairs import expand_member_pairs
from tillhouse.operators.similarity import find_similar_texts
from tillhouse.rules import GENDER_CODES, CustomerRules
from tillhouse.scratch import materialize

MAX_NAME_EDITS = 2
RANDOM_PAIRS_PER_RECORD = 5

# High-cardinality fields used as blocking keys for candidate generation.
_IDENTIFYING_FIELDS = ("birth_date", "email", "phone")

# Records that match on every field of a rule are compared. No rule uses a contact field alone, because
# a placeholder address can be shared by a large number of unrelated customers.
_EXACT_BLOCKING_RULES = (
    *combinations(_IDENTIFYING_FIELDS, 2),
    ("sorted_name", "city"),
    ("phone", "city"),
    ("phone", "given_name"),
    ("email", "given_name", "city"),
)


def build_normalised_profiles(bronze: DataFrame, rules: CustomerRules) -> DataFrame:
    """Return each id's latest record with case, punctuation and word order normalised. Invalid fields become null."""
    given_name_first = regexp_replace(
        lower("customer_name"), r"^([^,]*+),([^,]*+)\z", "$2 $1"
    )
    tokens = regexp_extract_all(
        regexp_replace(given_name_first, "['’.]", ""), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    gender_mapping = {**GENDER_CODES, **{code: code for code in GENDER_CODES.values()}}
    return (
        rules.latest(bronze)
        .filter(col("customer_id") != "")
        .select(
            "customer_id",
            empty_to_null(array_join(tokens, " ")).alias("name"),
            empty_to_null(array_join(sort_array(tokens), " ")).alias("sorted_name"),
            get(tokens, 0).alias("given_name"),
            rules.values()["date_of_birth"].cast("string").alias("birth_date"),
            label("city").alias("city"),
            label("state").alias("state"),
            email_key(col("email")).alias("email"),
            phone_key(col("phone")).alias("phone"),
            recode(upper("gender"), gender_mapping, default=lit(None)).alias("gender"),
        )
    )


def generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return pairs that share an identifying field and have equal or similar names, or match an exact blocking rule.

    The result depends only on record contents, not on ids or block sizes.
    """

    def assign_shared_blocks(rules: Iterable[Sequence[str]]) -> DataFrame:
        """Return one row per record and rule, excluding singleton blocks. Hash collisions only add candidates."""
        keys = [
            when(concat(*rule).isNotNull(), xxhash64(lit(" ".join(rule)), *rule))
            for rule in rules
        ]
        blocked_profiles = profiles.withColumn("block", explode(array(*keys))).dropna(
            subset="block"
        )
        shared_blocks = materialize(
            blocked_profiles.groupBy("block").count().filter("count > 1").drop("count")
        )
        return skew_join(blocked_profiles, shared_blocks, ["block"], "semi")

    name_variant = explode(array_distinct(array("name", "sorted_name"))).alias("text")
    name_blocks = assign_shared_blocks(
        (field,) for field in _IDENTIFYING_FIELDS
    ).select("customer_id", "block", name_variant)
    name_blocks = materialize(name_blocks.dropna())
    exact_blocks = assign_shared_blocks(_EXACT_BLOCKING_RULES).select(
        "block", "customer_id"
    )
    members = materialize(
        exact_blocks.union(
            name_blocks.select(xxhash64("block", "text"), "customer_id")
        ).toDF("group", "id")
    )

    similar_names = find_similar_texts(name_blocks, ["block"], "text", MAX_NAME_EDITS)
    links = similar_names.select(
        xxhash64("block", "text_a"), xxhash64("block", "text_b")
    )
    links = links.union(
        members.select("group").distinct().select("group", "group")
    ).toDF("group_a", "group_b")
    return materialize(expand_member_pairs(links, members))


def sample_random_pairs(profiles: DataFrame) -> DataFrame:
    """Pair each distinct profile with the next few in a deterministic pseudo-random order independent of the ids."""
    profile_hash = xxhash64(*profiles.drop("customer_id").columns).alias("lot")
    distinct_profiles = profiles.groupBy(profile_hash).agg(
        F.min("customer_id").alias("customer_id")
    )
    ranked = with_row_number(distinct_profiles, [], [col("lot")]).drop("lot")
    next_positions = sequence(col("place") + 1, col("place") + RANDOM_PAIRS_PER_RECORD)
    left_side = ranked.select(
        col("customer_id").alias("id_a"), explode(next_positions).alias("place")
    )
    return left_side.join(ranked.toDF("id_b", "place"), "place").drop("place")


def compare_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each field's agreement level per (``id_a``, ``id_b``) pair, or null if either record lacks the field."""
    records = profiles.select(
        col("customer_id").alias("id"), struct("*").alias("record")
    )
    pairs = join_pair_attributes(pairs, records, "id")
    a, b = col("record_a"), col("record_b")

    def is_equal(field: str) -> Column:
        return a[field] == b[field]

    def is_similar(max_edits: int, field: str) -> Column:
        return levenshtein(a[field], b[field], max_edits) >= 0

    def compare_field(field: str, **conditions: Column) -> Column:
        return coalesce(
            *[
                when(condition, name)
                for name, condition in {
                    **conditions,
                    "different": ~is_equal(field),
                }.items()
            ]
        )

    day_and_month_swapped = (
        regexp_replace(a["birth_date"], r"-(\d\d)-(\d\d)", "-$2-$1") == b["birth_date"]
    )
    levels = {
        "name": compare_field(
            "name",
            same=is_equal("sorted_name"),
            close=is_similar(MAX_NAME_EDITS, "name")
            | is_similar(MAX_NAME_EDITS, "sorted_name"),
            shared_word=arrays_overlap(split(a["name"], " "), split(b["name"], " ")),
        ),
        "birth_date": compare_field(
            "birth_date",
            same=is_equal("birth_date"),
            close=is_similar(1, "birth_date") | day_and_month_swapped,
        ),
        "place": compare_field(
            "city",
            same_city=is_equal("city"),
            same_state=is_equal("state") & ~is_equal("city"),
        ),
        **{
            field: compare_field(field, same=is_equal(field))
            for field in ("email", "phone", "gender")
        },
    }
    return pairs.select(
        col("id_a").alias("customer_id_a"),
        col("id_b").alias("customer_id_b"),
        *alias_columns(levels)
    )
