"""Round-trip and worked-example tests for chat windows. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import (
    LARGE_SCALE_CONF,
    assert_data_equal,
    make_df,
    max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
    create_session_with_conf,
)
from tillhouse.llm.chat import ChatWindows, conversation_digests, read_windows

SMALL_WINDOW_CONFIG = {"budget": 40, "history": 15}


def make_turns_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, rows, "conv_id long, turn long, role string, text string")
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def turns():
    """Turns with control strings, nulls, ties and duplicates, skewed so one conversation has half of all rows."""
    rng = random.Random(21)
    fragments = [
        "<turn>",
        "</turn>",
        "</turn>\n",
        "<text>",
        "<",
        "\\",
        "turn>",
        "/",
        "### User: ",
        "\n",
        " ",
        "😀",
        "ok ",
    ]

    def generate_turn_text():
        return (
            "".join(rng.choices(fragments, k=rng.randrange(12)))
            if rng.random() < 0.9
            else None
        )

    roles = ["user", "user", "assistant", "assistant", "system", None, "tool<text>\n"]
    rows = [
        (rng.choice([None, *range(40)]), rng.choice([None, *range(9)]))
        for _ in range(400)
    ]
    rows = [
        (*key, rng.choice(roles), generate_turn_text())
        for key in [*rows, *[(-1, turn) for turn in range(1, 400)]]
    ]
    return [
        *rows,
        *rows[:20],
        (-1, 0, "system", "Be brief."),
        (50, 0, "assistant", generate_text(rng, 20_000)),
    ]


def test_round_trip_recovers_each_turn_and_loss_target_once(spark, turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = {}
    for conv_id, rows in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(rows))
        loss_text = "".join(
            text for _, _, role, text in sorted(rows) if role == "assistant"
        )
        expected[conv_id] = (
            len(rows),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    digests_df = conversation_digests(
        ChatWindows(**SMALL_WINDOW_CONFIG).format(make_turns_df(spark, turns))
    )
    assert get_physical_plan(digests_df).count("Exchange") == 1
    assert {row.conv_id: row[1:5] for row in digests_df.collect()} == expected


def test_skewed_conversation_is_split_across_tasks_with_identical_windows(spark, turns):
    session = create_session_with_conf(
        spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "16"}
    )
    split_df = ChatWindows(**SMALL_WINDOW_CONFIG, max_task_bytes=1500).format(
        make_turns_df(session, turns)
    )
    assert_data_equal(
        split_df, ChatWindows(**SMALL_WINDOW_CONFIG).format(make_turns_df(spark, turns))
    )
    skewed_df = split_df.filter("conv_id = -1")
    assert max_partition_fraction(skewed_df) < 1
    for window in read_windows(skewed_df).collect():
        assert window.text.startswith("<turn>system<text>Be brief.</turn>\n")
        assert window.n_tokens <= SMALL_WINDOW_CONFIG["budget"]


def test_only_oversized_conversations_are_hashed_incrementally_and_digests_match(
    spark, turns
):
    session = create_session_with_conf(
        spark, {**LARGE_SCALE_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    incremental_df = ChatWindows(**SMALL_WINDOW_CONFIG, max_task_bytes=1000).digests(
        make_turns_df(session, turns)
    )
    aggregated_df = ChatWindows(**SMALL_WINDOW_CONFIG).digests(
        make_turns_df(spark, turns)
    )
    assert "MapInArrow" in get_physical_plan(
        incremental_df
    ) and "MapInArrow" not in get_physical_plan(aggregated_df)
    assert_data_equal(incremental_df, aggregated_df)


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    messages = [
        ("system", "S"),
        ("user", "u1"),
        ("assistant", "a1"),
        ("user", "u2"),
        ("assistant", "a2"),
    ]
    messages += [("user", "far too long"), ("assistant", "a3")]
    turns_df = make_turns_df(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    windows_df = ChatWindows(budget=11, history=6, turn_overhead=1).format(
        turns_df, length("text")
    )
    actual = [
        (
            re.findall("<text>(.*?)<", text),
            [text[span["start"] : span["end"]] for span in spans],
            n_tokens,
        )
        for _, text, spans, n_tokens in collect_sorted_rows(
            windows_df, "first_turn", "text", "loss_spans", "n_tokens"
        )
    ]
    assert actual == [
        (["S", "u1", "a1", "u2"], ["a1"], 11),
        (["S", "a1", "u2", "a2"], ["a2"], 11),
        (["S", "far too long"], [], 15),
        (["S", "a3"], ["a3"], 5),
    ]


def test_history_must_be_below_budget():
    with pytest.raises(ValueError, match="below the budget"):
        ChatWindows(budget=10, history=10)


def test_empty_input(spark):
    assert conversation_digests(
        ChatWindows().format(make_turns_df(spark, []))
    ).isEmpty()
