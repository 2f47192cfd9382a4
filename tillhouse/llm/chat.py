"""Format conversations as training windows within a token budget, and parse those windows back into turns.

A turn is serialised as ``<turn>role<text>text</turn>`` plus a newline. Any of the three markers inside a role or text
is escaped by inserting a backslash after its ``<``, even if backslashes are already there. Other text is unchanged.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tillhouse.llm.corpus import let, text_or_empty, word_count
from tillhouse.llm.tasks import (
    Batches,
    map_arrow_partitions,
    split_batches_by_text_size,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import running_total
from tillhouse.scratch import materialize

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
_MARKER_TAIL = r"\\*+(?:turn|text|/turn)>"

# Conversations are windowed in sections of this many token budgets, to bound the size of any single row.
_BUDGETS_PER_SECTION = 32
_BYTES_PER_ROW = 100

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"


def escape(text: Column) -> Column:
    """Escape all turn markers in ``text``."""
    return regexp_replace(text, f"<(?={_MARKER_TAIL})", r"<\\")


def unescape(text: Column) -> Column:
    """Restore the markers escaped by :func:`escape`."""
    return regexp_replace(text, rf"<\\(?={_MARKER_TAIL})", "<")


@dataclass(frozen=True)
class ChatWindows:
    """Split conversations into windows at turn boundaries.

    A window holds at most ``budget`` tokens: the system turn, if the conversation starts with one, then up to
    ``history`` tokens of turns from earlier windows, then as many new turns as fit. The loss mask covers only the
    text of new assistant turns. A turn's token count is that of its text plus ``turn_overhead``.

    Turns are shuffled once, by conversation. Conversations larger than ``max_task_bytes`` use a more expensive
    path that distributes them across tasks and produces the same windows.
    """

    budget: int = 512
    history: int = 128
    turn_overhead: int = 4
    max_task_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.history < self.budget or self.turn_overhead < 1:
            raise ValueError(
                "history must be below the budget, and a turn must cost at least one token"
            )

    def format(self, turns: DataFrame, text_tokens: Column | None = None) -> DataFrame:
        """Build training windows from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

        ``text_tokens`` defaults to the word count. Returns ``conv_id``, ``first_turn`` (the 1-based position of the
        first new turn), ``repeated_turns`` (the number of turns before it in the window), ``n_tokens``, ``text``,
        and ``loss_spans`` (code point offsets, end exclusive).

        Every row is a turn, including duplicates. Turns are ordered by number, nulls last, then by role and text.
        A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Turns are
        never truncated or dropped: an oversized turn gets a window with no history and ``n_tokens`` over the budget.
        """
        regular_windows, oversized_windows = self._by_size(turns, text_tokens)
        return (
            regular_windows
            if oversized_windows is None
            else regular_windows.union(oversized_windows)
        )

    def digests(self, turns: DataFrame, text_tokens: Column | None = None) -> DataFrame:
        """Compute :func:`conversation_digests` over the windows of ``turns``, for conversations of any size.

        Those over ``max_task_bytes`` are hashed window by window in Python, as Spark has no incremental SHA-256.
        """
        regular_windows, oversized_windows = self._by_size(turns, text_tokens)
        digests = conversation_digests(regular_windows)
        return (
            digests
            if oversized_windows is None
            else digests.union(_compute_digests_in_batches(oversized_windows))
        )

    def _by_size(
        self, turns: DataFrame, text_tokens: Column | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the windows of conversations that fit in one task, and of oversized ones (None if there are none)."""
        token_count = (
            word_count(text_or_empty())
            if text_tokens is None
            else greatest(text_tokens.cast("long"), lit(0))
        )
        prepared = turns.select(
            "conv_id",
            "turn",
            coalesce("role", lit("")).alias("role"),
            text_or_empty().alias("text"),
            (token_count + self.turn_overhead).alias("tokens"),
        )
        sizes = prepared.groupBy("conv_id").agg(
            F.sum(octet_length("text") + _BYTES_PER_ROW).alias("bytes")
        )
        oversized_ids = materialize(
            sizes.filter(col("bytes") > self.max_task_bytes).select("conv_id")
        )
        if oversized_ids.isEmpty():
            return self._within_tasks(prepared), None
        regular, oversized = (
            skew_join(prepared, oversized_ids, ["conv_id"], how, nulls_match=True)
            for how in ("anti", "semi")
        )
        return self._within_tasks(regular), self._across_tasks(oversized)

    def _within_tasks(self, turns: DataFrame) -> DataFrame:
        running_frame = (
            Window.partitionBy("conv_id")
            .orderBy(*_turn_sort_order())
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        prefix_sums = {
            "place": count("*").over(running_frame),
            "before": F.sum("tokens").over(running_frame) - col("tokens"),
        }
        indexed_turns = turns.withColumns(prefix_sums).select("conv_id", _turn_struct())
        indexed_turns = indexed_turns.withColumn(
            "system",
            first(_system_turn(), ignorenulls=True).over(Window.partitionBy("conv_id")),
        )
        return self._windows(
            self._sections(indexed_turns, first("system").alias("system"))
        )

    def _across_tasks(self, turns: DataFrame) -> DataFrame:
        indexed_turns = materialize(
            running_total(turns, ["conv_id"], _turn_sort_order(), col("tokens")).select(
                "conv_id", _turn_struct()
            )
        )
        system_turns = indexed_turns.select(
            "conv_id", _system_turn().alias("system")
        ).dropna(subset="system")
        sections = skew_join(
            self._sections(indexed_turns),
            system_turns,
            ["conv_id"],
            nulls_match=True,
            skewed_like=indexed_turns,
        )
        return self._windows(sections)

    def _sections(self, indexed_turns: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Collect each section's ``turns``, including those before its ``origin`` that may be needed as history."""
        section_size = _BUDGETS_PER_SECTION * self.budget
        turn_offset = col("turn.before")
        origins = sequence(
            turn_offset - turn_offset % section_size,
            turn_offset + self.history,
            lit(section_size),
        )
        sections = indexed_turns.withColumn("origin", explode(origins)).groupBy(
            "conv_id", "origin"
        )
        return sections.agg(
            sort_array(collect_list("turn")).alias("turns"), *extra_aggs
        )

    def _windows(self, sections: DataFrame) -> DataFrame:
        span, system_turn = col("span"), col("system")
        span_turns = F.filter(
            "turns",
            lambda turn: (turn["before"] >= span["start"])
            & (turn["after"] <= span["end"]),
        )
        window_turns = when(
            system_turn["after"] <= span["start"],
            array_prepend(span_turns, system_turn),
        ).otherwise(span_turns)
        windows = sections.withColumn("span", explode(self._spans()))
        return _render_windows(
            windows.select(
                "conv_id", span["new"].alias("new"), window_turns.alias("turns")
            )
        )

    def _spans(self) -> Column:
        """Compute a section's window bounds as token offsets: history ``start``, first ``new`` turn, and ``end``."""
        system_tokens = coalesce("system.after", lit(0))
        available_tokens = self.budget - system_tokens

        def add_turn(spans: Column, turn: Column) -> Column:
            last_span = try_element_at(spans, lit(-1))
            fits = (
                turn["after"] - greatest(last_span["start"], system_tokens)
                <= available_tokens
            ) | (last_span["end"] == system_tokens)
            extended_spans = array_append(
                F.slice(spans, 1, size(spans) - 1),
                last_span.withField("end", turn["after"]),
            )
            min_start = greatest(
                turn["before"] - self.history,
                turn["after"] - available_tokens,
                system_tokens,
            )
            start = least(
                turn["before"],
                array_min(F.filter("turns.before", lambda offset: offset >= min_start)),
            )
            new_span = struct(
                start.alias("start"),
                turn["before"].alias("new"),
                turn["after"].alias("end"),
            )
            return when(last_span.isNotNull() & fits, extended_spans).otherwise(
                array_append(spans, new_span)
            )

        section_turns = F.filter("turns", lambda turn: turn["before"] >= col("origin"))
        return aggregate(
            section_turns,
            array().cast("array<struct<start:long,new:long,end:long>>"),
            add_turn,
        )


def read_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding its new ``turns`` (role and text) and the ``targets`` under its loss mask."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, TEXT_START, 1), TURN_START, -1)
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, TEXT_START, -1)).alias("text"),
        )

    def extract_target(span: Column) -> Column:
        return unescape(
            substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    new_turns = F.filter(
        split("text", TURN_END),
        lambda turn, index: (index >= col("repeated_turns")) & (turn != ""),
    )
    return windows.withColumns(
        {
            "turns": transform(new_turns, parse_turn),
            "targets": transform("loss_spans", extract_target),
        }
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute each conversation's counts and SHA-256 digests from its windows, for validation against the source.

    Each conversation is aggregated into one row. Use :meth:`ChatWindows.digests` if some are too large for that.
    """
    loss_text = array_join("parts.loss", "")
    return (
        _build_digest_parts(windows)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(struct("first_turn", "text", "loss"))).alias(
                "parts"
            ),
            F.sum("n_turns").alias("n_turns"),
            F.sum("formatted_chars").alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("parts.text", ""), 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
            "n_windows",
        )
    )


def _build_digest_parts(windows: DataFrame) -> DataFrame:
    """Return each window's contribution to its conversation's transcript (``text``), ``loss`` text and counts."""
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return read_windows(windows).select(
        "conv_id",
        "first_turn",
        size("turns").alias("n_turns"),
        length("text").alias("formatted_chars"),
        array_join(transcript, "").alias("text"),
        array_join("targets", "").alias("loss"),
    )


def _compute_digests_in_batches(windows: DataFrame) -> DataFrame:
    """Compute the same result as :func:`conversation_digests`, holding one batch of windows in memory at a time."""

    def hash_partition(batches: Batches) -> Iterator[list]:
        parts = (
            part
            for chunk in split_batches_by_text_size(batches)
            for part in chunk.to_pylist()
        )
        for conv_id, conversation in groupby(parts, itemgetter("conv_id")):
            transcript_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_windows = 0
            for part in conversation:
                transcript_hash.update(part["text"].encode())
                loss_hash.update(part["loss"].encode())
                n_turns += part["n_turns"]
                loss_chars += len(part["loss"])
                formatted_chars += part["formatted_chars"]
                n_windows += 1
            row = (
                conv_id,
                n_turns,
                transcript_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
                n_windows,
            )
            yield [[value] for value in row]

    sorted_parts = (
        _build_digest_parts(windows)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return map_arrow_partitions(
        sorted_parts,
        hash_partition,
        f"conv_id {dict(windows.dtypes)['conv_id']}, {_DIGEST_SCHEMA}",
    )


def _turn_sort_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("role"), col("text")]


def _turn_struct() -> Column:
    """Build a turn struct with escaped role and text, and the cumulative token counts ``before`` and ``after`` it."""
    end_offset = (col("before") + col("tokens")).alias("after")
    escaped_columns = [escape(col(name)).alias(name) for name in ("role", "text")]
    return struct("place", "before", end_offset, *escaped_columns).alias("turn")


def _system_turn() -> Column:
    return when((col("turn.place") == 1) & (col("turn.role") == "system"), col("turn"))


def _render_windows(windows: DataFrame) -> DataFrame:
    """Render each window's ``turns`` as text. Turns from token offset ``new`` onwards appear for the first time."""

    def render_turn(turn: Column) -> Column:
        return concat(
            lit(TURN_START), turn["role"], lit(TEXT_START), turn["text"], lit(TURN_END)
        )

    def is_new(turn: Column) -> Column:
        return turn["before"] >= col("new")

    def build_loss_spans(char_offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            end = char_offsets[index + 1] - len(TURN_END)
            text_span = struct(
                (end - length(turn["text"])).alias("start"), end.alias("end")
            )
            return when(is_new(turn) & (turn["role"] == "assistant"), text_span)

        return F.filter(transform("turns", build_span), lambda span: span.isNotNull())

    char_offsets = aggregate(
        "turns",
        array(lit(0)),
        lambda acc, turn: array_append(
            acc, element_at(acc, -1) + length(render_turn(turn))
        ),
    )
    token_count = aggregate(
        "turns",
        lit(0).cast("long"),
        lambda acc, turn: acc + turn["after"] - turn["before"],
    )
    return windows.select(
        "conv_id",
        F.filter("turns", is_new)[0]["place"].alias("first_turn"),
        size(F.filter("turns", lambda turn: ~is_new(turn))).alias("repeated_turns"),
        token_count.alias("n_tokens"),
        array_join(transform("turns", render_turn), "").alias("text"),
        let(char_offsets, build_loss_spans).alias("loss_spans"),
    )
