"""Quality filters for repetition within a document and boilerplate lines shared across a host's documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    join_by_row_key,
    let,
    row_key,
    text_or_empty,
    replace_text,
    words,
)
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5

# Bottom-k MinHash sketch size: texts are near-duplicates if their k smallest word hashes match.
_SKETCH_WORDS = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for removing boilerplate lines and rejecting low-quality documents.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of its words are in repeated 5-grams.

    A line is boilerplate if it appears in more than ``max_line_documents`` distinct documents from the same ``host``,
    regardless of host size. Lines of at most ``chance_line_words`` words can recur by chance on a large host, so they
    must also appear in more than ``max_line_share`` of its documents. Line matching ignores case, whitespace and
    numeric values, and lines without words are always kept. Documents with a null host are treated as a single host.

    Exact duplicates count as one document and are left to deduplication. If most documents containing a line are
    near-duplicates of each other, the line is treated as content: one of them keeps it so the text is not lost.

    A document is also rejected if fewer than ``min_words`` words, or less than ``min_share_left`` of its words,
    remain after boilerplate removal. Values exactly at a threshold pass.
    """

    host: str = "source"
    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_share_left: float = 0.2
    chance_line_words: int = 2

    def judge(self, docs: DataFrame) -> DataFrame:
        """Compute quality metrics and a pass/fail result for each row, without shuffling the text.

        Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
        duplicate an earlier line), ``n_repeat_words``, ``base_failed`` (failed the base checks), ``kept``,
        ``removed_lines`` (zero-based line numbers) and ``removed_words`` (the word count of those lines).
        """
        return self._verdicts(docs).drop(*ROW_KEY)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass :meth:`judge`, with their boilerplate lines removed."""
        # Materialize before filtering; otherwise Spark recomputes the metrics to evaluate the filter.
        results = materialize(
            self._verdicts(docs).select(*ROW_KEY, "kept", "removed_lines").distinct()
        )
        text = col("row.text")
        removed_lines = col("removed_lines")

        def remove_boilerplate(lines: Column) -> Column:
            retained_indices = array_except(
                sequence(lit(0), size(lines) - 1), removed_lines
            )
            return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

        cleaned_text = when(
            size(removed_lines) > 0, let(split(text, "\n"), remove_boilerplate)
        ).otherwise(text)
        return replace_text(
            join_by_row_key(docs, results.filter("kept"), "inner", self.host),
            cleaned_text,
        )

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        text = col("text")
        all_words = col("words")
        n_words = col("n_words")
        metrics = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
                _repeat_count,
            ),
            "n_repeat_words": _count_words_in_repeated_windows(all_words),
        }
        base_failed = (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        removed_words = coalesce(_total(col("removed.words")), lit(0)).cast("long")
        too_few_remaining = n_words - removed_words < greatest(
            lit(self.min_words), self.min_share_left * n_words
        )
        return (
            docs.select(
                *row_key(self.host),
                "doc_id",
                text_or_empty().alias("text"),
                words(text_or_empty()).alias("words")
            )
            .select(
                *ROW_KEY,
                "doc_id",
                *[metric.cast("long").alias(name) for name, metric in metrics.items()]
            )
            .join(self._boilerplate(docs), ROW_KEY, "left")
            .withColumns(
                {
                    "base_failed": base_failed,
                    "kept": ~base_failed & ~too_few_remaining,
                    "removed_lines": coalesce(
                        "removed.number", array().cast("array<int>")
                    ),
                    "removed_words": removed_words,
                }
            )
            .drop("removed")
        )

    def _boilerplate(self, docs: DataFrame) -> DataFrame:
        """Return the ``removed`` lines (line ``number`` and ``words`` count) of each document with boilerplate."""
        lines = materialize(self._hashed_lines(docs))
        host_counts = lines.groupBy("host_key").agg(
            count_distinct("content_key").alias("host_documents")
        )
        line_counts = lines.groupBy("host_key", "line_key", "words").agg(
            count_distinct("content_key").alias("documents")
        )
        line_counts = materialize(
            line_counts.filter(col("documents") > self.max_line_documents)
        )
        exceeds_max_share = col("documents") > self.max_line_share * col(
            "host_documents"
        )
        frequent_lines = skew_join(
            line_counts, materialize(host_counts), ["host_key"]
        ).filter((col("words") > self.chance_line_words) | exceeds_max_share)
        frequent_lines = materialize(frequent_lines.select("line_key", "documents"))
        candidate_lines = materialize(
            skew_join(lines, frequent_lines, ["line_key"], "inner")
        )
        boilerplate = skew_join(
            candidate_lines,
            materialize(_find_exempt_lines(candidate_lines)),
            ["content_key", "line_key"],
            "anti",
        )
        return boilerplate.groupBy(*ROW_KEY).agg(
            sort_array(collect_set(struct("number", "words"))).alias("removed")
        )

    def _hashed_lines(self, docs: DataFrame) -> DataFrame:
        keyed_docs = docs.select(
            *row_key(self.host),
            xxhash64(self.host).alias("host_key"),
            text_or_empty().alias("text")
        )
        keyed_docs = keyed_docs.withColumn(
            "group_key", xxhash64("host_key", _sketch(col("text")))
        )
        numbered_lines = posexplode(split("text", "\n")).alias("number", "line")
        lines = keyed_docs.select(*ROW_KEY, "host_key", "group_key", numbered_lines)
        normalised_words = words(regexp_replace(lower("line"), "[0-9]+", "0"))
        return (
            lines.filter(col("line").rlike(WORD_PATTERN))
            .withColumn("line", normalised_words)
            .withColumns(
                {"line_key": xxhash64("host_key", "line"), "words": size("line")}
            )
            .drop("line")
        )


def _sketch(text: Column) -> Column:
    hashes = array_distinct(transform(words(text), lambda word: xxhash64(word)))
    return F.slice(sort_array(hashes), 1, _SKETCH_WORDS)


def _find_exempt_lines(candidate_lines: DataFrame) -> DataFrame:
    """Return the ``(content_key, line_key)`` pairs that are exempt from boilerplate removal.

    If most documents containing a line belong to one near-duplicate group, that group's representative keeps the line.
    """
    group_counts = candidate_lines.groupBy("group_key", "line_key", "documents").agg(
        count_distinct("content_key").alias("members")
    )
    representatives = candidate_lines.groupBy("group_key").agg(
        F.min("content_key").alias("content_key")
    )
    return (
        group_counts.filter("2 * members > documents")
        .join(representatives, "group_key")
        .select("content_key", "line_key")
    )


def _total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _repeat_count(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_windows(all_words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting by hash makes duplicates adjacent."""
    num_ngrams = greatest(size(all_words) - WINDOW_WORDS + 1, lit(0))
    ngrams = arrays_zip(
        *[F.slice(all_words, offset + 1, num_ngrams) for offset in range(WINDOW_WORDS)]
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return _total(word_counts)

    def count_repeated_words(hashes: Column) -> Column:
        indexed_hashes = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        covered_count = let(
            let(sort_array(indexed_hashes), find_duplicate_starts), count_covered_words
        )
        return when(_repeat_count(hashes) > 0, covered_count).otherwise(0)

    return let(transform(ngrams, lambda ngram: xxhash64(ngram)), count_repeated_words)
