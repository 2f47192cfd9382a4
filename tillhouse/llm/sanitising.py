"""Mask PII and the terms that could disclose it (C-sanitisation; Sánchez and Batet, 2016).

The protected entities are the identifiers detected in the corpus. An entity that appears in a fraction ``p`` of the
documents has an information content of ``-log2 p`` bits. The number of bits a term discloses is its pointwise mutual
information (PMI) with the entity. Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    decode,
    desc,
    encode,
    explode,
    isnull,
    length,
    lit,
    log2,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    ROW_KEY,
    join_by_row_key,
    let,
    most_frequent,
    row_key,
    text_or_empty,
    replace_text,
)
from tillhouse.llm.identifiers import IDENTIFIER_TYPES, find_identifiers
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import materialize

TERM = "term"

_TERM_CHARS = r"\p{L}\p{M}\p{N}"
_CHUNK_CHARS = 200
_COMMON_TERMS = 1 << 18
_UTF32_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Sanitiser:
    """Detects and masks identifiers and sensitive terms. Terms are case-insensitive runs of letters and digits.

    A term co-occurs with an entity if it is within ``context_words`` words of it. Documents with identical contexts
    count once, since duplicates add no evidence. A term is sensitive if it discloses more than ``max_disclosure`` of
    the entity's information content. A single co-occurrence may be chance, so two are required, in different
    documents, with the same or different entities. One is enough if it accounts for more than ``max_confidence`` of
    all documents containing the term.

    A sensitive term is masked in every document, whether or not the entity is present. It is generalised to a stem
    (its first ``stem_chars`` characters plus ``*``), or removed if it has at most ``stem_chars`` characters or the
    stem discloses as much. A stem itself only counts as sensitive if it also exceeds ``max_confidence``.
    """

    context_words: int = 5
    max_disclosure: float = 0.8
    max_confidence: float = 0.75
    stem_chars: int = 3

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a count per identifier type, ``base_sha256`` and ``spans`` for each row.

        ``spans`` is a comma-separated list of ``kind:start:end`` with code point offsets, sorted by kind and then by
        start, with terms last. ``base_sha256`` is the digest of that string excluding the terms. Documents with
        nothing to mask, including null or empty ones, get an empty string and its digest. No text is shuffled.
        """

        def format_spans(spans: Column) -> Column:
            formatted = transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            )
            return concat_ws(",", formatted)

        rank = array_position(lit([*IDENTIFIER_TYPES, TERM]), col("kind"))
        counts = {
            f"n_{kind}": count_if(col("kind") == kind) for kind in IDENTIFIER_TYPES
        }
        spans_by_doc = (
            self.spans(docs)
            .groupBy(*ROW_KEY)
            .agg(
                sort_array(
                    collect_list(struct(rank.alias("rank"), "start", "end", "kind"))
                ).alias("spans"),
                *[count.alias(name) for name, count in counts.items()],
            )
        )
        return (
            docs.select(*row_key(), "doc_id")
            .join(spans_by_doc, ROW_KEY, "left")
            .select(
                "doc_id",
                *[coalesce(name, lit(0)).alias(name) for name in counts],
                sha2(
                    format_spans(F.filter("spans", lambda span: span["kind"] != TERM)),
                    256,
                ).alias("base_sha256"),
                format_spans(col("spans")).alias("spans"),
            )
        )

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Return all documents with each span masked, e.g. as ``[EMAIL]``. Other texts and nulls are unchanged."""
        edit = struct("start", "covered", "end", "replacement")
        edits = (
            self.spans(docs)
            .filter("end > covered")
            .groupBy(*ROW_KEY)
            .agg(sort_array(collect_list(edit)).alias("edits"))
        )
        text = col("row.text")
        masked_text = when(isnull("edits"), text).otherwise(
            let(encode(text, "UTF-32"), _apply_edits)
        )
        return replace_text(
            join_by_row_key(docs, materialize(edits), "left"), masked_text
        )

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return the spans to mask in each distinct document: ``kind``, ``start``, ``end`` and ``replacement``.

        Identifiers of different kinds may overlap; ``covered`` is the maximum end offset of the preceding spans.
        Terms contained in an identifier do not get a separate span.
        """
        mentions = materialize(find_identifiers(docs, self.context_words))
        terms = docs.select(explode(self._forms(text_or_empty())).alias("term"))
        doc_frequencies = materialize(
            terms.groupBy(_term_key()).agg(F.count("*").alias("term_rows"))
        )
        sensitive_terms = materialize(
            self._revealing(mentions, doc_frequencies, docs.count())
        )
        term_spans = self._occurrences(docs, sensitive_terms, doc_frequencies, mentions)

        placeholder = concat(lit("["), upper("kind"), lit("]")).alias("replacement")
        identifier_spans = mentions.select(
            *ROW_KEY, "kind", "start", "end", placeholder
        )
        is_term = col("kind") == TERM
        span_window = Window.partitionBy(*ROW_KEY).orderBy(
            "start", is_term, desc("end"), "kind"
        )
        max_previous_end = coalesce(
            F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )
        return (
            identifier_spans.unionByName(term_spans)
            .withColumn("covered", max_previous_end)
            .filter(~is_term | (col("end") > col("covered")))
        )

    def _revealing(
        self, mentions: DataFrame, doc_frequencies: DataFrame, num_docs: int
    ) -> DataFrame:
        """Return ``term`` and ``term_key`` for terms and stems that exceed the disclosure threshold for any entity."""

        def aggregate_support(df: DataFrame, *keys: str) -> DataFrame:
            per_document = df.groupBy(*keys, *ROW_KEY, "copies").agg(
                F.min("context_key").alias("context_key")
            )
            counts = F.sum("copies").alias("rows"), count_distinct("context_key").alias(
                "contexts"
            )
            return per_document.groupBy(*keys).agg(
                *counts, F.min("content_key").alias("witness")
            )

        key_cols = {
            "entity": xxhash64("kind", lower("value")),
            "context_key": xxhash64("context"),
        }
        mentions = mentions.withColumns(key_cols)
        entities = aggregate_support(mentions, "entity").select(
            "entity", log2(num_docs / col("contexts")).alias("bits")
        )
        pairs = materialize(
            aggregate_support(self._neighbours(mentions), "entity", "term", "term_key")
        )

        confidence = col("contexts") / (
            col("contexts") + col("term_rows") - col("rows")
        )
        scored_pairs = (
            skew_join(pairs, doc_frequencies, ["term_key"], "inner")
            # Text directly adjacent to an identifier can leave a partial term in its context that is not a corpus term.
            .withColumn(
                "confidence", when(col("term_rows") >= col("rows"), confidence)
            ).dropna(subset="confidence")
        )
        mutual_information = col("bits") + log2("confidence")
        is_repeated = (F.max("contexts") > 1) | (F.min("witness") != F.max("witness"))
        # A stem aggregates the co-occurrences of many terms, so repetition is not evidence that it is sensitive.
        is_repeated &= ~col("term").endswith("*")
        return (
            skew_join(
                scored_pairs,
                entities,
                ["entity"],
                "inner",
                skewed_like=pairs,
                scatter_by=["term_key"],
            )
            .filter(mutual_information > self.max_disclosure * col("bits"))
            .groupBy("term", "term_key")
            .agg(
                (is_repeated | (F.max("confidence") > self.max_confidence)).alias(
                    "is_attested"
                )
            )
            .filter("is_attested")
            .select("term", "term_key")
        )

    def _occurrences(
        self,
        docs: DataFrame,
        sensitive_terms: DataFrame,
        doc_frequencies: DataFrame,
        mentions: DataFrame,
    ) -> DataFrame:
        """Return the spans of ``sensitive_terms`` in all documents.

        A broadcast anti join against a bounded list of the most frequent non-sensitive terms filters out most
        occurrences, including all stop words, before the join with the sensitive terms.
        """
        sensitive_stems = sensitive_terms.select(
            col("term").alias("stem"), lit(True).alias("stem_reveals")
        )
        can_generalise = isnull("stem_reveals") & (length("term") > self.stem_chars)
        # Generalising gives no protection if the stem only appears in documents that contain the term.
        can_generalise &= col("stem_rows") > col("term_rows")
        replacements = materialize(
            sensitive_terms.withColumn("stem", self._stem(col("term")))
            .join(sensitive_stems, "stem", "left")
            .join(doc_frequencies, "term_key")
            .withColumn("stem_key", xxhash64("stem"))
            .join(doc_frequencies.toDF("stem_key", "stem_rows"), "stem_key", "left")
            .select(
                "term_key",
                when(can_generalise, col("stem"))
                .otherwise("[REMOVED]")
                .alias("replacement"),
            )
        )
        frequent_terms = most_frequent(doc_frequencies, "term_rows", _COMMON_TERMS)
        safe_terms = materialize(
            frequent_terms.select("term_key").join(replacements, "term_key", "anti")
        )

        end = col("origin") + length(
            array_join(F.slice("pieces", 1, col("number") + 1), " ")
        )
        start = col("end") - col("length")
        candidates = (
            _extract_terms_by_chunk(docs)
            .join(broadcast(safe_terms), "term_key", "anti")
            .select(
                *ROW_KEY,
                "term_key",
                length("written").alias("length"),
                end.alias("end"),
            )
        )
        # Sensitive terms mostly occur near entities, so the entity contexts are a cheap proxy for detecting hot keys.
        return (
            skew_join(
                candidates,
                replacements,
                ["term_key"],
                "inner",
                skewed_like=self._neighbours(mentions),
            )
            .select(
                *ROW_KEY,
                lit(TERM).alias("kind"),
                start.alias("start"),
                "end",
                "replacement",
            )
            .distinct()
        )

    def _neighbours(self, mentions: DataFrame) -> DataFrame:
        return mentions.withColumn("term", explode(self._forms(col("context")))).select(
            "*", _term_key()
        )

    def _forms(self, text: Column) -> Column:
        """Return the distinct lowercased terms in ``text`` and their stems."""
        tokens = array_remove(array_distinct(split(text, f"[^{_TERM_CHARS}]+")), "")
        lowercase_terms = transform(tokens, lambda token: lower(token))
        return let(
            lowercase_terms,
            lambda terms: array_union(terms, transform(terms, self._stem)),
        )

    def _stem(self, term: Column) -> Column:
        return concat(substring(term, 1, self.stem_chars), lit("*"))


def _term_key() -> Column:
    return xxhash64("term").alias("term_key")


def _extract_terms_by_chunk(docs: DataFrame) -> DataFrame:
    """Return one row per term occurrence, with its original text and its position within a chunk.

    ``written`` is the original text, ``number`` its index in the chunk's ``pieces``, and ``origin`` the chunk's offset.

    Spark does not return the offsets of regex matches, but they are cheap to compute within a short chunk. Each chunk
    extends to the end of its last term, so its first token belongs to the previous chunk and is skipped. A space is
    prepended to the text so that the same rule works for the first chunk.
    """
    term_char = f"[{_TERM_CHARS}]"
    chunk_size = _CHUNK_CHARS
    chunk_pattern = f"(?s)(?=({term_char}{{{chunk_size}}}|.{{1,{chunk_size}}}{term_char}*+)).{{1,{chunk_size}}}"
    chunks = regexp_extract_all(concat(lit(" "), col("text")), lit(chunk_pattern), 1)
    return (
        docs.select(*row_key(), "text")
        .select(*ROW_KEY, posexplode(chunks).alias("place", "stretch"))
        .withColumns(
            {
                "origin": col("place") * chunk_size - 1,
                "pieces": split("stretch", f"[^{_TERM_CHARS}]"),
            }
        )
        # With a non-outer explode, Spark would split every chunk a second time to check for an empty array.
        .select("*", posexplode_outer("pieces").alias("number", "written"))
        .filter("number > 0 AND written != ''")
        .withColumn("term_key", xxhash64(lower("written")))
    )


def _apply_edits(code_points: Column) -> Column:
    """Apply ``edits`` to UTF-32 encoded text. The fixed width makes a substring's cost depend only on its length."""

    def slice_code_points(start: Column, end: Column) -> Column:
        return substring(code_points, 4 * start + 1, 4 * (end - start))

    def render_segment(edit: Column) -> Column:
        return concat(
            decode_utf32(slice_code_points(edit["covered"], edit["start"])),
            edit["replacement"],
        )

    def decode_utf32(encoded: Column) -> Column:
        # The decoder strips one leading byte order mark (BOM), so prepend one to preserve any BOM in the text itself.
        return decode(concat(lit(_UTF32_MARK), encoded), "UTF-32")

    suffix = slice_code_points(
        array_max("edits.end"), (length(code_points) / 4).cast("int")
    )
    return concat(
        array_join(transform("edits", render_segment), ""), decode_utf32(suffix)
    )
