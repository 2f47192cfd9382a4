"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lower, lpad, to_json
from xxhash import xxh64_intdigest

from tillhouse.llm.corpus import ROW_KEY, join_by_row_key, select_id_and_text, row_key
from tillhouse.llm.pigeonhole import FINGERPRINT_BITS, find_near_duplicate_edges
from tillhouse.llm.tasks import Batches, map_arrow_partitions
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import deduplicate
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import materialize

SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the XXH64 hashes of a UTF-8 text's shingles, with A-Z lowercased.

    Tied bits are unset. A text shorter than a shingle counts as one shingle; a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(
            xxh64_intdigest,
            map(b" ".join, zip(*shifted_words, strict=False)),
            repeat(SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


@dataclass(frozen=True)
class NearDuplicates:
    """Groups documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Null and empty texts have fingerprint zero and are matched like any other text. Fingerprints are deduplicated
    before the search, so large groups of exact duplicates are cheap to process.
    """

    shingle_words: int = 3
    max_distance: int = 3

    def group(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, hexadecimal ``fingerprint``, and its group's minimum id as ``component_id``."""
        hex_fingerprint = lower(
            lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")
        ).alias("fingerprint")
        members_df = self._members(docs)
        min_ids_df = materialize(
            members_df.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        )
        return skew_join(members_df, min_ids_df, ["component"]).select(
            "doc_id", hex_fingerprint, "component_id"
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the lowest id in each group, nulls last. Ties are broken by the text's content key."""
        deduped_df = deduplicate(
            self._members(docs),
            ["component"],
            [asc_nulls_last("doc_id"), col("content_key")],
        )
        matched_df = join_by_row_key(
            docs, materialize(deduped_df.select(*ROW_KEY)), "semi"
        )
        # The join already partitioned the rows by key, so this deduplication needs no extra shuffle.
        row_number = F.row_number().over(
            Window.partitionBy(*ROW_KEY).orderBy(to_json(col("row").dropFields("text")))
        )
        return (
            matched_df.withColumn("place", row_number)
            .filter("place = 1")
            .select("row.*")
        )

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, key, ``fingerprint`` and ``component``, identified by one of its fingerprints."""
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

        def compute_fingerprints(batches: Batches) -> Iterator[list]:
            for batch in batches:
                values = np.array(
                    [
                        simhash(text.as_py(), self.shingle_words)
                        for text in batch["text"]
                    ],
                    np.uint64,
                )
                yield [*batch.drop_columns("text").columns, values.view(np.int64)]

        texts_df = select_id_and_text(docs, *row_key()).withColumn(
            "text", col("text").cast("binary")
        )
        schema = "doc_id long, id_key long, content_key long, fingerprint long"
        fingerprints_df = materialize(
            map_arrow_partitions(texts_df, compute_fingerprints, schema)
        )
        edges_df = find_near_duplicate_edges(
            materialize(fingerprints_df.select("fingerprint").distinct()),
            self.max_distance,
        )
        members_df = skew_join(
            fingerprints_df,
            connected_components(edges_df).toDF("fingerprint", "component"),
            ["fingerprint"],
        )
        return materialize(
            members_df.withColumn("component", coalesce("component", "fingerprint"))
        )
