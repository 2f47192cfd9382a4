"""Pack documents into training sequences using bounded-space online best fit (Csirik and Johnson, 2001)."""

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    sort_array,
    spark_partition_id,
    struct,
)

from tillhouse.llm.corpus import select_id_and_text
from tillhouse.llm.tasks import (
    Batches,
    map_arrow_partitions,
    lengths_to_offsets,
    run_ids_and_positions,
)
from tillhouse.llm.tokenizing import checksums, tokenize_batches, broadcast_tokenizer

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, shard long"
_SEQUENCES_PER_PARTITION = 1 << 32


class BestFitPacker:
    """An online bin packer that assigns each item to the open bin with the tightest fit.

    At most ``max_open_bins`` bins are open, and the fullest is closed when another is needed. A bitmask has bit ``f``
    set while any open bin has ``f`` units free, so the best fit and the fullest bin are both lowest-set-bit lookups.
    """

    def __init__(self, capacity: int, max_open_bins: int) -> None:
        self._capacity = capacity
        self._vacancies = max_open_bins
        self._free_spaces = 0
        self._bins_by_free_space = defaultdict(deque)
        self._bins_begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its zero-based bin ID and its offset within the bin."""
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._withdraw(free_space)
        else:
            bin_id = self._bins_begun
            free_space = self._capacity
            self._bins_begun += 1
        if free_space > length:
            if not self._vacancies:
                self._withdraw(_lowest_bit(self._free_spaces))
            self._keep_open(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _keep_open(self, bin_id: int, free_space: int) -> None:
        self._bins_by_free_space[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space
        self._vacancies -= 1

    def _withdraw(self, free_space: int) -> int:
        bins = self._bins_by_free_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._vacancies += 1
        return bins.popleft()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 2048,
    open_bins: int = 1024,
    end_id: int = 0,
    shard: Column | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    ``end_id`` is appended to each document's token IDs, so null or empty text produces one token. Only documents
    longer than ``capacity`` are split, into full-length pieces and a remainder. Rows are not deduplicated. Returns one
    row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` in the document, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` in the sequence, the document's numeric ``shard`` value and, if ``with_ids``, ``ids``.

    No shuffle is needed: each task packs its rows in input order, so a sequence holds nearby documents and curriculum
    ordering is preserved. Ties between bins are broken oldest first. Pass materialised or sorted input so that a
    retried task reads the rows in the same order.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Batches) -> Iterator[list]:
        packer = BestFitPacker(capacity, open_bins)
        for chunk, token_ids in tokenize_batches(batches, tokenizer, end_id):
            doc_lengths = np.diff(token_ids.offsets.to_numpy())
            row_indices, piece_indices = run_ids_and_positions(
                (doc_lengths + capacity - 1) // capacity
            )
            start = piece_indices * capacity
            length = np.minimum(doc_lengths[row_indices] - start, capacity)
            pieces = pa.ListArray.from_arrays(
                pa.array(lengths_to_offsets(length), pa.int32()), token_ids.values
            )
            bin_id, offset = np.array(
                [packer.place(size) for size in length.tolist()]
            ).T
            sequence_id = chunk["first_sequence"].to_numpy()[row_indices] + bin_id
            doc_id = chunk["doc_id"].take(row_indices)
            doc_shard = chunk["shard"].take(row_indices)
            columns = [
                doc_id,
                piece_indices,
                start,
                length,
                checksums(pieces),
                sequence_id,
                offset,
                doc_shard,
            ]
            yield [*columns, pieces] if with_ids else columns

    partition_id = spark_partition_id().cast("long")
    input_df = select_id_and_text(
        docs,
        (partition_id * _SEQUENCES_PER_PARTITION).alias("first_sequence"),
        (partition_id if shard is None else shard.cast("long")).alias("shard"),
    )
    return map_arrow_partitions(
        input_df,
        pack_partition,
        f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into the minimum ``shard``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.min("shard").alias("shard"), sorted_pieces)
        .select(
            "sequence_id",
            "shard",
            flatten("members.ids").alias("ids"),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
