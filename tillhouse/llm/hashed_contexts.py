"""Bit predictors fitted on corpus-wide counts: one per fixed context order, plus one for the current word.

Bytes are first encoded as 4-bit symbols. Frequent bytes take a single symbol, which leaves far fewer bits to predict.
Each context has exact counts of the 16 symbols that can follow it, from which the log-odds of each bit are derived.
Contexts are hashed to slots. The most frequent context in each slot is broadcast; the rest stay in a sharded table,
from which each bundle of texts fetches the entries it needs.

An observation is an integer key with the symbol in the low four bits and its context above. Fixed-order keys store
the order in the top four bits followed by zeros. No word key has that pattern, so distinct contexts never share a key.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, length, lit

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.llm.tasks import (
    Batches,
    map_arrow_groups,
    map_arrow_partitions,
    lengths_to_offsets,
    split_batches_by_text_size,
)
from tillhouse.scratch import materialize
from tillhouse.session import shuffle_partitions

END = b"\n"
CONTEXT_ORDERS = (2, 4, 6)
NUM_PREDICTORS = len(CONTEXT_ORDERS) + 1
LOGIT_STEPS = 16

# Maximum context length in symbols. A symbol plus this many preceding symbols fills 64 bits.
MAX_CONTEXT_LENGTH = 15

_NORMALISATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_NO_SYMBOL = 255
_NIBBLE_LOW_BITS = 0x1111111111111111
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_NO_CONTEXT = (1 << 64) - 1

_MIN_SLOT_BITS = 16
_SYMBOLS_AT_ONCE = 1 << 16
_SIGHTINGS_AT_ONCE = 1 << 21

# Words and n-grams are deduplicated within chunks of this size before their contexts are looked up.
_LOOKUP_BYTES = 10 << 20

# Vocabulary bytes per shard of the context table.
_SHARD_BYTES = 1 << 18

# Minimum number of observations for a context to count as known.
_MIN_OBSERVATIONS = 4
_PRIOR_COUNT = 0.25

# Distinct observation keys in ascending order, and the count of each.
KeyCounts = tuple[np.ndarray, np.ndarray]


def token_stream(text: bytes) -> bytes:
    """Normalise text for the model: lower-case A-Z, follow each word with one space, and append :data:`END`."""
    cleaned = text.translate(_NORMALISATION_TABLE).strip()
    return b" ".join(
        [*(cleaned.split() if b"  " in cleaned or not cleaned else [cleaned]), END]
    )


def split_tokens(streams: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all streams and the stream index of each token."""
    token_lists = pc.split_pattern(pa.array(streams, pa.binary()), " ")
    return token_lists.flatten(), pc.list_parent_indices(token_lists).to_numpy()


def token_counts(df: DataFrame) -> DataFrame:
    """Count each ``token`` across all rows (``uses``) and across the training rows only (``count``)."""

    def count_partition(batches: Batches) -> Iterator[list]:
        for chunk in split_batches_by_text_size(batches):
            tokens, row_indices = split_tokens(
                [token_stream(text.as_py()) for text in chunk["text"]]
            )
            encoded = tokens.dictionary_encode()
            codes = encoded.indices.to_numpy()
            is_held_out = chunk["held_out"].to_numpy(zero_copy_only=False)
            totals = np.bincount(codes)
            yield [
                encoded.dictionary,
                totals,
                np.bincount(codes[~is_held_out[row_indices]], minlength=len(totals)),
            ]

    partial_df = map_arrow_partitions(
        df, count_partition, "token binary, uses long, count long"
    )
    return partial_df.groupBy("token").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


class Alphabet:
    """A prefix code for token stream bytes, fitted to byte frequencies. Symbol zero is reserved for the space."""

    def __init__(self, byte_counts: np.ndarray) -> None:
        digits = range(1, 16)
        codes = [[first] for first in range(14)] + [[14, second] for second in digits]
        codes += [[15, second, third] for second in digits for third in digits]
        ranked_bytes = sorted(
            set(_NORMALISATION_TABLE + END) - set(b" "),
            key=lambda byte: (-byte_counts[byte], byte),
        )
        table = np.full((256, 4), _NO_SYMBOL, np.uint8)
        for byte, code in zip([*b" ", *ranked_bytes], codes, strict=False):
            table[byte, : len(code)] = code
        self._table = table.view(np.uint32).ravel()

    def spell(self, stream: bytes) -> bytes:
        """Encode a stream as symbols, one per output byte."""
        return (
            self._table.take(np.frombuffer(stream, np.uint8))
            .tobytes()
            .translate(None, bytes([_NO_SYMBOL]))
        )


class CellIndex:
    """A hash index from distinct observation keys to cells, sorted by hash and bucketed by the leading hash bits.

    A lookup takes a few memory accesses, compared with about twenty for a binary search. The hash multiplier is odd,
    so distinct keys never share a hash.
    """

    def __init__(self, keys: np.ndarray, cells: np.ndarray) -> None:
        hashes = keys * _HASH_MULTIPLIER
        bucket_bits = len(keys).bit_length() + 1
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._cells = cells[order]
        self._shift = 64 - bucket_bits
        bucket_sizes = np.bincount(
            (self._hashes >> self._shift).view(np.int64), minlength=1 << bucket_bits
        )
        self._starts = lengths_to_offsets(bucket_sizes).astype(
            np.min_scalar_type(len(hashes))
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``keys`` that were found, and their cells."""
        if not len(self._hashes):
            return np.empty(0, np.int64), self._cells
        hashes = keys * _HASH_MULTIPLIER
        positions = self._starts.take(
            (hashes >> self._shift).view(np.int64), mode="clip"
        ).astype(np.int64)
        positions += self._hashes.take(positions, mode="clip") < hashes
        pending = np.flatnonzero(self._hashes.take(positions, mode="clip") < hashes)
        while len(pending := pending[positions[pending] < len(self._hashes)]):
            positions[pending] += 1
            pending = pending[
                self._hashes.take(positions[pending], mode="clip") < hashes[pending]
            ]
        found = np.flatnonzero(self._hashes.take(positions, mode="clip") == hashes)
        return found, self._cells.take(positions[found], mode="clip")


@dataclass(frozen=True, eq=False)
class ContextModel:
    """A hash table with one context and 16 ``cells`` per slot. Each cell packs the log-odds of a symbol's four bits.

    All other known contexts are in the ``shards`` table, which is not serialised to tasks. To use those too, a task
    calls :meth:`completed_by` with the :func:`lookup_rare_cells` output for its texts.
    """

    owners: np.ndarray
    cells: np.ndarray
    shards: DataFrame | None = None
    fetched: CellIndex = CellIndex(np.empty(0, np.uint64), np.empty(0, np.uint32))

    def __reduce__(self) -> tuple:
        return _restore_model, (self.owners, self.cells)

    def completed_by(self, rare: pa.Table) -> "ContextModel":
        """Return a copy of this model that includes one bundle's rows from :func:`lookup_rare_cells`."""
        keys = _decompress_arrays(rare["sightings"], np.uint64)
        cells = _decompress_arrays(rare["cells"], np.uint32)
        return replace(self, fetched=CellIndex(keys, cells))

    def predict(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return packed log-odds per predictor and a gate for each symbol from column :data:`MAX_CONTEXT_LENGTH` on.

        The log-odds are scaled by :data:`LOGIT_STEPS` and refer to the symbol's actual bits. The gate is a bitmask
        of the predictors whose context is known; the output of the other predictors is undefined.
        """
        ngrams = _pack_ngrams(symbols)
        cells = np.empty((NUM_PREDICTORS, ngrams.size), np.uint32)
        gates = np.zeros(ngrams.size, np.uint8)
        for predictor, keys in enumerate(_observation_keys(ngrams.ravel())):
            if predictor < len(self._listed):
                indices = (keys & (16 << 4 * CONTEXT_ORDERS[predictor]) - 1).view(
                    np.int64
                )
                cells[predictor], is_known = (
                    column.take(indices, mode="clip")
                    for column in self._listed[predictor]
                )
            else:
                cells[predictor], is_known = self._look_up(keys)
            gates += is_known.view(np.uint8) * np.uint8(1 << predictor)
        return cells.reshape(NUM_PREDICTORS, *ngrams.shape), gates.reshape(ngrams.shape)

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot for each key's context, and whether the slot holds that context."""
        contexts = keys >> 4
        slots = _hash_to_slots(contexts, len(self.owners))
        return slots, self.owners.take(slots, mode="clip") == contexts

    @cached_property
    def _listed(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Precomputed :meth:`_look_up` results for all lower-order keys, as there are far fewer keys than lookups."""
        return [
            self._look_up(
                _order_keys(np.arange(16 << 4 * order, dtype=np.uint64), order)
            )
            for order in CONTEXT_ORDERS[:-1]
        ]

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell for each key, and whether its context is known."""
        slots, is_known = self.locate(keys)
        cells = self.cells.take(slots << 4 | (keys & 15).view(np.int64), mode="clip")
        misses = np.flatnonzero(~is_known)
        found, fetched_cells = self.fetched.find(keys[misses])
        found = misses[found]
        cells[found], is_known[found] = fetched_cells, True
        return cells, is_known


def count_contexts(
    texts: DataFrame,
    alphabet: Alphabet,
    slot_bits: int,
    tokens: DataFrame | None = None,
) -> ContextModel:
    """Build a context model by counting every symbol of the binary ``text`` column in each of its contexts.

    Word contexts are derived from :func:`token_counts`; pass its result as ``tokens`` if already materialised. Counts
    are aggregated per shard. Only the contexts that own the ``2 ** slot_bits`` slots are collected, at 72 bytes each.
    """
    if tokens is None:
        tokens = materialize(token_counts(texts.withColumn("held_out", lit(False))))
    vocab_df = tokens.filter(col("count") > 0).select(
        col("token").alias("text"), "count"
    )
    [vocab_bytes] = vocab_df.agg(sum_or_zero(length("text"))).first()
    num_slots = 1 << max(slot_bits, _MIN_SLOT_BITS)
    num_shards = max(
        vocab_bytes // _SHARD_BYTES, shuffle_partitions(texts.sparkSession)
    )

    def count_orders(batches: Batches) -> Iterator[list]:
        def count_chunk(chunk: pa.RecordBatch) -> KeyCounts:
            return _count_longest_ngrams(
                [token_stream(text.as_py()) for text in chunk["text"]], alphabet
            )

        for ngrams, counts in _merge_counts(
            map(count_chunk, split_batches_by_text_size(batches))
        ):
            for order_counts in _count_by_order(ngrams, counts):
                yield _partition_by_shard(num_shards, *order_counts)

    def count_words(batches: Batches) -> Iterator[list]:
        def count_chunk(chunk: pa.RecordBatch) -> KeyCounts:
            symbols = _encode_words(chunk["text"], alphabet)
            lengths = np.diff(np.flatnonzero(symbols[MAX_CONTEXT_LENGTH - 1 :] == 0))
            return _sum_by_key(
                _word_keys(_pack_ngrams(symbols)),
                np.repeat(chunk["count"].to_numpy(), lengths),
            )

        for keys, counts in _merge_counts(
            map(count_chunk, split_batches_by_text_size(batches, _SHARD_BYTES))
        ):
            yield _partition_by_shard(num_shards, keys, counts)

    def aggregate_shard(group: pa.Table) -> Iterator[list]:
        keys, counts = _sum_by_key(
            _decompress_arrays(group["sightings"], np.uint64),
            _decompress_arrays(group["times"], np.int64),
        )
        contexts, totals = _sum_by_key(keys >> 4, counts)
        is_known = totals >= _MIN_OBSERVATIONS
        is_owner = np.zeros(len(contexts), bool)
        by_frequency = np.argsort(-totals, kind="stable")
        is_owner[
            by_frequency[
                np.unique(
                    _hash_to_slots(contexts[by_frequency], num_slots), return_index=True
                )[1]
            ]
        ] = True
        # If a slot spans a shard boundary, only the first of those shards may assign it.
        is_owner &= _hash_to_slots(
            contexts, num_slots
        ) * num_shards // num_slots == _hash_to_slots(contexts, num_shards)
        context_indices = np.searchsorted(contexts, keys >> 4)
        is_frequent = (is_known & is_owner)[context_indices]
        is_rare = (is_known & ~is_owner)[context_indices]
        columns = (
            *_compute_logit_cells(keys[is_frequent], counts[is_frequent]),
            keys[is_rare],
            counts[is_rare],
        )
        yield [
            [group["shard"][0].as_py()],
            [num_shards],
            *[[_compress_array(column)] for column in columns],
        ]

    schema = "shard long, sightings binary, times binary"
    partial_df = map_arrow_partitions(texts, count_orders, schema).union(
        map_arrow_partitions(vocab_df, count_words, schema)
    )
    schema = "shard long, shards long, owners binary, cells binary, sightings binary, times binary"
    shards_df = materialize(
        map_arrow_groups(partial_df, "shard", aggregate_shard, schema)
    )

    frequent = shards_df.select("owners", "cells").toArrow()
    contexts = _decompress_arrays(frequent["owners"], np.uint64)
    owners = np.full(num_slots, _NO_CONTEXT, np.uint64)
    cells = np.zeros((num_slots, 16), np.uint32)
    owners[_hash_to_slots(contexts, num_slots)] = contexts
    cells[_hash_to_slots(contexts, num_slots)] = _decompress_arrays(
        frequent["cells"], np.uint32
    ).reshape(-1, 16)
    return ContextModel(owners, cells.ravel(), shards_df.drop("owners", "cells"))


def lookup_rare_cells(
    texts: DataFrame, alphabet: Alphabet, model: Broadcast, shards_df: DataFrame
) -> DataFrame:
    """Return, per ``bundle`` of texts, the keys (``sightings``) and ``cells`` found only in the model's ``shards_df``.

    Keys are deduplicated within each bundle before they are requested, which avoids hot shards.
    """
    num_shards = shards_df.agg(F.max("shards")).first()[0] or 1

    def build_requests(bundle: pa.Table) -> Iterator[list]:
        missing_keys = [
            keys[~model.value.locate(keys)[1]]
            for chunk in split_batches_by_text_size(bundle.to_batches(), _LOOKUP_BYTES)
            for keys in extract_observations(
                [token_stream(text.as_py()) for text in chunk["text"]], alphabet
            )
        ]
        missing_keys = np.sort(np.concatenate(missing_keys))
        shard_ids, keys = _partition_by_shard(
            num_shards, missing_keys[_run_starts(missing_keys)]
        )
        yield [shard_ids, keys, np.full(len(shard_ids), bundle["bundle"][0].as_py())]

    def resolve_requests(batches: Batches) -> Iterator[list]:
        loaded_shard = None
        for batch in batches:
            for shard, compressed_keys, counts, bundle in zip(
                *batch.columns, strict=True
            ):
                keys = _decompress_arrays([compressed_keys], np.uint64)
                if counts.is_valid:
                    loaded_shard, (
                        contexts,
                        cells,
                    ) = shard.as_py(), _compute_logit_cells(
                        keys, _decompress_arrays([counts], np.int64)
                    )
                elif shard.as_py() == loaded_shard:
                    found, positions = _search_sorted(contexts, keys >> 4)
                    known_keys = keys[found]
                    yield [
                        [bundle.as_py()],
                        [_compress_array(known_keys)],
                        [_compress_array(cells[positions, known_keys & 15])],
                    ]

    requests_df = map_arrow_groups(
        texts, "bundle", build_requests, "shard long, sightings binary, bundle long"
    )
    combined_df = shards_df.select("shard", "sightings", "times").unionByName(
        requests_df, allowMissingColumns=True
    )
    # A shard's data row has a null bundle, so it sorts before all lookup requests for that shard.
    combined_df = combined_df.repartition("shard").sortWithinPartitions(
        "shard", asc_nulls_first("bundle")
    )
    return map_arrow_partitions(
        combined_df, resolve_requests, "bundle long, sightings binary, cells binary"
    )


def extract_observations(
    streams: Sequence[bytes], alphabet: Alphabet
) -> Iterator[np.ndarray]:
    """Yield the observation keys of all streams, including a trailing space after each stream.

    The keys are built from distinct n-grams and words, so there are few duplicates.
    """
    for keys, _ in _count_by_order(*_count_longest_ngrams(streams, alphabet)):
        yield keys
    for symbols in _iter_chunks(
        _encode_words(split_tokens(streams)[0].unique(), alphabet)
    ):
        yield _word_keys(_pack_ngrams(symbols))


def _restore_model(owners: np.ndarray, cells: np.ndarray) -> ContextModel:
    """Rebuild a pickled model from copies of its arrays.

    Fast random access needs huge pages, which NumPy requests for arrays it allocates but not for unpickled ones.
    """
    return ContextModel(owners.copy(), cells.copy())


def _count_longest_ngrams(streams: Sequence[bytes], alphabet: Alphabet) -> KeyCounts:
    """Count the highest-order n-grams. Zeros separate the texts, so n-grams ending in two zeros are dropped."""
    encoded = bytes(max(CONTEXT_ORDERS)).join(
        [bytes(MAX_CONTEXT_LENGTH), *map(alphabet.spell, streams), b""]
    )
    ngrams = np.concatenate(
        [
            _pack_ngrams(symbols, width=4)
            for symbols in _iter_chunks(np.frombuffer(encoded, np.uint8))
        ]
    )
    ngrams &= (16 << 4 * max(CONTEXT_ORDERS)) - 1
    ngrams.sort()
    starts = _run_starts(ngrams)
    distinct_ngrams = ngrams[starts]
    counts = np.diff(starts, append=len(ngrams))
    is_text = distinct_ngrams & 255 != 0
    return distinct_ngrams[is_text], counts[is_text]


def _count_by_order(ngrams: np.ndarray, counts: np.ndarray) -> Iterator[KeyCounts]:
    """Yield key counts for each order from :func:`_count_longest_ngrams` output. Lower orders fit in a dense array."""
    for order in reversed(CONTEXT_ORDERS):
        if order < max(CONTEXT_ORDERS):
            totals = np.bincount(ngrams & (16 << 4 * order) - 1, counts)
            ngrams = np.flatnonzero(totals)
            counts = totals[ngrams].astype(np.int64)
        yield _order_keys(ngrams.astype(np.uint64), order), counts


def _encode_words(words: pa.Array, alphabet: Alphabet) -> np.ndarray:
    """Encode space-terminated words as one symbol array, left-padded with :data:`MAX_CONTEXT_LENGTH` zeros."""
    encoded = alphabet.spell(b" ".join([*words.to_numpy(zero_copy_only=False), b""]))
    return np.frombuffer(bytes(MAX_CONTEXT_LENGTH) + encoded, np.uint8)


def _iter_chunks(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield overlapping chunks of symbols, each starting with :data:`MAX_CONTEXT_LENGTH` symbols of context."""
    for start in range(MAX_CONTEXT_LENGTH, len(symbols), _SYMBOLS_AT_ONCE):
        yield symbols[start - MAX_CONTEXT_LENGTH : start + _SYMBOLS_AT_ONCE]


def _pack_ngrams(symbols: np.ndarray, width: int = 8) -> np.ndarray:
    """Pack each symbol and its preceding symbols into ``width`` bytes, with the most recent in the lowest bits.

    The output starts at the symbol at index :data:`MAX_CONTEXT_LENGTH`.
    """
    ngrams = symbols[..., MAX_CONTEXT_LENGTH + 1 - 2 * width :]
    for size in (1, 2, 4, 8)[: width.bit_length()]:
        ngrams = ngrams.astype(f"u{size}", copy=False)
        ngrams = ngrams[..., :-size] << 4 * size | ngrams[..., size:]
    return ngrams


def _word_masks(ngrams: np.ndarray) -> np.ndarray:
    """Return a bitmask for each n-gram, from its last symbol back to the nearest preceding space.

    Spaces are zero nibbles, which are detected by subtracting one from every nibble.
    """
    history = ngrams | 15
    spaces = (history - _NIBBLE_LOW_BITS) & ~history & _NIBBLE_LOW_BITS << 3
    return spaces ^ (spaces - 1)


def _order_keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (16 << 4 * order) - 1 | order << 60


def _word_keys(ngrams: np.ndarray) -> np.ndarray:
    return ngrams & _word_masks(ngrams)


def _observation_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the observation keys of the n-grams, one array per predictor."""
    return [
        *[_order_keys(ngrams, order) for order in CONTEXT_ORDERS],
        _word_keys(ngrams),
    ]


def _hash_to_slots(contexts: np.ndarray, num_slots: int) -> np.ndarray:
    """Map each context to one of ``num_slots`` equal hash ranges. Also used to assign shards."""
    hashes = contexts * _HASH_MULTIPLIER
    hashes >>= 32
    hashes *= num_slots
    hashes >>= 32
    return hashes.view(np.int64)


def _search_sorted(
    table: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` present in the sorted ``table``, and their positions in it."""
    positions = np.searchsorted(table, values)
    found = np.flatnonzero(
        table.take(positions, mode="clip") == values if len(table) else []
    )
    return found, positions[found]


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> KeyCounts:
    order = np.argsort(keys, kind="stable")
    starts = _run_starts(keys := keys[order])
    return keys[starts], np.add.reduceat(counts[order], starts)


def _merge_counts(partial_counts: Iterable[KeyCounts]) -> Iterator[KeyCounts]:
    """Merge partial counts by key, flushing the result whenever it reaches the size threshold."""
    merged = None
    for partial in partial_counts:
        merged = (
            partial
            if merged is None
            else _sum_by_key(*map(np.concatenate, zip(merged, partial, strict=True)))
        )
        if len(merged[0]) >= _SIGHTINGS_AT_ONCE:
            yield merged
            merged = None
    if merged is not None:
        yield merged


def _partition_by_shard(num_shards: int, keys: np.ndarray, *values: np.ndarray) -> list:
    """Partition ``keys`` and ``values`` by shard. Return non-empty shard IDs and one compressed column per array."""
    shard_ids = _hash_to_slots(keys >> 4, num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    starts = _run_starts(shard_ids := shard_ids[order])
    parts = [
        list(map(_compress_array, np.split(column[order], starts)[1:]))
        for column in (keys, *values)
    ]
    return [shard_ids[starts].astype(np.int64), *parts]


def _compress_array(numbers: np.ndarray) -> bytes:
    """Compress an array with zstd and prefix its uncompressed byte size. Byte shuffling improves the ratio."""
    planes = numbers.ravel().view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def _decompress_arrays(blobs: Iterable[pa.BinaryScalar], dtype: type) -> np.ndarray:
    """Decompress blobs written by :func:`_compress_array` and concatenate them into one array."""
    width = np.dtype(dtype).itemsize
    planes = [np.empty((width, 0), np.uint8)]
    for blob in blobs:
        compressed = blob.as_py()
        content = pa.decompress(
            compressed[8:], int.from_bytes(compressed[:8]), "zstd", asbytes=True
        )
        planes.append(np.frombuffer(content, np.uint8).reshape(width, -1))
    return np.stack(np.hstack(planes), axis=1).ravel().view(dtype)


def _compute_logit_cells(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct contexts and 16 cells for each. Each bit's log-odds are conditional on the preceding bits."""
    contexts, context_indices = np.unique(keys >> 4, return_inverse=True)
    symbol_counts = np.zeros((len(contexts), 16), np.int64)
    symbol_counts[context_indices, keys & 15] = counts
    logits = np.empty((*symbol_counts.shape, 4), np.int8)
    for bit in reversed(range(4)):
        zero_counts = symbol_counts[:, ::2]
        one_counts = symbol_counts[:, 1::2]
        scaled = LOGIT_STEPS * (
            np.log(zero_counts + _PRIOR_COUNT) - np.log(one_counts + _PRIOR_COUNT)
        )
        zero_logits = (2 * np.clip(np.rint(scaled / 2), -63, 63)).astype(np.int8)
        prefixes = np.arange(16) >> (3 - bit)
        logits[:, :, bit] = zero_logits[:, prefixes >> 1] * (
            1 - 2 * (prefixes & 1)
        ).astype(np.int8)
        symbol_counts = zero_counts + one_counts
    return contexts, logits.view(np.uint32)[:, :, 0]
