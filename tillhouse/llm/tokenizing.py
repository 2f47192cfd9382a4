"""Convert texts to token ids with a ``tokenizers`` file, caching the encoding of each distinct word."""

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.tasks import (
    Batches,
    lengths_to_offsets,
    find_indices,
    slices_by_weight,
    split_batches_by_text_size,
)

_MEMO_BYTES = 32 << 20
_BYTES_PER_CALL = 4 << 10

# Lead bytes of all UTF-8 sequences that can encode whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXTS = [
    "It's  12 345 tests,\n\n isn't it ?\t é ü \u00a0 x ",
    " in a b.\nNew York, e.g.\na\nself.name",
    "",
]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file so executors need no local copy. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def tokenize_batches(
    batches: Batches, tokenizer: Broadcast, end_id: int
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield chunks of rows with the token ids of their texts. Each list of ids ends with ``end_id``."""
    encoder = _get_encoder(tokenizer.value)
    for chunk in split_batches_by_text_size(batches):
        yield chunk, encoder.encode(chunk["text"], end_id)


def checksums(ids: pa.ListArray) -> list[int]:
    """Return the CRC-32 of each list of ids, serialized as little-endian unsigned 32-bit integers."""
    values = ids.values.to_numpy().astype("<i4", copy=False)
    return [
        zlib.crc32(values[start:stop])
        for start, stop in pairwise(ids.offsets.to_numpy())
    ]


class WordEncoder:
    """A caching encoder that produces the same ids as tokenizing whole texts, several times faster.

    Common tokenizers never merge across the boundary before a word's leading space, after a single newline, or between
    a letter and a following period or comma. Texts are split at these boundaries, and only words missing from a
    size-bounded cache are tokenized. Falls back to whole texts if splitting changes the ids of the probe texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

        added_tokens = tokenizer.get_added_tokens_decoder()
        self._separator = next(
            ((token.content, token_id) for token_id, token in added_tokens.items()),
            None,
        )
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            _WHITESPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens.values()]
        ] = False
        self._may_cut = not any(
            set(token.content) & set(" \n.,") or token.rstrip
            for token in added_tokens.values()
        )
        probe_ids = [
            ids[:-1] for ids in self.encode(pa.array(_PROBE_TEXTS), 0).to_pylist()
        ]
        if probe_ids != self._tokenize_singly(_PROBE_TEXTS):
            self._may_cut, self._separator = False, None
            self._words, self._ids = self._words[:0], self._ids[:0]

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each text, followed by ``end_id``. Texts must not be null."""
        words, text_offsets = self._cut(texts.cast(pa.large_string()))
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids.offsets.to_numpy()[text_offsets]
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(np.diff(offsets) + 1), pa.int32()),
            terminated_ids,
        )

    def _cut(self, texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a zero-copy array of words, and return it with each text's offset into that array."""
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        text_bytes = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        if self._may_cut:
            prev_bytes = text_bytes[:-2]
            curr_bytes = text_bytes[1:-1]
            next_bytes = text_bytes[2:]
            spaces = np.flatnonzero(curr_bytes == ord(" "))
            newlines = np.flatnonzero(curr_bytes == ord("\n"))
            punctuation = np.flatnonzero(
                (curr_bytes == ord(".")) | (curr_bytes == ord(","))
            )
            is_boundary[spaces + 1] = self._starts_word[next_bytes[spaces]]
            is_boundary[punctuation + 1] = (prev_bytes[punctuation] >= ord("a")) & (
                prev_bytes[punctuation] <= ord("z")
            )
            follows_visible_char = (prev_bytes[newlines] > ord(" ")) & (
                prev_bytes[newlines] <= ord("~")
            )
            is_boundary[newlines + 2] |= (
                follows_visible_char & self._starts_word[next_bytes[newlines]]
            )
        is_boundary[bounds - bounds[0]] = True
        splits = np.flatnonzero(is_boundary) + bounds[0]
        return pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), data
        ), np.searchsorted(splits, bounds)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        cache_indices = find_indices(self._words, words)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        batch_slices = slices_by_weight(
            pc.binary_length(new_words).to_numpy(), _BYTES_PER_CALL
        )
        new_ids = [
            self._tokenize(new_words[batch_slice].to_pylist())
            for batch_slice in batch_slices
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: list[str]) -> pa.ListArray:
        """Tokenize words as one text to reduce call overhead, joined by a special token if none of them contains it."""
        if self._separator:
            separator, separator_id = self._separator
            ids = np.array(
                self._tokenize_singly([separator.join(["", *words, ""])])[0], np.int32
            )
            if (
                len(separator_indices := np.flatnonzero(ids == separator_id))
                == len(words) + 1
            ):
                offsets = pa.array(
                    separator_indices - np.arange(len(separator_indices)), pa.int32()
                )
                return pa.ListArray.from_arrays(offsets, ids[ids != separator_id])
        return pa.array(self._tokenize_singly(words), self._ids.type)

    def _tokenize_singly(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordEncoder:
    """Return the worker process's shared encoder, so its cache is reused across tasks."""
    # Spark allocates one core per task, so tokenizer threads would only compete with other tasks for CPU.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(Tokenizer.from_str(definition))
