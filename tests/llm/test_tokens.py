"""Test encoding, packing and storage of token IDs against whole-text tokenizer output."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer, normalizers

from tests.llm.support import (
    documents,
    make_document_rows,
    odd_rows,
    reference_token_ids,
    generate_text,
)
from tests.support import create_session_with_conf
from tillhouse.llm import tokenizing
from tillhouse.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from tillhouse.llm.token_store import TokenStore


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(17)
    rows = [
        *odd_rows(),
        *make_document_rows(
            generate_text(rng, int(rng.lognormvariate(4.5, 1))) for _ in range(600)
        ),
    ]
    return rng.sample(rows, len(rows))


class TestEncoding:
    @pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
    @pytest.mark.parametrize(
        "special", [[], ["<|endoftext|>", "<|startoftext|>"]], ids=["plain", "special"]
    )
    def test_per_word_encoding_matches_whole_text_encoding(
        self, monkeypatch, name, special
    ):
        monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 20_000)
        rng = random.Random(18)
        fragments = [
            *"   \n\n.,az'1\t\r\xa0\u2003\u3000\x85é\u0301Σİ<😀\x00\x1c",
            "The",
            "'s",
            *special,
        ]
        encoder = tokenizing.WordEncoder(Tokenizer.from_file(get_tokenizer_path(name)))
        for _ in range(3):
            texts = [
                "".join(rng.choices(fragments, k=rng.randrange(12)))
                for _ in range(2000)
            ]
            assert encoder.encode(pa.array(texts)[1:], 0).to_pylist() == [
                reference_token_ids(name, text) for text in texts[1:]
            ]

    def test_falls_back_to_whole_text_when_tokenizer_crosses_word_boundaries(self):
        tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
        tokenizer.normalizer = normalizers.Replace(" ", "")
        [ids] = (
            tokenizing.WordEncoder(tokenizer)
            .encode(pa.array(["to get her"]), 0)
            .to_pylist()
        )
        assert ids == reference_token_ids(BYTE_TOKENIZER, "together")


class TestPacking:
    @pytest.mark.parametrize("open_bins", [1, 3, 50])
    def test_bitset_best_fit_matches_linear_search(self, open_bins):
        packer = BestFitPacker(100, open_bins)
        free_space = {}
        num_bins = 0
        for length in random.Random(19).choices(range(1, 101), k=2000):
            best_bin = min(
                (bin_id for bin_id in free_space if free_space[bin_id] >= length),
                key=free_space.get,
                default=num_bins,
            )
            num_bins = max(num_bins, best_bin + 1)
            remaining = free_space.pop(best_bin, 100)
            assert packer.place(length) == (best_bin, 100 - remaining)
            if remaining > length:
                if len(free_space) == open_bins:
                    del free_space[min(free_space, key=free_space.get)]
                free_space[best_bin] = remaining - length

    def test_packs_all_chunks_contiguously_into_nearly_full_sequences(
        self, spark, corpus
    ):
        packed_df = pack_documents(
            documents(spark, corpus), get_tokenizer_path(WORD_TOKENIZER)
        )
        chunks, expected = packed_df.collect(), Counter()
        for doc_id, text, _ in corpus:
            ids = reference_token_ids(WORD_TOKENIZER, text)
            for chunk_index, start in enumerate(range(0, len(ids), 2048)):
                expected[
                    doc_id,
                    chunk_index,
                    start,
                    len(ids[start : start + 2048]),
                    crc(ids[start : start + 2048]),
                ] += 1
        assert Counter(row[:5] for row in chunks) == expected

        sequences = defaultdict(list)
        for row in sorted(chunks, key=lambda row: row.offset):
            assert (row.offset, row.ids_crc32) == (
                len(sequences[row.sequence_id]),
                crc(row.ids),
            )
            sequences[row.sequence_id] += row.ids
        assert max(map(len, sequences.values())) == 2048
        assert len(sequences) <= 1.03 * sum(row.length for row in chunks) / 2048
        assert {
            row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
        } == sequences

    def test_splits_only_documents_exceeding_capacity(self, spark):
        docs_df = documents(spark, make_document_rows(["a a a", "a a a a"]))
        packed_df = pack_documents(
            docs_df, get_tokenizer_path(WORD_TOKENIZER), capacity=4, with_ids=False
        )
        assert [row[:4] for row in packed_df.collect()] == [
            (100, 0, 0, 4),
            (101, 0, 0, 4),
            (101, 1, 4, 1),
        ]

    def test_empty_input_returns_no_rows(self, spark):
        assert pack_documents(
            documents(spark, []), get_tokenizer_path(WORD_TOKENIZER)
        ).isEmpty()


class TestTokenStore:
    def test_files_are_complete_sorted_by_doc_id_and_match_manifest(
        self, as_if_large, tmp_path, corpus
    ):
        store = TokenStore(as_if_large, str(tmp_path / "tokens"))
        store.write(documents(as_if_large, corpus), get_tokenizer_path(BYTE_TOKENIZER))
        files = sorted((tmp_path / "tokens").glob("*.orc"))
        stored = [
            (row["doc_id"], tuple(row["ids"]))
            for file in files
            for row in orc.read_table(file).to_pylist()
        ]
        assert len(files) > 1
        assert Counter(stored) == Counter(
            (doc_id, tuple(reference_token_ids(BYTE_TOKENIZER, text)))
            for doc_id, text, _ in corpus
        )
        assert stored == sorted(stored, key=lambda row: (row[0] is None, row[0] or 0))

        offsets = accumulate((len(ids) for _, ids in stored), initial=0)
        expected = [
            (doc_id, start, len(ids), crc(ids))
            for (doc_id, ids), start in zip(stored, offsets, strict=False)
        ]
        assert sorted(store.manifest().collect(), key=lambda row: row.start) == expected

    def test_stripes_are_read_in_parallel_and_pruned_by_index_and_bloom_filter(
        self, spark, tmp_path
    ):
        session = create_session_with_conf(
            spark,
            {
                "spark.sql.shuffle.partitions": "1",
                "spark.sql.files.maxPartitionBytes": "50k",
            },
        )
        rng = random.Random(20)
        store = TokenStore(session, str(tmp_path / "tokens"))
        docs_df = documents(
            session, [(2 * i, generate_text(rng, 3), "a") for i in range(40_000)]
        )
        store.write(docs_df, get_tokenizer_path(BYTE_TOKENIZER), stripe_bytes=1 << 16)

        def count_matched_and_scanned_rows(doc_id):
            matched_df = store.look_up([doc_id])
            count = len(matched_df.collect())
            scan = (
                matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            )
            return count, scan.metrics().apply("numOutputRows").value()

        [file] = (tmp_path / "tokens").glob("*.orc")
        assert orc.ORCFile(file).nstripes > 3
        assert store.read().selectExpr("spark_partition_id()").distinct().count() > 3
        assert count_matched_and_scanned_rows(300) == (1, 1000)
        assert count_matched_and_scanned_rows(301) == (0, 0)

    def test_writes_empty_table_and_rejects_overwrite(self, spark, tmp_path):
        store = TokenStore(spark, str(tmp_path / "tokens"))
        store.write(documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER))
        assert store.manifest().isEmpty()
        with pytest.raises(Exception, match="already exists"):
            store.write(documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER))
