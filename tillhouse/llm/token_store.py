"""ORC storage for token ids, supporting stripe-level reads and lookups by document id."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    xxhash64,
)

from tillhouse.llm.corpus import select_id_and_text
from tillhouse.llm.tasks import Batches, map_arrow_partitions
from tillhouse.llm.tokenizing import checksums, tokenize_batches, broadcast_tokenizer
from tillhouse.operators.ordered import running_total
from tillhouse.scratch import materialize

_SCHEMA = "doc_id long, n_tokens long, ids array<int>"
_SUMMARY_SCHEMA = "doc_id long, row array<long>, n_tokens long, ids_crc32 long"


@dataclass(frozen=True)
class TokenStore:
    """A directory of ORC files with one row per document: ``doc_id``, ``n_tokens`` and ``ids``.

    Rows are sorted by ascending ``doc_id``, nulls last, within each file and across files in name order. All integers
    use ORC run-length encoding (RLE v2). Every stripe has a row index and Bloom filters on ``doc_id``.
    """

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        *,
        end_id: int = 0,
        stripe_bytes: int = 16 << 20,
        rows_per_index_entry: int = 1000,
    ) -> None:
        """Tokenize each text, append ``end_id`` and write the result. Fails if the directory already exists.

        A null or empty text is stored as just ``end_id``. Rows with duplicate ids are all stored, ordered by
        text hash. Texts are sorted before tokenization so that sampling for range partitioning does not
        run the tokenizer.
        """
        tokenizer = broadcast_tokenizer(self.spark, tokenizer_path)

        def tokenize_partition(batches: Batches) -> Iterator[list]:
            for chunk, ids in tokenize_batches(batches, tokenizer, end_id):
                yield [chunk["doc_id"], pc.list_value_length(ids), ids]

        sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
        sorted_df = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        orc_options = {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": stripe_bytes,
            # The writer only checks the stripe size every N rows. These rows are large, so check more often.
            "orc.rows.between.memory.checks": 256,
            "orc.create.index": True,
            "orc.row.index.stride": rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }
        map_arrow_partitions(sorted_df, tokenize_partition, _SCHEMA).write.options(
            **orc_options
        ).orc(self.path)

    def read(self) -> DataFrame:
        """Read all rows. Spark splits large files across tasks at stripe boundaries and applies predicate pushdown."""
        return self.spark.read.schema(_SCHEMA).orc(self.path)

    def look_up(self, doc_ids: Collection[int]) -> DataFrame:
        """Return the rows matching ``doc_ids``, using statistics and Bloom filters to skip stripes and row groups."""
        return self.read().filter(col("doc_id").isin(list(doc_ids)))

    def manifest(self) -> DataFrame:
        """Return each stored row's ``doc_id``, ``start`` offset in the token stream, ``n_tokens`` and ``ids_crc32``."""

        def summarize_partition(batches: Batches) -> Iterator[list]:
            for batch in batches:
                yield [
                    batch["doc_id"],
                    batch["row"],
                    pc.list_value_length(batch["ids"]),
                    checksums(batch["ids"]),
                ]

        # Rows with the same id are in the same file, so break ties by their position in that file.
        row_position = array(
            "_metadata.file_block_start", monotonically_increasing_id()
        )
        tokens_df = self.read().select("doc_id", "ids", row_position.alias("row"))
        summary_df = materialize(
            map_arrow_partitions(tokens_df, summarize_partition, _SUMMARY_SCHEMA)
        )
        offsets_df = running_total(
            summary_df, [], [asc_nulls_last("doc_id"), col("row")], col("n_tokens")
        )
        return offsets_df.select(
            "doc_id", col("before").alias("start"), "n_tokens", "ids_crc32"
        )
