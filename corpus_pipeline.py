"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the dataset directory. Its result is materialized as
Parquet, so losing an executor recomputes at most part of one stage. Every stage processes texts without truncation
and returns an empty DataFrame for empty input. All but the last pass through extra columns, whatever their names.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATASET OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, regexp_extract

from tillhouse.llm.corpus import read_table
from tillhouse.llm.curriculum import Curriculum, assign_schedules_round_robin
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.quality import QualityRules
from tillhouse.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from tillhouse.llm.sanitising import Sanitiser
from tillhouse.llm.simhash import NearDuplicates
from tillhouse.scratch import clear_scratch, materialize
from tillhouse.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that are too short, repetitive or mostly boilerplate.

    Null and empty texts count as too short. Null sources are treated as one host, and null ids are allowed.
    Duplicate rows get the same verdict, and a metric exactly at its threshold passes. ``n_chars`` is updated for
    edited texts.
    """
    return QualityRules().clean(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates.

    Null, empty and blank texts form one group, as do duplicate rows. Null ids sort last;
    ties on id are broken by the text hash.
    """
    return NearDuplicates(shingle_words=3, max_distance=3).remove(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that could disclose them. ``n_chars`` is updated for edited texts.

    All rows are kept, including those with a null id, and duplicate rows are masked identically. Null and empty
    texts are unchanged. If two identifiers start at the same offset, the longer match determines the label.
    """
    return Sanitiser().sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix, and sort into training order.

    Null and empty texts are never sampled. A null source sorts last, and a null id is treated like any other id.
    Duplicate rows are all counted and are sampled together; ties on position are broken by hash.
    """
    return Curriculum(assign_schedules_round_robin(docs)).arrange(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its pieces, with their token ids, into sequences.

    A null or empty text yields one token. Duplicate rows and rows with a null id are all packed. Ties between
    candidate sequences go to the oldest. ``shard`` is the number of the sorted part file a piece was read from, or
    null if there is none. Ordering sequences by shard and then by id follows the curriculum.
    """
    file_number = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast(
        "long"
    )
    return pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER), shard=file_number)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all :data:`STAGES` to the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("dataset", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args, spark = parser.parse_args(), build_session()
    try:
        assemble_sequences(run(spark, args.dataset)).write.parquet(args.output)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
