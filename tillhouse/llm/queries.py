"""Run the corpus operators with default settings on a dataset folder containing ``documents`` and ``labels``."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import in_fold, read_table
from tillhouse.llm.curriculum import Curriculum, assign_schedules_round_robin
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import QualityRules
from tillhouse.llm.sanitising import Sanitiser
from tillhouse.llm.scoring import score_documents
from tillhouse.llm.simhash import NearDuplicates
from tillhouse.llm.token_store import TokenStore
from tillhouse.llm.toxicity import ToxicityModel
from tillhouse.scratch import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources using weights that change during training; return how much of each document is sampled, and when."""
    docs = read_table(spark, folder, "documents")
    return Curriculum(assign_schedules_round_robin(docs)).plan(docs)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with context-mixing and word-count models, both trained on 90% of the documents."""
    return score_documents(
        read_table(spark, folder, "documents"), held_out=in_fold(0, 10)
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII (addresses, card numbers and phone numbers) in each document, and the terms that could disclose it."""
    return Sanitiser().report(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document on repetition and on how much text remains after removing its source's boilerplate."""
    return QualityRules().judge(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components of SimHash fingerprints within a Hamming distance of 3."""
    return NearDuplicates().group(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels of two thirds of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    scores = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    ).score(docs)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "log_ordinary",
        "log_toxic",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return the position of each document chunk."""
    return pack_documents(
        read_table(spark, folder, "documents"),
        get_tokenizer_path(WORD_TOKENIZER),
        with_ids=False,
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to indexed ORC files and return a manifest of the data read back."""
    store = TokenStore(spark, scratch_folder(spark, "tokens").path)
    store.write(
        read_table(spark, folder, "documents"), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return store.manifest()
