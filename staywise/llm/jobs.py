"""Jobs that run each operator with production settings on the tables in a corpus directory."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm import packing
from staywise.llm.labelled import in_fold
from staywise.llm.minmax_hash import MinMaxHash
from staywise.llm.near_duplicates import find_near_duplicates
from staywise.llm.quality_discriminant import QualityDiscriminant
from staywise.llm.quality_rules import QualityRules
from staywise.llm.sentence_pieces import SentencePieces
from staywise.llm.token_shards import TokenCorpus
from staywise.llm.tokenizing import resolve_tokenizer_path
from staywise.llm.toxicity import ToxicityClassifier
from staywise.sources.storage import Store

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048

# End-of-document token ids for token shards and packed sequences.
SHARD_END_ID = 2
SEQUENCE_END_ID = 0

_MIN_BYTES_PER_TASK = 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if the scan would leave most cores idle."""
    store = Store(spark, data_dir)
    parallelism = spark.sparkContext.defaultParallelism
    documents = store.read("documents")
    n_partitions = documents.rdd.getNumPartitions()
    if 2 * n_partitions > parallelism:
        return documents
    target_partitions = min(
        parallelism, math.ceil(store.size("documents") / _MIN_BYTES_PER_TASK)
    )
    return (
        documents.repartition(target_partitions)
        if target_partitions > n_partitions
        else documents
    )


def token_shard_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to wavelet-matrix shards and return an index read back from the files."""
    output_root = Store.for_output(spark, out_dir).root
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    documents = Store(spark, data_dir).read("documents")
    stored_df = TokenCorpus.write(
        documents, output_root, tokenizer_path, SHARD_END_ID
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into as few training sequences as possible, splitting only oversized ones."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    documents = read_documents(spark, data_dir)
    pieces = packing.chunk_documents(
        documents, tokenizer_path, SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    checksummed_df = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed_df, SEQUENCE_TOKENS).pieces


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8 and flag one per group to keep."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinMaxHash(shingle_words=2)
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to its text."""
    tokenizer = SentencePieces(
        spark, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    encoded_df = read_documents(spark, data_dir).withColumn(
        "found", tokenizer.encode_checked()
    )
    return encoded_df.select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"), "found.*"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repetitions, then apply quality rules and a model."""
    store = Store(spark, data_dir)
    rules = QualityRules.fit(store.read("documents"), store.read("labels"))
    return rules.judge(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    return _score_holdout(spark, data_dir, QualityDiscriminant, in_fold(3, 1))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    return _score_holdout(spark, data_dir, ToxicityClassifier, in_fold(5, 0))


def _score_holdout(
    spark: SparkSession,
    data_dir: str,
    classifier_cls: type[QualityDiscriminant | ToxicityClassifier],
    is_holdout: Column,
) -> DataFrame:
    store = Store(spark, data_dir)
    model = classifier_cls.fit(
        store.read("documents"), store.read("labels").filter(~is_holdout)
    )
    documents = read_documents(spark, data_dir)
    scored_df = documents.select(
        "doc_id", is_holdout.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
