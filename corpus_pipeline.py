"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one. The two classifiers are fitted on the labelled
documents in the corpus directory instead, because few negative examples would remain after a filter.

The first three stages only filter rows and pass extra columns through unchanged. Null and empty texts
fail the quality rules, deduplication keeps one of any identical rows, and empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm import jobs, packing
from staywise.llm.near_duplicates import drop_near_duplicates
from staywise.llm.quality_discriminant import QualityDiscriminant
from staywise.llm.quality_rules import QualityRules
from staywise.llm.tokenizing import resolve_tokenizer_path
from staywise.session import build_session
from staywise.sources.storage import Store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or low quality based on their n-grams."""
    store = Store(spark, sf_dir)
    return QualityRules.fit(store.read("documents"), store.read("labels")).keep(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as low quality based on their text statistics."""
    store = Store(spark, sf_dir)
    return QualityDiscriminant.fit(store.read("documents"), store.read("labels")).keep(
        docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids``, assigned sequence and offset in that sequence."""
    tokenizer_path = resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    chunks = packing.chunk_documents(
        docs, tokenizer_path, jobs.SEQUENCE_END_ID, jobs.SEQUENCE_TOKENS
    )
    return packing.pack_pieces(chunks, jobs.SEQUENCE_TOKENS).pieces.withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Filter, deduplicate and pack ``documents``, writing each stage's output as Parquet."""
    output_store = Store.for_output(spark, out_dir)
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = output_store.write(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "corpus_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument("out_dir", help="where each stage's table is written")
    args = parser.parse_args()
    run(build_session(), args.corpus_dir, args.out_dir)


if __name__ == "__main__":
    main()
