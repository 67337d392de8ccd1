"""Size-limited sampling of labelled rows for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.batches import select_id_and_text
from staywise.sources.storage import create_small_df, stage_as_parquet


class SampleLimit(NamedTuple):
    """Maximum row count and total text size of a training sample."""

    rows: int
    text_bytes: int


class TrainingExamples(NamedTuple):
    """Features and binary labels of deduplicated texts, ordered by text hash."""

    features: pa.Array
    labels: np.ndarray


def in_fold(modulus: int, remainder: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % modulus`` equals ``remainder``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` ids, sampled by hash without shuffling text.

    ``labels`` must contain ``doc_id`` and the ``label_col`` column. Null ids, labels other than
    exactly 0 or 1 (false or true), and ids with conflicting labels are ignored.
    """
    numeric_label = F.col(label_col).try_cast("double").alias("label")
    valid_labels = labels.select("doc_id", numeric_label).filter("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = consistent_labels.join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return (
        select_id_and_text(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


def collect_examples(
    texts: DataFrame, features: Column, limit: SampleLimit
) -> TrainingExamples:
    """Sample ``text`` and ``label`` rows, compute ``features`` on the executors and collect them.

    Texts are deduplicated and given their majority label (1 on a tie). They are sampled in hash
    order and never truncated; a text that exceeds the remaining byte budget is skipped.
    """
    text_hash = F.xxhash64("text").alias("key")
    byte_length = F.octet_length("text").alias("size")
    valid_df = stage_as_parquet(
        texts.filter("text IS NOT NULL AND label IN (0, 1)").select(
            text_hash, byte_length, "*"
        )
    )
    deduplicated_df = valid_df.groupBy("key").agg(F.max("size"), F.avg("label") >= 0.5)

    labels_by_key = {}
    remaining_bytes = limit.text_bytes
    for text_key, text_size, label in (
        deduplicated_df.orderBy("key").limit(limit.rows).collect()
    ):
        if text_size <= remaining_bytes:
            labels_by_key[text_key], remaining_bytes = (
                label,
                remaining_bytes - text_size,
            )

    keys_df = create_small_df(valid_df.sparkSession, zip(labels_by_key), "key long")
    parallelism = valid_df.sparkSession.sparkContext.defaultParallelism
    sampled_df = (
        valid_df.join(F.broadcast(keys_df), "key")
        .dropDuplicates(["key"])
        .repartition(parallelism)
    )
    feature_table = (
        sampled_df.select("key", features.alias("features")).toArrow().sort_by("key")
    )
    return TrainingExamples(
        feature_table["features"].combine_chunks(),
        np.array(list(labels_by_key.values()), float),
    )
