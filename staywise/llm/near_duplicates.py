"""Near-duplicate detection using LSH on min-max hashes, verified against full shingle sets.

Documents with identical shingle sets are deduplicated before banding, so each exact duplicate costs
only one row. Texts are scanned twice: once to compute all signatures, and once to build the shingle
sets of the few candidates that share a bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.batches import select_id_and_text, whole_text
from staywise.llm.minmax_hash import MinMaxHash
from staywise.llm.similar_sets import find_similar_components
from staywise.operators.joins import join_lookup
from staywise.sources.storage import stage_as_parquet


def find_near_duplicates(
    documents: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the minimum ``doc_id`` in a connected component of similar texts, and the
    document with that id is kept. Null texts and texts with no words match nothing. Duplicate rows
    all get the same result. The component id is null only if every id in the component is null.
    """
    return _assign_duplicate_groups(documents, hasher).drop("key", "group")


def drop_near_duplicates(
    documents: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` flags as kept, with all their columns.

    Exactly one row per group is returned, even if the row with the minimum id is duplicated.
    """
    kept_df = _assign_duplicate_groups(documents, hasher).filter("kept")
    kept_keys = kept_df.groupBy("group").agg(F.min("key").alias("key")).select("key")
    keyed_df = documents.select(_row_key(), F.struct(documents["*"]).alias("row"))
    return (
        keyed_df.dropDuplicates(["key"]).join(kept_keys, "key", "semi").select("row.*")
    )


def _row_key() -> Column:
    """Build a 128-bit hash of id and text to distinguish rows that share an id."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(" ", doc_id, whole_text()))).alias("key")


def _assign_duplicate_groups(documents: DataFrame, hasher: MinMaxHash) -> DataFrame:
    texts = select_id_and_text(documents).select(_row_key(), "doc_id", "text")
    summaries = texts.select("key", "doc_id", hasher.summary().alias("summary"))
    # Materialise the row ids before using them so they stay stable across task retries.
    row_id = F.monotonically_increasing_id().alias("row")
    indexed_df = stage_as_parquet(
        summaries.select(row_id, "key", "doc_id", "summary.*")
    )

    by_digest = indexed_df.filter("n_shingles > 0").groupBy("digest")
    nodes = stage_as_parquet(
        by_digest.agg(F.min("row").alias("node"), F.min("doc_id").alias("least"))
    )
    representatives = indexed_df.withColumnRenamed("row", "node").join(
        nodes, "node", "semi"
    )
    bucket_members = stage_as_parquet(_find_candidate_buckets(representatives))

    candidate_keys = indexed_df.select(F.col("row").alias("node"), "key").join(
        bucket_members, "node", "semi"
    )
    matched_df = join_lookup(
        texts, stage_as_parquet(candidate_keys), "key", keys_from=indexed_df
    ).filter("node IS NOT NULL")
    candidate_texts = matched_df.select("node", "text").dropDuplicates(["node"])
    shingle_sets = stage_as_parquet(
        candidate_texts.select("node", hasher.shingles().alias("shingles"))
    )

    components = stage_as_parquet(
        find_similar_components(bucket_members, shingle_sets, hasher.percent).join(
            nodes, "node"
        )
    )
    min_doc_ids = stage_as_parquet(
        components.groupBy("component").agg(F.min("least").alias("name"))
    )
    node_components = components.select("node", "component").join(
        min_doc_ids, "component"
    )
    assigned_df = indexed_df.join(
        nodes.join(node_components, "node", "left"), "digest", "left"
    )
    component_id = F.coalesce("name", "least", "doc_id")
    return assigned_df.select(
        "key",
        F.coalesce("component", "node", "row").alias("group"),
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node LSH bucket, with its minimum node id as ``hub``."""
    bucket_members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = bucket_members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    return bucket_members.join(
        stage_as_parquet(bucket_stats.filter("size > 1").drop("size")), "bucket"
    )
