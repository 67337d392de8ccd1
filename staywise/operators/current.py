"""The current score per customer, maintained by upserting snapshot batches into a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.columns import KEY_COL, SNAPSHOT_COL
from staywise.sources.storage import Store
from staywise.sources.versioned import VersionedTable

_RECENCY_COLUMNS = ("taken_at", SNAPSHOT_COL)
_IS_INITIAL = "started"


def get_score_table(store: Store) -> VersionedTable:
    """Return the versioned ``current_scores`` table in ``store``."""
    return VersionedTable(store.folder("current_scores"), latest_per_customer)


def build_initial_scores(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Build the table's initial rows from scored customers. Any snapshot supersedes them."""
    return scored_df.select(
        KEY_COL,
        F.lit(None).cast("timestamp").alias("taken_at"),
        F.lit(None).cast("bigint").alias(SNAPSHOT_COL),
        score_col,
        F.lit(True).alias(_IS_INITIAL),
    )


def build_score_updates(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Build the rows to upsert from scored snapshots, dropping those with a null customer key."""
    updates_df = scored_df.filter(F.isnotnull(KEY_COL)).select(
        KEY_COL, *_RECENCY_COLUMNS, score_col
    )
    return updates_df.withColumn(_IS_INITIAL, F.lit(False))


def latest_per_customer(rows: DataFrame) -> DataFrame:
    """Return each customer's latest row by ``taken_at`` (null is oldest), then by snapshot ID.

    Using a max aggregate means late, duplicate and out-of-order batches all produce the same table.
    Partial aggregation also reduces a skewed customer key to one row per task before the shuffle.
    """
    score_cols = [
        name
        for name in rows.columns
        if name not in (KEY_COL, *_RECENCY_COLUMNS, _IS_INITIAL)
    ]
    latest_df = rows.groupBy(KEY_COL).agg(
        F.max(F.struct(*_RECENCY_COLUMNS, *score_cols)).alias("latest"),
        F.bool_or(_IS_INITIAL).alias(_IS_INITIAL),
    )
    return latest_df.select(KEY_COL, "latest.*", _IS_INITIAL)


def with_origin(current_df: DataFrame) -> DataFrame:
    """Add ``origin``: 'kept' (unchanged since the initial load), 'updated' or 'inserted'."""
    origin = F.when(F.isnull(SNAPSHOT_COL), "kept").when(F.col(_IS_INITIAL), "updated")
    return current_df.withColumn("origin", origin.otherwise("inserted"))
