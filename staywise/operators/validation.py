"""Validate and deduplicate cleaned rows for modelling: one labelled, conflict-free row per customer."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.columns import KEY_COL, LABEL_COL, REASON_COL
from staywise.functions import sql
from staywise.functions.logic import all_not_null
from staywise.operators import joins
from staywise.sources.storage import checkpoint_table, stage_as_parquet

_DUPLICATE_COUNT = "_copies"
_KEY_COUNT = "_key_rows"
_COPIES_PER_TASK = 100_000


class ValidationResult(NamedTuple):
    """A cleaned table split in two. ``sound`` rows have a label and a unique, non-null key.

    ``suspects`` holds all other rows, deduplicated, with an occurrence count and a ``reason`` if invalid.
    """

    sound: DataFrame
    suspects: DataFrame

    def with_stored_suspects(self) -> Self:
        """Materialize ``suspects`` to avoid recomputing it when reading both valid and invalid rows."""
        return self._replace(suspects=stage_as_parquet(self.suspects))


def validate_customers(cleaned_df: DataFrame) -> ValidationResult:
    """Separate rows with a null key, duplicate key or null label, and assign rejection reasons.

    Only keys are counted over the whole table. Full rows are compared only for the flagged subset,
    using partial aggregation, so a heavily duplicated row is shuffled once per task.
    """
    key_counts_df = (
        cleaned_df.filter(F.isnotnull(KEY_COL))
        .groupBy(KEY_COL)
        .agg(F.count("*").alias(_KEY_COUNT))
    )
    duplicate_keys_df = checkpoint_table(key_counts_df.filter(F.col(_KEY_COUNT) > 1))
    size_bytes = joins.estimate_table_bytes(duplicate_keys_df)
    joined_df = joins.join_lookup(
        cleaned_df, duplicate_keys_df, KEY_COL, table_bytes=size_bytes
    )
    if size_bytes > joins.BROADCAST_BYTES:
        joined_df = stage_as_parquet(joined_df)

    columns = [sql.column(name) for name in joined_df.columns]
    passes_checks = F.isnull(_KEY_COUNT) & all_not_null([KEY_COL, LABEL_COL])
    deduplicated_df = (
        joined_df.filter(~passes_checks)
        .groupBy(columns)
        .agg(F.count("*").alias(_DUPLICATE_COUNT))
    )
    reason = (
        F.when(F.isnull(KEY_COL), "missing_key")
        .when(F.col(_DUPLICATE_COUNT) < F.col(_KEY_COUNT), "conflicting_key")
        .when(F.isnull(LABEL_COL), "bad_label")
    )
    flagged_df = deduplicated_df.withColumn(REASON_COL, reason)
    return ValidationResult(
        joined_df.filter(passes_checks).drop(_KEY_COUNT), flagged_df.drop(_KEY_COUNT)
    )


def get_valid_accounts(result: ValidationResult) -> DataFrame:
    """Return one cleaned row for each customer that passed :func:`validate_customers`."""
    # Unlike the filter on the reason, the not-null filter is pushed down below the shuffle.
    deduplicated_df = result.suspects.filter(
        all_not_null([KEY_COL, LABEL_COL]) & F.isnull(REASON_COL)
    )
    return result.sound.union(deduplicated_df.drop(_DUPLICATE_COUNT, REASON_COL))


def invalid_rows(result: ValidationResult) -> DataFrame:
    """Return every cleaned row excluded from the valid accounts, with its ``reason``.

    Duplicates are re-expanded from their counts in chunks that are spread across tasks to avoid skew.
    """
    first_invalid_copy = F.when(F.isnull(REASON_COL), 2).otherwise(1)
    chunk_starts = F.sequence(
        first_invalid_copy, _DUPLICATE_COUNT, F.lit(_COPIES_PER_TASK)
    )
    chunk_indices = F.sequence(
        "_copy", F.least(_DUPLICATE_COUNT, F.col("_copy") + (_COPIES_PER_TASK - 1))
    )
    return (
        result.suspects.withColumn("_copy", F.explode(chunk_starts))
        .repartition(joins.get_shuffle_partitions(result.suspects))
        .withColumn("_copy", F.explode(chunk_indices))
        .drop(_DUPLICATE_COUNT, "_copy")
        .withColumn(REASON_COL, F.coalesce(REASON_COL, F.lit("repeat")))
    )
