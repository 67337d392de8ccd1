"""Deterministic train/test splits, cross-validation folds and class weights.

Customers are ordered by the MD5 digest of the seed and their key, a pseudo-random order that is
independent of partitioning and row order. The digest's leading bits, the split hash, divide that
order into uniform buckets. Storing the split hash as a number avoids rehashing in later scans.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.columns import FOLD_COL, KEY_COL, LABEL_COL, SPLIT_COL, TEST, TRAIN
from staywise.functions.logic import any_of
from staywise.sources.storage import stage_as_parquet

TEST_FRACTION = 0.2
N_FOLDS = 5

_SPLIT_HASH = "_draw"
_SPLIT_HASH_BITS = 60
_BITS_PER_STEP = 12
_SORTABLE_ROWS = 5_000
_FOLD_BUCKET_DIGITS = 4


class Cutoff(NamedTuple):
    """The sort key of a class's last training row: split hash (``draw``), digest (``ticket``) and key."""

    label: int
    seed: int
    draw: int
    ticket: str
    key: str


def stratified_split(
    accounts: DataFrame, test_share: float = TEST_FRACTION, seed: int = 0
) -> DataFrame:
    """Add ``train_test`` to valid accounts, preserving class proportions exactly in both splits.

    The accounts are staged as Parquet, so the result is cheap to scan repeatedly.
    """
    hashed_df = stage_as_parquet(with_split_hash(accounts, seed))
    return apply_split(hashed_df, find_cutoffs(hashed_df, test_share, seed))


def with_split_hash(accounts: DataFrame, seed: int) -> DataFrame:
    """Add the split hash column required by :func:`find_cutoffs` and :func:`apply_split`."""
    hex_prefix = F.substring(_ticket(seed), 1, _SPLIT_HASH_BITS // 4)
    return accounts.withColumn(_SPLIT_HASH, F.conv(hex_prefix, 16, 10).cast("bigint"))


def find_cutoffs(hashed_df: DataFrame, test_share: float, seed: int) -> list[Cutoff]:
    """Find each class's last training row without sorting or shuffling the table.

    Uses radix selection: counting rows by hash prefix identifies the bucket containing that row. The
    bucket is split 4096 ways per pass until it is small enough to sort; three passes cover 10**14 rows.
    """
    candidates_df, target_ranks = hashed_df, None
    for shift in range(_SPLIT_HASH_BITS - _BITS_PER_STEP, -1, -_BITS_PER_STEP):
        bucket_counts = sorted(
            candidates_df.groupBy(LABEL_COL, F.shiftright(_SPLIT_HASH, shift))
            .count()
            .collect()
        )
        if target_ranks is None:
            class_sizes = Counter()
            for label, _, size in bucket_counts:
                class_sizes[label] += size
            target_ranks = allocate_train_counts(class_sizes, test_share)

        target_buckets, max_size = {}, 0
        for label, bucket, size in bucket_counts:
            if label in target_buckets or target_ranks[label] == 0:
                continue
            if target_ranks[label] <= size:
                target_buckets[label], max_size = bucket, max(max_size, size)
            else:
                target_ranks[label] -= size
        candidates_df = hashed_df.filter(
            any_of(
                F.expr(
                    f"{LABEL_COL} = {label} AND shiftright({_SPLIT_HASH}, {shift}) = {bucket}"
                )
                for label, bucket in target_buckets.items()
            )
        )
        if max_size <= _SORTABLE_ROWS:
            rows = candidates_df.select(
                LABEL_COL, _SPLIT_HASH, _ticket(seed), F.col(KEY_COL).cast("string")
            ).collect()
            candidates = sorted(
                Cutoff(label, seed, *sort_key) for label, *sort_key in rows
            )
            return [
                [c for c in candidates if c.label == label][target_ranks[label] - 1]
                for label in target_buckets
            ]
    raise ValueError(
        f"{KEY_COL} is not unique; validate the accounts before splitting them"
    )


def allocate_train_counts(
    class_sizes: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Allocate training rows to classes by the largest remainder method; ties go to the lower label."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    total = sum(class_sizes.values())
    n_train = total - math.ceil(total * Fraction(str(test_share)))
    quotas = {label: size * n_train // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        quotas, key=lambda label: (-(class_sizes[label] * n_train % total), label)
    )
    for label in by_remainder[: n_train - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def apply_split(hashed_df: DataFrame, cutoffs: Iterable[Cutoff]) -> DataFrame:
    """Replace the split hash with ``train_test``; rows at or before their class's cutoff go to train."""

    def is_within_cutoff(cutoff: Cutoff) -> Column:
        sort_key = F.array(_ticket(cutoff.seed), F.col(KEY_COL).cast("string"))
        tie_break = F.when(
            F.col(_SPLIT_HASH) == cutoff.draw,
            sort_key <= F.lit([cutoff.ticket, cutoff.key]),
        )
        return (F.col(LABEL_COL) == cutoff.label) & tie_break.otherwise(
            F.col(_SPLIT_HASH) < cutoff.draw
        )

    split = F.when(any_of(map(is_within_cutoff, cutoffs)), TRAIN).otherwise(TEST)
    return hashed_df.withColumn(SPLIT_COL, split).drop(_SPLIT_HASH)


def stable_hash_split(
    accounts: DataFrame, test_share: float = TEST_FRACTION, seed: int = 0
) -> DataFrame:
    """Add ``train_test`` by hash alone: proportions are approximate, but assignments never change."""
    split = F.when(
        F.col(_SPLIT_HASH) < int((1 - test_share) * 2**_SPLIT_HASH_BITS), TRAIN
    ).otherwise(TEST)
    return (
        with_split_hash(accounts, seed).withColumn(SPLIT_COL, split).drop(_SPLIT_HASH)
    )


def get_training_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return split_df.filter(F.col(SPLIT_COL) == TRAIN)


def assign_stratified_folds(
    train: DataFrame, n_folds: int = N_FOLDS, seed: int = 0
) -> DataFrame:
    """Add ``fold`` by assigning each class's rows round-robin in hash order.

    Rows are numbered within hash buckets and offset by the row count of the preceding buckets. The
    offsets table is broadcast because it has at most 65,536 rows per class.
    """
    hashed_df = train.withColumn("_ticket", _ticket(seed))
    hashed_df = hashed_df.withColumn(
        "_bucket", F.substring("_ticket", 1, _FOLD_BUCKET_DIGITS)
    )
    cum_count = F.sum("count").over(Window.partitionBy(LABEL_COL).orderBy("_bucket"))
    counts_df = hashed_df.groupBy(LABEL_COL, "_bucket").count()
    offsets_df = counts_df.select(
        LABEL_COL, "_bucket", (cum_count - F.col("count")).alias("_start")
    )

    rank_in_bucket = F.row_number().over(
        Window.partitionBy(LABEL_COL, "_bucket").orderBy("_ticket", KEY_COL)
    )
    fold = ((F.col("_start") + rank_in_bucket - 1) % n_folds).cast("int")
    joined_df = hashed_df.join(F.broadcast(offsets_df), [LABEL_COL, "_bucket"])
    return joined_df.select(*train.columns, fold.alias(FOLD_COL))


def with_balanced_weights(train: DataFrame) -> DataFrame:
    """Add ``weight``, which gives every class the same total and sums to the number of rows."""
    class_sizes = dict(train.groupBy(LABEL_COL).count().collect())
    weights = [
        F.when(
            F.col(LABEL_COL) == label,
            sum(class_sizes.values()) / (len(class_sizes) * size),
        )
        for label, size in class_sizes.items()
    ]
    return train.withColumn("weight", F.coalesce(*weights, F.lit(None).cast("double")))


def _ticket(seed: int) -> Column:
    return F.expr(f"md5('{seed:d}:' || string({KEY_COL}))")
