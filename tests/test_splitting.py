"""Tests for splits, folds and class weights, using a full sort in Python as the reference."""

import hashlib
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staywise.operators import splitting
from staywise.plans import preparation, preparation_sql
from staywise.sources.storage import create_small_df
from tests.support import assert_same_rows, run_sql

CUSTOMERS = [(f"é{number}", int(number % 7 > 1)) for number in range(12_003)]


def make_accounts_df(spark, rows=CUSTOMERS):
    return create_small_df(spark, rows, "customerid string, churn int")


def sort_keys_by_hash(label, seed=0, rows=CUSTOMERS):
    keys = (key for key, row_label in rows if row_label == label)
    return sorted(
        keys, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )


def expected_stratified_keys(test_share, seed, rows=CUSTOMERS):
    keys_by_label = {label: sort_keys_by_hash(label, seed, rows) for label in (0, 1)}
    train_counts = splitting.allocate_train_counts(
        {y: len(keys) for y, keys in keys_by_label.items()}, test_share
    )
    return {
        key
        for label, keys in keys_by_label.items()
        for key in keys[: train_counts[label]]
    }


def collect_training_keys(split_df):
    return {row.customerid for row in splitting.get_training_rows(split_df).collect()}


@given(st.integers(1, 10**13), st.integers(0, 10**13))
def test_train_counts_sum_to_train_size_and_preserve_class_ratio(n_churned, n_retained):
    total = n_churned + n_retained
    train_counts = splitting.allocate_train_counts({0: n_churned, 1: n_retained}, 0.2)
    n_train = total - (total + 4) // 5
    assert sum(train_counts.values()) == n_train
    assert abs(train_counts[0] * total - n_churned * n_train) * 2 <= total


def test_tied_remainder_is_allocated_to_churned_class():
    assert splitting.allocate_train_counts({0: 1, 1: 1}, 0.2) == {0: 1, 1: 0}


@pytest.mark.parametrize(
    ("test_share", "seed", "sortable"), [(0.2, 0, 5_000), (0.35, 9, 1)]
)
def test_lowest_hashes_per_class_are_assigned_to_train(
    spark, monkeypatch, test_share, seed, sortable
):
    monkeypatch.setattr(splitting, "_SORTABLE_ROWS", sortable)
    split_df = splitting.stratified_split(
        make_accounts_df(spark).repartition(5), test_share, seed
    )
    assert split_df.columns == ["customerid", "churn", "train_test"]
    assert collect_training_keys(split_df) == expected_stratified_keys(test_share, seed)


def test_hash_prefix_ties_are_broken_by_full_hash(spark):
    rows = CUSTOMERS[:50]
    tied_df = make_accounts_df(spark, rows).withColumn("_draw", F.lit(7).cast("bigint"))
    split_df = splitting.apply_split(
        tied_df, splitting.find_cutoffs(tied_df, 0.2, seed=0)
    )
    assert collect_training_keys(split_df) == expected_stratified_keys(0.2, 0, rows)


def test_rejects_duplicate_keys_exceeding_sort_limit(spark, monkeypatch):
    monkeypatch.setattr(splitting, "_SORTABLE_ROWS", 3)
    with pytest.raises(ValueError, match="not unique"):
        splitting.stratified_split(make_accounts_df(spark, [("same", 1)] * 10))


def test_folds_are_assigned_round_robin_in_hash_order(spark):
    folds_df = splitting.assign_stratified_folds(make_accounts_df(spark), n_folds=3)
    expected = {
        key: index % 3
        for label in (0, 1)
        for index, key in enumerate(sort_keys_by_hash(label))
    }
    assert dict(folds_df.select("customerid", "fold").collect()) == expected


def test_stable_split_preserves_assignments_when_table_grows(spark):
    full_train_keys = collect_training_keys(
        splitting.stable_hash_split(make_accounts_df(spark))
    )
    subset_train_keys = collect_training_keys(
        splitting.stable_hash_split(make_accounts_df(spark, CUSTOMERS[:999]))
    )
    assert subset_train_keys == full_train_keys & {key for key, _ in CUSTOMERS[:999]}
    for label in (0, 1):
        keys = set(sort_keys_by_hash(label))
        assert abs(len(keys - full_train_keys) - len(keys) / 5) <= 1 + 2 * math.sqrt(
            len(keys)
        )


def test_stable_split_contains_each_valid_account_once(spark, awkward_dir):
    actual = preparation.approx_stable_split(spark, awkward_dir).toArrow()
    expected = run_sql(preparation_sql.SPLIT, awkward_dir)
    assert_same_rows(
        actual.drop_columns("train_test"), expected.drop_columns("train_test")
    )
    assert set(actual["train_test"].to_pylist()) == {"train", "test"}


def test_balanced_weights_equalize_class_totals(spark):
    weighted_df = splitting.with_balanced_weights(
        make_accounts_df(spark, [("a", 1), ("b", 0), ("c", 1)])
    )
    assert dict(weighted_df.drop("churn").collect()) == {"a": 0.75, "b": 1.5, "c": 0.75}
