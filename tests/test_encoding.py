"""Tests for target encoding and scaling: encoded values, lookup strategies and persistence."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staywise.operators import encoding, joins
from staywise.operators.encoding import Encoder
from staywise.sources.storage import create_small_df
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    session_setting,
)

SCHEMA = "customerid string, `tv plan` string, x double, fixed int, churn int"
TRAIN_ROWS = [("1", "A", 1.0, 30, 1), ("2", "A", 2.0, 30, 0), ("3", "B", 3.0, None, 1)]
SCORING_ROWS = [
    ("4", "A", 3.0, 31, None),
    ("5", "a", None, 30, None),
    ("6", None, 2.0, None, None),
]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder.fit(create_small_df(spark, TRAIN_ROWS, SCHEMA))


def test_scoring_rows_use_training_encodings_and_population_stddev(spark, encoder):
    encoded_df = encoder.with_inputs(create_small_df(spark, SCORING_ROWS, SCHEMA))
    assert collect_sorted_rows(
        encoded_df.select("customerid", "inputs.*", "n_unseen")
    ) == [
        ("4", 0.5, pytest.approx(math.sqrt(1.5)), 1.0, 0),
        ("5", 2 / 3, None, 0.0, 1),
        ("6", 2 / 3, 0.0, None, 0),
    ]


def test_unseen_category_can_return_null_or_raise(spark, encoder):
    scoring_df = create_small_df(spark, SCORING_ROWS, SCHEMA)
    encoded_df = encoder.with_inputs(scoring_df, unknown="null").select(
        "inputs.`tv plan`"
    )
    assert collect_sorted_rows(encoded_df) == [(None,), (None,), (0.5,)]
    with pytest.raises(PySparkException, match="a value of tv plan has no code"):
        encoder.with_inputs(scoring_df, unknown="error").collect()
    assert encoder.with_inputs(
        scoring_df.filter("customerid = '4'"), unknown="error"
    ).first()


def test_save_and_load_preserves_features_and_order(spark, encoder, store):
    pruned = encoder.keeping(["x", "tv plan"])
    pruned.save(store)
    loaded = Encoder.load(store)
    scoring_df = create_small_df(spark, SCORING_ROWS, SCHEMA)
    assert loaded.features == pruned.features
    assert_same_rows(
        loaded.encode(scoring_df, ["customerid"]),
        pruned.encode(scoring_df, ["customerid"]),
    )


def test_rejects_batch_missing_required_column(spark, encoder):
    with pytest.raises(ValueError, match="required columns: x"):
        encoder.with_inputs(create_small_df(spark, SCORING_ROWS, SCHEMA).drop("x"))


@pytest.mark.parametrize(
    ("inline_codes", "broadcast_bytes", "operator"),
    [
        (64, 2**20, "element_at"),
        (0, 2**20, "BroadcastHashJoin"),
        (0, 0, "SortMergeJoin"),
    ],
)
def test_all_lookup_strategies_encode_special_characters_correctly(
    spark, monkeypatch, inline_codes, broadcast_bytes, operator
):
    monkeypatch.setattr(encoding, "_INLINE_CODES", inline_codes)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    # Synthetic values that would break SQL built without proper escaping.
    categories = [
        "",
        "'",
        "\\",
        "\\'",
        "${spark.app.name}",
        "') OR ('",
        "`",
        "\0",
        "\U0001f4f6",
        "--",
    ]
    rows = [
        (category, int(j < i))
        for i, category in enumerate(categories)
        for j in range(10)
    ]
    train_df = create_small_df(spark, rows, "device string, churn int")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        encoded_df = Encoder.fit(train_df).with_inputs(train_df.repartition(3))
        assert operator in get_physical_plan(encoded_df)
        actual = encoded_df.select("device", "inputs.device").collect()
    assert len(actual) == len(rows)
    assert dict(actual) == {category: i / 10 for i, category in enumerate(categories)}


def test_out_of_fold_encoders_match_encoders_fitted_without_the_fold(spark):
    plans = ["rare", *("AABC"[i % 4] for i in range(1, 30))]
    rows = [(str(i), plan, i**2.0, 30, i % 5 % 2) for i, plan in enumerate(plans)]
    df = create_small_df(spark, rows, SCHEMA).withColumn(
        "fold", F.expr("int(customerid) % 3")
    )
    for fold, oof_encoder in enumerate(Encoder.fit_out_of_fold(df, n_folds=3)):
        reference_encoder = Encoder.fit(df.filter(F.col("fold") != fold))
        assert_same_rows(
            *(
                enc.encode(df, ["customerid"])
                for enc in (oof_encoder, reference_encoder)
            )
        )
