"""Tests for Gini, accuracy, gains curves and feature importance ranking."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywise.functions.numbers import round_half_even
from staywise.operators import importance, metrics
from staywise.sources.storage import create_small_df
from tests.support import pairwise_gini, collect_sorted_rows

VALID_ROWS = [(0.1, 0), (0.4, 0), (0.4, 1), (0.6, 1), (0.7, 0), (0.9, 1)]
INVALID_ROWS = [(None, 0), (math.nan, 1), (0.3, None)]


@pytest.fixture
def scores(spark):
    return create_small_df(spark, VALID_ROWS + INVALID_ROWS, "score double, churn int")


def test_gini_and_accuracy_match_hand_computed_values(scores):
    assert tuple(metrics.gini(scores, by=[]).first()) == pytest.approx(
        (9, 6, 3, 6.5 / 9, 4 / 9)
    )
    assert metrics.accuracy(scores, by=[]).first() == (6, 4, 4 / 6)
    assert metrics.gini(scores.filter("churn = 1"), by=[]).first().gini is None


def test_gains_curve_matches_hand_computed_values(scores):
    expected = [
        (0.1, 1, 1, 100 / 3, 100 / 6),
        (0.4, 2, 1, 200 / 3, 50.0),
        (0.6, 1, 0, 200 / 3, 200 / 3),
        (0.7, 1, 1, 100.0, 500 / 6),
        (0.9, 1, 0, 100.0, 100.0),
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(metrics.gains_curve(scores, by=[])), expected
    )
    no_churners_df = metrics.gains_curve(scores.filter("churn = 1"), by=[])
    assert {row.cum_bad_pct for row in no_churners_df.collect()} == {0.0}


def test_gini_matches_pairwise_reference_and_depends_only_on_rank(spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(1_500) < 0.7).astype(int)
    values = np.where(rng.random(1_500) < 1 / 3, 0.0, rng.normal(labels).round(2))
    variants = {
        "plain": (values, labels),
        "stretched": (np.exp(5 * values), labels),
        "flipped": (values, 1 - labels),
    }
    rows = [(name, *row) for name, columns in variants.items() for row in zip(*columns)]
    df = create_small_df(spark, rows, "variant string, score double, churn int")
    actual = dict(metrics.gini(df, ["variant"]).select("variant", "gini").collect())
    expected = pairwise_gini(values, labels)
    assert actual == pytest.approx(
        {"plain": expected, "stretched": expected, "flipped": -expected}
    )


def test_gini_does_not_overflow_on_trillions_of_rows(spark):
    trillion = 10**12
    rows = [(0.2, trillion, trillion, 0, 0.0), (0.8, trillion, 0, trillion, 0.0)]
    schema = (
        "score double, n_rows bigint, n_left bigint, n_stayed bigint, points double"
    )
    assert (
        metrics.gini_from_score_ranges(
            create_small_df(spark, rows, schema), [], "score"
        )
        .first()
        .gini
        == 1
    )


def test_round_half_even_matches_numpy(spark):
    midpoints = (np.arange(1_000) + 0.5) / 1_000
    rounded_df = create_small_df(spark, zip(midpoints), "x double").select(
        round_half_even(F.col("x"), 3)
    )
    assert [value for (value,) in rounded_df.collect()] == midpoints.round(3).tolist()


@pytest.mark.parametrize(
    ("shares", "trivial"),
    [([0.6, 0.3, 0.095, 0.005], ["c", "d"]), ([0.995, 0.005], ["b"])],
)
def test_feature_crossing_threshold_is_low_importance_unless_ranked_first(
    spark, shares, trivial
):
    df = create_small_df(
        spark, zip("abcd", shares), "feature string, importance double"
    )
    assert (
        importance.get_low_importance_features(importance.rank_importance(df))
        == trivial
    )
