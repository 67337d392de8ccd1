"""Tests that sketch estimates meet their error bounds, including on tied, narrow-range or imbalanced data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from staywise.columns import DECILE_FEATURES
from staywise.operators import sketches
from staywise.plans import history, inputs, profiling
from staywise.plans.loading_sql import CLEANED_ACCOUNTS
from tests.support import pairwise_gini, run_sql

N_ROWS = 60_000


@pytest.fixture(autouse=True, params=["one level", "two levels"])
def merging(request, monkeypatch):
    if request.param == "two levels":
        monkeypatch.setattr(sketches, "_DIRECT_MERGE", 0)


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(2)
    labels = (rng.random(N_ROWS) < 0.7).astype(int)
    base_scores = rng.normal(labels)
    distributions = {
        "smooth": (base_scores, labels),
        "tied": (np.where(rng.random(N_ROWS) < 1 / 3, 0.5, base_scores), labels),
        "coarse": (base_scores.round(), labels),
        "narrow": (0.5 + base_scores * 1e-12, labels),
        "three leavers": (base_scores, (np.arange(N_ROWS) > 2).astype(int)),
        "no leaver": (base_scores[:50], np.ones(50, dtype=int)),
        "tiny": ([0.1, 0.2, 0.2], [0, 1, 0]),
    }
    return {
        name: pd.DataFrame({"name": name, "score": score, "churn": churn})
        for name, (score, churn) in distributions.items()
    }


@pytest.fixture(scope="module")
def scores(spark, groups):
    arrow_table = pa.Table.from_pandas(pd.concat(groups.values()), preserve_index=False)
    return spark.createDataFrame(arrow_table).repartition(8).cache()


def gini_by_ranks(pdf):
    n_positive = pdf.churn.sum()
    n_negative = (1 - pdf.churn).sum()
    if not n_positive or not n_negative:
        return None
    u_statistic = (
        pdf.score.rank()[pdf.churn == 1].sum() - n_positive * (n_positive + 1) / 2
    )
    return 2 * u_statistic / (n_positive * n_negative) - 1


def assert_within_rank_error(value, values, level):
    min_rank = (values < value).sum() + 1
    max_rank = (values <= value).sum()
    tolerance = 0.0001 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= level * len(values) <= max_rank + tolerance
    )


def test_approx_gini_is_within_error_bound(scores, groups):
    actual = {
        name: stats for name, *stats in sketches.approx_gini(scores, ["name"]).collect()
    }
    assert actual == {
        name: [
            len(pdf),
            (pdf.churn == 0).sum(),
            pytest.approx(gini_by_ranks(pdf), abs=0.0014),
        ]
        for name, pdf in groups.items()
    }


def test_approx_gains_curve_matches_exact_curve_within_rank_error(scores, groups):
    curves = sketches.approx_gains_curve(scores, ["name"]).toPandas()
    for name, pdf in groups.items():
        actual = curves[curves.name == name].sort_values("total_pct")
        cum_counts = (
            pdf.assign(bad=1 - pdf.churn)
            .groupby("score")
            .bad.agg(["size", "sum"])
            .cumsum()
        )
        total_pct = [0, *(100 * cum_counts["size"] / len(pdf))]
        cum_bad_pct = [0, *(100 * cum_counts["sum"] / max(cum_counts["sum"].max(), 1))]
        tolerance = 0.01 + 100 / len(pdf)
        assert actual.total_pct.tolist() == list(range(1, 101))
        assert set(actual.n) == {len(pdf)}
        lower, upper = (
            np.interp(actual.total_pct + offset, total_pct, cum_bad_pct)
            for offset in (-tolerance, tolerance)
        )
        assert actual.cum_bad_pct.between(lower - 1e-9, upper + 1e-9).all()
        assert actual.cum_bad_pct.is_monotonic_increasing
        assert actual.cum_bad_pct.iloc[-1] == cum_bad_pct[-1]


def test_approx_score_log_metrics_skip_invalid_rows(spark, awkward_dir):
    score_log = run_sql(
        "SELECT * FROM score_log WHERE churn IS NOT NULL", awkward_dir
    ).to_pandas()
    gini_rows = history.approx_gini(spark, awkward_dir).collect()
    assert len(gini_rows) == 6
    for split, model_type, n, _, gini in gini_rows:
        split_pdf = score_log[score_log.train_test == split]
        scores = split_pdf[f"prob_{model_type.lower()}"]
        assert n == scores.count()
        assert gini == pytest.approx(pairwise_gini(scores, split_pdf.churn), abs=0.0014)
    endpoints = (
        history.approx_gains_curve(spark, awkward_dir)
        .where("total_pct = 100")
        .collect()
    )
    assert sorted(endpoints) == [
        (model_name, 100, score_log[f"prob_{model_name.lower()}"].count(), 100.0)
        for model_name in ("Logistic", "RF", "XGB")
    ]


def test_approx_quartiles_are_observed_values_within_rank_error(spark, awkward_dir):
    cleaned_pdf = run_sql(CLEANED_ACCOUNTS, awkward_dir).to_pandas()
    quartile_rows = profiling.approx_feature_quartiles(spark, awkward_dir).collect()
    assert len(quartile_rows) == 8
    for feature, n, min_value, *quartiles, max_value in quartile_rows:
        values = cleaned_pdf[feature].dropna().astype(float)
        assert (n, min_value, max_value) == (len(values), values.min(), values.max())
        for value, level in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_within_rank_error(value, values, level)


def test_churn_rate_is_exact_between_approx_decile_edges(spark, awkward_dir):
    split_pdf = inputs.read_split(spark, awkward_dir).toPandas()
    deciles = profiling.approx_churn_by_decile(spark, awkward_dir).collect()
    for feature in DECILE_FEATURES:
        feature_deciles, lower = (
            sorted(row[1:] for row in deciles if row.feature == feature),
            -np.inf,
        )
        assert [row[0] for row in feature_deciles] == list(range(1, 11))
        for decile, upper, n_train, churn_rate in feature_deciles:
            assert_within_rank_error(upper, split_pdf[feature].dropna(), decile / 10)
            in_decile = split_pdf[feature].between(lower, upper, "right") & (
                split_pdf.train_test == "train"
            )
            expected_rate = (
                100 * (1 - split_pdf.churn[in_decile].mean())
                if in_decile.any()
                else None
            )
            assert (n_train, churn_rate) == (
                in_decile.sum(),
                pytest.approx(expected_rate),
            )
            lower = upper
        assert lower == split_pdf[feature].max()
