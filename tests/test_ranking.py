"""Tests that bucketed ranks and quantiles match the results of a global sort."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staywise.columns import SPLIT_COL
from staywise.operators import ranking
from staywise.sources.storage import create_small_df
from tests.support import collect_sorted_rows, session_setting


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(0)
    return pd.DataFrame(
        {
            "spread": rng.lognormal(size=999),
            "tied": rng.choice([-0.0, 0.0, 0.0, 1.0, 5.0], size=999),
            "narrow": 1e9 + rng.random(999),
            "gappy": np.where(rng.random(999) < 0.4, np.nan, rng.normal(size=999)),
            "constant": 0.1,
            "single": [3.0] + [np.nan] * 998,
        }
    )


@pytest.fixture(scope="module")
def table(spark, columns):
    return spark.createDataFrame(columns).replace(float("nan"), None).repartition(4)


def test_quantile_bins_match_pandas_qcut_on_distinct_values(table, columns):
    bin_col = ranking.quantile_bins(table, ["spread"], 10)["spread"]
    expected = dict(zip(columns.spread, pd.qcut(columns.spread, 10, labels=False)))
    assert dict(table.select("spread", bin_col).collect()) == expected


def test_equal_values_share_a_bin(spark):
    values = [1, 2, 3, 3, 3, 4, 5, 6, None]
    df = create_small_df(
        spark, [(x, 7, None) for x in values], "x int, same int, absent int"
    )
    bin_cols = ranking.quantile_bins(df, df.columns, 4)
    actual = df.select(*bin_cols.values()).collect()
    assert actual == [
        (bin_index, 0, None) for bin_index in [0, 0, 1, 1, 1, 2, 3, 3, None]
    ]


@pytest.mark.parametrize("edges", [None, [], [-5.0], [0.0, 3.0, 3.5, 99.0]])
def test_running_totals_are_independent_of_bucket_edges(spark, edges):
    rows = [
        (group, float(x), x + 1)
        for group, size in [("a", 7), ("b", 2)]
        for x in range(size)
    ]
    counts_df = create_small_df(spark, rows, "g string, x double, n bigint")
    expected = [(g, x, n, n * (n + 1) // 2, {"a": 28, "b": 3}[g]) for g, x, n in rows]
    totals_df = ranking.with_running_totals(counts_df, ["g"], "x", ["n"], edges)
    assert (
        collect_sorted_rows(totals_df.select("g", "x", "n", "cum_n", "total_n"))
        == expected
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered_df = ranking.with_global_row_number(spark.range(1_000), [F.desc("id")])
    assert collect_sorted_rows(numbered_df) == [
        (row_id, 1_000 - row_id) for row_id in range(1_000)
    ]
