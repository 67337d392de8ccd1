"""Tests that exact quantiles count values within each task and emit only the counts needed."""

import math
from fractions import Fraction

import numpy as np

from staywise.operators.ranking import ValueRun, quantile_levels, exact_quantiles


def test_tasks_emit_aggregated_counts_instead_of_every_value(spark, monkeypatch):
    df = spark.range(0, 40_000, 1, 2).selectExpr("id % 3 AS few", "id AS many")
    emitted_rows = spark.sparkContext.accumulator(0)

    def spy_map_in_arrow(self, func, schema, original=type(df).mapInArrow):
        def track_emitted_rows(batches):
            for counts in func(batches):
                emitted_rows.add(len(counts))
                yield counts

        return original(self, track_emitted_rows, schema)

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    quantiles = exact_quantiles(df, ["few", "many"], [Fraction(1, 2)])
    assert quantiles["few"].run_at(Fraction(1, 2)) == ValueRun(1, 13_334, 13_333)
    assert quantiles["many"].interpolated(Fraction(1, 2)) == 19_999.5
    assert 0 < emitted_rows.value < 8_000


def test_quantiles_skip_nulls_merge_signed_zeros_and_sort_nan_last(spark):
    values = [
        math.nan,
        None,
        0.0,
        math.inf,
        -0.0,
        2.5,
        -math.inf,
        math.nan,
        None,
        -1.0,
        0.0,
    ]
    df = spark.createDataFrame(
        [(value, None) for value in values], "x double, blank double"
    )
    levels = [Fraction(0), *quantile_levels(8), Fraction(1)]

    quantiles = exact_quantiles(df, ["blank", "x"], levels)
    assert list(quantiles) == ["x"] and quantiles["x"].n == 9
    expected = [
        (-math.inf, 0, 1),
        (-1, 1, 1),
        *[(0, 2, 3)] * 3,
        (2.5, 5, 1),
        (math.inf, 6, 1),
    ]
    runs = list(map(quantiles["x"].run_at, levels))
    np.testing.assert_array_equal(runs, [*expected, *[(math.nan, 7, 2)] * 2])
    assert exact_quantiles(df.limit(0), ["x"], levels) == {}
    assert exact_quantiles(df, ["blank"], levels) == {}
