"""DuckDB reference queries for the deterministic jobs in :mod:`staywise.plans.profiling`."""

from staywise.plans.inputs_sql import (
    CATEGORICAL,
    DECILE_FEATURES,
    FEATURES,
    NUMERIC,
    PREPARED_ACCOUNTS_CTES,
    gini_sql,
    unpivot_sql,
    nan_to_null_sql,
)

_UNPIVOTED_VALUES = unpivot_sql(
    "encoded", [*FEATURES, "churn"], "customerid, train_test", "DOUBLE"
)
_STAT_EXPRS = {
    "mean_value": "avg(value)",
    "std_value": "stddev_samp(value)",
    "min_value": "min(value)",
    "p25": "quantile_cont(value, 0.25)",
    "p50": "quantile_cont(value, 0.5)",
    "p75": "quantile_cont(value, 0.75)",
    "max_value": "max(value)",
}


def _snap_to_zero_sql(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


NULL_COUNTS = f"""
WITH {PREPARED_ACCOUNTS_CTES}
SELECT feature AS column_name, count(*) FILTER (train_test = 'train') AS n_train,
       count(*) FILTER (train_test = 'test') AS n_test
FROM {_UNPIVOTED_VALUES} WHERE value IS NULL GROUP BY feature
"""

PROFILE = f"""
WITH {PREPARED_ACCOUNTS_CTES}
SELECT feature AS column_name,
       {", ".join(f"{_snap_to_zero_sql(expr)} AS {name}" for name, expr in _STAT_EXPRS.items())}
FROM {_UNPIVOTED_VALUES} WHERE train_test = 'train' GROUP BY feature
"""

ABSOLUTE_CORRELATIONS = f"""
WITH {PREPARED_ACCOUNTS_CTES}, cells AS (SELECT * FROM {_UNPIVOTED_VALUES} WHERE train_test = 'train')
SELECT a.feature AS column_a, b.feature AS column_b, count(a.value + b.value) AS n,
       {_snap_to_zero_sql(nan_to_null_sql("abs(corr(a.value, b.value))"))} AS abs_corr
FROM cells a JOIN cells b USING (customerid)
GROUP BY a.feature, b.feature
"""

GINI_BY_FEATURE = f"""
WITH {PREPARED_ACCOUNTS_CTES},
scores AS (
    SELECT * RENAME (value AS score) FROM (
        {unpivot_sql("encoded", CATEGORICAL, "train_test, churn", "DOUBLE")}
        UNION ALL {unpivot_sql("split", NUMERIC, "train_test, churn", "DOUBLE")}
    )
)
SELECT feature, train_test, coalesce(n, 0) AS n, gini
FROM (SELECT DISTINCT feature, train_test FROM scores)
LEFT JOIN {gini_sql("scores", "feature, train_test")} USING (feature, train_test)
"""

QUANTILE_BINS = f"""
WITH {PREPARED_ACCOUNTS_CTES}
SELECT customerid,
       {", ".join(f"max(decile - 1) FILTER (feature = '{f}') AS {f}_bin" for f in DECILE_FEATURES)}
FROM valid LEFT JOIN deciles USING (customerid) GROUP BY customerid
"""

CHURN_BY_CATEGORY = f"WITH {PREPARED_ACCOUNTS_CTES} SELECT * EXCLUDE (code) FROM codes"

CHURN_BY_DECILE = f"""
WITH {PREPARED_ACCOUNTS_CTES}
SELECT decile,
       {", ".join(f"100 * avg(1 - churn) FILTER (feature = '{f}') AS {f}" for f in DECILE_FEATURES)}
FROM deciles WHERE train_test = 'train' GROUP BY decile
"""
