"""DuckDB reference queries for the non-approximate jobs in :mod:`staywise.plans.preparation`."""

from staywise.plans.inputs_sql import (
    CATEGORICAL,
    PREPARED_ACCOUNTS_CTES,
    SNAPSHOTS_CTE,
    encoding_sql,
    preparation_ctes,
    unpivot_sql,
)
from staywise.plans.loading_sql import PARSED_EXPORTS_CTES

SPLIT = f"WITH {PREPARED_ACCOUNTS_CTES} SELECT customerid, churn, train_test FROM split"

FOLDS = f"WITH {PREPARED_ACCOUNTS_CTES} SELECT customerid, churn, fold FROM train"

BALANCED_WEIGHTS = f"""
WITH {PREPARED_ACCOUNTS_CTES}
SELECT customerid, churn,
       count(*) OVER () / (count(DISTINCT churn) OVER () * count(*) OVER (PARTITION BY churn))
           AS weight
FROM train
"""

TARGET_CODES = (
    f"WITH {PREPARED_ACCOUNTS_CTES} SELECT feature, category, n, code FROM codes"
)

OUT_OF_FOLD_CODES = f"""
WITH {PREPARED_ACCOUNTS_CTES},
per_fold AS (SELECT *, unnest([0, 1, 2, 3, 4]) AS held_out FROM train),
fallbacks AS (
    SELECT held_out, avg(churn) FILTER (fold <> held_out) AS fallback FROM per_fold GROUP BY ALL
)
SELECT held_out AS fold, feature, value AS category, count(*) FILTER (v.fold <> held_out) AS n,
       coalesce(avg(churn) FILTER (v.fold <> held_out), fallback) AS code
FROM {unpivot_sql("per_fold", CATEGORICAL, "held_out, fold, churn", "VARCHAR")} v
JOIN fallbacks USING (held_out)
WHERE value IS NOT NULL
GROUP BY held_out, feature, value, fallback
"""

SCALER = f"WITH {PREPARED_ACCOUNTS_CTES} SELECT * FROM scaler"

ENCODED_ACCOUNTS = f"WITH {PREPARED_ACCOUNTS_CTES} SELECT * FROM encoded"

ENCODED_EXPORTS = (
    f"WITH {PARSED_EXPORTS_CTES}, {preparation_ctes('loaded')} SELECT * FROM encoded"
)

ENCODED_SNAPSHOTS = f"""
WITH {PREPARED_ACCOUNTS_CTES}, {SNAPSHOTS_CTE}
SELECT * FROM {encoding_sql("snapshots", "snapshot_id, customerid")}
"""
