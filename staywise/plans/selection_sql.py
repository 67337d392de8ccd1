"""DuckDB reference queries for the deterministic jobs in :mod:`staywise.plans.selection`."""

from staywise.plans.inputs_sql import (
    FEATURES,
    PREPARED_ACCOUNTS_CTES,
    SAVED_IMPORTANCE_CTES,
    unpivot_sql,
)

RANKED_IMPORTANCE = f"WITH {SAVED_IMPORTANCE_CTES} SELECT * FROM importances"

PRUNED_VALUES = f"""
WITH {PREPARED_ACCOUNTS_CTES}, {SAVED_IMPORTANCE_CTES},
kept AS (
    SELECT feature, row_number() OVER (ORDER BY slot)::INT AS position
    FROM importances JOIN saved_features USING (feature) WHERE NOT trivial
)
SELECT customerid, train_test, churn, feature, position, value AS encoded
FROM {unpivot_sql("encoded", FEATURES, "customerid, train_test, churn", "DOUBLE")}
JOIN kept USING (feature)
"""
