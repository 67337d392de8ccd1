"""DuckDB reference queries for the jobs in :mod:`staywise.plans.scoring`."""

from staywise.plans.inputs_sql import (
    CATEGORICAL,
    FEATURES,
    PREPARED_ACCOUNTS_CTES,
    SNAPSHOTS_CTE,
    saved_inputs_ctes,
    saved_scores_ctes,
    unpivot_sql,
)

INPUT_VECTORS = f"""
WITH {SNAPSHOTS_CTE}, {saved_inputs_ctes("snapshots", "snapshot_id")}
SELECT snapshot_id, customerid, list(input ORDER BY slot) AS features,
       count(input) = count(*) AS complete
FROM snapshots JOIN inputs USING (snapshot_id)
GROUP BY snapshot_id, customerid
"""

UNSEEN_CATEGORIES = f"""
WITH {SNAPSHOTS_CTE}
SELECT feature, category, count(*) AS n_snapshots, count(DISTINCT customerid) AS n_customers,
       100 * count(*) / (SELECT count(*) FROM snapshots) AS share_pct
FROM (
    SELECT * RENAME (value AS category)
    FROM {unpivot_sql("snapshots", CATEGORICAL, "customerid", "VARCHAR")}
)
SEMI JOIN saved_features USING (feature) ANTI JOIN saved_codes USING (feature, category)
WHERE category IS NOT NULL
GROUP BY feature, category
"""

SCORED_ACCOUNTS = f"""
WITH RECURSIVE {PREPARED_ACCOUNTS_CTES}, {saved_scores_ctes("split", "customerid")}
SELECT customerid, train_test, churn, prob_logistic, prob_rf, prob_xgb, {", ".join(FEATURES)}
FROM scored
"""

SCORED_SNAPSHOTS = f"""
WITH RECURSIVE {SNAPSHOTS_CTE}, {saved_scores_ctes("snapshots", "snapshot_id")}
SELECT snapshot_id, customerid, prob_logistic, prob_rf, prob_xgb FROM scored
"""

LATEST_SNAPSHOT_SCORES = f"""
WITH {SNAPSHOTS_CTE}, {saved_inputs_ctes("snapshots", "snapshot_id")}
SELECT customerid, snapshot_id, prob_logistic
FROM snapshots JOIN logistic USING (snapshot_id)
WHERE customerid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customerid ORDER BY taken_at DESC NULLS LAST, snapshot_id DESC
) = 1
"""

CURRENT_SCORES = f"""
WITH {PREPARED_ACCOUNTS_CTES}, {saved_inputs_ctes("valid", "customerid")}
SELECT customerid, snapshot_id,
       CASE WHEN snapshot_id IS NULL THEN known.prob_logistic ELSE latest.prob_logistic END
           AS prob_logistic,
       CASE WHEN snapshot_id IS NULL THEN 'kept'
            WHEN known.customerid IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM logistic known FULL JOIN ({LATEST_SNAPSHOT_SCORES}) latest USING (customerid)
"""

CALL_LISTS = f"""
WITH {PREPARED_ACCOUNTS_CTES}, {saved_inputs_ctes("valid", "customerid")}
SELECT dealer,
       row_number() OVER (PARTITION BY dealer ORDER BY prob_logistic, customerid)::INT AS position,
       customerid, 1 - prob_logistic AS leave_probability
FROM valid JOIN logistic USING (customerid)
WHERE churn = 1 AND dealer IS NOT NULL AND prob_logistic IS NOT NULL
QUALIFY position <= 20
"""
