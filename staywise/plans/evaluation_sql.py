"""DuckDB reference queries for the jobs in :mod:`staywise.plans.evaluation`."""

from staywise.plans.inputs_sql import (
    CATEGORICAL,
    DECILE_FEATURES,
    PREPARED_ACCOUNTS_CTES,
    SAVED_IMPORTANCE_CTES,
    unpivot_scores_sql,
    gini_sql,
    saved_scores_ctes,
    unpivot_sql,
)

_SCORED_CTES = f"{PREPARED_ACCOUNTS_CTES}, {saved_scores_ctes('split', 'customerid')}"

RELEASE_GINIS = f"""
WITH RECURSIVE {_SCORED_CTES}, scores AS {unpivot_scores_sql("scored", "train_test")}
SELECT train_test, model_type, coalesce(n, 0) AS n, coalesce(n_left, 0) AS n_left, gini
FROM (SELECT DISTINCT train_test, model_type FROM scores)
LEFT JOIN {gini_sql("scores", "train_test, model_type")} USING (train_test, model_type)
"""

CHURN_RATE_SUMMARY = f"""
WITH {PREPARED_ACCOUNTS_CTES}, {SAVED_IMPORTANCE_CTES}
SELECT 'category' AS section, feature, category AS segment, n, churn_rate_pct, importance,
       row_number() OVER (ORDER BY importance DESC, churn_rate_pct DESC, feature, category)
           AS position
FROM codes JOIN importances USING (feature)
UNION ALL
SELECT 'decile', feature, decile::VARCHAR, count(*), 100 * avg(1 - churn), importance,
       row_number() OVER (ORDER BY list_position({DECILE_FEATURES}, feature), decile)
FROM deciles LEFT JOIN importances USING (feature)
WHERE train_test = 'train'
GROUP BY feature, decile, importance
"""

PREDICTED_CHURN_BY_SEGMENT = f"""
WITH RECURSIVE {_SCORED_CTES}
SELECT feature, value AS category, count(*) AS n, 100 * avg(1 - churn) AS actual_pct,
       100 * (1 - avg(prob_logistic)) AS logistic_pct, 100 * (1 - avg(prob_rf)) AS rf_pct,
       100 * (1 - avg(prob_xgb)) AS xgb_pct
FROM {unpivot_sql("scored", CATEGORICAL, "churn, prob_logistic, prob_rf, prob_xgb", "VARCHAR")}
WHERE value IS NOT NULL AND prob_logistic IS NOT NULL
GROUP BY feature, value
"""

GINI_BY_BOOSTED_TREE = f"""
WITH RECURSIVE {PREPARED_ACCOUNTS_CTES},
test AS (SELECT * FROM split WHERE train_test = 'test'), {saved_scores_ctes("test", "customerid")},
scores AS (
    SELECT tree_no, churn,
           round(sum(node_value) OVER (PARTITION BY customerid ORDER BY tree_no), 9) AS score
    FROM leaves JOIN test USING (customerid) WHERE model_type = 'XGB'
)
SELECT tree_no, coalesce(n, 0) AS n, gini
FROM (SELECT DISTINCT tree_no FROM saved_nodes WHERE model_type = 'XGB')
LEFT JOIN {gini_sql("scores", "tree_no")} USING (tree_no)
"""

CODE_SHIFTS = f"""
WITH {PREPARED_ACCOUNTS_CTES}
SELECT feature, category,
       CASE WHEN fresh.code IS NULL THEN 'saved_only'
            WHEN saved.code IS NULL THEN 'current_only' ELSE 'both' END AS status,
       coalesce(fresh.n, 0) AS n, saved.code AS saved_code, fresh.code AS current_code,
       100 * (saved.code - fresh.code) AS churn_shift_pct
FROM saved_codes saved FULL JOIN codes fresh USING (feature, category)
"""
