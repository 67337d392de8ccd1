"""DuckDB reference queries for the non-approximate jobs in :mod:`staywise.plans.history`."""

from staywise.plans.inputs_sql import (
    CATEGORICAL,
    FEATURES,
    PREPARED_ACCOUNTS_CTES,
    unpivot_scores_sql,
    decile_sql,
    gains_curve_sql,
    gini_sql,
    unpivot_sql,
    nan_to_null_sql,
)

LOGGED_SCORES_CTES = f"""
scores AS {unpivot_scores_sql("score_log", "run_id, customerid, train_test")},
usable AS (SELECT * FROM scores WHERE churn IS NOT NULL AND score IS NOT NULL)"""

ROUNDED_SCORE = "round_even(score * 1000, 0) / 1000"

_RUN_GINIS_CTES = f"{LOGGED_SCORES_CTES}, run_ginis AS {gini_sql('scores', 'run_id, train_test, model_type')}"

_CANDIDATES_CTE = f"""
candidates AS (
    SELECT search_id, model_type, candidate, arg_min(params, fold) AS params,
           count(score)::INT AS n_folds, CASE WHEN n_folds = 5 THEN avg(score) END AS mean_auc,
           CASE WHEN n_folds = 5 THEN stddev_pop(score) END AS std_auc
    FROM (SELECT DISTINCT *, {nan_to_null_sql("auc")} AS score FROM search_folds)
    GROUP BY search_id, model_type, candidate
)"""

GINI_BY_MODEL = f"""
WITH {LOGGED_SCORES_CTES}
SELECT model_type, coalesce(n, 0) AS n, coalesce(n_left, 0) AS n_left, (gini + 1) / 2 AS auc, gini
FROM unnest(['Logistic', 'RF', 'XGB']) AS models(model_type)
LEFT JOIN {gini_sql("scores", "model_type")} USING (model_type)
"""

GINI_BY_SPLIT = f"""
WITH {_RUN_GINIS_CTES}
SELECT run_id, train_test, n_rows, max(gini) FILTER (model_type = 'Logistic') AS gini_logistic,
       max(gini) FILTER (model_type = 'RF') AS gini_rf,
       max(gini) FILTER (model_type = 'XGB') AS gini_xgb
FROM (SELECT run_id, train_test, count(*) AS n_rows FROM score_log GROUP BY ALL)
LEFT JOIN run_ginis USING (run_id, train_test)
GROUP BY run_id, train_test, n_rows
"""

LEADERBOARDS = f"""
WITH {_RUN_GINIS_CTES}
SELECT run_id, model_type, max(gini) FILTER (train_test = 'train') AS train_gini,
       max(gini) FILTER (train_test = 'test') AS test_gini,
       row_number() OVER (
           PARTITION BY run_id ORDER BY round(test_gini, 9) DESC NULLS LAST, model_type
       )::INT AS position
FROM (SELECT DISTINCT run_id, model_type FROM scores) LEFT JOIN run_ginis USING (run_id, model_type)
GROUP BY run_id, model_type
"""

TRAINING_ACCURACY = f"""
WITH {LOGGED_SCORES_CTES}
SELECT run_id, model_type, count(*) AS n, count(*) FILTER ((score > 0.5)::INT = churn) AS n_correct,
       n_correct / n AS accuracy
FROM usable WHERE train_test = 'train' GROUP BY run_id, model_type
"""

PRECISION_AND_RECALL = f"""
WITH {LOGGED_SCORES_CTES},
sided AS (
    SELECT *, churn = positive_class AS positive, (score > 0.5)::INT = positive_class AS predicted,
           avg(positive::INT) OVER (
               PARTITION BY train_test, model_type, positive_class
               ORDER BY score * (1 - 2 * positive_class)
           ) AS share
    FROM usable, unnest([0, 1]) AS classes(positive_class)
),
counted AS (
    SELECT train_test, model_type, positive_class, count(*) AS n,
           count(*) FILTER (positive) AS n_positive, count(*) FILTER (predicted) AS n_predicted,
           count(*) FILTER (positive AND predicted) AS hits, avg(share) FILTER (positive) AS mean
    FROM sided GROUP BY ALL
)
SELECT * EXCLUDE (hits, mean), hits / nullif(n_predicted, 0) AS precision_score,
       hits / nullif(n_positive, 0) AS recall_score,
       2 * hits / nullif(n_predicted + n_positive, 0) AS f1_score,
       if(min(n_positive) OVER model > 0, avg(recall_score) OVER model, NULL) AS balanced_accuracy,
       mean AS average_precision
FROM counted WINDOW model AS (PARTITION BY train_test, model_type)
"""

LOGISTIC_GAINS = f"""
WITH {LOGGED_SCORES_CTES}
SELECT * EXCLUDE (model_type) FROM {gains_curve_sql("scores", "model_type")} WHERE model_type = 'Logistic'
"""

REVERSED_GAINS_BY_RUN = f"""
WITH {LOGGED_SCORES_CTES}
SELECT * EXCLUDE (model_type) FROM {gains_curve_sql("scores", "run_id, model_type", bad_label=1)}
WHERE model_type = 'XGB'
"""

ROUNDED_GAINS = f"WITH {LOGGED_SCORES_CTES} SELECT * FROM {gains_curve_sql('scores', 'pred_col', ROUNDED_SCORE)}"

CHURN_BY_SCORE_DECILE = f"""
WITH {LOGGED_SCORES_CTES}
SELECT model_type, decile, count(*) AS n, min(score) AS min_score, max(score) AS max_score,
       100 * avg(1 - churn) AS churn_rate_pct, 100 * (1 - avg(score)) AS predicted_churn_pct
FROM (SELECT *, {decile_sql("model_type", "score")} AS decile FROM usable)
GROUP BY model_type, decile
"""

SCORES_WITH_FEATURES = f"""
WITH {PREPARED_ACCOUNTS_CTES}
SELECT run_id, s.customerid, train_test, s.churn,
       {nan_to_null_sql("prob_logistic")} AS prob_logistic,
       {nan_to_null_sql("prob_rf")} AS prob_rf, {nan_to_null_sql("prob_xgb")} AS prob_xgb,
       v.customerid IS NOT NULL AS matched, {", ".join(FEATURES)}
FROM score_log s LEFT JOIN valid v ON s.customerid = v.customerid
"""

GINI_BY_SEGMENT = f"""
WITH {PREPARED_ACCOUNTS_CTES}, {LOGGED_SCORES_CTES},
matched AS (
    SELECT * FROM usable JOIN (SELECT * EXCLUDE (churn) FROM valid) USING (customerid)
    WHERE train_test = 'test'
),
segments AS (
    SELECT * RENAME (value AS category)
    FROM {unpivot_sql("matched", CATEGORICAL, "model_type, score, churn", "VARCHAR")}
    WHERE value IS NOT NULL
)
SELECT * FROM {gini_sql("segments", "model_type, feature, category")}
"""

RANKED_CANDIDATES = f"""
WITH {_CANDIDATES_CTE}
SELECT *, CASE WHEN n_folds = 5 THEN rank() OVER (
    PARTITION BY search_id, model_type ORDER BY round(mean_auc, 9) DESC NULLS LAST
)::INT END AS position
FROM candidates
"""

BEST_CANDIDATES = f"""
WITH {_CANDIDATES_CTE}
SELECT search_id, model_type, candidate, params, mean_auc,
       count(*) OVER (PARTITION BY search_id, model_type) AS n_finished
FROM candidates WHERE n_folds = 5
QUALIFY row_number() OVER (
    PARTITION BY search_id, model_type ORDER BY round(mean_auc, 9) DESC, candidate
) = 1
"""
