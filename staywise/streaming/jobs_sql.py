"""DuckDB reference queries for the streaming jobs' output once all input has been processed.

The two scoring jobs produce the same rows as their batch counterparts, whose queries are in
:mod:`staywise.plans.scoring_sql`.
"""

from staywise.plans.history_sql import LOGGED_SCORES_CTES, ROUNDED_SCORE
from staywise.plans.inputs_sql import (
    CATEGORICAL,
    NUMERIC,
    PREPARED_ACCOUNTS_CTES,
    SNAPSHOTS_CTE,
    gains_curve_sql,
    unpivot_sql,
)
from staywise.plans.loading_sql import PARSED_EXPORTS_CTES

FILE_RECEIPTS = f"""
WITH {PARSED_EXPORTS_CTES}
SELECT file_id,
       CASE WHEN count(line_no) = 0 THEN 'empty_file'
            WHEN count(names) = 0 THEN 'bad_header' ELSE 'loaded' END AS status,
       count(*) FILTER (NOT is_header AND reason IS NULL) AS n_accepted,
       count(*) FILTER (NOT is_header AND reason IS NOT NULL) AS n_rejected
FROM account_exports LEFT JOIN checked USING (file_id)
GROUP BY file_id
"""

CATEGORY_RATES = f"""
WITH {PREPARED_ACCOUNTS_CTES}
SELECT feature, value AS category, count(*) AS n, count(*) FILTER (churn = 0) AS n_left,
       avg(churn) AS code, 100 * avg(1 - churn) AS churn_rate_pct
FROM {unpivot_sql("cleaned", CATEGORICAL, "churn", "VARCHAR")}
WHERE value IS NOT NULL AND churn IS NOT NULL
GROUP BY feature, value
"""

DAILY_INPUT_PROFILE = f"""
WITH {SNAPSHOTS_CTE}
SELECT make_timestamp(epoch_us(taken_at))::DATE AS taken_day, feature, count(*) AS n,
       count(*) - count(value) AS n_null, avg((value - center) / spread) AS mean_input,
       min((value - center) / spread) AS min_input, max((value - center) / spread) AS max_input
FROM {unpivot_sql("snapshots", NUMERIC, "taken_at", "DOUBLE")} JOIN saved_features USING (feature)
WHERE taken_at IS NOT NULL
GROUP BY taken_day, feature
"""

GAINS_BY_SPLIT = f"""
WITH {LOGGED_SCORES_CTES} SELECT * FROM {gains_curve_sql("scores", "pred_col, train_test", ROUNDED_SCORE)}
"""
