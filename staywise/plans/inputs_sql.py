"""Shared DuckDB common table expressions (CTEs) and SQL builders for the ``*_sql`` modules.

Those modules define the expected output of each non-approximate job as a plain SQL query over the
input tables. The queries are not designed to scale; the tests use them as reference implementations.
"""

CATEGORICAL = (
    "seniorcitizen household district dealer contract line_type payment support_plan tv_addon"
    " device"
).split()
NUMERIC = (
    "tenure monthlycharges totalcharges support_calls usage_gb autopay cycle_days t_m_ratio"
).split()
FEATURES = CATEGORICAL + NUMERIC
DECILE_FEATURES = ["monthlycharges", "totalcharges", "t_m_ratio", "tenure"]

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def nan_to_null_sql(expr: str) -> str:
    """Return an expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def unpivot_sql(
    source: str, value_cols: list[str], id_cols: str, type_name: str
) -> str:
    """Return a subquery that unpivots ``value_cols`` into ``feature`` and ``value`` columns."""
    selects = (
        f"SELECT {id_cols}, '{name}' AS feature, {name}::{type_name} AS value FROM {source}"
        for name in value_cols
    )
    return f"({' UNION ALL '.join(selects)})"


def unpivot_scores_sql(source: str, id_cols: str) -> str:
    """Return a subquery that unpivots the scores to one row per model, replacing NaN with null."""
    selects = (
        f"SELECT {id_cols}, churn, '{model_type}' AS model_type, 'prob_{model_type.lower()}' AS pred_col,"
        f" {nan_to_null_sql(f'prob_{model_type.lower()}')} AS score FROM {source}"
        for model_type in ("Logistic", "RF", "XGB")
    )
    return f"({' UNION ALL '.join(selects)})"


def gini_sql(source: str, group_cols: str) -> str:
    """Return a subquery for each group's Gini, from retained customers' mid-ranks (Mann-Whitney U)."""
    return f"""(
    SELECT {group_cols}, count(*) AS n, count(*) FILTER (churn = 0) AS n_left,
           (sum(twice_rank) FILTER (churn = 1) - sum(churn) * (count(*) + 1))::DOUBLE
               / nullif(sum(churn) * sum(1 - churn), 0) AS gini
    FROM (
        SELECT *, rank() OVER scores + count(*) OVER scores AS twice_rank
        FROM {source} WHERE churn IS NOT NULL AND score IS NOT NULL
        WINDOW scores AS (PARTITION BY {group_cols} ORDER BY score)
    )
    GROUP BY {group_cols}
)"""


def gains_curve_sql(
    source: str, group_cols: str, score_expr: str = "score", bad_label: int = 0
) -> str:
    """Return a subquery for each group's cumulative gains curve."""
    return f"""(
    SELECT *,
           coalesce(100 * (sum(bad) OVER upto)::DOUBLE / nullif(sum(bad) OVER whole, 0), 0)
               AS cum_bad_pct,
           100 * (sum(record) OVER upto)::DOUBLE / sum(record) OVER whole AS cum_total_pct
    FROM (
        SELECT {group_cols}, point AS score, count(*) AS record,
               count(*) FILTER (churn = {bad_label}) AS bad
        FROM (SELECT {group_cols}, churn, {score_expr} AS point FROM {source})
        WHERE churn IS NOT NULL AND point IS NOT NULL
        GROUP BY {group_cols}, point
    )
    WINDOW whole AS (PARTITION BY {group_cols}), upto AS (PARTITION BY {group_cols} ORDER BY score)
)"""


def decile_sql(group_cols: str, value_col: str) -> str:
    """Return a window expression for the 1-based decile of a non-null value within its group."""
    n_below = f"(rank() OVER (PARTITION BY {group_cols} ORDER BY {value_col}) - 1)"
    denominator = f"greatest(count(*) OVER (PARTITION BY {group_cols}) - 1, 1)"
    return f"(1 + greatest(10 * {n_below} - 1, 0) // {denominator})::INT"


def cleaning_sql(source: str) -> str:
    """Return a subquery that drops zero-tenure and malformed-total rows and cleans the features."""
    return f"""(
    SELECT *, CASE WHEN isfinite(totalcharges / nullif(monthlycharges, 0))
                   THEN totalcharges / monthlycharges END AS t_m_ratio
    FROM (
        SELECT * REPLACE (
            seniorcitizen::VARCHAR AS seniorcitizen,
            CASE WHEN isfinite(monthlycharges) THEN monthlycharges END AS monthlycharges,
            CASE WHEN isfinite(usage_gb) THEN usage_gb END AS usage_gb,
            CASE WHEN isfinite(try_cast(totalcharges AS DOUBLE))
                 THEN try_cast(totalcharges AS DOUBLE) END AS totalcharges
        )
        FROM {source}
        WHERE tenure IS DISTINCT FROM 0
          AND (totalcharges IS NULL OR regexp_full_match(totalcharges, '{NUMBER_PATTERN}'))
    )
)"""


def encoding_sql(source: str, passthrough_cols: str) -> str:
    """Return a subquery with ``passthrough_cols``, the encoded features and ``n_unseen``.

    Target encoding and scaling are fitted on the ``train`` CTE.
    """
    code_lookups = [
        f"(SELECT code FROM codes WHERE feature = '{name}' AND category = r.{name})"
        for name in CATEGORICAL
    ]
    encoded_exprs = [
        f"coalesce({lookup}, (SELECT sum(churn)::DOUBLE / count(*) FROM train)) AS {name}"
        for name, lookup in zip(CATEGORICAL, code_lookups)
    ]
    scaled_exprs = [
        f"(SELECT (r.{name}::DOUBLE - mean) / scale FROM scaler WHERE feature = '{name}') AS {name}"
        for name in NUMERIC
    ]
    unseen_flags = [
        f"(r.{name} IS NOT NULL AND {lookup} IS NULL)::INT"
        for name, lookup in zip(CATEGORICAL, code_lookups)
    ]
    select_list = ", ".join([passthrough_cols, *encoded_exprs, *scaled_exprs])
    return f"(SELECT {select_list}, {' + '.join(unseen_flags)} AS n_unseen FROM {source} r)"


def preparation_ctes(source: str) -> str:
    """Return the CTEs cleaned, valid, split, train, codes, scaler, encoded and deciles."""
    return f"""
cleaned AS (
    SELECT customerid, {", ".join(FEATURES)},
           CASE churn WHEN 'No' THEN 1 WHEN 'Yes' THEN 0 END AS churn
    FROM {cleaning_sql(source)}
),
valid AS (
    SELECT * FROM (SELECT DISTINCT * FROM cleaned WHERE customerid IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customerid) = 1 AND churn IS NOT NULL
),
classes AS (
    SELECT churn, count(*) AS c, sum(count(*)) OVER () AS n, n - (n + 4) // 5 AS t
    FROM valid GROUP BY churn
),
quotas AS (
    SELECT churn, c * t // n + (
        row_number() OVER (ORDER BY c * t % n DESC, churn) <= t - sum(c * t // n) OVER ()
    )::INT AS quota
    FROM classes
),
split AS (
    SELECT *, CASE WHEN place <= quota THEN 'train' ELSE 'test' END AS train_test,
           ((place - 1) % 5)::INT AS fold
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY churn ORDER BY md5('0:' || customerid), customerid
        ) AS place
        FROM valid JOIN quotas USING (churn)
    )
),
train AS (SELECT * FROM split WHERE train_test = 'train'),
codes AS (
    SELECT feature, value AS category, count(*) AS n, count(*) FILTER (churn = 0) AS n_left,
           sum(churn)::DOUBLE / count(*) AS code,
           round_even((1 - code) * 100 * 10, 0) / 10 AS churn_rate_pct
    FROM {unpivot_sql("train", CATEGORICAL, "churn", "VARCHAR")}
    WHERE value IS NOT NULL
    GROUP BY feature, value
),
scaler AS (
    SELECT feature, count(value) AS n, avg(value) AS mean,
           CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
    FROM unnest({NUMERIC}) AS names(feature)
    LEFT JOIN {unpivot_sql("train", NUMERIC, "churn", "DOUBLE")} USING (feature)
    GROUP BY feature
),
encoded AS (
    SELECT * EXCLUDE (n_unseen) FROM {encoding_sql("split", "customerid, train_test, churn")}
),
deciles AS (
    SELECT *, {decile_sql("feature", "value")} AS decile
    FROM {unpivot_sql("split", DECILE_FEATURES, "customerid, train_test, churn", "DOUBLE")}
    WHERE value IS NOT NULL
)"""


def saved_inputs_ctes(source: str, key_col: str) -> str:
    """Return the ``inputs`` and ``logistic`` CTEs, which apply the saved encoder and coefficients."""
    return f"""
inputs AS (
    SELECT {key_col}, feature, slot, coalesce(code, center) AS input
    FROM (SELECT * RENAME (value AS category) FROM {unpivot_sql(source, CATEGORICAL, key_col, "VARCHAR")})
    JOIN saved_features USING (feature) LEFT JOIN saved_codes USING (feature, category)
    UNION ALL
    SELECT {key_col}, feature, slot, (value - center) / spread
    FROM {unpivot_sql(source, NUMERIC, key_col, "DOUBLE")} JOIN saved_features USING (feature)
),
logistic AS (
    SELECT {key_col}, CASE WHEN count(input) = count(*) THEN 1 / (1 + exp(
        -sum(input * coefficient ORDER BY slot)
        - (SELECT coefficient FROM saved_weights WHERE term = 'intercept')
    )) END AS prob_logistic
    FROM inputs JOIN saved_weights ON term = feature
    GROUP BY {key_col}
)"""


def saved_scores_ctes(source: str, key_col: str) -> str:
    """Return :func:`saved_inputs_ctes` plus the ``walk`` (recursive), ``leaves`` and ``scored`` CTEs."""
    return f"""{saved_inputs_ctes(source, key_col)},
walk AS (
    SELECT {key_col}, model_type, tree_no, node_no, feature, threshold, node_value
    FROM (SELECT {key_col}, 1 AS node_no FROM logistic WHERE prob_logistic IS NOT NULL)
    JOIN saved_nodes USING (node_no)
    UNION ALL
    SELECT w.{key_col}, n.model_type, n.tree_no, n.node_no, n.feature, n.threshold, n.node_value
    FROM walk w
    JOIN inputs i ON i.{key_col} = w.{key_col} AND i.feature = w.feature
    JOIN saved_nodes n ON n.model_type = w.model_type AND n.tree_no = w.tree_no
        AND n.node_no = 2 * w.node_no + (i.input > w.threshold)::INT
),
leaves AS (SELECT * FROM walk WHERE feature = ''),
scored AS (
    SELECT * FROM {source} JOIN logistic USING ({key_col}) LEFT JOIN (
        SELECT {key_col}, avg(node_value ORDER BY tree_no) FILTER (model_type = 'RF') AS prob_rf,
               1 / (1 + exp(-sum(node_value ORDER BY tree_no) FILTER (model_type = 'XGB')))
                   AS prob_xgb
        FROM leaves GROUP BY {key_col}
    ) USING ({key_col})
)"""


PREPARED_ACCOUNTS_CTES = preparation_ctes("accounts")

SNAPSHOTS_CTE = f"snapshots AS (SELECT DISTINCT * FROM {cleaning_sql('account_feed')})"

SAVED_IMPORTANCE_CTES = """
forest AS (SELECT *, node_weight * impurity AS mass FROM saved_nodes WHERE model_type = 'RF'),
decreases AS (
    SELECT p.tree_no, p.feature, p.mass - l.mass - r.mass AS decrease,
           sum(decrease) OVER (PARTITION BY p.tree_no) AS whole
    FROM forest p
    JOIN forest l ON l.tree_no = p.tree_no AND l.node_no = 2 * p.node_no
    JOIN forest r ON r.tree_no = p.tree_no AND r.node_no = 2 * p.node_no + 1
    WHERE p.feature <> ''
    QUALIFY whole > 0
),
importances AS (
    SELECT *, row_number() OVER ranking::INT AS position,
           sum(importance) OVER ranking AS cum_importance,
           cum_importance >= 0.99 AND position > 1 AS trivial
    FROM (
        SELECT feature, coalesce(
            sum(decrease / whole) / (SELECT count(DISTINCT tree_no) FROM decreases), 0
        ) AS importance
        FROM saved_features LEFT JOIN decreases USING (feature)
        GROUP BY feature
    )
    WINDOW ranking AS (ORDER BY importance DESC, feature)
)"""
