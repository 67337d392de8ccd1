"""DuckDB reference queries for the jobs in :mod:`staywise.plans.loading`."""

from staywise.plans.inputs_sql import (
    CATEGORICAL,
    NUMBER_PATTERN,
    PREPARED_ACCOUNTS_CTES,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_TYPE_PATTERNS = {
    "INT": "-?[0-9]+",
    "BIGINT": "-?[0-9]+",
    "DOUBLE": NUMBER_PATTERN,
    "BOOLEAN": "(?i)true|false",
}
_COLUMN_TYPES = dict.fromkeys(["customerid", *CATEGORICAL], "VARCHAR") | {
    "seniorcitizen": "INT",
    "tenure": "BIGINT",
    "monthlycharges": "DOUBLE",
    "totalcharges": "VARCHAR",
    "support_calls": "INT",
    "usage_gb": "DOUBLE",
    "autopay": "BOOLEAN",
    "cycle_days": "INT",
    "churn": "VARCHAR",
}


def _safe_cast_sql(expr: str, type_name: str) -> str:
    if type_name == "VARCHAR":
        return expr
    matches_type = f"regexp_full_match({expr}, '{_TYPE_PATTERNS[type_name]}')"
    return f"CASE WHEN {matches_type} THEN try_cast({expr} AS {type_name}) END"


_RAW_FIELD_EXPRS = {
    name: f"nullif(fields[list_position(names, '{name}')], '')"
    for name in _COLUMN_TYPES
}
_TYPED_FIELD_EXPRS = {
    name: _safe_cast_sql(_RAW_FIELD_EXPRS[name], type_name)
    for name, type_name in _COLUMN_TYPES.items()
}
_TYPE_MISMATCH_CONDITION = " OR ".join(
    f"({_RAW_FIELD_EXPRS[name]} IS NOT NULL AND {_TYPED_FIELD_EXPRS[name]} IS NULL)"
    for name in _COLUMN_TYPES
)

PARSED_EXPORTS_CTES = f"""
numbered AS (
    SELECT file_id, generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS line_text
    FROM (
        SELECT file_id, regexp_split_to_array(
            regexp_replace(csv_text, '^' || chr(65279), ''), '\\r?\\n'
        ) AS texts
        FROM account_exports
    )
),
lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           CASE WHEN regexp_full_match(line_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)
           ] END AS fields
    FROM numbered WHERE line_text <> ''
),
headers AS (
    SELECT * FROM (SELECT file_id, [lower(f) FOR f IN fields] AS names FROM lines WHERE is_header)
    WHERE list_unique(names) = len(names) AND list_has_all(
        names, ['customerid', 'seniorcitizen', 'tenure', 'monthlycharges', 'totalcharges', 'churn']
    )
),
checked AS (
    SELECT *, CASE WHEN names IS NULL THEN 'bad_header'
                   WHEN is_header THEN NULL
                   WHEN fields IS NULL THEN 'bad_quotes'
                   WHEN len(fields) <> len(names) THEN 'field_count'
                   WHEN {_TYPE_MISMATCH_CONDITION} THEN 'bad_value' END AS reason
    FROM lines LEFT JOIN headers USING (file_id)
),
loaded AS (
    SELECT file_id, line_no, {", ".join(f"{expr} AS {name}" for name, expr in _TYPED_FIELD_EXPRS.items())}
    FROM checked WHERE reason IS NULL AND NOT is_header
)"""

LOADED_EXPORTS = f"WITH {PARSED_EXPORTS_CTES} SELECT * FROM loaded"

REJECTED_LINES = f"""
WITH {PARSED_EXPORTS_CTES}
SELECT file_id, line_no, reason, line_text FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, 0, 'empty_file', NULL FROM account_exports ANTI JOIN lines USING (file_id)
"""

INFERRED_SCHEMA = f"""
WITH {PARSED_EXPORTS_CTES},
cells AS (
    SELECT is_header, unnest(names) AS column_name, unnest(fields) AS field
    FROM checked WHERE len(fields) = len(names)
),
counts AS (
    SELECT column_name, count(*) FILTER (is_header) AS n_files, count(value) AS n_values,
           count({_safe_cast_sql("value", "BIGINT")}) AS n_integer,
           count({_safe_cast_sql("value", "DOUBLE")}) AS n_number,
           count({_safe_cast_sql("value", "BOOLEAN")}) AS n_boolean
    FROM (SELECT *, CASE WHEN NOT is_header THEN nullif(field, '') END AS value FROM cells)
    GROUP BY column_name
)
SELECT *,
       CASE n_values WHEN 0 THEN 'string' WHEN n_integer THEN 'bigint' WHEN n_number THEN 'double'
                     WHEN n_boolean THEN 'boolean' ELSE 'string' END AS inferred_type,
       CASE WHEN column_name = 'customerid' THEN 'key'
            WHEN column_name = 'churn' THEN 'label'
            WHEN column_name = 'totalcharges' THEN 'numeric'
            WHEN column_name = 'seniorcitizen' OR inferred_type = 'string' THEN 'categorical'
            ELSE 'numeric' END AS role
FROM counts
"""

CLEANED_ACCOUNTS = f"WITH {PREPARED_ACCOUNTS_CTES} SELECT * FROM cleaned"

FAILING_ROW_COUNTS = f"""
WITH {PREPARED_ACCOUNTS_CTES},
variants AS (SELECT *, count(*) AS copies FROM cleaned GROUP BY ALL),
failing AS (
    SELECT customerid, CASE WHEN tenure = 0 THEN 'zero_tenure' ELSE 'bad_total' END AS reason,
           1 AS copies
    FROM accounts WHERE tenure = 0 OR NOT regexp_full_match(totalcharges, '{NUMBER_PATTERN}')
    UNION ALL
    SELECT customerid,
           CASE WHEN customerid IS NULL THEN 'missing_key'
                WHEN count(*) OVER (PARTITION BY customerid) > 1 THEN 'conflicting_key'
                WHEN churn IS NULL THEN 'bad_label' ELSE 'repeat' END,
           copies
    FROM variants
)
SELECT customerid, reason, sum(copies - (reason = 'repeat')::INT)::BIGINT AS n_rows
FROM failing GROUP BY customerid, reason HAVING n_rows > 0
"""
