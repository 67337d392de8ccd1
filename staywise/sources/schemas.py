"""Explicit schemas for the CSV and streaming input tables."""

_CUSTOMER_FIELDS = """
    customerid string, seniorcitizen int, household string, district string, dealer string,
    contract string, line_type string, payment string, support_plan string, tv_addon string,
    device string, tenure bigint, monthlycharges double, totalcharges string, support_calls int,
    usage_gb double, autopay boolean, cycle_days int
"""

_SCORE_FIELDS = "prob_logistic double, prob_rf double, prob_xgb double"

SCHEMAS = {
    "accounts": f"{_CUSTOMER_FIELDS}, churn string",
    "account_exports": "file_id bigint, office string, received_at timestamp, csv_text string",
    "account_feed": f"snapshot_id bigint, taken_at timestamp, received_at timestamp, {_CUSTOMER_FIELDS}",
    "score_log": (
        f"run_id bigint, customerid string, train_test string, churn int, {_SCORE_FIELDS},"
        " scored_at timestamp"
    ),
}
