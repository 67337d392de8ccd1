"""Tests for cleaning and validation against hand-computed expected results."""

import math

import pytest

from staywise.columns import infer_feature_types
from staywise.operators import cleaning, joins, validation
from staywise.sources.storage import create_small_df
from tests.support import collect_sorted_rows

RAW_SCHEMA = (
    "customerID string, SeniorCitizen int, tenure bigint, MonthlyCharges double,"
    " TotalCharges string, Churn string"
)


def test_cleaning_casts_values_and_drops_unbilled_customers(spark):
    rows = [
        ("a", 0, 0, 20.0, " ", "No"),
        ("b", 1, 2, 20.0, "41.0", "Yes"),
        ("c", 0, 10, 50.0, "500", "No"),
        ("d", None, None, 10.0, "30", "No"),
        ("e", 0, 3, 0.0, "10", "yes"),
        ("f", 0, 4, 10.0, " ", "No"),
        ("g", 0, 4, math.nan, None, None),
        ("h", 0, 4, 1e-300, "1e300", "No"),
    ]
    raw_df = create_small_df(spark, rows, RAW_SCHEMA)
    assert collect_sorted_rows(cleaning.clean_customers(raw_df)) == [
        ("b", "1", 2, 20.0, 41.0, 2.05, 0),
        ("c", "0", 10, 50.0, 500.0, 10.0, 1),
        ("d", None, None, 10.0, 30.0, 3.0, 1),
        ("e", "0", 3, 0.0, 10.0, None, None),
        ("g", "0", 4, None, None, None, None),
        ("h", "0", 4, 1e-300, 1e300, None, 1),
    ]
    assert collect_sorted_rows(
        cleaning.malformed_totals(raw_df).select("customerid")
    ) == [("f",)]


def test_total_charges_accepts_only_decimal_numbers(spark):
    expected = {".5": 0.5, "5.": 5.0, " -1.2E+03 ": -1200.0, "+7": 7.0, "1e999": None}
    malformed = [
        "",
        ".",
        "1e",
        "1d",
        "NaN",
        "Infinity",
        "0x10",
        "1 2",
        "12,50",
        "\t3",
        "3\n",
        "٣",
    ]
    raw_df = create_small_df(
        spark,
        [(text, 0, 1, 1.0, text, "No") for text in [*expected, *malformed]],
        RAW_SCHEMA,
    )
    assert (
        dict(
            cleaning.clean_customers(raw_df)
            .select("customerid", "totalcharges")
            .collect()
        )
        == expected
    )


def test_rejects_missing_duplicate_and_reserved_columns(spark):
    raw_df = create_small_df(spark, [], RAW_SCHEMA)
    with pytest.raises(ValueError, match="tenure, churn"):
        cleaning.clean_customers(raw_df.drop("tenure", "Churn"))
    with pytest.raises(ValueError, match="repeated or reserved: reason, tenure"):
        cleaning.clean_customers(
            raw_df.selectExpr("*", "1 AS TENURE", "'moved' AS Reason")
        )
    assert (
        "churn"
        not in cleaning.clean_customers(raw_df.drop("Churn"), labelled=False).columns
    )


def test_infers_feature_types_from_cleaned_schema(spark):
    raw_df = create_small_df(
        spark, [], f"{RAW_SCHEMA}, `TV.Plan` string, Autopay boolean, joined timestamp"
    )
    assert infer_feature_types(cleaning.clean_customers(raw_df)) == {
        "seniorcitizen": "categorical",
        "tenure": "numeric",
        "monthlycharges": "numeric",
        "totalcharges": "numeric",
        "tv_plan": "categorical",
        "autopay": "numeric",
        "t_m_ratio": "numeric",
    }


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 20])
def test_each_cleaned_row_is_valid_or_has_one_reject_reason(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(validation, "_COPIES_PER_TASK", 2)
    rows = [
        ("single", "x", None, 1),
        *[("copied", None, None, 0)] * 6,
        ("swapped", "x", None, 1),
        ("swapped", None, "x", 1),
        ("half labelled", "x", "x", 1),
        ("half labelled", "x", "x", None),
        *[("unlabelled", "x", "x", None)] * 2,
        *[(None, "x", "x", 1)] * 2,
    ]
    cleaned_df = create_small_df(
        spark, rows, "customerid string, a string, b string, churn int"
    )
    customers = validation.validate_customers(cleaned_df)
    assert collect_sorted_rows(validation.get_valid_accounts(customers)) == [
        rows[1],
        rows[0],
    ]
    invalid_df = validation.invalid_rows(customers)
    assert collect_sorted_rows(invalid_df.groupBy("customerid", "reason").count()) == [
        (None, "missing_key", 2),
        ("copied", "repeat", 5),
        ("half labelled", "conflicting_key", 2),
        ("swapped", "conflicting_key", 2),
        ("unlabelled", "bad_label", 2),
    ]
