"""End-to-end CLI tests, from training on a CSV file with custom columns to scoring new rows."""

import csv
import json
import random

import pandas as pd
import pytest

from staywise import cli
from staywise.sources.csv_files import read_csv

SETTINGS_JSON = json.dumps(
    {
        "version": "v9",
        "n_folds": 2,
        "model_types": ["Logistic", "RF"],
        "grids": {"Logistic": {"C": [1, 5]}, "RF": {"n_estimators": [5, 20]}},
        "screening_forest": {"n_estimators": 30},
    }
)


def write_customers(path):
    """Write a CSV of synthetic customers in which monthly contracts have a higher churn rate."""
    rng = random.Random(0)
    header = "customerID,SeniorCitizen,Contract Type,tenure,MonthlyCharges,TotalCharges,Churn"
    with path.open("w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(header.split(","))
        for i in range(600):
            contract, churn_prob = rng.choice(
                [("monthly, rolling", 0.6), ("yearly", 0.1)]
            )
            tenure, monthly_charge = rng.randrange(40), rng.randrange(20, 99)
            churn = "Yes" if rng.random() < churn_prob else "No"
            writer.writerow(
                [
                    i,
                    i % 2,
                    contract,
                    tenure,
                    monthly_charge,
                    tenure * monthly_charge or " ",
                    churn,
                ]
            )


def test_lists_jobs_with_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_rejects_directory_option_not_supported_by_job():
    with pytest.raises(SystemExit, match="takes no out_dir"):
        cli.main(["run", "gini_by_model", "data", "--out-dir", "out"])


def test_train_from_csv_resume_and_score_with_release(spark, tmp_path):
    csv_path = tmp_path / "customers.csv"
    out_dir = tmp_path / "out"
    write_customers(csv_path)
    train_args = ["train", str(out_dir), "--settings", SETTINGS_JSON, "--save"]
    cli.main([*train_args, str(tmp_path / "first"), "--csv", str(csv_path)])
    cli.main([*train_args, str(tmp_path / "resumed"), "--resume"])
    first_run, resumed_run = (
        pd.read_parquet(tmp_path / name)
        .set_index(["model_type", "train_test"])
        .sort_index()
        for name in ("first", "resumed")
    )
    pd.testing.assert_frame_equal(first_run, resumed_run)
    assert len(first_run) == 4 and first_run.gini.min() > 0.35
    assert (out_dir / "reports" / "v9_leaderboard.csv" / "_SUCCESS").exists()

    read_csv(spark, str(csv_path)).write.parquet(str(tmp_path / "accounts.parquet"))
    score_args = [
        "--release-dir",
        str(out_dir / "release"),
        "--save",
        str(tmp_path / "scores"),
    ]
    cli.main(["run", "score_all_models", str(tmp_path), *score_args])
    scores = pd.read_parquet(tmp_path / "scores")
    assert len(scores) == first_run.n_rows["RF"].sum()
    assert scores[["prob_logistic", "prob_rf"]].stack().between(0, 1).all()
