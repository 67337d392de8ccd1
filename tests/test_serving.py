"""End-to-end tests: train on an arbitrary table or CSV file, and check the release reproduces the scores."""

import csv
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from staywise.models.release import Release
from staywise.operators.roles import ColumnRoles
from staywise.plans import serving
from staywise.sources.storage import Store, create_small_df
from tests import planted
from tests.support import assert_same_rows, read_report

ROLES = ColumnRoles(
    "id", "state", ("open", "part"), ("done",), categorical=["shop"], ignored=["note"]
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = np.random.default_rng(4)
    prices = rng.normal(size=600)
    shops = rng.integers(9, size=600)
    states = np.where(
        rng.logistic(size=600) < 2 * prices, ["open", "part"] * 300, "done"
    )
    rows = [*zip(range(600), states, shops, prices, states)]
    rows += [
        (600, "Open", 1, 0.0, ""),
        (601, None, 1, 0.0, ""),
        (602, "done", None, math.inf, ""),
    ]
    store = Store(spark, str(tmp_path_factory.mktemp("tables")))
    schema = "id long, state string, shop long, price double, note string"
    store.write("sales", create_small_df(spark, rows, schema))
    return store


@pytest.fixture(scope="module")
def run(spark, tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("out")
    return (
        serving.train_any_table(spark, tables.root, str(output_dir), "sales", ROLES),
        output_dir,
    )


def test_arbitrary_table_scores_match_reference_solver(run, tables):
    scores_df, output_dir = run
    pdf = scores_df.join(tables.read("sales").drop("state"), "id").toArrow().to_pandas()
    pdf = pdf.replace(math.inf, np.nan)
    train_pdf = pdf[pdf.train_test == "train"]
    encoded_shop = pdf.shop.map(train_pdf.groupby("shop").state.mean()).fillna(
        train_pdf.state.mean()
    )
    features = np.column_stack(
        [
            encoded_shop,
            (pdf.price - train_pdf.price.mean()) / train_pdf.price.std(ddof=0),
        ]
    )
    complete_pdf = train_pdf.dropna(subset="price")
    coefficients = planted.fit_reference_logistic(
        features[complete_pdf.index], complete_pdf.state.to_numpy(), 1.0
    )
    np.testing.assert_allclose(
        pdf.prob_logistic, planted.probabilities(features, coefficients), rtol=1e-4
    )
    assert len(pdf) == 601
    assert sorted(pd.read_parquet(output_dir / "invalid_rows.parquet").customerid) == [
        600,
        601,
    ]
    assert read_report(output_dir / "reports" / "gini.csv").gini.min() > 0.5
    assert read_report(output_dir / "reports" / "gains_curves.csv").record.sum() == 600


def test_release_scores_unlabelled_rows_with_same_schema(spark, run, tables):
    scores_df, output_dir = run
    unlabelled_df = ROLES.conform(tables.read("sales").where("id < 600").drop("state"))
    rescored_df = ROLES.restore(
        Release.load(Store(spark, f"{output_dir}/release")).score(unlabelled_df)
    )
    assert_same_rows(
        *(
            df.where("id < 600").select("id", "prob_logistic")
            for df in (rescored_df, scores_df)
        )
    )


def test_collisions_with_internal_column_names_do_not_affect_results(
    spark, run, tables
):
    scores_df, _ = run
    tables.write(
        "renamed", tables.read("sales").toDF("churn", "is.open", "fold", "_x", "reason")
    )
    roles = replace(
        ROLES, key="churn", label="is.open", categorical=["fold"], ignored=["reason"]
    )
    renamed_df = serving.train_any_table(
        spark, tables.root, table="renamed", roles=roles
    )
    assert renamed_df.columns == ["churn", "train_test", "is.open", "prob_logistic"]
    assert_same_rows(renamed_df.toDF(*scores_df.columns), scores_df)


def test_rejects_single_class_label(spark, tables):
    with pytest.raises(ValueError, match="must hold both classes"):
        serving.train_any_table(
            spark, tables.root, None, "sales", replace(ROLES, negative=["x"])
        )


def test_trains_from_multiline_csv_and_quarantines_invalid_rows(spark, tmp_path):
    header = (
        "customerID SeniorCitizen Router tenure MonthlyCharges TotalCharges Extra Churn"
    )
    routers = ["old\nbox", 'new, "fast"']
    labels = ["Yes", "No"]
    rows = [
        [f"{n:03d}", 0, routers[n % 2], 5, 9, 45, "None", labels[n % 2]]
        for n in range(60)
    ]
    rows[0][5], rows[1][7] = "4,5", "maybe"
    with (tmp_path / "in.csv").open("w", newline="") as file:
        csv.writer(file).writerows([header.split(), *rows])

    scored_rows = serving.train_from_csv(
        spark, str(tmp_path / "in.csv"), str(tmp_path)
    ).collect()
    assert {
        (row.router, row.extra, row.prob_logistic > 0.5) for row in scored_rows
    } == {
        (routers[0], "None", False),
        (routers[1], "None", True),
    }
    for table_name, customer_id in {
        "malformed_totals": "000",
        "invalid_rows": "001",
    }.items():
        assert pd.read_parquet(
            tmp_path / f"{table_name}.parquet"
        ).customerid.tolist() == [customer_id]
