"""End-to-end training jobs that turn an input table into a saved release for scoring."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.columns import (
    KEY_COL,
    LABEL_COL,
    SCORE_COLUMNS,
    SPLIT_COL,
    TEST,
    require_columns,
)
from staywise.functions.logic import all_not_null
from staywise.models.families import family
from staywise.models.release import Release
from staywise.operators import metrics, splitting, validation
from staywise.operators.roles import ColumnRoles
from staywise.plans import inputs, stages
from staywise.session import run_concurrently
from staywise.sources.csv_files import read_csv
from staywise.sources.storage import (
    Store,
    checkpoint_table,
    create_small_df,
    stage_as_parquet,
)

# Column roles for predicting whether an order is still open from its customer, priority and price.
OPEN_ORDERS_ROLES = ColumnRoles(
    key="o_orderkey",
    label="o_orderstatus",
    positive=("O", "P"),
    negative=("F",),
    categorical=("o_custkey",),
    ignored=("o_orderdate",),
)

_COMPARISON_SCHEMA = (
    "origin string, model_type string, n_test bigint, n_left bigint, test_gini double, "
    "serving boolean"
)


def train_any_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "orders",
    roles: ColumnRoles = OPEN_ORDERS_ROLES,
    model_type: str = "Logistic",
) -> DataFrame:
    """Prepare, fit, score and evaluate on any table, given its column roles."""
    df = Store(spark, data_dir).read(table)
    require_columns(df, [roles.label])
    scores = train_and_score(
        Store.for_output(spark, out_dir), roles.conform(df), model_type
    )
    return roles.restore(
        scores.select(*inputs.BASE_COLUMNS, family(model_type).score_column)
    )


def train_from_csv(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    model_type: str = "Logistic",
) -> DataFrame:
    """Train a release on a customer CSV, inferring its schema, and return the scores.

    Headers are case-insensitive and quoted fields may span lines. Only empty fields are null.
    """
    text_columns = (KEY_COL, "seniorcitizen", "totalcharges")
    raw = read_csv(
        spark, path, multi_line=True, text_columns=text_columns, missing_marks=False
    )
    out = Store.for_output(spark, out_dir)
    return train_and_score(out, stages.clean(out, raw), model_type)


def train_and_score(out: Store, cleaned: DataFrame, model_type: str) -> DataFrame:
    """Validate and split a cleaned table, fit a model, and return the valid rows with scores.

    Writes ``invalid_rows``, ``release/``, ``scores`` and the Gini and gains reports to ``out``.
    """
    customers = validation.validate_customers(cleaned).with_stored_suspects()
    out.write("invalid_rows", validation.invalid_rows(customers))
    valid = stage_as_parquet(
        splitting.with_split_hash(validation.get_valid_accounts(customers), seed=0)
    )
    cutoffs = splitting.find_cutoffs(valid, splitting.TEST_FRACTION, seed=0)
    split = splitting.apply_split(valid, cutoffs)

    release = Release.fit(splitting.get_training_rows(split), [model_type])
    _, scores = run_concurrently(
        out.spark,
        lambda: release.save(out.folder("release")),
        lambda: out.write("scores", release.score(split)),
    )
    stages.write_score_reports(out, scores, release.score_columns)
    return scores


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Retrain all model families, compare them with the saved release, and promote the best model.

    Models are evaluated on the test customers that every model can score, and ties go to a saved
    model. The new models are saved as a version in ``releases/``. The best model and its encoder
    are saved as a version in ``serving/``, which scoring jobs can use as their ``release_dir``.
    """
    out = Store.for_output(spark, out_dir)
    split = inputs.read_split(spark, data_dir)
    releases = {
        "saved": Release.load(Store(spark, release_dir or data_dir)),
        "new": Release.fit(splitting.get_training_rows(split), list(SCORE_COLUMNS)),
    }
    releases["new"].save(out.folder("releases"))

    rows = _compare_releases(releases, split.filter(F.col(SPLIT_COL) == TEST))
    best_row = max(rows, key=lambda row: -math.inf if row[-1] is None else row[-1])
    origin, model_type, *_ = best_row
    best_release = releases[origin]
    Release(best_release.encoder, {model_type: best_release.models[model_type]}).save(
        out.folder("serving")
    )
    comparison = create_small_df(
        spark, [(*row, row == best_row) for row in rows], _COMPARISON_SCHEMA
    )
    out.folder("reports").write_summary("comparison", comparison)
    return comparison


def _compare_releases(releases: dict[str, Release], test: DataFrame) -> list[tuple]:
    """Return each model's origin, type, row count, churn count and Gini, in tie-break order."""
    score_columns = {}
    for origin, release in releases.items():
        test = release.score(test)
        for model_type, name in sorted(release.score_columns.items()):
            score_columns[origin, model_type] = f"_{origin}_{name}"
            test = test.withColumnRenamed(name, score_columns[origin, model_type])

    names = list(score_columns.values())
    scored = checkpoint_table(test.select(LABEL_COL, *names)).filter(
        all_not_null(names)
    )
    gini_rows = metrics.gini_by_model(scored, dict(zip(names, names)), by=[]).collect()
    stats_by_column = {
        row.model_type: (row.n, row.n_left, row.gini) for row in gini_rows
    }
    return [
        (*model_key, *stats_by_column.get(name, (0, 0, None)))
        for model_key, name in score_columns.items()
    ]
