"""Small edge-case input tables with malformed values, ties and skewed keys.

All customers, files and models are synthetic test data, and the corrupted text is intentional.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_MOMENT = pa.timestamp("us", tz="UTC")
_CATEGORICAL_COLUMNS = (
    "household district dealer contract line_type payment support_plan tv_addon device"
).split()
_CUSTOMER_FIELDS = [
    ("customerid", _TEXT),
    ("seniorcitizen", pa.int32()),
    *((name, _TEXT) for name in _CATEGORICAL_COLUMNS),
    ("tenure", pa.int64()),
    ("monthlycharges", pa.float64()),
    ("totalcharges", _TEXT),
    ("support_calls", pa.int32()),
    ("usage_gb", pa.float64()),
    ("autopay", pa.bool_()),
    ("cycle_days", pa.int32()),
]
_SCORE_COLUMNS = ("prob_logistic", "prob_rf", "prob_xgb")
_NODE_STAT_COLUMNS = ("threshold", "node_value", "node_weight", "impurity")

SCHEMAS = {
    "accounts": [*_CUSTOMER_FIELDS, ("churn", _TEXT)],
    "account_exports": [
        ("file_id", pa.int64()),
        ("office", _TEXT),
        ("received_at", _MOMENT),
        ("csv_text", _TEXT),
    ],
    "account_feed": [
        ("snapshot_id", pa.int64()),
        ("taken_at", _MOMENT),
        ("received_at", _MOMENT),
        *_CUSTOMER_FIELDS,
    ],
    "score_log": [
        ("run_id", pa.int64()),
        ("customerid", _TEXT),
        ("train_test", _TEXT),
        ("churn", pa.int32()),
        *((name, pa.float64()) for name in _SCORE_COLUMNS),
        ("scored_at", _MOMENT),
    ],
    "search_folds": [
        ("search_id", pa.int64()),
        ("model_type", _TEXT),
        ("candidate", pa.int32()),
        ("params", _TEXT),
        ("fold", pa.int32()),
        ("auc", pa.float64()),
        ("finished_at", _MOMENT),
    ],
    "saved_features": [
        ("feature", _TEXT),
        ("slot", pa.int32()),
        ("kind", _TEXT),
        ("center", pa.float64()),
        ("spread", pa.float64()),
    ],
    "saved_codes": [("feature", _TEXT), ("category", _TEXT), ("code", pa.float64())],
    "saved_weights": [("term", _TEXT), ("coefficient", pa.float64())],
    "saved_nodes": [
        ("model_type", _TEXT),
        ("tree_no", pa.int32()),
        ("node_no", pa.int32()),
        ("feature", _TEXT),
        *((name, pa.float64()) for name in _NODE_STAT_COLUMNS),
    ],
}

# Values that differ only in case, whitespace or Unicode normalisation, and two that sort
# differently by code point than by UTF-16 code unit.
_EDGE_CASE_CATEGORIES = [
    "a",
    "A",
    "a ",
    " a",
    "",
    "é",
    "é",
    "～",
    "\U0001f4f6",
    'x,"y"',
    "\\",
]
_EDGE_CASE_TOTALS = [
    None,
    "",
    " ",
    " 5. ",
    ".5",
    "-1.2E+03",
    "+7",
    "1e999",
    "12,50",
    "1d",
    "NaN",
    "\t3",
]
_START_TIME = datetime(1969, 12, 30, 22, tzinfo=UTC)


def write_table(data_dir: Path, name: str, rows: list[dict], part: int = 0) -> None:
    """Write one Parquet part file to the table ``name``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])),
        table_dir / f"{part}.parquet",
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]], parts: int = 2) -> str:
    """Write each table as ``parts`` Parquet files and return the directory path."""
    for name, rows in tables.items():
        for part in range(parts):
            write_table(data_dir, name, rows[part::parts], part)
    return str(data_dir)


def make_tables(n_customers: int = 300, seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables. Each growing table has a hot key with about a third of its rows."""
    rng = random.Random(seed)
    accounts = [_make_account(rng, f"K{i}") for i in range(n_customers)]
    accounts += [
        _make_account(rng, customer_id)
        for customer_id in [*_EDGE_CASE_CATEGORIES, None, None, "K1", "K2"]
    ]
    accounts += rng.choices(accounts, k=20) + [accounts[7]] * (n_customers // 4)
    accounts += [_make_account(rng, "POOL") for _ in range(n_customers // 2)]
    rng.shuffle(accounts)
    return {
        "accounts": accounts,
        "account_exports": _make_exports(rng, accounts),
        "account_feed": _make_feed(rng, n_customers),
        "score_log": _make_score_log(rng, n_customers),
        "search_folds": _make_search_folds(rng),
        **make_release(rng),
    }


def make_release(rng: random.Random) -> dict[str, list[dict]]:
    """Generate model tables with gaps in slot and tree numbers, single-leaf trees and a deep tree."""
    features = [
        ("device", 9, "categorical", 0.6, 1.0),
        ("tenure", 2, "numeric", 10.0, 4.0),
        ("contract", -1, "categorical", 0.5, 1.0),
        ("autopay", 40, "numeric", 0.5, 0.5),
        ("household", 5, "categorical", 0.7, 1.0),
        ("usage_gb", 41, "numeric", 50.0, 25.0),
    ]
    codes = [
        ("contract", value, rng.choice([0.0, 0.25, 0.5, 1.0]))
        for value in _EDGE_CASE_CATEGORIES[::2]
    ]
    codes += [("device", f"box {i}", rng.randrange(9) / 8) for i in range(100)]
    codes += [("dealer", "closed", 0.5), ("dealer", "a", 0.25)]
    weights = [
        (term, rng.uniform(-1, 1)) for term in ["intercept", *(f[0] for f in features)]
    ]

    def build_tree(
        model_type: str, tree_no: int, node_no: int, depth: int
    ) -> list[tuple]:
        value = rng.randrange(65) / 64 - (model_type == "XGB") / 2
        node_stats = (
            value,
            4096 / node_no**2,
            rng.uniform(0.45, 0.5) if model_type == "RF" else 0.0,
        )
        if depth == 0:
            return [(model_type, tree_no, node_no, "", 0.0, *node_stats)]
        split = (rng.choice(features[:-1])[0], rng.choice([-1.0, 0.0, 0.25, 0.5]))
        left = build_tree(model_type, tree_no, 2 * node_no, depth - 1)
        right = build_tree(
            model_type, tree_no, 2 * node_no + 1, min(depth - 1, rng.randrange(3))
        )
        return [(model_type, tree_no, node_no, *split, *node_stats), *left, *right]

    tree_depths = {1: 3, 2: 0, 4: 12, 7: 1, 8: 2}
    nodes = [
        n
        for model in ("RF", "XGB")
        for i, d in tree_depths.items()
        for n in build_tree(model, i, 1, d)
    ]
    tables = {
        "saved_features": features,
        "saved_codes": codes,
        "saved_weights": weights,
        "saved_nodes": nodes,
    }
    return {name: _to_records(name, rows) for name, rows in tables.items()}


def _to_records(name: str, rows: list[tuple]) -> list[dict]:
    return [
        dict(zip((column for column, _ in SCHEMAS[name]), row, strict=True))
        for row in rows
    ]


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return default if rng.random() < 0.92 else rng.choice(edge_cases)


def _make_account(rng: random.Random, customer_id: str | None) -> dict:
    tenure = rng.randrange(1, 20)
    monthly_charge = rng.randrange(80, 400) / 4
    churn_label = "Yes" if rng.random() < 0.7 - tenure / 28 else "No"
    return {
        "customerid": customer_id,
        "seniorcitizen": _maybe_edge_case(rng, rng.randrange(2), None),
        **{
            name: rng.choice(["a"] * 5 + _EDGE_CASE_CATEGORIES + [None])
            for name in _CATEGORICAL_COLUMNS
        },
        "device": _maybe_edge_case(
            rng, f"box {rng.randrange(150)}", None, "long " * 800
        ),
        "tenure": _maybe_edge_case(rng, tenure, 0, None, -3),
        "monthlycharges": _maybe_edge_case(
            rng, monthly_charge, None, 0.0, math.nan, math.inf
        ),
        "totalcharges": _maybe_edge_case(
            rng, str(tenure * monthly_charge + rng.randrange(9)), *_EDGE_CASE_TOTALS
        ),
        "support_calls": _maybe_edge_case(rng, rng.choice([0, 0, 0, 1, 5]), None),
        "usage_gb": _maybe_edge_case(
            rng, rng.expovariate(0.02), None, -math.inf, 0.0, -0.0
        ),
        "autopay": _maybe_edge_case(rng, rng.random() < 0.5, None),
        "cycle_days": _maybe_edge_case(rng, 30, None),
        "churn": _maybe_edge_case(rng, churn_label, None, "yes", "No ", "Pending"),
    }


def _make_exports(rng: random.Random, accounts: list[dict]) -> list[dict]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if '"' in text or "," in text or rng.random() < 0.1 else text

    def build_csv(rows: list[dict], columns: list[str], line_sep: str) -> str:
        lines = [
            ",".join(
                format_field(row.get(name.lower(), rng.randrange(3)))
                for name in columns
            )
            for row in rows
        ]
        lines = [
            _maybe_edge_case(rng, line, "", line[:15], line + ",", '"' + line, " ")
            for line in lines
        ]
        return line_sep.join([",".join(map(format_field, columns)), *lines])

    columns = [name for name, _ in SCHEMAS["accounts"]]
    shuffled_columns = [name.upper() for name in rng.sample(columns, len(columns))]
    csv_texts = [
        build_csv(accounts, columns, "\n") + "\n",
        "﻿\r\n\r\n" + build_csv(accounts[:60], shuffled_columns, "\r\n"),
        build_csv(accounts[60:70], [*columns[:2], *columns[5:], "ÉTAGE", ""], "\n"),
        build_csv(accounts[:5], [*columns, "Tenure"], "\n"),
        build_csv(accounts[:5], columns[:-1], "\n"),
        '"' + build_csv(accounts[:5], columns, "\n"),
        build_csv([], [*columns, "unused"], "\n"),
        *("", "﻿", "\n\r\n", None, " "),
    ]
    csv_texts.append(csv_texts[1])
    return _to_records(
        "account_exports",
        [(i, None, _START_TIME, text) for i, text in enumerate(csv_texts)],
    )


def _make_feed(rng: random.Random, n_customers: int) -> list[dict]:
    feed = []
    for i in range(n_customers):
        customer_id = rng.choice(
            ["POOL", *(f"K{rng.randrange(2 * n_customers)}" for _ in range(2))]
        )
        taken_at = _maybe_edge_case(
            rng, _START_TIME + timedelta(hours=rng.randrange(60)), None
        )
        received_at = _START_TIME + timedelta(days=rng.randrange(40))
        metadata = {
            "snapshot_id": i - 5,
            "taken_at": taken_at,
            "received_at": received_at,
        }
        feed.append(
            metadata
            | _make_account(rng, _maybe_edge_case(rng, customer_id, None, "", "k3"))
        )
    feed += rng.choices(feed, k=30) + [feed[9]] * (n_customers // 2)
    return rng.sample(feed, len(feed))


def _make_score_log(rng: random.Random, n_customers: int) -> list[dict]:
    rows = []
    for _ in range(3 * n_customers):
        run_id = rng.choice([1, rng.randrange(2, 6), rng.randrange(6, 150)])
        customer_id = rng.choice(
            ["K5", f"K{rng.randrange(n_customers)}", rng.choice(_EDGE_CASE_CATEGORIES)]
        )
        retained = int(run_id == 2 or rng.random() < 0.7)
        base_score = (rng.random() + retained / 2) / 1.5
        scores = [
            base_score,
            0.5 + base_score * 1e-12,
            None if run_id == 3 else round(base_score * 4) / 4,
        ]
        scores = [
            _maybe_edge_case(rng, score, None, math.nan, 0.0, 1.0, 0.5, 0.0625)
            for score in scores
        ]
        split = rng.choice(["train", "train", "test"])
        customer_id = _maybe_edge_case(rng, customer_id, None)
        retained = _maybe_edge_case(rng, retained, None)
        rows.append((run_id, customer_id, split, retained, *scores, _START_TIME))
    return _to_records("score_log", rows + rng.choices(rows, k=40))


def _make_search_folds(rng: random.Random) -> list[dict]:
    params_by_model = {
        "Logistic": {"C": 5, "class_weight": "balanced", "max_iter": 100, "tol": 1e-4},
        "RF": {"max_depth": 2, "max_features": 4, "n_estimators": 20},
    }
    rows = [
        (
            search_id,
            model_type,
            candidate,
            json.dumps(params) + " " * fold,
            fold,
            auc,
            _START_TIME,
        )
        for search_id, n_candidates in [(1, 40), (2, 3), (3, 1), (4, 5)]
        for model_type, params in params_by_model.items()
        for candidate in range(n_candidates)
        for fold in range(5)
        for auc in [
            _maybe_edge_case(rng, rng.choice([0.7, 0.8, 0.9]), None, math.nan, 0.8)
        ]
        if rng.random() < 0.98
        and not (search_id == 4 and model_type == "RF" and fold == 0)
    ]
    return _to_records("search_folds", rows + rng.choices(rows, k=30))
