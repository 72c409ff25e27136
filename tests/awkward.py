"""A small synthetic dataset that exercises edge cases.

Every row, file and document is generated for the tests, and the malformed ones are intentional.
Values are sampled from short lists, so ties, values on bin edges and duplicate rows are common.
The data is skewed: one customer, area, day and run each account for a large share of their table.
"""

import datetime
import json
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnkeel.functions.sql import ddl
from churnkeel.schema import ALL_FEATURES, CUSTOMERS, NUMERIC_FEATURES, TABLES, Schema

NAN = float("nan")
MONDAY = datetime.datetime(2025, 3, 31)
AREAS = ["North"] * 6 + [
    "north",
    " North",
    "",
    'a,"b";c',
    "Caña",
    "Can\u0303a",
    "\uff5e",
    "\U0001f4f1",
    None,
]
AREAS += ["it's ${user.name} \\n", "long " * 40]


def write_table(path: Path | str, rows: Iterable[Mapping], schema: Schema) -> str:
    """Write rows as a Parquet file; a Spark session must be running to parse the schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(ddl(schema)))
        ),
        path,
    )
    return str(path)


def make_customer(rng: random.Random, customer_id: int) -> dict:
    def sample_value(name: str) -> object:
        dtype = CUSTOMERS[name]
        if rng.random() < 0.15:
            return rng.choice([None, NAN]) if dtype == "double" else None
        if dtype == "string":
            return rng.choice(["a", "a", "b", "B", "b "])
        if dtype == "bigint":
            return (
                rng.randint(-3, 60)
                if name in NUMERIC_FEATURES
                else rng.choice([1, 2, 9, 10])
            )
        return rng.choice([0.0, 0.0, -2.5, 1e6, rng.randint(-8, 80) / 4])

    return {
        **{name: sample_value(name) for name in ALL_FEATURES.names},
        "customer_id": customer_id,
        "area": rng.choice(AREAS),
        "hnd_price": rng.choice([80.0, 49.95, 9.5, NAN, None]),
        "crclscod": f"class {rng.randrange(70)}",
        "da_mean": None,
        "marital": None,
        "roam_mean": 7.25,
        "datovr_mean": 3.0 if rng.random() < 0.04 else 0.0,
        "threeway_mean": rng.randint(0, 40) / 4 if rng.random() < 0.1 else None,
        "churn": rng.choice([0, 0, 0, 1, 1, 1, None, 2]),
    }


def make_batches(rng: random.Random, num_rows: int = 240) -> list[dict]:
    rows = []
    for row_id in range(num_rows):
        day = rng.choice([0, 0, 0, 1, 6, 7, 8, 22]) if row_id else 23
        row = make_customer(
            rng, rng.choice([5, rng.randrange(260), rng.randrange(260)])
        )
        if day == 1:
            row |= {"churn": None, "rev_mean": None, "dualband": None}
        if day == 6:
            row |= {"churn": 0, "da_mean": 1.5, "marital": "new", "area": "Elsewhere"}
        batch_start = MONDAY + datetime.timedelta(days=day)
        received_at = batch_start + datetime.timedelta(
            hours=rng.choice([0, 0, 5, 24, 200])
        )
        rows.append(
            {
                **row,
                "row_id": row_id,
                "batch_date": batch_start.date(),
                "received_at": received_at,
            }
        )
    return rows


def predictions(rng: random.Random) -> list[dict]:
    tied_scores = [0.0, 0.1, 0.3, 0.35, 0.5, 0.5, 0.7, 1.0, 1.0, None, NAN, 1.5, -0.1]
    labels = [0, 0, 1, 1, None, 3]
    run_specs = {
        "hot": (300, 0, tied_scores, labels),
        "00123": (120, 1, [i / 997 for i in range(997)], labels),
        "no labels/é": (20, 8, tied_scores, [None]),
        "no scores": (20, 7, [None, NAN], labels),
        "stayers": (30, 13, tied_scores, [0]),
        "": (30, 28, [0.5], [0, 1]),
        "churners" * 20: (25, 28, tied_scores, [1]),
        "single": (1, 27, [0.25], [1]),
    }
    rows = [
        {
            "customer_id": rng.choice([5, rng.randrange(260), rng.randrange(260)]),
            "run_id": run_id,
            "scored_at": MONDAY
            + datetime.timedelta(
                days=day, microseconds=rng.choice([1, 1999, 86_400_000_000])
            ),
            "model_version": rng.choice([1, 2, 2, 99, None]),
            "area": rng.choice(AREAS),
            "crclscod": rng.choice(["A", "a", None]),
            "hnd_price": rng.choice([80.0, 49.95, NAN, None]),
            "churn": rng.choice(outcomes),
            "proba_churn": rng.choice(scores),
        }
        for run_id, (num_rows, day, scores, outcomes) in run_specs.items()
        for _ in range(num_rows)
    ]
    return rows + rows[:40] + [{**rows[0], "churn": 1, "proba_churn": 1.0}] * 25


def make_customer_files(rng: random.Random) -> dict[str, list[str]]:
    def format_field(value: object) -> str:
        if value is None or value != value:
            return rng.choice(["", "NA", "N/A", '"null"', "nan"])
        if isinstance(value, str):
            return (
                '"' + value.replace('"', '""') + '"'
                if set(value) & set(';"')
                else value
            )
        return rng.choice(["{}", "{}", " {} ", '"{}"']).format(
            str(value).replace(".", ",")
        )

    def make_csv_lines(columns: list[str], num_rows: int) -> list[str]:
        rows = [make_customer(rng, i) for i in range(num_rows)]
        return [
            ";".join(columns).title(),
            *(";".join(format_field(row[name]) for name in columns) for row in rows),
        ]

    full_lines = make_csv_lines(list(CUSTOMERS), 25)
    edge_cases = [
        "",
        "7",
        "8;1.5",
        "9;1,5,5",
        "10;1e3",
        "11;+1",
        "12;,5",
        ";1",
        "99999999999999999999",
        "1,0",
        " ",
        "-0;-0,0",
    ]
    return {
        "full.csv": [
            "\ufeff" + full_lines[0],
            *full_lines[1:],
            *edge_cases,
            full_lines[0],
            full_lines[1],
            full_lines[2] + ";spill",
        ],
        "reversed order.CSV": make_csv_lines(list(reversed(CUSTOMERS)), 10),
        "narrow.csv": [
            "Customer_ID;rev_mean;Note;note;mou_mean",
            '1;2,5;"x;""y""";;',
            "2;n.d.;NA;z;",
            "3;4",
        ],
        "no id.csv": ["rev_mean;area", "1;North"],
        "header only.csv": full_lines[:1],
        "notes.txt": full_lines[:4],
    }


PREDICTION_FILES = {
    "comma.csv": [
        "Customer_ID,area,churn,proba_churn",
        '1,"a,""b""",1.0,2.5e-1',
        "2, x ,0,.75",
        "",
        "3",
        "x,,2,inf",
        "4.0,NA,,NaN",
        "5,a,1,0.5,spill",
        "6,b,1,1e999",
    ],
    "tab.csv": [
        "proba_churn\tCHURN\tarea\tcustomer_id",
        "0.5\t1\ta,b;c|d\t-7",
        "1\t0.0\t\t8",
    ],
    "pipe.csv": ["Customer_ID|area|churn", '9|"p|q"|0'],
    "semicolon.csv": ["Customer_ID;proba_churn", "10;0,5", "11;0.125"],
}

CANDIDATE_PAYLOADS = [
    '{"name": "logistic_regression", "params": {}, "metrics": {"roc_auc": 1, "pr_auc": "0.5"}}',
    '{"name": "other", "params": [], "metrics": [0.7]}',
    '{"name": 5, "params": {}}',
    '{"name": "", "params": {}}',
    '{"name": "x", "params": null}',
    '{"name": "x", "params": {}} trailing',
    '{"name": "x", "params": {}}}',
    "{'name': 'x', 'params': {}}",
    '{"name": "x", "params": {',
    '[{"name": "x", "params": {}}]',
    '"text"',
    "",
    None,
    '{\n "name": "logistic_regression",\n "params": {"C": 0.5},\n "metrics": {"roc_auc": 7e-1, "pr_auc": 0.6}\n}',
]

DRIFT_PAYLOADS = [
    '{"psi_global": 0.25, "should_trigger_retrain": true}',
    '{"psi_global": 1, "should_trigger_retrain": "true"}',
    '{"psi_global": "0.5", "should_trigger_retrain": 1}',
    '{"metrics": {"psi_global": 9, "should_trigger_retrain": true}}',
    "{}",
    '{"psi_global": 0.5, "should_trigger_retrain": true, "metr',
    '{"psi_global": 0.5} {}',
    "[]",
    "null",
    "rerun by hand",
    None,
]


def lines(files: Mapping[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]


def model_versions(rng: random.Random) -> list[dict]:
    powers = {
        "rev_mean": 0.0,
        "change_mou": 2.0,
        "mou_mean": 1.0,
        "eqpdays": -0.5,
        "da_mean": 0.3,
    }
    categories = [
        ("area", "North", "North"),
        ("hnd_price", "80.0", "80.0"),
        ("area", "North", AREAS[-2]),
        ("hnd_price", "80.0", "49.950"),
        ("income", "7", "10"),
        ("income", "7", "09"),
        ("area", "North", ""),
    ]
    stages = [("Production", 0.8, 0.6), ("Production", 0.8, NAN), ("None", 0.7, 0.35)]
    stages += [("None", NAN, 0.9), ("none", 1.0, 1.0)]
    numeric_params = {
        "fill": 1.0,
        "low": -2.0,
        "high": 15.0,
        "center": 0.5,
        "spread": 4.0,
    }
    return [
        {
            "model_version": version,
            "stage": stage,
            "trained_at": MONDAY,
            "roc_auc": roc_auc,
            "pr_auc": pr_auc,
            "intercept": 0.1,
            "measure_terms": [
                {
                    "feature": name,
                    "power": power,
                    "weight": rng.uniform(-0.2, 0.2),
                    **numeric_params,
                }
                for name, power in list(powers.items())[: 3 + version]
            ],
            "code_terms": [
                {
                    "feature": name,
                    "fill": fill,
                    "category": category,
                    "weight": rng.choice([0.0, 0.51, -0.73]),
                }
                for name, fill, category in categories[version // 3 :]
            ],
        }
        for version, (stage, roc_auc, pr_auc) in enumerate(stages, start=1)
    ]


def tree(rng: random.Random, depth: int) -> list[dict]:
    """Generate the shuffled nodes of a complete binary tree in which features can repeat along a path."""
    splits = [("area", "North"), ("area", ""), ("hnd_price", "80.0"), ("income", "10")]
    splits += [
        (name, None) for name in ("rev_mean", "mou_mean", "eqpdays", "totrev", "adjqty")
    ]
    nodes: list[dict] = []

    def build_subtree(levels: int) -> dict:
        node = {"node_no": len(nodes)}
        nodes.append(node)
        if not levels:
            node.update(leaf_value=rng.uniform(-1, 1), cover=rng.randint(1, 50))
            return node
        (feature, category), left, right = (
            rng.choice(splits),
            build_subtree(levels - 1),
            build_subtree(levels - 1),
        )
        node.update(
            feature=feature,
            category=category,
            threshold=rng.choice([0.0, 5.0, 30.0]) if category is None else None,
            missing_left=rng.random() < 0.5,
            left_no=left["node_no"],
            right_no=right["node_no"],
            cover=left["cover"] + right["cover"],
        )
        return node

    build_subtree(depth)
    return rng.sample(nodes, len(nodes))


def file_deliveries(rng: random.Random) -> list[dict]:
    file_names = ["full.csv"] * 4 + [
        "reversed order.CSV",
        "narrow.csv",
        "header only.csv",
        "notes.txt",
        "lost.csv",
    ]
    return [
        {
            "delivery_id": i,
            "sender": rng.choice(["a", "A", "a/b"]),
            "drop_path": rng.choice(["x.csv", "b/x.csv", "X.CSV", "x.txt"]),
            "file_name": rng.choice([*file_names, *PREDICTION_FILES]),
            "delivered_at": MONDAY + datetime.timedelta(days=rng.randrange(-1, 9)),
        }
        for i in range(120)
    ]


def run_log(rng: random.Random) -> list[dict]:
    values = [
        "1",
        "-2.5",
        "3e-2",
        "4E+1",
        "7",
        None,
        "",
        "NaN",
        "1,5",
        " 1",
        "+1",
        ".5",
        "5.",
        "1e999",
        "1\n",
    ]
    return [
        {
            "entry_id": i,
            "run_id": f"run {rng.randrange(20)}",
            "job_name": rng.choice(["tuning", "training"]),
            "kind": rng.choice(["param", "metric", "tag"]),
            "name": rng.choice(["auc", "AUC"]),
            "value": rng.choice(values),
            "logged_at": MONDAY + datetime.timedelta(hours=20 * rng.randrange(9)),
        }
        for i in range(300)
    ]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    auc_values = [0.7, 0.7, 0.6, None, NAN]
    return {
        "subscribers": [
            make_customer(rng, 2**60 + i if i > 196 else i) for i in range(201)
        ],
        "baseline": [make_customer(rng, i) for i in range(121)],
        "daily_batches": make_batches(rng),
        "predictions": predictions(rng),
        "export_lines": lines(make_customer_files(rng)),
        "prediction_lines": lines(PREDICTION_FILES),
        "model_versions": model_versions(rng),
        "boosted_trees": [
            {"tree_id": i, "nodes": tree(rng, depth)}
            for i, depth in enumerate([4, 0, 1, 3, 4])
        ],
        "tuning_trials": [
            {
                "trial_id": i,
                "search_id": i % 3,
                "model_family": rng.choice(["a", "A", "b"]),
                "params": json.dumps({"trial": i}),
                "roc_auc": rng.choice(auc_values) if i % 3 else None,
                "pr_auc": rng.choice(auc_values) if i % 3 else NAN,
            }
            for i in range(30)
        ],
        "candidate_files": [
            {"file_id": i, "written_at": MONDAY, "body": b}
            for i, b in enumerate(CANDIDATE_PAYLOADS)
        ],
        "scoring_runs": [
            {
                "log_id": 3 * i,
                "run_id": "hot" if i < 2 else f"old {i}",
                "started_at": MONDAY - datetime.timedelta(days=6 * i),
                "finished_at": MONDAY,
                "rows_processed": 2_000_000_000 if i < 6 else 0,
                "latency_ms": i,
                "error_rate": i / 20,
                "notes": notes,
            }
            for i, notes in enumerate([DRIFT_PAYLOADS[0], *DRIFT_PAYLOADS])
        ],
        "data_dictionary": [
            {"entry_id": i, "variable_name": name, "meaning": meaning}
            for i, (name, meaning) in enumerate(
                [
                    ("Area", "old"),
                    (" AREA ", None),
                    ("churn", " left\t"),
                    (None, "lost"),
                    ("x_lor", "?"),
                    ("lor", ""),
                ]
            )
        ],
        "file_deliveries": file_deliveries(rng),
        "run_log": run_log(rng),
    }


def write_folder(output_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    for name, rows in rows_by_table.items():
        write_table(output_dir / f"{name}.parquet", rows, TABLES[name])
    return str(output_dir)
