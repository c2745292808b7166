"""Small edge-case tables with nulls, ties, duplicates, boundary values and malformed lines.

All patients, claims, runs and CSV lines are synthetic, and any corruption is intentional.
Values are sampled from short lists so that ties and collisions are frequent.
"""

import random
from datetime import date
from math import inf, nan

from costloom.schema import CSV_SCHEMAS, EVENT_SOURCES, TABLE_SCHEMAS
from tests.support import utc

HOT_ID = "p00"
IDS = [f"p{i:02}" for i in range(40)] + ["", " p01", "Ünï", "007", "7"]

_TIMESTAMPS = [
    utc(text)
    for text in (
        "2019-01-01T00:00:00",
        "2019-12-31T23:59:59.999999",
        "2020-01-01T00:00:00",
        "2021-06-15T12:00:00",
        "2022-02-28T23:30:00",
        "2022-03-01T00:00:00",
        "2023-01-01T00:00:00",
        "2023-12-31T13:00:00",
        "2024-01-01T00:00:00",
        "2024-01-02T00:00:00",
        "2024-07-01T00:00:00",
        "2024-10-01T00:00:00",
        "2024-10-03T00:00:00",
        "2024-12-02T00:00:00",
        "2024-12-31T23:59:59",
        "2025-01-01T00:00:00",
        "2025-03-01T02:00:00",
    )
]
_VALUES_BY_TYPE = {
    "string": [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "unknown",
        "all",
        "01234",
        "Zoë",
        "𝒳",
        "～",
    ],
    "bigint": [None, -1, *range(12)],
    "double": [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -5.5,
        10.0,
        10.0,
        250.25,
        999.5,
        1200.0,
        4096.75,
    ],
    "date": [None, None, date(1969, 12, 31), date(1980, 1, 1), date(1989, 12, 31)],
    "timestamp": [
        None,
        utc("1969-12-31T23:59:59.5"),
        utc("2034-05-05T05:05:05"),
        *_TIMESTAMPS,
    ],
}

# Raw CSV fields for each type, as (valid values, invalid values).
_CSV_FIELDS_BY_TYPE = {
    "string": (
        ["", '""', "x", " x ", '"a,b"', '"say ""hi"""', '5" nail', '""""', "é", "\\"],
        [],
    ),
    "bigint": (
        ["", "1", "+2", "-03", '"4"', "9223372036854775807"],
        ["1.0", " 1", "9223372036854775808", "١"],
    ),
    "double": (
        ["", "3", "-12.50", "0.00", "-0.00"],
        ["1e3", "NaN", "$75.00", '"1,204.50"', "2d"],
    ),
    "date": (
        ["", "2024-02-29", "1987-01-01"],
        ["1987-02-30", "2024-3-9", "2024-03-09 "],
    ),
    "timestamp": (
        ["", "2024-03-09T14:05:00Z", "2024-04-06T13:30:00Z", "2024-04-06T14:30:00Z"],
        ["2024-03-09T24:00:00Z", "2024-03-09 14:05:00", "2024-03-09"],
    ),
}
_MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    "too,short",
    '"never closed,',
    '"closed"early,x',
    "," * 30,
]

_MODEL_FEATURES = [
    "ClaimCount",
    "immunizationcount",
    "ENCOUNTERCOUNT",
    "MedicationCount",
]
_METRICS = [
    *["validation_rmse"] * 8,
    *["val_root_mean_squared_error", "test_root_mean_squared_error"] * 2,
    *["train_max_error", "val_val_score", "test_", "Val_other", "value"],
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = random.Random(seed)
    tables = {"patients": _make_source_rows(rng, "patients", "id", 150, IDS)}
    keys = [*IDS[:36], *IDS[40:], "P02", "p03 ", "üNÏ", "nobody"]
    for source in EVENT_SOURCES:
        n_rows = 0 if source.table == "medications" else 240
        tables[source.table] = _make_source_rows(
            rng, source.table, source.key, n_rows, keys
        )
    return {**tables, "csv_lines": _make_csv_lines(rng), **_make_run_store_tables(rng)}


def _make_source_rows(
    rng: random.Random, table: str, key_column: str, n_rows: int, keys: list[str]
) -> list[dict]:
    rows = []
    for _ in range(n_rows):
        row = {
            field.name: rng.choice(_VALUES_BY_TYPE[field.dataType.simpleString()])
            for field in TABLE_SCHEMAS[table]
        }
        row[key_column] = (
            HOT_ID if rng.random() < 1 / 3 else rng.choice([None, None, *keys])
        )
        row["loaded_at"] = rng.choice(_TIMESTAMPS)
        duplicates = [row, {**row, "loaded_at": rng.choice(_TIMESTAMPS)}]
        rows += [row, *[duplicate for duplicate in duplicates if rng.random() < 0.15]]
    if table == "patients":
        rows += [
            {"id": HOT_ID, "healthcare_coverage": 77.0, "loaded_at": _TIMESTAMPS[3]}
        ] * 60
    return rows


def _make_csv_lines(rng: random.Random) -> list[dict]:
    files = {
        (9, "allergies"): ["a,b", "1"],
        (8, "claims"): ["Claim_Id"],
        (7, "claims"): ['"', "1"],
    }
    for table, schema in CSV_SCHEMAS.items():
        types = {field.name: field.dataType.simpleString() for field in schema}
        names = schema.names
        headers = {
            10: names,
            11: [name.upper() for name in reversed(names)],
            13: [f'"{names[0]}"', *names[2:], "Odd `name`.x", names[0].title()],
        }
        for delivery_id, header in headers.items() if table != "medications" else ():
            columns = [name.strip('"').lower() for name in header]
            invalid_rate = 0 if table == "encounters" else 0.06
            lines = [
                _make_csv_line(rng, columns, types, invalid_rate) for _ in range(30)
            ]
            lines += [
                *_MALFORMED_LINES,
                lines[0],
                *[",".join(header)] * (table == "immunizations"),
            ]
            rng.shuffle(lines)
            files[delivery_id, table] = [",".join(header), *lines]
    rows = [
        {
            "delivery_id": delivery_id,
            "table_name": table,
            "line_no": 2 * i,
            "line_text": line,
        }
        for (delivery_id, table), lines in files.items()
        for i, line in enumerate(lines, delivery_id - 10)
    ]
    rng.shuffle(rows)
    return rows


def _make_csv_line(
    rng: random.Random, columns: list[str], types: dict[str, str], invalid_rate: float
) -> str:
    def sample_field(column: str) -> str:
        if column in ("id", "patient", "patientid"):
            return rng.choice(["", "007", "7", "8", '"8"', "09"])
        valid, invalid = _CSV_FIELDS_BY_TYPE[types.get(column, "bigint")]
        return rng.choice(invalid if invalid and rng.random() < invalid_rate else valid)

    return ",".join(map(sample_field, columns))


def _make_run_store_tables(rng: random.Random) -> dict[str, list[dict]]:
    names = [
        "/Shared/patient-cost-model",
        "/Shared/Patient-Cost-Model",
        "/Shared/coût ",
    ]
    experiments = [
        {
            "experiment_id": experiment_id,
            "experiment_name": name,
            "lifecycle": "deleted" if name.endswith("gone") else "active",
            "created_at": _TIMESTAMPS[0],
        }
        for experiment_id, name in enumerate(
            [*names, "/Users/x", "/Shared/gone", "/Shared/unused"]
        )
    ]
    run_ids = [f"{i:032x}" for i in range(70)]
    runs = [
        {
            "run_id": run_id,
            "experiment_id": rng.choice([0, 0, 0, 1, 2, 3, 4, 99]),
            "search_id": rng.choice([None, 1, 1, 1, 2, 3, i]),
            "run_status": rng.choice(["FINISHED"] * 4 + ["FAILED", "finished"]),
            "lifecycle": rng.choice(["active"] * 7 + ["deleted"]),
            "started_at": rng.choice(_TIMESTAMPS[:3]),
        }
        for i, run_id in enumerate(run_ids[:-3])
    ]
    param_values = [
        None,
        "None",
        "5",
        "37",
        "37.0",
        "040",
        "3.5",
        "-4",
        "1234567890",
        "4\n",
    ]
    params = [
        {"run_id": run_id, "param": param, "param_value": rng.choice(param_values)}
        for run_id in run_ids
        for param in ("n_estimators", "max_leaves", "max_depth", "Max_Depth")
        if rng.random() < 0.8
    ]
    metrics = [
        {
            "run_id": run_ids[0] if rng.random() < 1 / 3 else rng.choice(run_ids),
            "metric": rng.choice(_METRICS),
            "step": rng.randrange(-1, 25),
            "metric_value": rng.choice(
                [None, nan, inf, -inf, 0.0, -1.0, *[1.0, 2.0, 3.5] * 5]
            ),
            "logged_at": rng.choice(_TIMESTAMPS[5:9]),
        }
        for _ in range(2400)
    ]
    return {
        "experiments": experiments,
        "runs": runs,
        "run_params": params,
        "run_metrics": metrics + metrics[:100],
        "model_versions": _make_model_versions(rng, run_ids),
    }


def _make_model_versions(rng: random.Random, run_ids: list[str]) -> list[dict]:
    extended_features = [
        *_MODEL_FEATURES,
        "Healthcare_Expenses",
        "AllergyCount",
        "Healthcare_Coverage",
    ]
    versions = [
        ("patient-cost-model", 2, "READY", "2023-04-01", _MODEL_FEATURES, 0),
        ("patient-cost-model", 9, "READY", "2024-05-01", _MODEL_FEATURES, 40),
        ("patient-cost-model", 10, "READY", "2024-08-01", _MODEL_FEATURES, 4),
        (
            "patient-cost-model",
            12,
            "PENDING_REGISTRATION",
            "2022-01-01",
            _MODEL_FEATURES,
            1,
        ),
        ("Patient-Cost-Model", 30, "READY", "2022-01-01", extended_features, 12),
        ("gone", 1, "FAILED_REGISTRATION", "2022-01-01", extended_features, 2),
        ("brand-new", 1, "READY", "2022-01-01", ["Zip", "BirthDate"], 2),
    ]
    return [
        {
            "model_name": name,
            "version_no": version_no,
            "run_id": rng.choice([run_ids[0], *run_ids[-5:]]),
            "source_uri": "runs:/made-up/model",
            "version_status": status,
            "created_at": utc(created_date),
            "model_inputs": [
                (feature, rng.choice(["bigint", "string"])) for feature in features
            ],
            "base_score": 100.5,
            "nodes": [
                node for i in range(n_trees) for node in random_tree(rng, i, features)
            ],
        }
        for name, version_no, status, created_date, features, n_trees in versions
    ]


def random_tree(rng: random.Random, tree_no: int, features: list[str]) -> list[tuple]:
    """Generate a tree with non-contiguous node IDs and leaf values that sum without rounding."""
    unused_ids = rng.sample(range(1, 100), 40)
    nodes = []

    def build_subtree(node_no: int, depth: int) -> None:
        if depth == 3 or rng.random() < 0.2:
            nodes.append((tree_no, node_no, *[None] * 6, rng.randrange(-400, 400) / 4))
            return
        left, right = unused_ids.pop(), unused_ids.pop()
        split = rng.choice(features), rng.choice([0.0, 1.0, 2.5, 3.0, 5.0, 10.0])
        gain = rng.choice([0.0, 1.5, 8.0])
        nodes.append(
            (tree_no, node_no, *split, left, right, rng.random() < 0.5, gain, None)
        )
        build_subtree(left, depth + 1)
        build_subtree(right, depth + 1)

    build_subtree(0, 0)
    rng.shuffle(nodes)
    return nodes
