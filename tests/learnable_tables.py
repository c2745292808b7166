"""Small tables where cost is predictable from event counts, with some edge-case rows mixed in.

All patients and events are synthetic test data.
"""

import random
from math import inf, nan

from costloom.schema import EVENT_SOURCES
from tests.odd_tables import make_edge_case_tables
from tests.support import utc

_PRICES = (400, 20, 150, 60, 900)
_PLACEHOLDER = "placeholder"


def make_learnable_tables(
    n_patients: int = 900, seed: int = 3
) -> dict[str, list[dict]]:
    """Build the six patient source tables, plus the edge-case experiments and model registry."""
    rng = random.Random(seed)
    tables = {source.table: [] for source in EVENT_SOURCES}
    patients = [{"id": _PLACEHOLDER, "loaded_at": utc("2019-01-01")}]
    for i in range(n_patients):
        patient_id, frailty, cost = f"p{i}", rng.expovariate(1), 0.0
        for source, price in zip(EVENT_SOURCES, _PRICES, strict=True):
            count = int(frailty * rng.uniform(0, 8))
            tables[source.table] += [
                _make_event(rng, source.key, patient_id, price) for _ in range(count)
            ]
            cost += count * price
        patients += _make_patient_records(rng, patient_id, cost + rng.gauss(0, 1500))
    for source in EVENT_SOURCES:
        edge_case_keys = [
            None,
            "nobody",
            "P1",
            "p1 ",
            *[_PLACEHOLDER] * (len(tables[source.table]) // 2),
        ]
        tables[source.table] += [
            _make_event(rng, source.key, key, 1) for key in edge_case_keys
        ]
    edge_case_tables = make_edge_case_tables()
    tracking_tables = {
        name: edge_case_tables[name] for name in ("experiments", "model_versions")
    }
    return {**tables, **tracking_tables, "patients": patients}


def _make_event(
    rng: random.Random, key_column: str, patient_id: str | None, price: float
) -> dict:
    start_at = utc(f"{rng.choice([2022, 2023, 2024])}-06-01")
    return {
        key_column: patient_id,
        "start_at": None if rng.random() < 0.02 else start_at,
        "amount": rng.choice([None, nan, -price]) if rng.random() < 0.05 else price,
        "loaded_at": start_at,
    }


def _make_patient_records(
    rng: random.Random, patient_id: str, cost: float
) -> list[dict]:
    loaded_at = utc("2024-06-01" if rng.random() < 0.1 else "2021-01-01")
    record = {"id": patient_id, "healthcare_coverage": cost, "loaded_at": loaded_at}
    unlabelled = {**record, "healthcare_coverage": rng.choice([None, nan, inf])}
    edge_cases = (
        [record] * 3,
        [record, unlabelled],
        [unlabelled],
        [record, {**record, "id": None}],
    )
    return rng.choice(edge_cases) if rng.random() < 0.1 else [record]
