"""Write experiments, runs, parameters, metrics and models to the run store."""

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, struct, to_json

from costloom.boosting.model import TreeModel
from costloom.errors import JobError, ModelNotFoundError
from costloom.schema import STRING, TABLE_SCHEMAS, make_schema
from costloom.session import run_concurrently, create_local_df
from costloom.sources.tables import Tables
from costloom.sources.warehouse import Warehouse
from costloom.tracking.runs import SHARED_PREFIX, find_experiment_id

RUN_TABLES = ("runs", "run_params", "run_metrics", "run_models")
# Partition column of the run tables. Each search uses a contiguous range of write IDs.
WRITE_ID_COLUMN = "write_id"
_WRITES_PER_SEARCH = 2**16


class RunRecord(NamedTuple):
    """A finished run, or a failed run if ``error`` is set. Metrics are (name, step, value) tuples."""

    run_id: str
    started_at: datetime
    params: Mapping[str, object]
    metrics: Sequence[tuple[str, int, float | None]] = ()
    model: TreeModel | None = None
    input_example: Sequence[str] = ()
    error: str | None = None


@dataclass(frozen=True)
class SearchTables:
    """A view of the run store that reads only the partitions written by one search."""

    run_store: Tables
    search_id: int

    @property
    def spark(self) -> SparkSession:
        return self.run_store.spark

    def exists(self, name: str) -> bool:
        return self.run_store.exists(name)

    def read(self, name: str) -> DataFrame:
        df = self.run_store.read(name)
        first_id = _first_write_id(self.search_id)
        if WRITE_ID_COLUMN not in df.columns:
            return df
        return df.filter(
            col(WRITE_ID_COLUMN).between(first_id, first_id + _WRITES_PER_SEARCH - 1)
        )


def stable_hex_id(*parts: object) -> str:
    """Hash ``parts`` to a deterministic 32-digit hex ID, so retries can find their earlier output."""
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()[:32]


def stable_int_id(*parts: object) -> int:
    """Return a deterministic ID like ``stable_hex_id``, but as a non-negative bigint."""
    return int(stable_hex_id(*parts)[:15], 16)


def copy_run_store(warehouse: Warehouse, run_store: Tables) -> None:
    """Copy experiments and runs from another run store so new runs can be recorded alongside them."""
    warehouse.create("experiments", TABLE_SCHEMAS["experiments"])
    existing_df = warehouse.read("experiments")
    missing_df = run_store.read("experiments").join(
        existing_df, "experiment_name", "left_anti"
    )
    warehouse.append("experiments", missing_df)

    def copy_table(table_name: str) -> None:
        df = run_store.read(table_name).select(*TABLE_SCHEMAS[table_name].names)
        warehouse.write_partition(table_name, df, WRITE_ID_COLUMN, 0)

    source_tables = filter(run_store.exists, RUN_TABLES)
    run_concurrently(
        warehouse.spark, [partial(copy_table, name) for name in source_tables]
    )


def create_missing_experiments(warehouse: Warehouse, names_df: DataFrame) -> None:
    """Create an experiment for each ``experiment_name`` not used by an active or deleted experiment.

    IDs are 63-bit hashes of the name, so they need no counter and are consistent across warehouses.
    """
    warehouse.create("experiments", TABLE_SCHEMAS["experiments"])
    existing_df = warehouse.read("experiments")
    missing_df = (
        names_df.select("experiment_name")
        .distinct()
        .join(existing_df, "experiment_name", "left_anti")
    )
    new_experiments_df = missing_df.selectExpr(
        "shiftrightunsigned(xxhash64(experiment_name), 1) AS experiment_id",
        "experiment_name",
        "'active' AS lifecycle",
        "current_timestamp() AS created_at",
    )
    warehouse.append("experiments", new_experiments_df)


def get_or_create_shared_experiment(warehouse: Warehouse, name: str) -> int:
    """Return the ID of experiment ``/Shared/<name>``, creating it if it does not exist."""
    path = SHARED_PREFIX + name
    existing_id = find_experiment_id(warehouse, path)
    if existing_id is not None:
        return existing_id
    names_df = create_local_df(
        warehouse.spark, [(path,)], make_schema(experiment_name=STRING)
    )
    create_missing_experiments(warehouse, names_df)
    return find_experiment_id(warehouse, path)


def input_example(
    examples_df: DataFrame, features: Sequence[str], num_rows: int = 5
) -> list[str]:
    """Return a few feature rows as JSON to document the model's expected input."""
    return [
        row[0] for row in examples_df.select(to_json(struct(*features))).take(num_rows)
    ]


def record_runs(
    warehouse: Warehouse,
    experiment_id: int,
    search_id: int,
    runs: Sequence[RunRecord],
    run_offset: int,
) -> None:
    """Write runs for a search that has already recorded ``run_offset`` runs.

    A run is committed once it appears in the ``runs`` table, which is written last. Each write
    targets a partition derived from the search ID and ``run_offset``, so partial output from an
    interrupted write is overwritten by the search's next write.
    """
    if run_offset >= _WRITES_PER_SEARCH:
        raise JobError(f"a search holds at most {_WRITES_PER_SEARCH} runs")
    now = datetime.now(UTC)

    def write_rows(table_name: str, rows: list[tuple]) -> None:
        df = create_local_df(warehouse.spark, rows, TABLE_SCHEMAS[table_name])
        warehouse.write_partition(
            table_name, df, WRITE_ID_COLUMN, _first_write_id(search_id) + run_offset
        )

    rows_by_table = {
        "run_params": [
            (run.run_id, name, str(value))
            for run in runs
            for name, value in run.params.items()
        ],
        "run_metrics": [
            (run.run_id, *metric, now) for run in runs for metric in run.metrics
        ],
        "run_models": [
            (run.run_id, *run.model.columns(), run.input_example)
            for run in runs
            if run.model
        ],
    }
    run_concurrently(
        warehouse.spark,
        [partial(write_rows, *entry) for entry in rows_by_table.items()],
    )

    def build_run_row(run: RunRecord) -> tuple:
        status_fields = "FINISHED" if run.error is None else "FAILED", "active"
        return (
            run.run_id,
            experiment_id,
            search_id,
            *status_fields,
            run.started_at,
            now,
            run.error,
        )

    write_rows("runs", [build_run_row(run) for run in runs])


def log_metrics(warehouse: Warehouse, run_id: str, metrics_df: DataFrame) -> None:
    """Append rows of ``metric`` and ``metric_value`` to a run's metric log."""
    run_metrics_df = metrics_df.select(
        lit(run_id).alias("run_id"),
        "metric",
        lit(0).cast("bigint").alias("step"),
        "metric_value",
        current_timestamp().alias("logged_at"),
    )
    _write_partition(warehouse, "run_metrics", run_metrics_df, uuid.uuid4().hex)


def save_model(
    warehouse: Warehouse, model: TreeModel, example_rows: Sequence[str]
) -> str:
    """Save a model trained outside a search and return the run ID used to load it."""
    run_id = uuid.uuid4().hex
    row = (run_id, *model.columns(), list(example_rows))
    model_df = create_local_df(warehouse.spark, [row], TABLE_SCHEMAS["run_models"])
    _write_partition(warehouse, "run_models", model_df, run_id)
    return run_id


def load_model(tables: Tables, run_id: str) -> TreeModel:
    """Load the model stored for a run."""
    rows = tables.read("run_models").filter(col("run_id") == run_id).collect()
    if not rows:
        raise ModelNotFoundError(f"no model is stored for run {run_id}")
    return TreeModel.from_row(rows[0])


def _write_partition(
    warehouse: Warehouse, table_name: str, df: DataFrame, write_key: str
) -> None:
    warehouse.write_partition(table_name, df, WRITE_ID_COLUMN, stable_int_id(write_key))


def _first_write_id(search_id: int) -> int:
    return stable_int_id(search_id) // _WRITES_PER_SEARCH * _WRITES_PER_SEARCH
