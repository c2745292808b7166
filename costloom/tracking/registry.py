"""Model registry: select runs, register them as model versions, and load versions for scoring.

New version numbers are the current maximum plus one, so concurrent writers are not supported.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, desc, expr, lit, substr, when

from costloom.boosting.model import TreeModel
from costloom.errors import JobError, ModelNotFoundError
from costloom.functions.utc import utc_midnight
from costloom.operators.ranking import get_first_rows
from costloom.schema import (
    EXPERIMENT_NAME,
    MODEL_COLUMNS,
    MODEL_NAME,
    STRING,
    TABLE_SCHEMAS,
    make_schema,
)
from costloom.session import create_local_df, log, materialize, union_all
from costloom.sources.tables import Tables
from costloom.sources.warehouse import Warehouse
from costloom.tracking import runs
from costloom.tracking.runs import SHARED_PREFIX

REGISTRY_TABLE = "model_versions"


class ModelVersion(NamedTuple):
    """A registered version with its model loaded."""

    model_name: str
    version_no: int
    run_id: str
    model: TreeModel


class Registration(NamedTuple):
    """The model version registered for a run, and the metric value used to select that run."""

    model_name: str
    version_no: int
    run_id: str
    source_uri: str
    metric_value: float


def copy_registry(source: Tables, warehouse: Warehouse) -> None:
    """Replace the warehouse's registry with a copy of the source registry."""
    warehouse.replace(REGISTRY_TABLE, source.read(REGISTRY_TABLE))


def ready_versions(registry: Tables, model_name: str | None = None) -> DataFrame:
    """Return READY versions, optionally filtered by model name."""
    ready_df = registry.read(REGISTRY_TABLE).filter("version_status = 'READY'")
    return (
        ready_df
        if model_name is None
        else ready_df.filter(col("model_name") == model_name)
    )


def load_latest_versions(
    registry: Tables, model_name: str, limit: int
) -> list[ModelVersion]:
    """Load up to ``limit`` READY versions of a model in descending version order."""
    rows = ready_versions(registry, model_name).orderBy(desc("version_no")).take(limit)
    return [_row_to_model_version(row) for row in rows]


def load_latest(registry: Tables, model_name: str = MODEL_NAME) -> ModelVersion:
    """Load the highest-numbered READY version, which is the one used for scoring."""
    versions = load_latest_versions(registry, model_name, 1)
    if not versions:
        raise ModelNotFoundError(f"model {model_name!r} has no READY version")
    return versions[0]


def load_version(
    registry: Tables, model_name: str, version_no: int | None
) -> ModelVersion:
    """Load the given READY version, or the latest if ``version_no`` is None."""
    if version_no is None:
        return load_latest(registry, model_name)
    rows = (
        ready_versions(registry, model_name)
        .filter(col("version_no") == version_no)
        .collect()
    )
    if not rows:
        raise ModelNotFoundError(
            f"model {model_name!r} has no READY version {version_no}"
        )
    return _row_to_model_version(rows[0])


def iter_ready_versions(registry: Tables) -> Iterator[ModelVersion]:
    """Lazily iterate over the READY versions of all models."""
    return map(_row_to_model_version, ready_versions(registry).toLocalIterator())


def load_versions_as_of(
    registry: Tables, model_name: str, dates: Sequence[date]
) -> dict[date, ModelVersion]:
    """Load the highest READY version created before each date, omitting dates that have none."""
    ready_df = ready_versions(registry, model_name)
    version_col = col("version_no")
    created_at = col("created_at")
    [version_numbers] = ready_df.agg(
        *[F.max(when(created_at < utc_midnight(d), version_col)) for d in dates]
    ).collect()
    versions = {
        row.version_no: _row_to_model_version(row)
        for row in ready_df.filter(version_col.isin(*version_numbers)).collect()
    }
    return {
        d: versions[number]
        for d, number in zip(dates, version_numbers, strict=True)
        if number is not None
    }


def _row_to_model_version(row: Row) -> ModelVersion:
    if row.nodes is None:
        raise ModelNotFoundError(
            f"version {row.version_no} of {row.model_name!r} points to {row.source_uri}, "
            "which is not stored here"
        )
    return ModelVersion(
        row.model_name, row.version_no, row.run_id, TreeModel.from_row(row)
    )


def register_runs(
    warehouse: Warehouse,
    run_store: Tables,
    selected_df: DataFrame,
    once: bool,
    by_address: bool = False,
) -> DataFrame:
    """Register a version for each row of ``selected_df``, which has one ``run_id`` per ``model_name``.

    If ``once`` is set, runs that already have a READY version under that name are skipped.
    If any run has no stored model, nothing is registered unless ``by_address`` allows URI-only
    versions. These cannot be loaded from this registry, so scoring must then pin an earlier version.

    Returns the input rows with ``version_no``, ``source_uri`` and a ``created`` flag.
    """
    warehouse.create(REGISTRY_TABLE, TABLE_SCHEMAS[REGISTRY_TABLE])
    registry_df = warehouse.read(REGISTRY_TABLE)
    existing_df = registry_df.selectExpr(
        "model_name", "version_no", "version_status", "run_id AS held_run"
    )
    can_reuse_version = lit(once) & expr(
        "version_status = 'READY' AND held_run = run_id"
    )
    registrations_df = materialize(
        selected_df.join(existing_df, "model_name", "left")
        .groupBy(*selected_df.columns)
        .agg(
            F.max("version_no").alias("highest"),
            F.max(when(can_reuse_version, col("version_no"))).alias("holder"),
        )
        .selectExpr(
            *selected_df.columns,
            "coalesce(holder, highest + 1, 1) AS version_no",
            "concat('runs:/', run_id, '/model') AS source_uri",
            "holder IS NULL AS created",
        )
    )
    created_df = registrations_df.filter("created")
    created_count = created_df.count()
    if created_count:
        new_versions_df = _attach_models(
            created_df, registry_df, run_store
        ).withColumns(
            {"version_status": lit("READY"), "created_at": current_timestamp()}
        )
        if runs_without_model := [
            row.run_id for row in new_versions_df.filter("nodes IS NULL").collect()
        ]:
            if not by_address:
                raise ModelNotFoundError(
                    f"no model is stored for runs {runs_without_model}; nothing was registered"
                )
            log.warning(
                "runs %s are registered by address alone and cannot be loaded",
                runs_without_model,
            )
        warehouse.append(REGISTRY_TABLE, new_versions_df)
        written_df = ready_versions(warehouse).join(
            created_df, ["model_name", "version_no"], "left_semi"
        )
        if written_df.count() != created_count:
            raise JobError("the new versions do not read back as READY exactly once")
    return registrations_df


def _attach_models(
    versions_df: DataFrame, registry_df: DataFrame, run_store: Tables
) -> DataFrame:
    """Join each version to its run's model. Versions of externally stored models keep only the URI."""
    source_dfs = [registry_df]
    if run_store.exists("run_models"):
        source_dfs.append(run_store.read("run_models"))
    models_df = union_all(
        df.select("run_id", *MODEL_COLUMNS) for df in source_dfs
    ).dropna()
    matched_models_df = models_df.join(
        versions_df, "run_id", "left_semi"
    ).dropDuplicates(["run_id"])
    return versions_df.join(matched_models_df, "run_id", "left")


def register_run(
    warehouse: Warehouse,
    run_store: Tables,
    model_name: str,
    run: runs.SelectedRun,
    once: bool,
    by_address: bool = False,
) -> Registration:
    """Register a single run as the next version of a model; see ``register_runs``."""
    schema = make_schema(model_name=STRING, run_id=STRING)
    selected_df = create_local_df(warehouse.spark, [(model_name, run.run_id)], schema)
    [version] = register_runs(
        warehouse, run_store, selected_df, once, by_address
    ).collect()
    return Registration(
        model_name, version.version_no, run.run_id, version.source_uri, run.value
    )


def register_best(
    warehouse: Warehouse,
    run_store: Tables | None = None,
    experiment_name: str = EXPERIMENT_NAME,
    model_name: str = MODEL_NAME,
    direction: str = "asc",
    metric: str = runs.TEST_RMSE,
    once: bool = False,
    by_address: bool = False,
) -> Registration:
    """Register the top active run of ``/Shared/<experiment_name>`` as the model's next version.

    Runs are ranked by the metric's latest value: ``asc`` selects the lowest and ``desc`` the highest
    (the worst run for an error metric). The run must have a stored model unless ``by_address`` is set.
    """
    run_store = run_store or warehouse
    top_run = runs.get_top_run(run_store, experiment_name, metric, direction)
    return register_run(warehouse, run_store, model_name, top_run, once, by_address)


def register_lowest_losses(
    warehouse: Warehouse, run_store: Tables | None = None, by_address: bool = False
) -> DataFrame:
    """Idempotently register each shared experiment's lowest-loss run under the experiment's name."""
    run_store = run_store or warehouse
    candidates_df = runs.get_scored_runs(
        run_store.read("runs"), run_store.read("run_metrics")
    )
    best_runs_df = get_first_rows(
        candidates_df, ["experiment_id"], ["loss", *runs.latest_run_order()]
    )
    path_col = col("experiment_name")
    shared_df = runs.filter_active(run_store.read("experiments")).filter(
        path_col.startswith(SHARED_PREFIX)
    )
    selected_df = best_runs_df.join(shared_df, "experiment_id").select(
        substr(path_col, lit(len(SHARED_PREFIX) + 1)).alias("model_name"),
        "run_id",
        "loss",
    )
    registrations_df = register_runs(
        warehouse, run_store, selected_df, once=True, by_address=by_address
    )
    return registrations_df.select(
        "model_name", "version_no", "run_id", "source_uri", "loss", "created"
    )
