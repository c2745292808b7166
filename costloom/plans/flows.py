"""End-to-end flows.

Most take a ``run_key``, such as the run date. When rerun with the same key, a flow skips completed
stages and resumes an incomplete hyperparameter search at the trial level. A new key runs every
stage from scratch.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from costloom.errors import SourceFilesNotFoundError
from costloom.features.prepare import filter_labelled, prepare
from costloom.features.store import (
    merge_new_loads,
    get_merge_watermark,
    publish_features,
)
from costloom.ingest.incremental import LoadResult, append_files
from costloom.ingest.inferred import ingest_table
from costloom.schema import (
    CSV_SCHEMAS,
    EXPERIMENT_NAME,
    FEATURE_TABLE,
    MODEL_NAME,
    PREDICTIONS_TABLE,
    PREPARED_TABLE,
    SEED,
)
from costloom.scoring.batch import rescore_changed, score_prepared
from costloom.scoring.evaluation import held_out_errors
from costloom.session import run_concurrently, create_local_df, log
from costloom.sources import filesystem
from costloom.sources.keyed import read_current_rows
from costloom.sources.tables import Tables
from costloom.sources.warehouse import Warehouse
from costloom.tracking.recording import load_model, stable_int_id
from costloom.tracking.registry import (
    Registration,
    load_latest,
    load_version,
    register_run,
)
from costloom.tracking.runs import SelectedRun
from costloom.training.search import (
    N_TRIALS,
    best_trial,
    retrain,
    retrain_with_lookup,
    top_trial,
)

# Read identifiers as strings, even if every value looks numeric.
_TEXT_COLUMNS = ("id", "patientid", "patient", "zip")


class TrainingResult(NamedTuple):
    """The search ID and registered model version of a training flow."""

    search_id: int
    registration: Registration


class PromotionResult(NamedTuple):
    """The test RMSE of the champion and challenger, and the version used for scoring."""

    champion_rmse: float | None
    challenger_rmse: float | None
    promoted: bool
    version_no: int


@dataclass(frozen=True)
class _StageTracker:
    """Tracks the completed stages of a flow run, with one marker file per stage."""

    warehouse: Warehouse
    flow: str
    run_key: str

    def once(self, stage: str, action: Callable[[], object]):
        """Run a stage unless already complete, and return its result after a JSON round trip."""
        spark = self.warehouse.spark
        marker_path = self.warehouse.path(
            "_flows", self.flow, quote(self.run_key, safe=""), stage
        )
        result_json = filesystem.read_text(spark, marker_path)
        if result_json is None:
            result_json = json.dumps(action())
            filesystem.write_text(spark, marker_path, result_json)
        else:
            log.info(
                "%s %s has already finished stage %s", self.flow, self.run_key, stage
            )
        return json.loads(result_json)


def features_from_csv(warehouse: Warehouse, run_key: str, source_folder: str) -> None:
    """Load the six CSV sources, prepare the patient data and publish the feature table.

    A source with no files is loaded as an empty table.
    """
    tracker = _StageTracker(warehouse, "features_from_csv", run_key)
    _load_and_prepare(tracker, source_folder, absent_is_empty=True)
    tracker.once("publish", partial(publish_features, warehouse))


def model_from_csv(
    warehouse: Warehouse,
    run_key: str,
    source_folder: str,
    experiment_name: str = EXPERIMENT_NAME,
    n_trials: int = N_TRIALS,
    model_name: str = MODEL_NAME,
    direction: str = "asc",
    adaptive: bool = False,
    seed: int = SEED,
    percent_encoded: bool = False,
) -> TrainingResult:
    """Load and prepare the six CSV sources, tune, and register the top trial by test error.

    A source with no files fails the flow before training starts.
    """
    tracker = _StageTracker(warehouse, "model_from_csv", run_key)
    _load_and_prepare(tracker, source_folder, percent_encoded=percent_encoded)
    search_fn = partial(
        retrain, warehouse, n_trials=n_trials, adaptive=adaptive, seed=seed
    )
    search_id = _run_search_stage(tracker, experiment_name, search_fn)
    return _run_register_stage(
        tracker, search_id, partial(top_trial, direction=direction), model_name
    )


def model_from_feature_table(
    warehouse: Warehouse,
    run_key: str,
    sources: Tables | None = None,
    feature_table: str = FEATURE_TABLE,
    experiment_name: str = EXPERIMENT_NAME,
    n_trials: int = N_TRIALS,
    model_name: str = MODEL_NAME,
    direction: str = "asc",
    adaptive: bool = False,
    seed: int = SEED,
) -> TrainingResult:
    """Look up features for labelled patients, tune, and register the top trial by test error."""
    tracker = _StageTracker(warehouse, "model_from_feature_table", run_key)
    options = {"n_trials": n_trials, "adaptive": adaptive, "seed": seed}
    search_fn = partial(
        retrain_with_lookup, warehouse, sources, feature_table, **options
    )
    search_id = _run_search_stage(tracker, experiment_name, search_fn)
    return _run_register_stage(
        tracker, search_id, partial(top_trial, direction=direction), model_name
    )


def renew_predictions(
    warehouse: Warehouse,
    run_key: str,
    sources: Tables | None = None,
    experiment_name: str = EXPERIMENT_NAME,
    n_trials: int = N_TRIALS,
    model_name: str = MODEL_NAME,
    adaptive: bool = False,
    seed: int = SEED,
) -> TrainingResult:
    """Prepare data, tune, register the best trial by validation error, and score with it."""
    tracker = _StageTracker(warehouse, "renew_predictions", run_key)
    tracker.once("prepare", partial(prepare, warehouse, sources))
    search_fn = partial(
        retrain, warehouse, n_trials=n_trials, adaptive=adaptive, seed=seed
    )
    search_id = _run_search_stage(tracker, experiment_name, search_fn)
    result = _run_register_stage(tracker, search_id, best_trial, model_name)
    version_no = result.registration.version_no
    tracker.once(
        "score", partial(score_prepared, warehouse, None, model_name, version_no)
    )
    return result


def promote_if_better(
    warehouse: Warehouse,
    run_key: str,
    sources: Tables | None = None,
    experiment_name: str = EXPERIMENT_NAME,
    n_trials: int = N_TRIALS,
    model_name: str = MODEL_NAME,
    seed: int = SEED,
) -> PromotionResult:
    """Run an adaptive search, register the challenger if it beats the champion, and score.

    The challenger is the trial with the lowest validation error, and the champion is the latest
    ready version. They are compared on the test split.
    """
    tracker = _StageTracker(warehouse, "promote_if_better", run_key)
    champion_no = tracker.once(
        "champion", lambda: load_latest(warehouse, model_name).version_no
    )
    tracker.once("prepare", partial(prepare, warehouse, sources))
    search_fn = partial(retrain, warehouse, n_trials=n_trials, adaptive=True, seed=seed)
    search_id = _run_search_stage(tracker, experiment_name, search_fn)

    def evaluate_models() -> list[float | None]:
        champion = load_version(warehouse, model_name, champion_no).model
        challenger = load_model(warehouse, best_trial(warehouse, search_id).run_id)
        return held_out_errors(
            filter_labelled(warehouse.read(PREPARED_TABLE)), [champion, challenger]
        )

    champion_rmse, challenger_rmse = tracker.once("compare", evaluate_models)
    promoted = challenger_rmse is not None and challenger_rmse < champion_rmse
    version_no = champion_no
    if promoted:
        version_no = _run_register_stage(
            tracker, search_id, best_trial, model_name
        ).registration.version_no
    tracker.once(
        "score", partial(score_prepared, warehouse, None, model_name, version_no)
    )
    return PromotionResult(champion_rmse, challenger_rmse, promoted, version_no)


def take_deliveries(
    warehouse: Warehouse,
    source_folder: str,
    registry: Tables | None = None,
    model_name: str = MODEL_NAME,
    version_no: int | None = None,
) -> LoadResult:
    """Append a folder's new CSV files, update the feature table, and rescore changed patients.

    This flow needs no ``run_key`` because each step derives its pending work from its own tables.
    """
    version = load_version(registry or warehouse, model_name, version_no)
    now = datetime.now(UTC)
    # The load timestamp must not precede the watermark, or the load would count as already merged.
    load_result = append_files(
        warehouse, source_folder, max(now, get_merge_watermark(warehouse) or now)
    )
    merge_new_loads(warehouse, warehouse)
    features_df = read_current_rows(warehouse, FEATURE_TABLE)
    rescore_changed(
        warehouse,
        features_df,
        registry,
        model_name,
        PREDICTIONS_TABLE,
        version.version_no,
    )
    return load_result


def _load_and_prepare(
    tracker: _StageTracker,
    source_folder: str,
    absent_is_empty: bool = False,
    percent_encoded: bool = False,
) -> None:
    warehouse = tracker.warehouse
    if not filesystem.exists(warehouse.spark, source_folder):
        raise SourceFilesNotFoundError(f"there is no folder {source_folder}")

    def load_table(name: str) -> None:
        try:
            ingest_table(warehouse, source_folder, name, _TEXT_COLUMNS, percent_encoded)
        except SourceFilesNotFoundError as exc:
            if not absent_is_empty:
                raise
            log.warning("%s, so it is loaded as empty", exc)
            warehouse.replace(
                name, create_local_df(warehouse.spark, [], CSV_SCHEMAS[name])
            )

    tasks = [
        partial(tracker.once, f"load_{name}", partial(load_table, name))
        for name in CSV_SCHEMAS
    ]
    run_concurrently(warehouse.spark, tasks)
    tracker.once("prepare", partial(prepare, warehouse))


def _run_search_stage(
    tracker: _StageTracker, experiment_name: str, search_fn: Callable[..., int]
) -> int:
    """Run or resume the flow's search and return its ID, which is stable across restarts."""
    search_id = stable_int_id(tracker.flow, tracker.run_key, experiment_name)
    tracker.once(
        "search",
        partial(search_fn, experiment_name=experiment_name, search_id=search_id),
    )
    return search_id


def _run_register_stage(
    tracker: _StageTracker,
    search_id: int,
    select_run: Callable[[Tables, int], SelectedRun],
    model_name: str,
) -> TrainingResult:
    warehouse = tracker.warehouse

    def register() -> Registration:
        selected_run = select_run(warehouse, search_id)
        return register_run(warehouse, warehouse, model_name, selected_run, once=True)

    return TrainingResult(search_id, Registration(*tracker.once("register", register)))
