"""Run a job, a flow, a stream or a query from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from costloom.errors import JobError
from costloom.features import history, prepare, store
from costloom.features import queries as feature_queries
from costloom.ingest import declared, incremental, inferred
from costloom.ingest import queries as ingest_queries
from costloom.plans import flows
from costloom.plans import queries as flow_queries
from costloom.scoring import batch
from costloom.scoring import queries as scoring_queries
from costloom.session import create_session, log
from costloom.sources.keyed import compact_table
from costloom.sources.tables import ParquetFolder
from costloom.sources.warehouse import Warehouse
from costloom.streaming import claims, counts, models
from costloom.streaming import queries as streaming_queries
from costloom.streaming.landing import Landing
from costloom.tracking import purge, recording, registry
from costloom.tracking import queries as tracking_queries
from costloom.training import queries as training_queries
from costloom.training import retry, search

# The first parameter is a Warehouse (jobs) or a Landing (streams). The rest become CLI options.
_JOBS = {
    "ingest": inferred.ingest_table,
    "ingest-declared": declared.ingest_declared,
    "copy-sources": incremental.copy_sources,
    "append": incremental.append_files,
    "prepare": prepare.prepare,
    "publish": store.publish_features,
    "merge-features": store.merge_new_loads,
    "compact": compact_table,
    "backfill-snapshots": history.backfill_snapshots,
    "write-splits": prepare.write_splits,
    "retrain": search.retrain,
    "retrain-with-lookup": search.retrain_with_lookup,
    "copy-runs": recording.copy_run_store,
    "retry-failed": retry.retry_failed,
    "purge-runs": purge.purge_runs,
    "register": registry.register_best,
    "register-all": registry.register_lowest_losses,
    "score": batch.score_prepared,
    "roll-back": batch.roll_back,
    "backfill-predictions": batch.backfill_history,
    "features-from-csv": flows.features_from_csv,
    "model-from-csv": flows.model_from_csv,
    "model-from-feature-table": flows.model_from_feature_table,
    "renew-predictions": flows.renew_predictions,
    "promote-if-better": flows.promote_if_better,
    "take-deliveries": flows.take_deliveries,
}
_STREAMS = {
    "stream-csv-claims": claims.start_csv_load,
    "stream-counts": counts.start_counting,
    "stream-monthly-claims": claims.start_monthly_counts,
    "stream-held-claims": claims.start_holding,
    "stream-scores": models.start_scoring,
    "stream-errors": models.start_error_watch,
    "stream-leaders": models.start_leaderboard,
}
_QUERY_MODULES = (
    ingest_queries,
    feature_queries,
    training_queries,
    tracking_queries,
    scoring_queries,
    streaming_queries,
    flow_queries,
)

_FOLDER_ARG = {"metavar": "FOLDER"}
_DATE_ARG = {"metavar": "YYYY-MM-DD", "type": date.fromisoformat}
_FLAG_ARG = {"action": "store_true"}
_TABLE_FOLDERS = ("sources", "registry", "run_store")
_OPTIONS = {
    "adaptive": {**_FLAG_ARG, "help": "choose trials from the losses of earlier ones"},
    "before": {**_DATE_ARG, "help": "merge the loads before this day"},
    "by_address": {
        **_FLAG_ARG,
        "help": "also register runs whose model is not stored here",
    },
    "counts_table": {"help": "the table that has the five counts of each patient"},
    "days": {**_DATE_ARG, "nargs": "+", "help": "the days to write"},
    "direction": {
        "choices": ("asc", "desc"),
        "help": "asc takes the run of least error",
    },
    "experiment_name": {"help": "the experiment's name below /Shared/"},
    "feature_table": {"help": "the name of the feature table"},
    "loaded_at": {
        "type": datetime.fromisoformat,
        "help": "the time to stamp the rows with",
    },
    "metric": {"help": "the metric by which runs are sorted"},
    "model_name": {"help": "the model's name in the registry"},
    "n_trials": {"type": int, "help": "the number of parameter sets to try"},
    "once": {**_FLAG_ARG, "help": "add no version if the run is registered already"},
    "percent_encoded": {
        **_FLAG_ARG,
        "help": "decode keys and other columns that are kept as text",
    },
    "registry": {**_FOLDER_ARG, "help": "Parquet tables that hold the registry"},
    "rewrite": {**_FLAG_ARG, "help": "also write the days that are stored already"},
    "run_key": {
        "help": "names this run; started again with it, the flow goes on where it stopped"
    },
    "run_store": {
        **_FOLDER_ARG,
        "help": "Parquet tables that hold the experiments and runs",
    },
    "search_id": {"type": int, "help": "the id of a stopped search to resume"},
    "seed": {"type": int, "help": "decides which parameter sets are tried"},
    "source_folder": {**_FOLDER_ARG, "help": "where the CSV files lie"},
    "sources": {
        **_FOLDER_ARG,
        "help": "Parquet tables that hold the six patient sources",
    },
    "table_name": {"help": "the name of the table"},
    "text_columns": {"nargs": "*", "help": "columns to keep as text"},
    "version_no": {
        "type": int,
        "help": "the version to score with, instead of the newest",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return 0 on success or 1 if it raises a ``JobError``."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        if command == "query":
            _run_query(create_session(), **options)
        else:
            _run_job(create_session(), command, options)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions with a ``(spark, sf_dir)`` signature, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("costloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in (_JOBS | _STREAMS).items():
        command = subparsers.add_parser(name, **_build_help_kwargs(job))
        command.add_argument(
            "--warehouse", **_FOLDER_ARG, required=True, help="where the tables lie"
        )
        command.add_argument(
            "--database", help="their name in the catalog; else from the folder"
        )
        if name in _STREAMS:
            command.add_argument(
                "--landing", **_FOLDER_ARG, required=True, help="where files arrive"
            )
            command.add_argument(
                "--interval", help='keep running, say every "5 minutes"'
            )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            base_kwargs = (
                {"required": True} if required else {"default": parameter.default}
            )
            flag = "--" + parameter.name.replace("_", "-")
            command.add_argument(flag, **base_kwargs, **_OPTIONS[parameter.name])

    query_parser = subparsers.add_parser(
        "query", help="Run a query over a folder of Parquet tables."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, function in discover_queries().items():
        command = query_subparsers.add_parser(name, **_build_help_kwargs(function))
        command.add_argument(
            "--tables", **_FOLDER_ARG, required=True, help="the Parquet tables"
        )
        command.add_argument(
            "--output", **_FOLDER_ARG, help="a new folder for the whole result"
        )
    return parser


def _build_help_kwargs(function: Callable) -> dict[str, object]:
    docstring = inspect.getdoc(function).replace("``", "")
    return {
        "help": docstring.splitlines()[0].replace("%", "%%"),
        "description": docstring,
        "formatter_class": argparse.ArgumentDefaultsHelpFormatter,
    }


def _run_job(spark: SparkSession, command: str, options: dict) -> None:
    warehouse = Warehouse(spark, options.pop("warehouse"), options.pop("database"))
    for name in _TABLE_FOLDERS:
        if options.get(name) is not None:
            options[name] = ParquetFolder(spark, options[name])
    if command in _STREAMS:
        landing = Landing(warehouse, options.pop("landing"), options.pop("interval"))
        _STREAMS[command](landing, **options).awaitTermination()
        return
    result = _JOBS[command](warehouse, **options)
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)


def _run_query(spark: SparkSession, name: str, tables: str, output: str | None) -> None:
    result_df = discover_queries()[name](spark, tables)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)
