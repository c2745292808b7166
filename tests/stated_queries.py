"""Map each query that can be expressed in SQL to its reference SQL."""

from costloom.features import queries as features
from costloom.features import sql as features_sql
from costloom.ingest import queries as ingest
from costloom.ingest import sql as ingest_sql
from costloom.plans import queries as plans
from costloom.plans import sql as plans_sql
from costloom.scoring import queries as scoring
from costloom.scoring import sql as scoring_sql
from costloom.streaming import queries as streaming
from costloom.streaming import sql as streaming_sql
from costloom.tracking import queries as tracking
from costloom.tracking import sql as tracking_sql

REFERENCE_SQL = {
    ingest.ingest_csv_tables: ingest_sql.INFERRED_COLUMNS,
    ingest.ingest_claims_csv: ingest_sql.ACCEPTED_CLAIMS,
    ingest.csv_rejected_lines: ingest_sql.REJECTED_LINES,
    ingest.csv_header_drift: ingest_sql.HEADER_DRIFT,
    ingest.append_new_deliveries: ingest_sql.LOAD_LEDGER,
    ingest.merge_patient_deliveries: ingest_sql.MERGED_PATIENTS,
    ingest.merge_restated_claims: ingest_sql.LATEST_CLAIMS,
    features.prepare_patient_data: features_sql.PREPARED_PATIENTS,
    features.publish_feature_table: features_sql.PATIENT_FEATURES,
    features.feature_key_check: features_sql.OFFENDING_KEYS,
    features.training_set_lookup: features_sql.LABELS_WITH_OUTDATED_FEATURES,
    features.encounter_training_set: features_sql.VISITS_WITH_FEATURES,
    features.feature_table_staleness: features_sql.FEATURE_LAG,
    features.merge_feature_table: features_sql.MERGED_FEATURES,
    features.backfill_feature_snapshots: features_sql.QUARTERLY_SNAPSHOTS,
    features.point_in_time_lookup: features_sql.COUNTS_AT_ENCOUNTERS,
    features.recent_event_counts: features_sql.RECENT_COUNTS,
    features.event_counts_by_key: features_sql.ROWS_BY_KEY,
    features.event_key_audit: features_sql.KEY_AUDIT,
    features.resent_rows_impact: features_sql.RESENT_ROWS,
    features.late_rows_impact: features_sql.LATE_ROWS,
    features.prepared_data_profile: features_sql.PREPARED_PROFILE,
    features.feature_drift: features_sql.YEARLY_DRIFT,
    features.split_by_patient: features_sql.PATIENT_SPLITS,
    features.write_training_splits: features_sql.SPLIT_DESCRIPTIONS,
    tracking.register_best_model: tracking_sql.TOP_RUN_VERSIONS,
    tracking.register_lowest_loss_models: tracking_sql.LOWEST_LOSS_VERSIONS,
    tracking.purge_deleted_runs: tracking_sql.PURGE_OUTCOME,
    tracking.search_top_runs: tracking_sql.TOP_RUNS,
    tracking.trial_results: tracking_sql.METRICS_BY_SPLIT,
    tracking.early_stop_rounds: tracking_sql.EARLY_STOPS,
    tracking.best_trial_per_search: tracking_sql.BEST_TRIALS,
    tracking.search_progress: tracking_sql.RUNNING_MIN_LOSS,
    tracking.selection_rule_regret: tracking_sql.SELECTION_REGRET,
    tracking.parameter_effects: tracking_sql.LOSS_BY_PARAMETER,
    tracking.latest_model_versions: tracking_sql.LATEST_VERSIONS,
    tracking.model_lineage: tracking_sql.LINEAGE,
    tracking.model_signature_check: tracking_sql.SIGNATURE_CHECK_RESULTS,
    tracking.model_feature_importance: tracking_sql.FEATURE_IMPORTANCE,
    scoring.score_latest_model: scoring_sql.PREPARED_PREDICTIONS,
    scoring.score_with_feature_lookup: scoring_sql.LOOKUP_PREDICTIONS,
    scoring.rescore_changed_patients: scoring_sql.CHANGED_PREDICTIONS,
    scoring.rollback_model_version: scoring_sql.ROLLED_BACK_PREDICTIONS,
    scoring.prediction_intervals: scoring_sql.CALIBRATED_INTERVALS,
    scoring.backfill_predictions: scoring_sql.PREDICTION_HISTORY,
    scoring.top_cost_patients: scoring_sql.COSTLIEST_PATIENTS,
    scoring.predicted_cost_rollup: scoring_sql.COST_BY_AREA,
    scoring.evaluate_model_by_split: scoring_sql.SPLIT_METRICS,
    scoring.evaluate_all_versions: scoring_sql.VERSION_ERRORS,
    scoring.champion_challenger: scoring_sql.CHALLENGE_OUTCOME,
    scoring.source_outage_impact: scoring_sql.OUTAGE_ERRORS,
    scoring.error_by_patient_group: scoring_sql.GROUP_ERRORS,
    scoring.calibration_by_decile: scoring_sql.DECILE_CALIBRATION,
    streaming.stream_csv_claims: streaming_sql.LOADED_DELIVERIES,
    streaming.stream_feature_counts: streaming_sql.LIVE_COUNTS,
    streaming.stream_monthly_claims: streaming_sql.MONTHLY_CLAIMS,
    streaming.stream_hold_early_claims: streaming_sql.HOLDS_BY_PATIENT,
    streaming.stream_score_encounters: streaming_sql.SCORED_ENCOUNTERS,
    streaming.stream_model_error: streaming_sql.MONTHLY_ERRORS,
    streaming.stream_best_runs: streaming_sql.EXPERIMENT_LEADERS,
    plans.csv_to_feature_table: plans_sql.DELIVERED_FEATURES,
    plans.deliveries_to_predictions: plans_sql.PREDICTIONS_AFTER_DELIVERIES,
}
