"""Reference DuckDB SQL that gives the expected results of the run and registry queries in tests."""

# `trials` holds each active run with its latest RMSE values. Non-finite values become null.
WITH_TRIALS = """
WITH latest AS (
    SELECT run_id, metric, if(isfinite(metric_value), metric_value, NULL) AS v FROM run_metrics
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric ORDER BY step DESC, logged_at DESC, metric_value DESC NULLS LAST
    ) = 1
), errors AS (
    SELECT run_id, max(v) FILTER (metric = 'val_root_mean_squared_error') AS val_rmse,
        max(v) FILTER (metric = 'test_root_mean_squared_error') AS test_rmse
    FROM latest GROUP BY 1
), trials AS (
    SELECT * EXCLUDE (lifecycle), if(run_status = 'FINISHED', val_rmse, NULL) AS loss
    FROM runs LEFT JOIN errors USING (run_id) WHERE lifecycle = 'active'
)"""

_PARAMS_CTE = r""", texts AS (
    SELECT run_id, max(param_value) FILTER (param = 'n_estimators') AS n_estimators,
        max(param_value) FILTER (param = 'max_leaves') AS max_leaves,
        max(param_value) FILTER (param = 'max_depth') AS max_depth
    FROM run_params GROUP BY 1
), numbers AS (
    SELECT run_id,
        try_cast(regexp_extract(COLUMNS(* EXCLUDE run_id), '^(\d{1,9})(\.0)?$', 1) AS INT)
    FROM texts
)"""

TOP_RUN_VERSIONS = f"""{WITH_TRIALS}, candidates AS (
    SELECT * FROM trials JOIN experiments USING (experiment_id)
    WHERE experiment_name = '/Shared/patient-cost-model' AND test_rmse IS NOT NULL
), picks AS (
    (SELECT 'desc' AS direction, 1 AS turn, run_id, test_rmse FROM candidates
        ORDER BY test_rmse DESC, started_at DESC, run_id LIMIT 1)
    UNION ALL (SELECT 'asc', 2, run_id, test_rmse FROM candidates
        ORDER BY test_rmse, started_at DESC, run_id LIMIT 1)
)
SELECT direction, 'patient-cost-model' AS model_name,
    turn + (SELECT coalesce(max(version_no), 0) FROM model_versions
        WHERE model_name = 'patient-cost-model') AS version_no,
    run_id, 'runs:/' || run_id || '/model' AS source_uri, test_rmse
FROM picks"""

LOWEST_LOSS_VERSIONS = f"""{WITH_TRIALS}, winners AS (
    SELECT experiment_name[9:] AS model_name, run_id, loss
    FROM trials JOIN experiments USING (experiment_id)
    WHERE loss IS NOT NULL AND lifecycle = 'active' AND experiment_name LIKE '/Shared/%'
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id ORDER BY loss, started_at DESC, run_id
    ) = 1
), placed AS (
    SELECT w.*, coalesce(max(version_no), 0) + 1 AS next_no,
        max(version_no) FILTER (v.run_id = w.run_id AND version_status = 'READY') AS held_no
    FROM winners w LEFT JOIN model_versions v USING (model_name) GROUP BY 1, 2, 3
)
SELECT model_name, coalesce(held_no, next_no) AS version_no, run_id,
    'runs:/' || run_id || '/model' AS source_uri, loss, held_no IS NULL AS created
FROM placed"""

TOP_RUNS = f"""{WITH_TRIALS} {_PARAMS_CTE}
SELECT experiment_name, row_number() OVER (
        PARTITION BY experiment_id ORDER BY test_rmse NULLS LAST, started_at DESC, run_id
    )::INT AS place, run_id, run_status, test_rmse, n_estimators, max_leaves, max_depth
FROM trials JOIN experiments USING (experiment_id) LEFT JOIN texts USING (run_id)
WHERE lifecycle = 'active' QUALIFY place <= 10"""

METRICS_BY_SPLIT = f"""{WITH_TRIALS}
SELECT run_id, regexp_replace(l.metric, '^(train|val|test)_', '') AS metric,
    max(v) FILTER (starts_with(l.metric, 'train_')) AS train_value,
    max(v) FILTER (starts_with(l.metric, 'val_')) AS val_value,
    max(v) FILTER (starts_with(l.metric, 'test_')) AS test_value, max(loss) AS loss
FROM trials JOIN latest l USING (run_id)
WHERE run_status = 'FINISHED' AND regexp_matches(l.metric, '^(train|val|test)_') GROUP BY 1, 2"""

EARLY_STOPS = """
WITH curves AS (
    SELECT run_id, step, if(isfinite(metric_value), metric_value, NULL) AS v
    FROM run_metrics WHERE metric = 'validation_rmse'
    QUALIFY row_number() OVER (
        PARTITION BY run_id, step ORDER BY logged_at DESC, metric_value DESC NULLS LAST
    ) = 1
), marked AS (
    SELECT *, coalesce(v < coalesce(min(v) OVER (
        PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 'inf'), false) AS gains
    FROM curves
), dry AS (
    SELECT *, count(*) FILTER (NOT gains) OVER (
        PARTITION BY run_id ORDER BY step ROWS 4 PRECEDING
    ) = 5 AS stops
    FROM marked
), ends AS (
    SELECT run_id, count(*) AS logged_rounds, bool_or(stops) AS stopped,
        coalesce(min(step) FILTER (stops), max(step)) AS stop_step
    FROM dry GROUP BY 1
)
SELECT e.*, max(step) AS best_step, arg_max(v, step) AS best_rmse
FROM ends e LEFT JOIN marked m ON m.run_id = e.run_id AND gains AND step <= stop_step
GROUP BY 1, 2, 3, 4"""

BEST_TRIALS = f"""{WITH_TRIALS} {_PARAMS_CTE}, searches AS (
    SELECT search_id, count(*) AS trial_count, count(loss) AS scored_count,
        first(run_id ORDER BY loss, started_at, run_id) FILTER (loss IS NOT NULL) AS best_run_id,
        min(loss) AS best_loss
    FROM trials WHERE search_id IS NOT NULL GROUP BY 1
)
SELECT * EXCLUDE (run_id) FROM searches LEFT JOIN numbers ON run_id = best_run_id"""

RUNNING_MIN_LOSS = f"""{WITH_TRIALS}
SELECT search_id, (row_number() OVER w)::INT AS trial_no, run_id, loss,
    min(loss) OVER w AS best_loss,
    coalesce(loss < coalesce(
        min(loss) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf'
    ), false) AS improved
FROM trials WHERE search_id IS NOT NULL
WINDOW w AS (PARTITION BY search_id ORDER BY started_at, run_id)"""

SELECTION_REGRET = f"""{WITH_TRIALS}
SELECT experiment_id, selection_rule, run_id, val_rmse, test_rmse,
    test_rmse - min(test_rmse) OVER (PARTITION BY experiment_id) AS regret
FROM trials, (VALUES ('test_desc'), ('test_asc'), ('val_asc')) r(selection_rule)
WHERE val_rmse IS NOT NULL AND test_rmse IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY experiment_id, selection_rule
    ORDER BY CASE selection_rule
        WHEN 'test_desc' THEN -test_rmse WHEN 'test_asc' THEN test_rmse ELSE val_rmse END,
        started_at DESC, run_id
) = 1"""

LOSS_BY_PARAMETER = f"""{WITH_TRIALS} {_PARAMS_CTE}, compared AS (
    SELECT *, min(loss) OVER (PARTITION BY search_id) AS least_loss
    FROM trials LEFT JOIN numbers USING (run_id) WHERE loss > 0 AND search_id IS NOT NULL
), banded AS (
    SELECT loss, least_loss, unnest(['n_estimators', 'max_leaves', 'max_depth']) AS param,
        unnest([n_estimators // 20 * 20, max_leaves // 20 * 20, max_depth]) AS band
    FROM compared
)
SELECT param, coalesce(band, -1) AS value_band, count(*) AS run_count,
    count(*) FILTER (loss = least_loss) AS win_count, avg(loss / least_loss) AS mean_ratio
FROM banded GROUP BY 1, 2"""

LATEST_VERSIONS = """
SELECT model_name, count(*) AS version_count, max(version_no) AS highest_version,
    max(version_no) FILTER (version_status = 'READY') AS ready_version,
    arg_max(run_id, version_no) FILTER (version_status = 'READY') AS run_id,
    'models:/' || model_name || '/' || ready_version AS model_uri
FROM model_versions GROUP BY 1"""

LINEAGE = f"""{WITH_TRIALS} {_PARAMS_CTE}
SELECT model_name, version_no, run_id, run_status IS NOT NULL AS run_found, experiment_name,
    run_status, n_estimators, max_leaves, max_depth, val_rmse, test_rmse
FROM model_versions LEFT JOIN runs USING (run_id) LEFT JOIN experiments USING (experiment_id)
LEFT JOIN texts USING (run_id) LEFT JOIN errors USING (run_id)"""

SIGNATURE_CHECK_RESULTS = """
WITH offered AS (
    SELECT unnest([
        {name: 'patientid', kind: 'string', filled: count(id)},
        {name: 'marital', kind: 'string', filled: count(marital)},
        {name: 'race', kind: 'string', filled: count(race)},
        {name: 'ethnicity', kind: 'string', filled: count(ethnicity)},
        {name: 'gender', kind: 'string', filled: count(gender)},
        {name: 'zip', kind: 'string', filled: count(zip)},
        {name: 'birthdate', kind: 'date', filled: count(birthdate)},
        {name: 'deathdate', kind: 'date', filled: count(deathdate)},
        {name: 'healthcare_expenses', kind: 'double', filled: count(healthcare_expenses)},
        {name: 'healthcare_coverage', kind: 'double', filled: count(healthcare_coverage)},
        {name: 'claimcount', kind: 'bigint', filled: count(*)},
        {name: 'immunizationcount', kind: 'bigint', filled: count(*)},
        {name: 'encountercount', kind: 'bigint', filled: count(*)},
        {name: 'medicationcount', kind: 'bigint', filled: count(*)},
        {name: 'procedurecount', kind: 'bigint', filled: count(*)}
    ], recursive := true) FROM patients
), inputs AS (
    SELECT model_name, version_no, generate_subscripts(model_inputs, 1)::INT AS input_no,
        unnest(model_inputs, recursive := true)
    FROM model_versions WHERE version_status = 'READY'
)
SELECT model_name, version_no, input_no, input_name,
    CASE WHEN name IS NULL THEN 'absent' WHEN kind = input_type THEN 'ok' ELSE 'type_differs' END
        AS verdict,
    (SELECT count(*) FROM patients) - coalesce(filled, 0) AS null_rows
FROM inputs LEFT JOIN offered ON name = lower(input_name)"""

FEATURE_IMPORTANCE = """
SELECT model_name, version_no, lower(n.feature) AS feature, count(*) AS split_count,
    count(DISTINCT n.tree_no) AS tree_count, sum(n.gain) AS total_gain,
    total_gain / nullif(sum(total_gain) OVER (PARTITION BY model_name, version_no), 0) AS gain_share
FROM (SELECT model_name, version_no, unnest(nodes) AS n FROM model_versions)
WHERE n.feature IS NOT NULL GROUP BY 1, 2, 3"""

PURGE_OUTCOME = """
WITH fates AS (
    SELECT experiment_id,
        r.lifecycle = 'deleted' OR coalesce(e.lifecycle, '') = 'deleted' AS marked,
        marked AND run_id NOT IN (SELECT run_id FROM model_versions) AS purged,
        (SELECT count(*) FROM run_params p WHERE p.run_id = r.run_id) AS params,
        (SELECT count(*) FROM run_metrics m WHERE m.run_id = r.run_id) AS metrics
    FROM runs r LEFT JOIN experiments e USING (experiment_id)
)
SELECT experiment_id, count(*) FILTER (purged) AS purged_runs,
    count(*) FILTER (NOT purged) AS kept_runs,
    count(*) FILTER (marked AND NOT purged) AS protected_runs,
    sum(if(purged, params, 0))::BIGINT AS purged_params,
    sum(if(purged, metrics, 0))::BIGINT AS purged_metrics,
    sum(if(purged, 0, params))::BIGINT AS kept_params,
    sum(if(purged, 0, metrics))::BIGINT AS kept_metrics
FROM fates GROUP BY 1"""
