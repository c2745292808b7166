"""Batch DuckDB queries that compute the expected output of the streaming jobs for tests."""

from costloom.features.sql import COUNT_COLUMNS, COUNT_AGGREGATES, WITH_EVENTS
from costloom.ingest.sql import WITH_LINES
from costloom.scoring.sql import WITH_MODELS, WITH_SCORED_EXAMPLES, predicted
from costloom.tracking.sql import WITH_TRIALS

LOADED_DELIVERIES = f"""{WITH_LINES}
SELECT delivery_id, count(*) FILTER (verdict = 'accepted') AS accepted_rows,
    count(*) FILTER (verdict <> 'accepted') AS rejected_rows,
    count(DISTINCT value_of['patientid']) FILTER (verdict = 'accepted') AS patient_count,
    coalesce(sum(try_cast(value_of['amount'] AS DOUBLE)) FILTER (verdict = 'accepted'), 0)
        AS amount_total
FROM judged WHERE table_name = 'claims' AND verdict <> 'blank' GROUP BY 1"""

LIVE_COUNTS = f"""{WITH_EVENTS}
SELECT patientid, {COUNT_AGGREGATES}, max(loaded_at) AS last_loaded_at
FROM event_log e WHERE patientid IS NOT NULL GROUP BY 1"""

MONTHLY_CLAIMS = """
SELECT date_trunc('month', start_at)::DATE AS event_month,
    count(DISTINCT (claim_id, start_at)) AS claim_count, count(*) - claim_count AS copy_count
FROM claims WHERE claim_id IS NOT NULL AND start_at IS NOT NULL GROUP BY 1"""

HOLDS_BY_PATIENT = """
SELECT patientid, count(id) AS released_rows, count(*) - count(id) AS held_rows,
    count(*) FILTER (loaded_at < known_at) AS early_rows
FROM claims LEFT JOIN (SELECT id, min(loaded_at) AS known_at FROM patients GROUP BY 1)
    ON id = patientid
WHERE patientid IS NOT NULL GROUP BY 1"""

_ENCOUNTER_FEATURES = f"""
    SELECT encounter_id, patient, {COUNT_COLUMNS}, newest.*
    FROM encounters LEFT JOIN features ON patient = patientid, newest"""

SCORED_ENCOUNTERS = f"""{WITH_MODELS} {predicted("scored", _ENCOUNTER_FEATURES)}
SELECT encounter_id, patient AS patientid, claimcount IS NOT NULL AS features_found, prediction
FROM scored"""

MONTHLY_ERRORS = f"""{WITH_SCORED_EXAMPLES}
SELECT date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS example_count,
    avg(prediction - label) AS mean_error, sqrt(avg((prediction - label) ^ 2)) AS rmse,
    max(abs(prediction - label)) AS max_error
FROM scored GROUP BY 1"""

EXPERIMENT_LEADERS = f"""{WITH_TRIALS}
SELECT experiment_id, count(*) AS scored_count,
    first(run_id ORDER BY loss, started_at DESC, run_id) AS best_run_id, min(loss) AS best_loss
FROM trials WHERE loss IS NOT NULL GROUP BY 1"""
