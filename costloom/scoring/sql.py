"""DuckDB reference SQL that produces the expected results of the scoring queries in tests."""

from costloom.features.sql import (
    COUNT_COLUMNS,
    CURRENT_PATIENTS,
    SPLIT_NAME,
    WITH_PREPARED,
    features_before,
    quarterly_features,
)

WITH_MODELS = f"""{WITH_PREPARED}, ready AS (
    SELECT * FROM model_versions WHERE version_status = 'READY'
), tree_nodes AS (
    SELECT model_name, version_no, base_score, unnest(nodes, recursive := true) FROM ready
), ranked AS (
    SELECT model_name, version_no, created_at, row_number() OVER (ORDER BY version_no DESC) AS age
    FROM ready WHERE model_name = 'patient-cost-model'
), newest AS (
    SELECT model_name, version_no FROM ranked WHERE age = 1
)"""


def predicted(cte_name: str, input_sql: str, expenses_expr: str = "NULL") -> str:
    """Build a CTE that adds ``prediction`` to ``input_sql``, using each row's model and version."""
    return f""", {cte_name}_input AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM ({input_sql})
), {cte_name}_walk(row_no, tree_no, node_no) AS (
    SELECT row_no, tree_no, 0
    FROM {cte_name}_input JOIN tree_nodes USING (model_name, version_no) WHERE node_no = 0
    UNION ALL
    SELECT row_no, tree_no, if(coalesce(CASE lower(feature)
        WHEN 'claimcount' THEN claimcount
        WHEN 'immunizationcount' THEN immunizationcount
        WHEN 'encountercount' THEN encountercount
        WHEN 'medicationcount' THEN medicationcount
        WHEN 'procedurecount' THEN procedurecount
        WHEN 'healthcare_expenses' THEN nullif({expenses_expr}::DOUBLE, 'nan')
    END < threshold, missing_left), left_no, right_no)
    FROM {cte_name}_walk JOIN {cte_name}_input USING (row_no)
    JOIN tree_nodes USING (model_name, version_no, tree_no, node_no) WHERE feature IS NOT NULL
), {cte_name}_sums AS (
    SELECT row_no, sum(leaf_value ORDER BY tree_no) AS leaves
    FROM {cte_name}_walk JOIN {cte_name}_input USING (row_no)
    JOIN tree_nodes USING (model_name, version_no, tree_no, node_no)
    WHERE feature IS NULL GROUP BY 1
), {cte_name} AS (
    SELECT i.* EXCLUDE (row_no), base_score + coalesce(leaves, 0) AS prediction
    FROM {cte_name}_input i JOIN ready USING (model_name, version_no)
    LEFT JOIN {cte_name}_sums USING (row_no)
)"""


WITH_SCORED_EXAMPLES = WITH_MODELS + predicted(
    "scored", "SELECT *, healthcare_coverage AS label FROM examples, newest"
)

_WITH_SCORED_PATIENTS = WITH_MODELS + predicted(
    "scored",
    f"""SELECT * REPLACE (coalesce(county, 'unknown') AS county, coalesce(zip, 'unknown') AS zip)
    FROM ({CURRENT_PATIENTS}) JOIN features ON id = patientid, newest""",
)

PREPARED_PREDICTIONS = f"""{WITH_MODELS} {predicted("scored", "SELECT * FROM prepared, newest")}
SELECT patientid, {COUNT_COLUMNS}, version_no, prediction FROM scored"""

LOOKUP_PREDICTIONS = f"""{WITH_MODELS}, outdated AS ({features_before("2024-01-01")})
{predicted("scored", "SELECT * FROM ids LEFT JOIN outdated USING (patientid), newest")}
SELECT patientid, claimcount IS NOT NULL AS features_found, {COUNT_COLUMNS}, version_no, prediction
FROM scored"""

CHANGED_PREDICTIONS = f"""{WITH_MODELS}, earlier AS ({features_before("2024-10-01")})
{predicted("first_pass", "SELECT * FROM earlier, newest")}
{predicted("second_pass", "SELECT * FROM (FROM features EXCEPT FROM earlier), newest")}
SELECT patientid, f.prediction AS old_prediction, s.prediction
FROM second_pass s LEFT JOIN first_pass f USING (patientid)"""

PREDICTION_HISTORY = f"""{WITH_MODELS}, snapshots AS ({quarterly_features("2023-01-01")}
), in_use AS (
    SELECT snapshot_date, model_name, max(version_no) AS version_no
    FROM (SELECT DISTINCT snapshot_date FROM snapshots) JOIN ranked ON created_at < snapshot_date
    GROUP BY 1, 2
) {predicted("scored", "SELECT * FROM snapshots JOIN in_use USING (snapshot_date)")}
SELECT snapshot_date AS score_date, patientid, version_no, prediction FROM scored"""

COSTLIEST_PATIENTS = f"""{_WITH_SCORED_PATIENTS}
SELECT county,
    (row_number() OVER (PARTITION BY county ORDER BY prediction DESC, patientid))::INT AS place,
    patientid, prediction
FROM scored WHERE deathdate IS NULL QUALIFY place <= 20"""

COST_BY_AREA = f"""{_WITH_SCORED_PATIENTS}, levels AS (
    SELECT unnest(['zip', 'county', 'total']) AS area_level,
        unnest([county, county, 'all']) AS county, unnest([zip, 'all', 'all']) AS zip,
        prediction, if(isfinite(healthcare_coverage), healthcare_coverage, NULL) AS actual
    FROM scored
)
SELECT area_level, county, zip, count(*) AS patient_count, sum(prediction) AS predicted_total,
    count(actual) AS labelled_count, coalesce(sum(actual), 0) AS actual_total
FROM levels GROUP BY 1, 2, 3"""

SPLIT_METRICS = f"""{WITH_SCORED_EXAMPLES}, measured AS (
    SELECT split_name, count(*)::DOUBLE AS example_count, sum(label) AS sum_on_target,
        avg(label) AS mean_on_target, avg(abs(prediction - label)) AS mean_absolute_error,
        avg((prediction - label) ^ 2) AS mean_squared_error,
        sqrt(mean_squared_error) AS root_mean_squared_error,
        max(abs(prediction - label)) AS max_error,
        if(count(DISTINCT label) > 1, 1 - mean_squared_error / var_pop(label), NULL) AS r2_score,
        avg(abs(prediction - label) / greatest(abs(label), pow(2, -52)))
            AS mean_absolute_percentage_error
    FROM scored GROUP BY 1
)
SELECT split_name || '_' || measure AS metric, metric_value
FROM measured UNPIVOT INCLUDE NULLS (metric_value FOR measure IN (COLUMNS(* EXCLUDE split_name)))"""

_EVERY_VERSION = "SELECT e.*, model_name, version_no FROM examples e, ready"

VERSION_ERRORS = f"""{WITH_MODELS} {predicted("scored", _EVERY_VERSION, "healthcare_expenses")}
SELECT model_name, version_no, count(*) AS example_count,
    sqrt(avg((prediction - healthcare_coverage) ^ 2)) AS rmse,
    avg(abs(prediction - healthcare_coverage)) AS mae,
    avg(prediction - healthcare_coverage) AS mean_error
FROM scored GROUP BY 1, 2"""

_WITHOUT_EACH_SOURCE = """SELECT * EXCLUDE (prediction) REPLACE (
        if(table_name = 'claims', 0, claimcount) AS claimcount,
        if(table_name = 'immunizations', 0, immunizationcount) AS immunizationcount,
        if(table_name = 'encounters', 0, encountercount) AS encountercount,
        if(table_name = 'medications', 0, medicationcount) AS medicationcount,
        if(table_name = 'patient_procedures', 0, procedurecount) AS procedurecount
    ), prediction AS usual FROM scored, sources"""

OUTAGE_ERRORS = f"""{WITH_SCORED_EXAMPLES} {predicted("emptied", _WITHOUT_EACH_SOURCE)}
SELECT table_name, count(*) AS example_count, sqrt(avg((usual - label) ^ 2)) AS usual_rmse,
    sqrt(avg((prediction - label) ^ 2)) AS outage_rmse, avg(prediction - usual) AS mean_shift
FROM emptied GROUP BY 1"""

CHALLENGE_OUTCOME = f"""{WITH_MODELS}
{predicted("scored", "SELECT * FROM features, ranked WHERE age <= 2")}
SELECT o.version_no AS champion_version, n.version_no AS challenger_version,
    count(*) AS example_count,
    sqrt(avg((o.prediction - healthcare_coverage) ^ 2)) AS champion_rmse,
    sqrt(avg((n.prediction - healthcare_coverage) ^ 2)) AS challenger_rmse,
    count(*) FILTER (
        abs(n.prediction - healthcare_coverage) < abs(o.prediction - healthcare_coverage)
    ) AS challenger_wins,
    avg(abs(n.prediction - o.prediction)) AS mean_shift, challenger_rmse < champion_rmse AS promote
FROM examples JOIN scored n USING (patientid) JOIN scored o USING (patientid)
WHERE split_name = 'test' AND n.age = 1 AND o.age = 2 GROUP BY 1, 2"""

GROUP_ERRORS = f"""{WITH_SCORED_EXAMPLES}, grouped AS (
    SELECT label, prediction,
        unnest(['gender', 'race', 'ethnicity', 'marital', 'birth_decade']) AS attribute,
        unnest([gender, race, ethnicity, marital, (year(birthdate) // 10 * 10)::TEXT]) AS written
    FROM scored
)
SELECT attribute, coalesce(nullif(lower(trim(written, ' ')), ''), 'unknown') AS group_value,
    count(*) AS example_count, avg(label) AS mean_label, avg(prediction) AS mean_prediction,
    sqrt(avg((prediction - label) ^ 2)) AS rmse
FROM grouped GROUP BY 1, 2"""

DECILE_CALIBRATION = f"""{WITH_SCORED_EXAMPLES}, placed AS (
    SELECT *, row_number() OVER (ORDER BY prediction, patientid, label) - 1 AS i,
        count(*) OVER () AS n
    FROM scored
)
SELECT (10 * i // n + 1)::INT AS decile, count(*) AS example_count,
    min(prediction) AS min_prediction, max(prediction) AS max_prediction,
    avg(prediction) AS mean_prediction, avg(label) AS mean_label,
    sum(label) / nullif((SELECT sum(label) FROM scored), 0) AS label_share
FROM placed GROUP BY 1"""

_WITH_TWO_VERSIONS = WITH_MODELS + predicted(
    "scored", "FROM features, ranked WHERE age <= 2"
)

ROLLED_BACK_PREDICTIONS = f"""{_WITH_TWO_VERSIONS}
SELECT *, 'models:/patient-cost-model/' || version_no AS model_uri FROM (
    SELECT patientid, max(version_no) AS from_version,
        arg_max(prediction, version_no) AS old_prediction, min(version_no) AS version_no,
        arg_min(prediction, version_no) AS prediction
    FROM scored GROUP BY 1
)"""

_WITH_SCORED_IDS = WITH_MODELS + predicted("scored", "FROM features, newest")

CALIBRATED_INTERVALS = f"""{_WITH_SCORED_IDS}, residuals AS (
    SELECT list_sort(list(healthcare_coverage - prediction)) AS sorted,
        nullif((count(*) + 1) // 20, 0) AS k
    FROM examples JOIN scored USING (patientid) WHERE split_name = 'val'
)
SELECT patientid, {SPLIT_NAME} AS split_name, prediction,
    prediction + sorted[k] AS lower_bound, prediction + sorted[-k] AS upper_bound
FROM scored, residuals"""
