"""DuckDB reference queries that provide the expected results for the feature query tests.

The queries assume that each table is registered as a view of the same name and that the
connection's time zone is UTC.
"""

COUNT_COLUMNS = (
    "claimcount, immunizationcount, encountercount, medicationcount, procedurecount"
)

# Aggregates over `event_log e`.
COUNT_AGGREGATES = """
    count(*) FILTER (e.table_name = 'claims') AS claimcount,
    count(*) FILTER (e.table_name = 'immunizations') AS immunizationcount,
    count(*) FILTER (e.table_name = 'encounters') AS encountercount,
    count(*) FILTER (e.table_name = 'medications') AS medicationcount,
    count(*) FILTER (e.table_name = 'patient_procedures') AS procedurecount"""

SPLIT_NAME = """CASE
    WHEN ('0x' || md5(patientid || ':42')[:8])::BIGINT < 1717986918 THEN 'train'
    WHEN ('0x' || md5(patientid || ':42')[:8])::BIGINT < 3006477107 THEN 'val'
    ELSE 'test' END"""

WITH_EVENTS = """
WITH RECURSIVE event_log AS (
    SELECT 'claims' AS table_name, patientid, start_at, loaded_at FROM claims
    UNION ALL SELECT 'immunizations', patient, start_at, loaded_at FROM immunizations
    UNION ALL SELECT 'encounters', patient, start_at, loaded_at FROM encounters
    UNION ALL SELECT 'medications', patient, start_at, loaded_at FROM medications
    UNION ALL SELECT 'patient_procedures', patient, start_at, loaded_at FROM patient_procedures
), sources AS (
    SELECT unnest(['claims', 'immunizations', 'encounters', 'medications', 'patient_procedures'])
        AS table_name
)"""

CURRENT_PATIENTS = """
    SELECT * FROM patients WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY loaded_at DESC, birthdate DESC, deathdate DESC, marital DESC, race DESC,
            ethnicity DESC, gender DESC, zip DESC, county DESC, healthcare_expenses DESC,
            healthcare_coverage DESC
    ) = 1"""

WITH_PREPARED = f"""{WITH_EVENTS}, ids AS (
    SELECT id AS patientid, min(loaded_at) AS known_at FROM patients WHERE id IS NOT NULL GROUP BY 1
), features AS (
    SELECT patientid, {COUNT_AGGREGATES} FROM ids LEFT JOIN event_log e USING (patientid) GROUP BY 1
), prepared AS (
    SELECT id AS patientid, birthdate, deathdate, marital, race, ethnicity, gender, zip, county,
        healthcare_expenses, healthcare_coverage, loaded_at,
        coalesce(claimcount, 0) AS claimcount,
        coalesce(immunizationcount, 0) AS immunizationcount,
        coalesce(encountercount, 0) AS encountercount,
        coalesce(medicationcount, 0) AS medicationcount,
        coalesce(procedurecount, 0) AS procedurecount
    FROM patients LEFT JOIN features ON id = patientid
), examples AS (
    SELECT *, {SPLIT_NAME} AS split_name
    FROM prepared WHERE patientid IS NOT NULL AND isfinite(healthcare_coverage)
)"""


def features_before(cutoff_date: str) -> str:
    """Return SQL that builds the feature table from the rows loaded before ``cutoff_date``."""
    return f"""
    SELECT i.patientid, {COUNT_AGGREGATES}
    FROM ids i LEFT JOIN event_log e ON e.patientid = i.patientid AND e.loaded_at < DATE '{cutoff_date}'
    WHERE known_at < DATE '{cutoff_date}' GROUP BY 1"""


def quarterly_features(start_date: str) -> str:
    """Return SQL for quarterly feature snapshots from ``start_date`` through 2025-01-01."""
    return f"""
    SELECT quarter::DATE AS snapshot_date, i.patientid, {COUNT_AGGREGATES}
    FROM generate_series(DATE '{start_date}', DATE '2025-01-01', INTERVAL 3 MONTH) q(quarter)
    JOIN ids i ON known_at < quarter
    LEFT JOIN event_log e ON e.patientid = i.patientid AND e.loaded_at < quarter
    GROUP BY 1, 2"""


PREPARED_PATIENTS = (
    f"{WITH_PREPARED} SELECT * EXCLUDE (county, loaded_at) FROM prepared"
)

PATIENT_FEATURES = f"{WITH_PREPARED} SELECT * FROM features"

OFFENDING_KEYS = """
SELECT if(id IS NULL, 'null_key', 'repeated_key') AS problem, id AS patientid,
    count(*) AS row_count, count(DISTINCT p) AS distinct_rows
FROM (SELECT * EXCLUDE (loaded_at) FROM patients) p
GROUP BY id HAVING id IS NULL OR count(*) > 1"""

LABELS_WITH_OUTDATED_FEATURES = f"""{WITH_PREPARED}
SELECT id AS patientid, healthcare_coverage, {COUNT_COLUMNS}
FROM patients LEFT JOIN ({features_before("2024-01-01")}) f ON f.patientid = id"""

FEATURE_LAG = f"""{WITH_PREPARED}, outdated AS ({features_before("2024-01-01")})
SELECT feature, count(*) AS patient_count, count(*) - count(published) AS absent_patients,
    count(*) FILTER (published <> today) AS stale_patients,
    sum(today - coalesce(published, 0))::BIGINT AS unseen_rows
FROM (UNPIVOT features ON {COUNT_COLUMNS} INTO NAME feature VALUE today)
LEFT JOIN (UNPIVOT outdated ON {COUNT_COLUMNS} INTO NAME feature VALUE published)
    USING (patientid, feature)
GROUP BY 1"""

MERGED_FEATURES = f"""{WITH_PREPARED}
SELECT f.*, CASE WHEN b.patientid IS NULL THEN 'inserted' WHEN f = b THEN 'kept' ELSE 'updated' END
    AS merge_action
FROM features f LEFT JOIN ({features_before("2024-07-01")}) b ON f.patientid = b.patientid"""

QUARTERLY_SNAPSHOTS = f"{WITH_PREPARED} {quarterly_features('2020-01-01')}"

COUNTS_AT_ENCOUNTERS = f"""{WITH_EVENTS}, visits AS (
    SELECT DISTINCT encounter_id, patient AS patientid, start_at FROM encounters
    WHERE encounter_id IS NOT NULL AND patient IS NOT NULL AND start_at IS NOT NULL
), loads AS (
    SELECT patientid, loaded_at, {COUNT_AGGREGATES} FROM event_log e GROUP BY 1, 2
)
SELECT v.*, coalesce(sum(COLUMNS('count$')), 0)::BIGINT
FROM visits v LEFT JOIN loads l ON l.patientid = v.patientid AND l.loaded_at < v.start_at
GROUP BY 1, 2, 3"""

RECENT_COUNTS = f"""{WITH_PREPARED}
SELECT i.patientid, s.table_name,
    count(*) FILTER (start_at >= DATE '2025-01-01' - 30) AS count_30d,
    count(*) FILTER (start_at >= DATE '2025-01-01' - 90) AS count_90d,
    count(*) FILTER (start_at >= DATE '2025-01-01' - 365) AS count_365d,
    (DATE '2025-01-01' - max(start_at)::DATE)::INT AS days_since_last
FROM (ids i JOIN sources s ON true)
LEFT JOIN event_log e
    ON e.patientid = i.patientid AND e.table_name = s.table_name AND start_at < DATE '2025-01-01'
GROUP BY 1, 2"""

ROWS_BY_KEY = f"""{WITH_EVENTS}
SELECT table_name, patientid, count(*) AS row_count, min(start_at) AS first_at,
    max(start_at) AS last_at
FROM event_log GROUP BY 1, 2"""

KEY_AUDIT = f"""{WITH_PREPARED}, classed AS (
    SELECT *, CASE
        WHEN patientid IS NULL THEN 'null'
        WHEN patientid IN (SELECT patientid FROM ids) THEN 'matched'
        WHEN lower(trim(patientid, ' ')) IN (SELECT lower(trim(patientid, ' ')) FROM ids)
            THEN 'near'
        ELSE 'orphan' END AS class
    FROM event_log
)
SELECT table_name, count(class) AS row_count,
    count(*) FILTER (class = 'null') AS null_key_rows,
    count(*) FILTER (class = 'matched') AS matched_rows,
    count(*) FILTER (class = 'near') AS near_miss_rows,
    count(*) FILTER (class = 'orphan') AS orphan_rows,
    (SELECT count(*) FROM ids) - count(DISTINCT patientid) FILTER (class = 'matched')
        AS patients_without_rows
FROM sources LEFT JOIN classed USING (table_name) GROUP BY 1"""

RESENT_ROWS = """
WITH tallies(table_name, patientid, row_count, event_count) AS (
    SELECT 'claims', patientid, count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (loaded_at) FROM claims) t GROUP BY 2
    UNION ALL SELECT 'immunizations', patient, count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (loaded_at) FROM immunizations) t GROUP BY 2
    UNION ALL SELECT 'encounters', patient, count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (loaded_at) FROM encounters) t GROUP BY 2
    UNION ALL SELECT 'medications', patient, count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (loaded_at) FROM medications) t GROUP BY 2
    UNION ALL SELECT 'patient_procedures', patient, count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (loaded_at) FROM patient_procedures) t GROUP BY 2
)
SELECT *, row_count - event_count AS surplus_rows FROM tallies
WHERE row_count > event_count AND patientid IN (SELECT id FROM patients)"""

LATE_ROWS = f"""{WITH_EVENTS}, dated AS (
    SELECT *, date_trunc('month', start_at)::DATE AS event_month,
        loaded_at >= event_month + INTERVAL 1 MONTH AS late,
        (loaded_at::DATE - start_at::DATE)::INT AS lag_days
    FROM event_log WHERE start_at IS NOT NULL
)
SELECT table_name, event_month, count(*) AS row_count, count(*) FILTER (late) AS late_rows,
    count(DISTINCT patientid) FILTER (late) AS late_patients,
    list(lag_days ORDER BY lag_days)[(95 * count(*) + 99) // 100] AS p95_lag_days,
    max(lag_days) AS max_lag_days
FROM dated GROUP BY 1, 2"""

PREPARED_PROFILE = f"""{WITH_PREPARED}, stacked AS (
    SELECT * FROM (
        SELECT COLUMNS('count$|^healthcare')::DOUBLE, healthcare_coverage AS label FROM prepared
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE label)))
)
SELECT column_name, count(*) AS row_count,
    count(*) - count(*) FILTER (isfinite(x)) AS missing_count,
    count(*) FILTER (x = 0) AS zero_count,
    min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value,
    avg(x) FILTER (isfinite(x)) AS mean_value, stddev_pop(x) FILTER (isfinite(x)) AS stddev_value,
    nullif(corr(x, label) FILTER (isfinite(x) AND isfinite(label)), 'nan') AS label_correlation
FROM stacked GROUP BY 1"""

YEARLY_DRIFT = f"""{WITH_PREPARED}, yearly AS (
    SELECT s.table_name, event_year::INT AS event_year, i.patientid, count(e.patientid) AS n
    FROM (ids i JOIN sources s ON true JOIN range(2019, 2025) y(event_year) ON true)
    LEFT JOIN event_log e
        ON e.patientid = i.patientid AND e.table_name = s.table_name AND year(start_at) = event_year
    GROUP BY 1, 2, 3
), shares AS (
    SELECT table_name, event_year, low, avg(n) AS mean_count,
        (count(*) FILTER (n BETWEEN low AND high) + 1) / (count(*) + 7) AS share
    FROM yearly, (VALUES (0, 0), (1, 1), (2, 2), (3, 4), (5, 8), (9, 16), (17, 1e18)) b(low, high)
    GROUP BY 1, 2, 3
)
SELECT p.table_name, p.event_year, any_value(p.mean_count) AS mean_count,
    sum((p.share - q.share) * ln(p.share / q.share)) AS psi, psi > 0.1 AS drifted
FROM shares p
JOIN shares q ON p.table_name = q.table_name AND p.low = q.low AND p.event_year = q.event_year + 1
GROUP BY 1, 2"""

PATIENT_SPLITS = f"""
SELECT patientid, {SPLIT_NAME} AS split_name
FROM (SELECT DISTINCT id AS patientid FROM patients WHERE id IS NOT NULL)"""

SPLIT_DESCRIPTIONS = f"""{WITH_PREPARED}, stacked AS (
    UNPIVOT (SELECT split_name, patientid, COLUMNS('count$|coverage$')::DOUBLE FROM examples)
    ON COLUMNS('count$|coverage$') INTO NAME column_name VALUE x
)
SELECT split_name, column_name, count(*) AS example_count,
    count(DISTINCT patientid) AS patient_count, avg(x) AS mean_value, median(x) AS median_value
FROM stacked GROUP BY 1, 2"""

VISITS_WITH_FEATURES = f"""{WITH_PREPARED}, yearly AS (
    SELECT patientid, year(start_at) AS claim_year, count(*) AS year_claims,
        coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS year_amount
    FROM claims GROUP BY 1, 2
)
SELECT encounter_id, patient, start_at, amount, medicationcount, procedurecount, year_claims,
    year_amount
FROM encounters LEFT JOIN features f ON f.patientid = patient
LEFT JOIN yearly y ON y.patientid = patient AND claim_year = year(start_at) - 1"""
