"""DuckDB reference queries that compute expected test results for the non-training flows."""

from costloom.features.sql import COUNT_COLUMNS, COUNT_AGGREGATES
from costloom.ingest.sql import WITH_LINES
from costloom.scoring.sql import WITH_MODELS, predicted

DELIVERED_FEATURES = f"""{WITH_LINES}, keys AS (
    SELECT table_name, v AS patientid FROM cells
    WHERE v IS NOT NULL AND name = CASE table_name
        WHEN 'patients' THEN 'id' WHEN 'claims' THEN 'patientid' ELSE 'patient' END
)
SELECT patientid, {COUNT_AGGREGATES}
FROM (SELECT DISTINCT patientid FROM keys WHERE table_name = 'patients')
LEFT JOIN keys e USING (patientid) GROUP BY 1"""

_WITH_APPENDED = f"""{WITH_MODELS}, appended AS ({WITH_LINES}
    SELECT table_name, value_of[CASE table_name
        WHEN 'patients' THEN 'id' WHEN 'claims' THEN 'patientid' ELSE 'patient' END] AS patientid
    FROM judged WHERE verdict = 'accepted'
), rebuilt AS (
    SELECT patientid, {COUNT_AGGREGATES}
    FROM (
        SELECT patientid FROM ids UNION SELECT patientid FROM appended WHERE table_name = 'patients'
    ) LEFT JOIN (
        SELECT table_name, patientid FROM event_log UNION ALL FROM appended
    ) e USING (patientid)
    WHERE patientid IS NOT NULL GROUP BY 1
)""" + predicted("scored", "FROM rebuilt, newest")

PREDICTIONS_AFTER_DELIVERIES = f"""{_WITH_APPENDED}
SELECT patientid, {COUNT_COLUMNS}, prediction, CASE
    WHEN patientid NOT IN (SELECT patientid FROM ids) THEN 'inserted'
    WHEN unchanged THEN 'kept' ELSE 'updated' END AS merge_action
FROM scored LEFT JOIN (SELECT *, true AS unchanged FROM features) USING (patientid, {COUNT_COLUMNS})"""
