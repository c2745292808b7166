"""DuckDB reference SQL for the ingestion queries, used by tests to compute expected results."""

from costloom.features.sql import CURRENT_PATIENTS
from costloom.schema import CSV_SCHEMAS

_DECLARED_COLUMNS = ", ".join(
    f"('{table}', {position}, '{field.name}', '{field.dataType.simpleString()}')"
    for table, schema in CSV_SCHEMAS.items()
    for position, field in enumerate(schema)
)

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'

# `cells` has one row per value in a well-formed line; `judged` has one row per line after a header.
WITH_LINES = rf"""
WITH declared(table_name, place, name, kind) AS (VALUES {_DECLARED_COLUMNS}), cut AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '({_FIELD_PATTERN})+') THEN list_transform(
        regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1),
        lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
    ) END AS fields
    FROM csv_lines WHERE table_name IN (SELECT table_name FROM declared)
), headers AS (
    SELECT delivery_id, table_name, line_no AS header_no,
        coalesce(list_transform(fields, lambda f: lower(f)), []) AS names
    FROM cut QUALIFY line_no = min(line_no) OVER (PARTITION BY delivery_id, table_name)
), body AS (
    SELECT *, CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN len(fields) = len(names) THEN 'record' ELSE 'malformed' END AS shape
    FROM cut JOIN headers USING (delivery_id, table_name) WHERE line_no > header_no
), cells AS (
    SELECT delivery_id, table_name, line_no, name, fields[list_position(names, name)] AS v, [
        if(regexp_full_match(v, '[+-]?\d+') AND try_cast(v AS INT) IS NOT NULL, 'int', ''),
        if(regexp_full_match(v, '[+-]?\d+') AND try_cast(v AS BIGINT) IS NOT NULL, 'bigint', ''),
        if(regexp_full_match(v, '[+-]?\d+(\.\d+)?'), 'double', ''),
        if(strftime(try_strptime(v, '%Y-%m-%d'), '%Y-%m-%d') = v AND v > '0001', 'date', ''),
        if(strftime(try_strptime(v, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = v
            AND v > '0001', 'timestamp', ''),
        if(v IN ('true', 'false'), 'boolean', ''),
        'string'
    ] AS fits
    FROM (SELECT *, unnest(list_distinct(names)) AS name FROM body WHERE shape = 'record')
), records AS (
    SELECT delivery_id, table_name, line_no, map(list(name), list(v)) AS value_of,
        arg_min(name, place) FILTER (v IS NOT NULL AND NOT list_contains(fits, kind)) AS bad_column
    FROM cells LEFT JOIN declared USING (table_name, name) GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN shape <> 'record' THEN shape
        WHEN bad_column IS NULL THEN 'accepted' ELSE 'bad_value' END AS verdict
    FROM body LEFT JOIN records USING (delivery_id, table_name, line_no)
)"""

INFERRED_COLUMNS = f"""{WITH_LINES}, named AS (
    SELECT DISTINCT table_name, unnest(list_distinct(names)) AS name FROM headers
), sizes AS (
    SELECT table_name, count(*) AS size FROM body WHERE shape = 'record' GROUP BY 1
), inferred AS (
    SELECT table_name, name, count(*) AS filled, CASE
            WHEN bool_and('int' IN fits) THEN 'int'
            WHEN bool_and('bigint' IN fits) THEN 'bigint'
            WHEN bool_and('double' IN fits) THEN 'double'
            WHEN bool_and('date' IN fits) THEN 'date'
            WHEN bool_and('timestamp' IN fits) THEN 'timestamp'
            WHEN bool_and('boolean' IN fits) THEN 'boolean'
        END AS kind, CASE
            WHEN kind IN ('int', 'bigint') THEN count(DISTINCT try_cast(v AS BIGINT))
            WHEN kind = 'double' THEN count(DISTINCT try_cast(v AS DOUBLE))
            ELSE count(DISTINCT v)
        END AS different
    FROM cells WHERE v IS NOT NULL GROUP BY 1, 2
)
SELECT table_name, name AS column_name, coalesce(kind, 'string') AS column_type,
    coalesce(size, 0) AS row_count, row_count - coalesce(filled, 0) AS null_count,
    coalesce(different, 0) AS distinct_count
FROM named LEFT JOIN sizes USING (table_name) LEFT JOIN inferred USING (table_name, name)"""

ACCEPTED_CLAIMS = f"""{WITH_LINES}
SELECT delivery_id, line_no, value_of['claim_id']::BIGINT AS claim_id,
    value_of['patientid'] AS patientid, value_of['encounter_id']::BIGINT AS encounter_id,
    value_of['start_at']::TIMESTAMPTZ AS start_at, value_of['code'] AS code,
    value_of['amount']::DOUBLE AS amount, value_of['claim_status'] AS claim_status,
    value_of['note'] AS note
FROM judged WHERE table_name = 'claims' AND verdict = 'accepted'"""

REJECTED_LINES = f"""{WITH_LINES}
SELECT delivery_id, table_name, line_no, verdict AS reason, bad_column, line_text
FROM judged WHERE verdict IN ('malformed', 'bad_value')"""

HEADER_DRIFT = f"""{WITH_LINES}, wanted AS (
    SELECT table_name, list(name ORDER BY place) AS expected FROM declared GROUP BY 1
), files AS (
    SELECT *, list_filter(names, lambda n, i: list_position(names, n) = i AND n IS NOT NULL) AS seen
    FROM headers JOIN wanted USING (table_name)
)
SELECT delivery_id, table_name,
    array_to_string(list_sort(list_filter(expected, lambda n: n NOT IN seen)), ',')
        AS missing_columns,
    array_to_string(list_sort(list_filter(seen, lambda n: n NOT IN expected)), ',')
        AS extra_columns,
    list_filter(seen, lambda n: n IN expected) <> list_filter(expected, lambda n: n IN seen)
        AS reordered,
    (SELECT count(*) FROM body b WHERE b.delivery_id = f.delivery_id
        AND b.table_name = f.table_name) AS line_count
FROM files f"""

LOAD_LEDGER = f"""{WITH_LINES}
SELECT delivery_id, table_name,
    if(delivery_id = (SELECT min(delivery_id) FROM headers), 1, 2) AS load_no,
    count(*) FILTER (verdict = 'accepted') AS accepted_rows,
    count(*) FILTER (verdict IN ('malformed', 'bad_value')) AS rejected_rows,
    count(*) FILTER (verdict = 'blank') AS blank_lines
FROM headers LEFT JOIN judged USING (delivery_id, table_name) GROUP BY 1, 2"""

MERGED_PATIENTS = f"""{WITH_LINES}, stored AS ({CURRENT_PATIENTS}), changes AS (
    SELECT value_of['id'] AS id, value_of['birthdate']::DATE AS birthdate,
        value_of['deathdate']::DATE AS deathdate, value_of['marital'] AS marital,
        value_of['race'] AS race, value_of['ethnicity'] AS ethnicity, value_of['gender'] AS gender,
        value_of['zip'] AS zip, value_of['county'] AS county,
        value_of['healthcare_expenses']::DOUBLE AS healthcare_expenses,
        value_of['healthcare_coverage']::DOUBLE AS healthcare_coverage
    FROM judged WHERE table_name = 'patients' AND verdict = 'accepted' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_id DESC, line_no DESC) = 1
)
SELECT *, if(id IN (SELECT id FROM stored), 'updated', 'inserted') AS merge_action FROM changes
UNION ALL SELECT * EXCLUDE (loaded_at), 'kept' FROM stored ANTI JOIN changes USING (id)"""

LATEST_CLAIMS = """
SELECT * FROM claims WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY loaded_at DESC, patientid DESC, encounter_id DESC, start_at DESC, code DESC,
        amount DESC, claim_status DESC, note DESC
) = 1"""
