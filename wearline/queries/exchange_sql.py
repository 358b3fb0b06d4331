"""DuckDB reference queries for ``exchange``."""

from wearline.queries.inputs_sql import (
    INFORMATIVE_MEASURES,
    MEASURES,
    RAW_FILE_CTES,
    TELEMETRY_CTES,
    UPLOAD_CTES,
    WHITE_SPACE,
    format_each,
    finite_or_null,
    try_cast_integer,
    is_decimal,
    nan_to_null,
)

PARSED_READING_LINES = f"""
WITH {RAW_FILE_CTES}
SELECT delivery_id, file_name, line_no, unit_number, time_in_cycles, {format_each('{0}', MEASURES)}, subset, dataset AS split,
       CASE WHEN len(fields) > 26 THEN 'too_many_fields' WHEN NOT accepted THEN 'unreadable_unit_or_cycle' END
           AS rejected_because
FROM reading_lines WHERE len(fields) > 0"""

KEYED_TRUTH_LINES = f"WITH {RAW_FILE_CTES} SELECT delivery_id, subset, unit_number, line_no, rul FROM truth_lines"

STORED_FLEET_DOCUMENTS = f"""
WITH {RAW_FILE_CTES}
(SELECT delivery_id, dataset, subset, line_no, unit_number, time_in_cycles, {format_each('{0}', MEASURES)}
 FROM reading_lines WHERE accepted
 QUALIFY line_no = min(line_no) OVER (PARTITION BY delivery_id, file_name, unit_number, time_in_cycles))
UNION ALL BY NAME
(SELECT delivery_id, dataset, subset, line_no, unit_number, rul FROM truth_lines)"""

LABELLED_RAW_TEST_LINES = f"""
WITH {RAW_FILE_CTES}
SELECT delivery_id, subset, reading.line_no, unit_number, time_in_cycles, known.rul AS truth,
       known.rul + max(time_in_cycles) OVER (PARTITION BY delivery_id, subset, unit_number) - time_in_cycles AS rul
FROM reading_lines reading LEFT JOIN truth_lines known USING (delivery_id, subset, unit_number)
WHERE reading.dataset = 'test' AND accepted"""

DOCUMENTS = f"""
objects AS (
    SELECT doc_id, inserted_at,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM fleet_documents),
members AS (
    SELECT doc_id, key, type, type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
           CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS text,
           CASE WHEN is_number THEN {finite_or_null("try_cast(value::VARCHAR AS DOUBLE)")} END AS number,
           CASE WHEN number = floor(number) THEN try_cast(value::VARCHAR AS BIGINT) END AS whole
    FROM objects, json_each(doc) QUALIFY id = max(id) OVER (PARTITION BY doc_id, key)),
routed AS (
    SELECT objects.*, CASE WHEN doc IS NULL THEN 'rejected'
                           WHEN lower(trim(text, {WHITE_SPACE})) IN ('train', 'test')
                               THEN lower(trim(text, {WHITE_SPACE}))
                           ELSE 'truth' END AS route
    FROM objects LEFT JOIN (SELECT * FROM members WHERE key = 'split') USING (doc_id))"""

_TEXT, _NUMBER, _WHOLE = (
    f"max({kind}) FILTER (key = '{{0}}')" for kind in ("text", "number", "whole")
)

TYPED_DOCUMENTS = f"""
WITH {DOCUMENTS},
readings AS (
    SELECT doc_id, route, {_TEXT.format('subset')} AS subset,
           {format_each(_WHOLE + ' AS {0}', ['unit_number', 'time_in_cycles'])},
           {format_each(_NUMBER + ' AS {0}', MEASURES)}
    FROM routed JOIN members USING (doc_id) WHERE route IN ('train', 'test') GROUP BY ALL),
truths AS (
    SELECT doc_id, route, coalesce({format_each(_TEXT, ['subset', 'subset_id', 'unit_id', 'id'])}) AS subset,
           {_WHOLE.format('unit_number')} AS unit_number,
           coalesce({format_each(_WHOLE, ['RUL', 'rul', 'remaining_useful_life', 'value', '0'])}) AS rul
    FROM routed JOIN members USING (doc_id) WHERE route = 'truth' GROUP BY ALL),
accepted AS (FROM readings UNION ALL BY NAME FROM truths WHERE subset IS NOT NULL AND rul IS NOT NULL)
SELECT doc_id, coalesce(route, 'rejected') AS route, accepted.* EXCLUDE (doc_id, route)
FROM objects LEFT JOIN accepted USING (doc_id)"""

DOCUMENT_FIELD_COUNTS = f"""
WITH {DOCUMENTS}
SELECT route, key AS field_name, n_documents, count(*) AS n_present, count(*) FILTER (type != 'NULL') AS n_filled,
       count(*) FILTER (is_number) AS n_numbers, count(text) AS n_strings, n_filled > 0 AS kept
FROM (SELECT *, count(*) OVER (PARTITION BY route) AS n_documents FROM routed) JOIN members USING (doc_id)
GROUP BY route, key, n_documents"""

DOCUMENTS_PER_ROUTE_AND_DAY = f"""
WITH {DOCUMENTS}
SELECT route, inserted_at::DATE AS load_day, count(*) AS n_documents, min(doc_id) AS first_doc_id,
       max(doc_id) AS last_doc_id
FROM routed GROUP BY ALL"""

UPLOADED_READINGS = f"WITH {UPLOAD_CTES} SELECT * EXCLUDE (is_complete) FROM uploaded"

UPLOADED_COLUMN_TYPES = f"""
WITH {UPLOAD_CTES},
header_fields AS (SELECT upload_id, unnest(range(1, len(header) + 1))::INT AS column_no, unnest(header) AS column_name
    FROM headers),
cells AS (
    SELECT header_fields.*, row_no, nullif(nullif(trim(fields[column_no], ' '), ''), 'NaN') AS cell
    FROM header_fields LEFT JOIN data_lines USING (upload_id))
SELECT upload_id, column_no, column_name,
       CASE WHEN count(row_no) = 0 THEN 'string'
            WHEN count({try_cast_integer('cell')}) = count(*) THEN 'int'
            WHEN bool_and(cell IS NULL OR {is_decimal('cell')}) THEN 'float'
            WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) = count(*) THEN 'bool'
            ELSE 'string' END AS dtype,
       CASE WHEN dtype IN ('int', 'float') THEN 'numeric' ELSE 'categorical' END AS role
FROM cells GROUP BY upload_id, column_no, column_name"""

MONTHLY_LOAD_COUNTS = f"""
WITH listed AS MATERIALIZED (SELECT *, [{format_each(nan_to_null('{0}'), MEASURES)}] AS measures FROM telemetry),
offered AS (
    SELECT date_trunc('month', loaded_at)::DATE AS load_month,
           row_number() OVER same_key = 1 AS inserted, measures IS DISTINCT
           FROM first(measures) OVER same_key AS conflicts
    FROM listed
    WINDOW same_key AS (PARTITION BY split, subset, unit_number, time_in_cycles
                        ORDER BY date_trunc('month', loaded_at), record_id))
SELECT load_month, count(*) AS n_offered, count(*) FILTER (inserted) AS n_inserted,
       count(*) FILTER (NOT inserted) AS n_skipped, count(*) FILTER (conflicts) AS n_conflicting,
       (sum(n_inserted) OVER (ORDER BY load_month))::BIGINT AS n_stored
FROM offered GROUP BY load_month"""

REDUCED_READINGS = f"""
WITH {TELEMETRY_CTES}
SELECT record_id, dataset, unit_number, time_in_cycles, subset, split,
       {format_each(finite_or_null('{0}') + ' AS {0}', INFORMATIVE_MEASURES)}
FROM as_stored WHERE dataset != 'other'"""
