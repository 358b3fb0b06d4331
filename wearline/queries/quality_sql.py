"""DuckDB SQL equivalents of the ``quality`` queries."""

from wearline.queries.exchange_sql import DOCUMENTS
from wearline.queries.inputs_sql import (
    KNOWN_SUBSETS,
    MEASURES,
    RAW_FILE_CTES,
    READING_COLUMNS,
    TELEMETRY_CTES,
    UNIT_KEY,
    UPLOAD_CTES,
    WHITE_SPACE,
    format_each,
    try_cast_integer,
    is_decimal,
    nan_to_null,
)


def missing_severity_sql(name: str) -> str:
    error_threshold = f"CASE WHEN {name} LIKE 'sensor%' THEN 0.05 WHEN {name} LIKE 'ops%' THEN 0.001 ELSE 0 END"
    return f"CASE WHEN missing_share > {error_threshold} THEN 'error' WHEN missing_share > 0.02 THEN 'warning' ELSE 'ok' END"


def _validation_status_sql(window_spec: str) -> str:
    return f"""CASE WHEN bool_or(severity = 'error') OVER ({window_spec}) THEN 'FAIL'
                    WHEN bool_or(severity = 'warning') OVER ({window_spec}) THEN 'WARN' ELSE 'PASS' END AS status"""


UPLOAD_SCHEMA_VIOLATIONS = f"""
WITH {UPLOAD_CTES},
cells AS (
    SELECT upload_id, name, nullif(nullif(trim(fields[list_position(header, name)], ' '), ''), 'NaN') AS cell
    FROM (SELECT *, unnest({READING_COLUMNS[:-2]}) AS name FROM data_lines)),
mistyped AS (
    SELECT upload_id, list(DISTINCT name) AS names FROM cells
    WHERE cell IS NOT NULL
      AND CASE WHEN name IN {READING_COLUMNS[:2]} THEN {try_cast_integer('cell')} IS NULL ELSE NOT {is_decimal('cell')} END
    GROUP BY ALL),
faults AS (
    SELECT upload_id, list_filter({READING_COLUMNS}, lambda name: NOT list_contains(header, name)) AS missing_columns,
           len(list_filter(header, lambda name: NOT list_contains({READING_COLUMNS}, name)))::INT AS n_extra,
           list_transform({READING_COLUMNS}, lambda name: list_position(header, name)) AS places,
           list_filter({READING_COLUMNS}, lambda name: list_contains(names, name)) AS mistyped_columns
    FROM headers LEFT JOIN mistyped USING (upload_id))
SELECT upload_id, missing_columns, n_extra,
       missing_columns = [] AND n_extra = 0 AND places != list_sort(places) AS misordered,
       mistyped_columns, missing_columns = [] AND mistyped_columns = [] AND NOT misordered AS passed
FROM faults"""

DOMAIN_VIOLATIONS = f"""
WITH {TELEMETRY_CTES},
offences AS (
    SELECT dataset, 'subset' AS column_name, subset AS bad_value, record_id FROM as_stored
    WHERE subset IS NULL OR subset NOT IN {KNOWN_SUBSETS}
    UNION ALL
    SELECT dataset, 'split', split, record_id FROM as_stored WHERE split IS NULL OR split NOT IN ('train', 'test'))
SELECT dataset, column_name, bad_value, count(*) AS n_rows, list(record_id ORDER BY record_id)[:5] AS sample_ids
FROM offences GROUP BY ALL"""

ROWS_WITH_DUPLICATE_KEYS = f"""
WITH {TELEMETRY_CTES}
SELECT record_id, dataset, subset, unit_number, time_in_cycles,
       row_number() OVER (same_key ORDER BY record_id) AS copy_no,
       count(*) OVER same_key AS n_copies,
       count(DISTINCT row({format_each(nan_to_null('{0}'), MEASURES)})) OVER same_key AS n_versions
FROM as_stored WHERE dataset != 'other'
WINDOW same_key AS (PARTITION BY dataset, subset, unit_number, time_in_cycles)
QUALIFY n_copies > 1"""

CYCLE_STEP_VIOLATIONS = f"""
WITH {TELEMETRY_CTES},
steps AS (
    SELECT *, time_in_cycles - lag(time_in_cycles) OVER (PARTITION BY dataset, subset,
           unit_number ORDER BY time_in_cycles)
              AS step
    FROM as_stored WHERE dataset != 'other' AND subset IS NOT NULL AND unit_number IS NOT NULL
        AND time_in_cycles IS NOT NULL)
SELECT dataset, subset, unit_number, count(*) AS n_rows, count(*) FILTER (step = 0) AS n_repeats,
       count(*) FILTER (step > 1) AS n_gaps, coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS n_lost_cycles,
       min(time_in_cycles) FILTER (step != 1) AS first_bad_cycle
FROM steps GROUP BY dataset, subset, unit_number HAVING bool_or(step != 1)"""

_IS_MISSING = ", ".join(
    f"{nan_to_null(name) if name in MEASURES else name} IS NULL"
    for name in READING_COLUMNS
)

MISSING_RATES = f"""
WITH {TELEMETRY_CTES},
cells AS (SELECT dataset, unnest({READING_COLUMNS}) AS column_name, unnest([{_IS_MISSING}]) AS is_missing
    FROM as_stored),
expected AS (SELECT dataset, unnest({READING_COLUMNS}) AS column_name
    FROM (SELECT unnest(['train', 'test']) AS dataset))
SELECT dataset, column_name, count(is_missing) AS n_rows, count(*) FILTER (is_missing) AS n_missing,
       n_missing / greatest(n_rows, 1) AS missing_share, {missing_severity_sql('column_name')} AS severity
FROM expected LEFT JOIN cells USING (dataset, column_name) GROUP BY dataset, column_name"""

TRUTH_VIOLATIONS = f"""
WITH {TELEMETRY_CTES},
tested AS (SELECT subset, unit_number, count(*) AS n FROM as_stored WHERE dataset = 'test' GROUP BY ALL),
known AS (SELECT subset, unit_number, count(*) AS n, count(rul) AS n_filled, min(rul) AS lowest FROM rul_truth
    GROUP BY ALL),
problems AS (
    SELECT coalesce(tested.subset, known.subset) AS subset,
           coalesce(tested.unit_number, known.unit_number) AS unit_number,
           unnest(['missing_truth', 'orphan_truth', 'repeated_truth', 'null_rul', 'negative_rul']) AS problem,
           unnest([known.n IS NULL, tested.n IS NULL, known.n > 1, n_filled < known.n, lowest < 0]) AS applies,
           coalesce(tested.n, 0) AS n_test_rows, coalesce(known.n, 0) AS n_truth_rows
    FROM tested FULL JOIN known
        ON tested.subset IS NOT DISTINCT FROM known.subset AND tested.unit_number IS NOT DISTINCT
        FROM known.unit_number)
SELECT * EXCLUDE (applies) FROM problems WHERE applies"""

DELIVERY_LINE_COUNTS = f"""
WITH {RAW_FILE_CTES},
datasets AS (SELECT DISTINCT delivery_id, unnest(['train', 'test', 'truth']) AS dataset FROM fleet_lines),
graded AS (
    SELECT delivery_id, dataset, subset, count(*) FILTER (len(fields) > 0) AS n_lines,
           CASE WHEN max(n_lines) OVER (PARTITION BY delivery_id, dataset) = 0 THEN 'error'
                WHEN n_lines = 0 THEN 'warning' ELSE 'ok' END AS severity
    FROM (SELECT *, unnest({KNOWN_SUBSETS}) AS subset FROM datasets)
    LEFT JOIN raw_lines USING (delivery_id, dataset, subset)
    GROUP BY delivery_id, dataset, subset)
SELECT *, {_validation_status_sql('PARTITION BY delivery_id')} FROM graded"""

_READING_CHECKS = [
    "domain",
    "unique_key",
    "cycle_steps",
    "missing_error",
    "missing_warning",
    "empty",
    "absent_subset",
]
_TRUTH_CHECKS = [
    "missing_truth",
    "orphan_truth",
    "repeated_truth",
    "bad_rul",
    "empty",
    "absent_subset",
]

VIOLATIONS_PER_CHECK = f"""
WITH {TELEMETRY_CTES},
datasets AS (SELECT unnest(['train', 'test', 'truth']) AS dataset),
all_rows AS (SELECT dataset, subset, 1 AS one FROM as_stored UNION ALL SELECT 'truth', subset, 1 FROM rul_truth),
found(dataset, check_name, n) AS (
    SELECT dataset, unnest(CASE dataset WHEN 'truth' THEN {_TRUTH_CHECKS} ELSE {_READING_CHECKS} END), 0 FROM datasets
    UNION ALL SELECT dataset, 'domain', 1 FROM as_stored
    WHERE subset IS NULL OR subset NOT IN {KNOWN_SUBSETS} OR split != dataset
    UNION ALL SELECT dataset, 'unique_key', 1 FROM ({ROWS_WITH_DUPLICATE_KEYS})
    UNION ALL SELECT dataset, 'cycle_steps', 1 FROM ({CYCLE_STEP_VIOLATIONS})
    UNION ALL SELECT dataset, 'missing_' || severity, 1 FROM ({MISSING_RATES}) WHERE severity != 'ok'
    UNION ALL SELECT 'truth', problem, CASE problem WHEN 'repeated_truth' THEN n_truth_rows ELSE 1 END
              FROM ({TRUTH_VIOLATIONS}) WHERE problem LIKE '%truth'
    UNION ALL SELECT 'truth', 'bad_rul', 1 FROM rul_truth WHERE rul IS NULL OR rul < 0
    UNION ALL SELECT dataset, 'empty', (count(one) = 0)::INT FROM datasets LEFT JOIN all_rows USING (dataset) GROUP BY 1
    UNION ALL SELECT dataset, 'absent_subset', 4 - count(DISTINCT subset) FILTER (subset IN {KNOWN_SUBSETS})
              FROM datasets LEFT JOIN all_rows USING (dataset) GROUP BY 1),
graded AS (
    SELECT dataset, check_name, sum(n)::BIGINT AS n_violations,
           CASE WHEN n_violations = 0 THEN 'ok' WHEN check_name IN ('missing_warning', 'absent_subset') THEN 'warning'
                ELSE 'error' END AS severity
    FROM found WHERE dataset != 'other' GROUP BY dataset, check_name)
SELECT *, {_validation_status_sql('')} FROM graded"""

QUARANTINE_REASONS = f"""
WITH {TELEMETRY_CTES},
sound_truth AS (
    SELECT upper(trim(subset, {WHITE_SPACE})) AS subset, unit_number, count(*) = 1 AND min(rul) >= 0 AS is_sound
    FROM rul_truth GROUP BY 1, 2),
units AS (
    SELECT {UNIT_KEY}, count(*) AS n, count(DISTINCT time_in_cycles) AS n_cycles,
           max(time_in_cycles) - min(time_in_cycles) AS span
    FROM series GROUP BY ALL),
judged AS (
    SELECT record_id,
           CASE WHEN split IS NULL OR subset IS NULL OR unit_number IS NULL OR time_in_cycles IS NULL THEN 'null_id'
                WHEN split NOT IN ('train', 'test') OR subset NOT IN {KNOWN_SUBSETS} THEN 'bad_domain'
                WHEN n > n_cycles THEN 'repeated_cycle'
                WHEN span >= n_cycles THEN 'cycle_gap'
                WHEN split = 'test' AND NOT coalesce(is_sound, false) THEN 'bad_truth' END AS reason
    FROM cleaned LEFT JOIN units USING ({UNIT_KEY}) LEFT JOIN sound_truth USING (subset, unit_number))
SELECT record_id, CASE WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS destination, reason FROM judged"""

FIELD_TYPE_COMPARISON = f"""
WITH {DOCUMENTS},
expected AS (
    SELECT unnest(['train', 'test']) AS dataset, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float' ELSE 'int' END AS expected_dtype
    FROM (DESCRIBE SELECT * EXCLUDE (record_id, loaded_at) FROM telemetry)),
present AS (
    SELECT route AS dataset, key AS column_name, doc_id, text, number, whole
    FROM routed JOIN members USING (doc_id) WHERE route IN ('train', 'test') AND type != 'NULL'),
judged AS (
    SELECT *, CASE WHEN CASE expected_dtype WHEN 'int' THEN whole IS NULL WHEN 'float' THEN number IS NULL
                                            WHEN 'string' THEN text IS NULL END THEN doc_id END AS misfit
    FROM expected FULL JOIN present USING (dataset, column_name)),
counted AS (
    SELECT dataset, column_name, expected_dtype, count(doc_id) AS n_values, count(misfit) AS n_mistyped,
           coalesce(list(misfit ORDER BY misfit) FILTER (misfit IS NOT NULL), [])[:5] AS sample_ids,
           CASE WHEN expected_dtype IS NULL THEN 'extra' WHEN n_values = 0 THEN 'missing'
                WHEN n_mistyped > 0 THEN 'mistyped' ELSE 'ok' END AS finding
    FROM judged GROUP BY dataset, column_name, expected_dtype)
SELECT *, bool_and(finding IN ('ok', 'extra')) OVER (PARTITION BY dataset) AS passed FROM counted"""
