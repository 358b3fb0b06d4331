"""Shared DuckDB SQL fragments for the queries, including CTEs for cleaned tables and parsed files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from wearline.layout import ENGINES, UNINFORMATIVE_MEASURES

MEASURES = ENGINES.measures
SENSORS = list(ENGINES.sensors)
READING_COLUMNS = ENGINES.reading_columns
INFORMATIVE_MEASURES = ENGINES.without(UNINFORMATIVE_MEASURES).measures
KNOWN_SUBSETS = list(ENGINES.known_regimes)

WHITE_SPACE = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
ID_COLUMNS = "record_id, split, subset, unit_number, time_in_cycles"
UNIT_KEY = "split, subset, unit_number"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def nan_to_null(expr: str) -> str:
    """Build an expression that replaces NaN with NULL.

    Values are compared as text because DuckDB would prune a numeric NaN check using Parquet statistics, which
    exclude NaN.
    """
    return f"CASE WHEN NOT contains({expr}::VARCHAR, 'nan') THEN {expr} END"


def try_cast_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast({expr} AS BIGINT) END"


def is_decimal(expr: str) -> str:
    return f"regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"


def try_cast_double(expr: str) -> str:
    return f"CASE WHEN {is_decimal(expr)} THEN {finite_or_null(f'try_cast({expr} AS DOUBLE)')} END"


def unpivot_sql(
    table: str, columns: Sequence[str], name_column: str = "measure"
) -> str:
    """Build a subquery that unpivots the columns into rows of column name, position (``place``) and ``value``."""
    return f"""(SELECT *, unnest({list(columns)}) AS {name_column}, unnest(range({len(columns)})) AS place,
                       unnest([{format_each('{0}::DOUBLE', columns)}]) AS value FROM {table})"""


# CTEs that clean and label the raw telemetry. Each query references only the ones it needs.
TELEMETRY_CTES = f"""
cleaned AS (
    SELECT record_id, lower(trim(split, {WHITE_SPACE})) AS split, upper(trim(subset, {WHITE_SPACE})) AS subset,
           unit_number, time_in_cycles, {format_each(finite_or_null('{0}') + ' AS {0}', MEASURES)}, loaded_at
    FROM telemetry),
both_splits AS (SELECT * FROM cleaned WHERE split IN ('train', 'test')),
series AS (SELECT * FROM both_splits
    WHERE subset IS NOT NULL AND unit_number IS NOT NULL AND time_in_cycles IS NOT NULL),
as_stored AS (
    SELECT *, CASE lower(trim(split, {WHITE_SPACE})) WHEN 'train' THEN 'train' WHEN 'test' THEN 'test' ELSE 'other' END
              AS dataset
    FROM telemetry),
smallest_truth AS (
    SELECT upper(trim(subset, {WHITE_SPACE})) AS subset, unit_number, min(rul) AS truth FROM rul_truth GROUP BY 1, 2),
labelled AS (
    SELECT *, max(time_in_cycles) OVER (PARTITION BY {UNIT_KEY}) AS last_cycle,
           last_cycle - time_in_cycles + CASE WHEN split = 'test' THEN truth ELSE 0 END AS rul
    FROM series LEFT JOIN smallest_truth USING (subset, unit_number)),
train AS (SELECT * FROM labelled WHERE split = 'train')"""


def scales(table: str) -> str:
    """Build a subquery that computes each measure's mean and standard deviation, per subset and globally."""
    return f"""(
        SELECT grouping(subset) = 1 AS is_global, subset, measure, count(value) AS n_values,
               CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS mean,
               CASE WHEN min(value) < max(value) THEN stddev_samp(value) ELSE 1 END AS std
        FROM {unpivot_sql(table, MEASURES)} GROUP BY GROUPING SETS ((subset, measure), (measure)))"""


def z_scores_sql(table: str, train_table: str) -> str:
    """Build a subquery that unpivots the table and adds the z-score ``z`` and the ``used_global`` fallback flag."""
    return f"""(
        WITH fitted AS {scales(train_table)}
        SELECT v.*, own.measure IS NULL AS used_global,
               CASE WHEN used_global THEN (value - pooled.mean) / pooled.std ELSE (value - own.mean) / own.std END AS z
        FROM {unpivot_sql(table, MEASURES)} v
        LEFT JOIN (SELECT * FROM fitted WHERE NOT is_global) own
            ON own.measure = v.measure AND own.subset IS NOT DISTINCT FROM v.subset
        LEFT JOIN (SELECT * FROM fitted WHERE is_global) pooled ON pooled.measure = v.measure)"""


def trends_sql(table: str, value_column: str = "value") -> str:
    """Build a subquery that adds all rolling statistics of ``value_column`` to long-format readings."""
    rolling_exprs = ", ".join(f"""avg({value_column}) OVER last{size} AS rmean{size},
            coalesce(stddev_samp({value_column}) OVER last{size}, 0) AS rstd{size},
            (count({value_column}) OVER last{size} = {size})::TINYINT AS rslope{size}_valid,
            CASE WHEN rslope{size}_valid = 1 THEN regr_slope({value_column}, row_place) OVER last{size}
                ELSE 0 END AS rslope{size}""" for size in (5, 20))
    window_spec = f"PARTITION BY {UNIT_KEY}, place ORDER BY time_in_cycles, record_id"
    return f"""(
        SELECT *, coalesce({value_column} - lag({value_column}) OVER ({window_spec}), 0) AS diff, {rolling_exprs}
        FROM (SELECT *, row_number() OVER ({window_spec}) AS row_place FROM {table})
        WINDOW last5 AS ({window_spec} ROWS 4 PRECEDING), last20 AS ({window_spec} ROWS 19 PRECEDING))"""


def trend_arrays_sql(
    table: str, statistics: Sequence[str], value_column: str = "value"
) -> str:
    list_exprs = format_each("list({0} ORDER BY place) AS {0}", statistics)
    return f"SELECT {ID_COLUMNS}, {list_exprs} FROM {trends_sql(table, value_column)} GROUP BY ALL"


RAW_FILE_CTES = f"""
raw_lines AS (
    SELECT *, replace(split_part(file_name, '_', 1), 'RUL', 'truth') AS dataset, right(file_name, 9)[:5] AS subset,
           regexp_extract_all(line, '[^' || {WHITE_SPACE} || ']+') AS fields
    FROM fleet_lines
    WHERE regexp_full_match(file_name, '(train|test|RUL)_FD00[1-4][.]txt')),
reading_lines AS (
    SELECT *, {try_cast_integer('fields[1]')} AS unit_number, {try_cast_integer('fields[2]')} AS time_in_cycles,
           {', '.join(f'{try_cast_double(f"fields[{index}]")} AS {name}' for index, name in enumerate(MEASURES, 3))},
           len(fields) <= 26 AND unit_number IS NOT NULL AND time_in_cycles IS NOT NULL AS accepted
    FROM raw_lines WHERE dataset != 'truth'),
truth_lines AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, subset ORDER BY line_no) AS unit_number,
           CASE WHEN len(fields) = 1 THEN {try_cast_integer('fields[1]')} END AS rul
    FROM raw_lines WHERE dataset = 'truth' AND len(fields) > 0)"""

_UPLOAD_FIELD_TEMPLATE = "fields[list_position(header, '{0}')]"

UPLOAD_CTES = f"""
upload_texts AS (
    SELECT upload_id,
           CASE WHEN contains(content, chr(9)) AND strlen(split_part(content, chr(9), 1)) < 4096
                     AND NOT (contains(content, ',') AND strlen(split_part(content, ',', 1)) < 4096)
                THEN chr(9) ELSE ',' END AS sep,
           list_filter(regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\\r?\\n'),
                       lambda line: line != '') AS lines
    FROM upload_files),
upload_lines AS (
    SELECT upload_id, sep, row_no,
           list_transform(regexp_extract_all(sep || line, sep || '("(?:[^"]|"")*"|[^' || sep || ']*)', 1),
                          lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END)
               AS fields
    FROM (SELECT upload_id, sep, unnest(range(len(lines))) AS row_no, unnest(lines) AS line FROM upload_texts)),
headers AS (
    SELECT upload_id, coalesce(list_transform(fields, lambda name: trim(name, {WHITE_SPACE})), []) AS header
    FROM upload_files LEFT JOIN (SELECT * FROM upload_lines WHERE row_no = 0) USING (upload_id)),
data_lines AS (SELECT * FROM upload_lines JOIN headers USING (upload_id) WHERE row_no > 0),
uploaded AS (
    SELECT upload_id, row_no, CASE sep WHEN ',' THEN 'comma' ELSE 'tab' END AS separator,
           {format_each(try_cast_integer(_UPLOAD_FIELD_TEMPLATE) + ' AS {0}', READING_COLUMNS[:2])},
           {format_each(try_cast_double(_UPLOAD_FIELD_TEMPLATE) + ' AS {0}', MEASURES)},
           {format_each(f"nullif({_UPLOAD_FIELD_TEMPLATE}, '') AS {{0}}", READING_COLUMNS[-2:])},
           list_has_all(header, {READING_COLUMNS}) AS is_complete
    FROM data_lines)"""
