"""DuckDB SQL equivalents of the ``exploration`` queries."""

from wearline.queries.inputs_sql import (
    ID_COLUMNS,
    INFORMATIVE_MEASURES,
    MEASURES,
    RAW_FILE_CTES,
    READING_COLUMNS,
    SENSORS,
    TELEMETRY_CTES,
    UNIT_KEY,
    format_each,
    unpivot_sql,
    nan_to_null,
    trends_sql,
    z_scores_sql,
)

_NUMERIC_COLUMNS = READING_COLUMNS[:-2]
_SUMMARY_AGGREGATES = """count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value"""


def _correlation_sql(x: str, y: str) -> str:
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1 THEN corr({x}, {y}) END"


def _columns_where(condition: str) -> str:
    case_exprs = format_each(
        f"CASE WHEN {condition} THEN '{{0}}' END", _NUMERIC_COLUMNS
    )
    return f"list_filter([{case_exprs}], lambda name: name IS NOT NULL)"


READING_POSITIONS = f"""
WITH {TELEMETRY_CTES}
SELECT {ID_COLUMNS}, row_number() OVER (ORDER BY {UNIT_KEY}, time_in_cycles, record_id) AS row_no,
       row_number() OVER (PARTITION BY {UNIT_KEY} ORDER BY time_in_cycles, record_id) AS unit_row_no
FROM series"""

TRAIN_SLICES = f"""
WITH {TELEMETRY_CTES},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY subset, unit_number, time_in_cycles, record_id) - 1 AS row_index,
           count(*) OVER () AS total
    FROM train),
sliced AS (
    SELECT *, unnest(['head', 'tail', 'at_10000', 'at_54000']) AS slice_name,
           unnest([row_index < 4, row_index >= total - 4, row_index BETWEEN 10000 AND 10004,
                   row_index BETWEEN 54000 AND 54004]) AS belongs
    FROM numbered)
SELECT slice_name, row_index, record_id, subset, unit_number, time_in_cycles, {format_each('{0}', MEASURES)}
FROM sliced WHERE belongs"""

LABELLED_SAMPLE = f"""
WITH {TELEMETRY_CTES}
SELECT record_id, subset, unit_number, time_in_cycles, {format_each('{0}', MEASURES)}, rul
FROM train ORDER BY md5('12:' || record_id), record_id LIMIT 5000"""

FIRST_UNIT_HISTORIES = f"""
WITH {TELEMETRY_CTES},
ranked AS (
    SELECT subset, unit_number, (row_number() OVER (ORDER BY min(record_id)))::INT AS unit_rank
    FROM train GROUP BY subset, unit_number)
SELECT record_id, subset, unit_number, time_in_cycles, unit_rank, sensor, value AS reading
FROM {unpivot_sql('train', SENSORS, 'sensor')} JOIN ranked USING (subset, unit_number) WHERE unit_rank <= 5"""

RAW_FILE_PROFILES = f"""
WITH {RAW_FILE_CTES}
SELECT delivery_id, file_name, count(*) FILTER (accepted) AS n_rows,
       count(*) FILTER (NOT accepted AND len(fields) > 0) AS n_rejected,
       count(DISTINCT unit_number) FILTER (accepted) AS n_units,
       n_rows - count(DISTINCT row({format_each('{0}', _NUMERIC_COLUMNS)})) FILTER (accepted) AS n_duplicates,
       {_columns_where('bool_or(accepted AND {0} IS NULL)')} AS incomplete_columns,
       {_columns_where('count(DISTINCT {0}) FILTER (accepted) = 1')} AS constant_columns
FROM reading_lines GROUP BY delivery_id, file_name"""

SUMMARY_PER_SUBSET = f"""
WITH {TELEMETRY_CTES}
SELECT split, subset, column_name, {_SUMMARY_AGGREGATES}
FROM {unpivot_sql('both_splits', _NUMERIC_COLUMNS[1:], 'column_name')} WHERE subset IS NOT NULL GROUP BY ALL"""

COLUMN_PROFILES = f"""
WITH {TELEMETRY_CTES},
stored AS (SELECT both_splits.split, both_splits.subset, {format_each('telemetry.{0}', _NUMERIC_COLUMNS)},
                  [{format_each('typeof(telemetry.{0})', _NUMERIC_COLUMNS)}] AS types
           FROM telemetry JOIN both_splits USING (record_id) WHERE both_splits.subset IS NOT NULL)
SELECT split, subset, column_name, CASE any_value(types[place + 1]) WHEN 'DOUBLE' THEN 'float' ELSE 'int' END AS dtype,
       count(*) AS n_rows, n_rows - count({nan_to_null('value')}) AS n_missing,
       count(DISTINCT {nan_to_null('value')}) AS n_distinct, n_missing = n_rows AS all_missing, n_missing > 0 AS any_missing
FROM {unpivot_sql('stored', _NUMERIC_COLUMNS, 'column_name')} GROUP BY split, subset, column_name"""

FLEET_TOTALS = f"""
WITH {TELEMETRY_CTES},
counted AS (
    SELECT split, subset, count(*) AS n_rows, count(DISTINCT ({UNIT_KEY})) AS n_units,
           count(DISTINCT unit_number) AS n_unit_numbers, max(time_in_cycles) AS max_cycle
    FROM series GROUP BY ROLLUP (split, subset))
SELECT * REPLACE (coalesce(split, 'all') AS split, coalesce(subset, 'all') AS subset),
       CASE WHEN counted.subset IS NOT NULL
            THEN row_number() OVER (PARTITION BY counted.split, counted.subset IS NULL ORDER BY n_rows DESC,
                counted.subset)
       END::INT AS size_rank
FROM counted"""

DUPLICATE_COUNTS = f"""
WITH {TELEMETRY_CTES},
versions AS (
    SELECT dataset, count(*) AS copies FROM as_stored
    GROUP BY dataset, {UNIT_KEY}, time_in_cycles, {format_each(nan_to_null('{0}'), MEASURES)})
SELECT dataset, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct, n_rows - n_distinct AS n_duplicates,
       count(*) FILTER (copies > 1) AS n_repeated_groups, max(copies) AS max_copies
FROM versions GROUP BY dataset"""

UNIT_LIFETIMES = f"""
WITH {TELEMETRY_CTES}
SELECT {UNIT_KEY}, count(*) AS n_rows, count(DISTINCT time_in_cycles) AS n_cycles, min(time_in_cycles) AS first_cycle,
       max(time_in_cycles) AS last_cycle, max(time_in_cycles + rul) AS total_life
FROM labelled GROUP BY ALL"""

LIFE_HISTOGRAMS = f"""
WITH {TELEMETRY_CTES},
observed AS (
    SELECT 'lifetime' AS quantity, max(time_in_cycles) AS value FROM train GROUP BY subset, unit_number
    UNION ALL SELECT 'rul', rul FROM train),
ranges AS (
    SELECT quantity, CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS margin, min(value) - margin AS low,
           (max(value) - min(value) + 2 * margin) * 0.1 AS width
    FROM observed GROUP BY quantity),
bins AS (
    SELECT quantity, bin_no::INT AS bin_no, low + (bin_no - 1) * width AS low_edge, low + bin_no * width AS high_edge
    FROM (SELECT *, unnest(range(1, 11)) AS bin_no FROM ranges))
SELECT quantity, bin_no, low_edge::DOUBLE AS low_edge, high_edge::DOUBLE AS high_edge,
       count(*) FILTER (value >= bins.low_edge AND (value < bins.high_edge OR bin_no = 10)) AS n_values
FROM bins JOIN observed USING (quantity) GROUP BY ALL"""

_CORRELATION_COLUMNS = [*MEASURES, "rul"]

MEASURE_CORRELATIONS = f"""
WITH {TELEMETRY_CTES}, cells AS (SELECT record_id, measure, place, value FROM {unpivot_sql('train', _CORRELATION_COLUMNS)})
SELECT a.measure AS column_a, b.measure AS column_b, count(a.value + b.value) AS n_pairs,
       {_correlation_sql('a.value', 'b.value')} AS r
FROM cells a JOIN cells b ON a.record_id = b.record_id AND a.place < b.place GROUP BY ALL"""

SENSOR_QUANTILES_PER_SETTING = f"""
WITH {TELEMETRY_CTES}
SELECT ops_1, sensor, count(*) AS n_values,
       {format_each('quantile_cont(value, 0.{0}) AS q{0}', ['125', '250', '500', '750', '875'])}
FROM {unpivot_sql('cleaned', SENSORS, 'sensor')} WHERE split = 'train' AND ops_1 IS NOT NULL AND value IS NOT NULL
GROUP BY ALL"""

TREND_LIFE_CORRELATIONS = f"""
WITH {TELEMETRY_CTES},
cells AS (SELECT *, CASE WHEN rslope20_valid = 1 THEN rslope20 END AS slope
    FROM {trends_sql(unpivot_sql('train', SENSORS, 'sensor'))})
SELECT subset, sensor, count(slope) AS n_slopes, {_correlation_sql('value', 'rul')} AS r_level,
       CASE WHEN count(DISTINCT value) > 1 THEN {_correlation_sql('rmean20', 'rul')} END AS r_mean,
       CASE WHEN count(DISTINCT value) > 1 THEN {_correlation_sql('slope', 'rul')} END AS r_slope
FROM cells GROUP BY ALL"""

DEGRADATION_CURVES = f"""
WITH {TELEMETRY_CTES}
SELECT subset, measure AS sensor, rul, count(*) AS n_values, count(DISTINCT unit_number) AS n_units, avg(z) AS mean_z,
       stddev_samp(z) AS std_z
FROM {z_scores_sql('train', 'train')} WHERE measure LIKE 'sensor%' AND z IS NOT NULL GROUP BY ALL"""

TRAINING_FLEET_SUMMARY = f"""
WITH {TELEMETRY_CTES},
cells AS (
    SELECT *, value - avg(value) OVER (PARTITION BY column_name) AS centred
    FROM {unpivot_sql('train', ['time_in_cycles', *INFORMATIVE_MEASURES, 'rul'], 'column_name')})
SELECT column_name, count(*) - count(value) AS n_missing, {_SUMMARY_AGGREGATES},
       CASE WHEN n_values < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(centred) END AS skewness,
       {_correlation_sql('value', 'rul')} AS r_with_rul
FROM cells GROUP BY column_name"""
