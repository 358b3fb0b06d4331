"""DuckDB SQL equivalents of the ``features`` queries."""

from wearline.queries.inputs_sql import (
    ID_COLUMNS,
    MEASURES,
    SENSORS,
    TELEMETRY_CTES,
    UNIT_KEY,
    UPLOAD_CTES,
    WHITE_SPACE,
    format_each,
    unpivot_sql,
    scales,
    trend_arrays_sql,
    trends_sql,
    z_scores_sql,
)

_ALL_TRAIN = "(SELECT * FROM cleaned WHERE split = 'train')"
_Z_SCORE_COLUMNS = format_each("max(z) FILTER (measure = '{0}') AS {0}_zn", MEASURES)
_MOMENTS = ["rmean5", "rstd5", "rmean20", "rstd20"]
_SLOPES = ["rslope5", "rslope5_valid", "rslope20", "rslope20_valid"]

RUN_TO_FAILURE_LABELS = f"""
WITH {TELEMETRY_CTES} SELECT record_id, subset, unit_number, time_in_cycles, last_cycle, rul FROM train"""

CENSORED_LABELS = f"""
WITH {TELEMETRY_CTES}
SELECT record_id, subset, unit_number, time_in_cycles, last_cycle, truth, rul FROM labelled WHERE split = 'test'"""

POOLED_LABEL_EXCESS = f"""
WITH {TELEMETRY_CTES}, pooled AS (SELECT *, max(time_in_cycles) OVER (PARTITION BY unit_number) - last_cycle AS excess
    FROM train)
SELECT subset, count(DISTINCT unit_number) AS n_units,
       count(DISTINCT unit_number) FILTER (excess > 0) AS n_inflated_units,
       count(*) AS n_rows, count(*) FILTER (excess > 0) AS n_inflated_rows, avg(excess) AS mean_excess,
       max(excess) AS max_excess
FROM pooled GROUP BY subset"""

NORMALIZATION_STATISTICS = f"""
WITH {TELEMETRY_CTES}
SELECT * REPLACE (CASE WHEN is_global THEN '_GLOBAL_' ELSE subset END AS subset) FROM {scales(_ALL_TRAIN)}"""

NORMALIZED_READINGS = f"""
WITH {TELEMETRY_CTES} SELECT {ID_COLUMNS}, used_global, {_Z_SCORE_COLUMNS} FROM {z_scores_sql('both_splits', _ALL_TRAIN)} GROUP BY ALL"""

NORMALIZED_UPLOADS = f"""
WITH {TELEMETRY_CTES}, {UPLOAD_CTES},
complete AS (SELECT * REPLACE (upper(trim(subset, {WHITE_SPACE})) AS subset) FROM uploaded WHERE is_complete)
SELECT upload_id, row_no, subset, used_global, {_Z_SCORE_COLUMNS} FROM {z_scores_sql('complete', _ALL_TRAIN)} GROUP BY ALL"""

TEST_SUBSETS_SEEN_IN_TRAINING = f"""
WITH {TELEMETRY_CTES}
SELECT subset, bool_or(split = 'train') AS seen, count(*) FILTER (split = 'test') AS n_rows,
       count(DISTINCT unit_number) FILTER (split = 'test') AS n_units,
       CASE WHEN seen THEN 0 ELSE n_rows END AS n_fallback_rows,
       min(loaded_at) FILTER (split = 'test') AS first_loaded_at
FROM both_splits GROUP BY subset HAVING n_rows > 0"""

CONSTANT_MEASURES = f"""
WITH {TELEMETRY_CTES},
kinds AS (SELECT DISTINCT measure, subset, value FROM {unpivot_sql(_ALL_TRAIN, MEASURES)}),
overall AS (SELECT measure, count(*) AS n FROM (SELECT DISTINCT measure, value FROM kinds) GROUP BY ALL),
flat AS (SELECT measure, subset FROM kinds WHERE subset IS NOT NULL GROUP BY measure, subset HAVING count(*) = 1)
SELECT measure, CASE WHEN n = 1 THEN 'constant' WHEN count(subset) > 0 THEN 'partly_constant'
       ELSE 'varying' END AS verdict,
       coalesce(list(subset ORDER BY subset) FILTER (subset IS NOT NULL), []) AS constant_in
FROM overall LEFT JOIN flat USING (measure) GROUP BY measure, n"""

SENSOR_DIFFERENCES = f"""
WITH {TELEMETRY_CTES}
SELECT {ID_COLUMNS}, {format_each('coalesce({0} - lag({0}) OVER unit, 0) AS {0}_diff', SENSORS)}
FROM series WINDOW unit AS (PARTITION BY {UNIT_KEY} ORDER BY time_in_cycles, record_id)"""

ROLLING_MEAN_STD = f"WITH {TELEMETRY_CTES} {trend_arrays_sql(unpivot_sql('series', SENSORS), _MOMENTS)}"

ROLLING_SLOPES = (
    f"WITH {TELEMETRY_CTES} {trend_arrays_sql(unpivot_sql('series', SENSORS), _SLOPES)}"
)

NORMALIZED_TRENDS = f"""
WITH {TELEMETRY_CTES}, scores AS (SELECT {ID_COLUMNS}, place, z FROM {z_scores_sql('series', 'train')} WHERE measure LIKE 'sensor%')
{trend_arrays_sql('scores', ['diff', *_MOMENTS, *_SLOPES], 'z')}"""

_TRENDS = ["diff", *_MOMENTS, *_SLOPES]

# Candidate features are ordered by block, measure position and step. A slope and its validity flag share a block.
_CANDIDATE_FEATURE_CTES = f"""
{TELEMETRY_CTES},
varying AS (
    SELECT measure FROM (SELECT DISTINCT measure, value FROM {unpivot_sql('train', MEASURES)}) GROUP BY measure
    HAVING count(*) > 1),
scores AS (SELECT {ID_COLUMNS}, rul, measure, place, z FROM {z_scores_sql('labelled', 'train')} JOIN varying USING (measure)),
cells AS (
    SELECT {ID_COLUMNS}, rul, measure || '_zn' AS feature, 0 AS block, place, 0 AS step, z AS x FROM scores
    UNION ALL
    SELECT {ID_COLUMNS}, rul, measure || '_' || unnest({_TRENDS}), unnest([1, 2, 3, 4, 5, 6, 6, 7, 7]), place,
           unnest([0, 0, 0, 0, 0, 0, 1, 0, 1]), unnest([{format_each('{0}::DOUBLE', _TRENDS)}])
    FROM {trends_sql("(FROM scores WHERE measure LIKE 'sensor%')", 'z')}),
candidates AS (
    SELECT feature, (row_number() OVER (ORDER BY block, place, step))::INT AS feature_no
    FROM (SELECT DISTINCT feature, block, place, step FROM cells)),
train_rows AS (SELECT list(x ORDER BY block, place, step) AS xs FROM cells WHERE split = 'train' GROUP BY record_id),
pairs AS (
    SELECT b, y, unnest(range(1, b)) AS a, unnest(xs[:b - 1]) AS x
    FROM (SELECT xs, unnest(range(1, len(xs) + 1)) AS b, unnest(xs) AS y FROM train_rows)),
copies AS (
    SELECT a, b FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY a, b HAVING min(x) < max(x) AND min(y) < max(y) AND abs(corr(x, y)) >= 0.995)"""

PRUNED_FEATURES = f"""
WITH {_CANDIDATE_FEATURE_CTES}
SELECT own.feature, own.feature_no, count(a) = 0 AS kept, arg_min(earlier.feature, a) AS dropped_by
FROM candidates own LEFT JOIN copies ON b = own.feature_no LEFT JOIN candidates earlier ON a = earlier.feature_no
GROUP BY ALL"""

MODEL_READY_FEATURES = f"""
WITH {_CANDIDATE_FEATURE_CTES}
SELECT {ID_COLUMNS}, list(x ORDER BY feature_no) AS features, rul
FROM cells JOIN candidates USING (feature) WHERE feature_no NOT IN (SELECT b FROM copies) GROUP BY ALL"""

DENSE_Z_SCORES = f"""
WITH {TELEMETRY_CTES}
SELECT {ID_COLUMNS}, list(coalesce(z, 0) ORDER BY place) AS features, rul
FROM {z_scores_sql('labelled', 'train')} WHERE rul IS NOT NULL GROUP BY ALL"""
