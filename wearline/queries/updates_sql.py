"""DuckDB SQL equivalents of the ``updates`` queries: the expected result of each stream or merge, computed in batch."""

from wearline.queries.drift_sql import comparison_ctes
from wearline.queries.inputs_sql import (
    ID_COLUMNS,
    MEASURES,
    SENSORS,
    TELEMETRY_CTES,
    UNIT_KEY,
    format_each,
    unpivot_sql,
    trend_arrays_sql,
)
from wearline.queries.quality_sql import missing_severity_sql

_IS_NEW = "loaded_at >= (SELECT max(loaded_at) - INTERVAL 30 DAY FROM telemetry)"

EARLIEST_READINGS = f"""
WITH {TELEMETRY_CTES}
FROM series QUALIFY row_number() OVER (PARTITION BY {UNIT_KEY}, time_in_cycles ORDER BY loaded_at, record_id) = 1"""

UNIT_STATUS = f"""
WITH {TELEMETRY_CTES}
SELECT {UNIT_KEY}, count(*) OVER unit AS n_rows, min(time_in_cycles) OVER unit AS first_cycle, time_in_cycles AS last_cycle,
       max(loaded_at) OVER unit AS last_loaded_at, record_id, {format_each('{0}', MEASURES)}
FROM series WINDOW unit AS (PARTITION BY {UNIT_KEY})
QUALIFY row_number() OVER (unit ORDER BY time_in_cycles DESC, record_id DESC) = 1"""

STREAMED_TRENDS = f"WITH {TELEMETRY_CTES} {trend_arrays_sql(unpivot_sql('series', SENSORS), ['diff', 'rmean5', 'rslope20'])}"

OPEN_GAPS = f"""
WITH {TELEMETRY_CTES}
SELECT {UNIT_KEY}, lag(time_in_cycles) OVER (PARTITION BY {UNIT_KEY} ORDER BY time_in_cycles) + 1 AS gap_start,
       time_in_cycles - 1 AS gap_end, gap_end - gap_start + 1 AS n_lost_cycles
FROM series QUALIFY n_lost_cycles > 0"""

RUNNING_NORMALIZATION_STATISTICS = f"""
WITH {TELEMETRY_CTES}
SELECT subset, measure, count(value) AS n_values, avg(value) AS mean,
       CASE WHEN count(DISTINCT value) > 1 THEN stddev_samp(value) ELSE 1 END AS std, min(value) AS min_value,
       max(value) AS max_value
FROM {unpivot_sql('cleaned', MEASURES)} WHERE split = 'train' AND subset IS NOT NULL GROUP BY ALL"""

DAILY_MISSING_RATES = f"""
WITH {TELEMETRY_CTES}
SELECT dataset AS split, loaded_at::DATE AS load_day, measure, count(*) AS n_rows,
       count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing, n_missing / n_rows AS missing_share,
       {missing_severity_sql('measure')} AS severity
FROM {unpivot_sql('as_stored', MEASURES)} WHERE dataset != 'other' GROUP BY dataset, load_day, measure"""

# Replicate the training readings per week so that each week has a baseline to compare against.
_WEEKS_AND_BASELINE = """
SELECT *, unnest(CASE WHEN split = 'train' THEN (SELECT list(DISTINCT week_start) FROM weekly WHERE split = 'test')
                      ELSE [week_start] END) AS part,
       split = 'train' AS is_train
FROM weekly"""

WEEKLY_DRIFT = f"""
WITH {TELEMETRY_CTES}, weekly AS (SELECT *, date_trunc('week', loaded_at)::DATE AS week_start FROM both_splits),
{comparison_ctes(_WEEKS_AND_BASELINE)}
SELECT part AS week_start, measure, n_values, psi,
       CASE WHEN psi > 0.25 THEN 'DRIFT' WHEN psi > 0.10 THEN 'WARN' ELSE 'OK' END AS level
FROM stability"""

REFRESHED_LABELS = f"""
WITH {TELEMETRY_CTES}, aged AS (SELECT *, {_IS_NEW} AS is_new FROM train)
SELECT record_id, subset, unit_number, time_in_cycles,
       CASE WHEN NOT is_new
            THEN max(time_in_cycles) FILTER (NOT is_new) OVER (PARTITION BY {UNIT_KEY}) - time_in_cycles END AS old_rul,
       rul, CASE WHEN is_new THEN 'inserted' WHEN rul = old_rul THEN 'unchanged' ELSE 'updated' END AS outcome
FROM aged"""

UPSERTED_ROLLING_MOMENTS = f"""
WITH {TELEMETRY_CTES},
touched AS (
    SELECT record_id, CASE WHEN is_new THEN 'inserted' ELSE 'updated' END AS outcome
    FROM (SELECT *, {_IS_NEW} AS is_new FROM series)
    QUALIFY bool_or(is_new) OVER (PARTITION BY {UNIT_KEY} ORDER BY time_in_cycles, record_id ROWS 19 PRECEDING)),
rebuilt AS ({trend_arrays_sql(unpivot_sql('series', SENSORS), ['rmean5', 'rstd5', 'rmean20', 'rstd20'])})
SELECT {ID_COLUMNS}, outcome, rmean5, rstd5, rmean20, rstd20 FROM rebuilt JOIN touched USING (record_id)"""
