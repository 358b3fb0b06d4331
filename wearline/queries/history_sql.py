"""DuckDB SQL equivalents of the ``history`` queries."""

from wearline.queries.inputs_sql import (
    WHITE_SPACE,
    try_cast_double,
    finite_or_null,
    try_cast_integer,
)

_CANDIDATE_CTES = f"""
counted AS (
    SELECT *, {finite_or_null('rmse')} AS error FROM cv_trials WHERE fold BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY run_id, model, candidate, fold ORDER BY finished_at DESC,
        error NULLS LAST) = 1),
candidates AS (
    SELECT run_id, model, candidate, avg(error) AS score FROM counted GROUP BY run_id, model, candidate
    HAVING count(error) = 5)"""

_PREDICTION_CTES = f"""
predictions AS (
    SELECT * REPLACE (upper(trim(subset, {WHITE_SPACE})) AS subset), prediction - rul AS error FROM past_predictions
    WHERE lower(trim(split, {WHITE_SPACE})) = 'test' AND isfinite(prediction)),
identified AS (FROM predictions WHERE subset IS NOT NULL AND unit_number IS NOT NULL AND time_in_cycles IS NOT NULL)"""

RUN_LEADERBOARDS = f"""
WITH {_CANDIDATE_CTES},
best AS (
    SELECT run_id, model, candidate, round(score, 9) AS rounded, count(*) OVER family AS n_candidates FROM candidates
    WINDOW family AS (PARTITION BY run_id, model) QUALIFY row_number() OVER (family ORDER BY rounded, candidate) = 1)
SELECT run_id, model,
       (row_number() OVER (
            PARTITION BY run_id
            ORDER BY rounded, list_position(['random_forest', 'adaboost', 'boosted_trees', 'boosted_trees_leafcap'],
                model),
                     model))::INT AS place,
       candidate AS best_candidate, rounded AS best_mean_cv_rmse, min(params) AS best_params, n_candidates
FROM best JOIN cv_trials USING (run_id, model, candidate) GROUP BY run_id, model, candidate, rounded, n_candidates"""

SEARCH_PROGRESS = f"""
WITH {_CANDIDATE_CTES},
begun AS (SELECT run_id, model, count(DISTINCT candidate) AS n_candidates FROM cv_trials GROUP BY ALL),
made AS (
    SELECT run_id, model, count(*) AS n_made, count(error) AS n_good, max(finished_at) AS last_finished_at
    FROM counted GROUP BY ALL),
scored AS (SELECT run_id, model, count(*) AS n_scored, min(score) AS best_mean_cv_rmse FROM candidates GROUP BY ALL)
SELECT run_id, model, n_candidates, coalesce(n_scored, 0) AS n_complete, coalesce(n_good, 0) AS n_done,
       coalesce(n_made - n_good, 0) AS n_failed, 5 * n_candidates - coalesce(n_made, 0) AS n_pending,
       best_mean_cv_rmse, last_finished_at
FROM begun LEFT JOIN made USING (run_id, model) LEFT JOIN scored USING (run_id, model)"""

HYPERPARAMETER_EFFECTS = """
WITH fits AS (
    SELECT *, rmse - min(rmse) OVER (PARTITION BY run_id, model, fold) AS excess
    FROM (SELECT DISTINCT * FROM cv_trials WHERE isfinite(rmse))),
objects AS (
    SELECT DISTINCT CASE WHEN json_valid(params) THEN CASE
           WHEN json_type(params) = 'OBJECT' THEN params END END AS params
    FROM fits),
settings AS (
    SELECT params, key AS param_name, coalesce(value ->> '$', 'null') AS param_value FROM objects, json_each(params)
    QUALIFY NOT bool_or(type IN ('OBJECT', 'ARRAY')) OVER (PARTITION BY params))
SELECT model, param_name, param_value, count(*) AS n_fits, count(DISTINCT run_id) AS n_runs,
       count(*) FILTER (excess = 0) AS n_best, avg(excess) AS mean_excess
FROM fits JOIN settings USING (params) GROUP BY ALL"""


def _final_log_value_sql(kind: str, entry_name: str) -> str:
    return f"max(entry_value) FILTER (is_final AND kind = '{kind}' AND entry_name = '{entry_name}')"


RUN_SUMMARIES = f"""
WITH entries AS (
    SELECT *, model IS NULL AND row_number() OVER (PARTITION BY run_id, model, kind, entry_name
                                                   ORDER BY logged_at DESC, entry_value DESC NULLS LAST) = 1 AS is_final
    FROM run_log),
runs AS (
    SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS last_logged_at, count(DISTINCT model) AS n_models,
           {_final_log_value_sql('tag', 'status')} AS status, {try_cast_integer(_final_log_value_sql('param', 'train_rows'))} AS train_rows,
           {try_cast_double(_final_log_value_sql('metric', 'test_mae'))} AS test_mae, {try_cast_double(_final_log_value_sql('metric', 'test_rmse'))} AS test_rmse
    FROM entries GROUP BY run_id)
SELECT *, min(test_rmse) OVER (ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          AS best_earlier_rmse,
       test_rmse IS NOT NULL AND (best_earlier_rmse IS NULL OR best_earlier_rmse > test_rmse) AS is_record
FROM runs"""

CROSS_VALIDATED_AND_TEST_ERRORS = f"""
WITH {_CANDIDATE_CTES}, {_PREDICTION_CTES},
expected AS (SELECT run_id, min(score) AS cv_rmse_mean FROM candidates GROUP BY ALL),
observed AS (SELECT run_id, count(*) AS n, sqrt(avg(error * error)) AS test_rmse FROM predictions WHERE rul IS NOT NULL
    GROUP BY ALL)
SELECT run_id, cv_rmse_mean, coalesce(n, 0) AS n_test, test_rmse, test_rmse / nullif(cv_rmse_mean, 0) AS rmse_ratio
FROM expected FULL JOIN observed USING (run_id)"""

ERRORS_PER_RUN_AND_SUBSET = f"""
WITH {_PREDICTION_CTES}, both_levels AS (SELECT * REPLACE (unnest([subset, 'all']) AS subset) FROM predictions)
SELECT run_id, subset, count(*) AS n_rows, avg(abs(error)) AS mae, avg(error * error) AS mse, sqrt(mse) AS rmse,
       avg(abs(error) / greatest(abs(rul), 2.220446049250313e-16)) AS mape
FROM both_levels WHERE rul IS NOT NULL AND subset IS NOT NULL GROUP BY run_id, subset"""

ERRORS_PER_LIFE_BAND = f"""
WITH {_PREDICTION_CTES}
SELECT run_id, 25 * floor(rul / 25)::BIGINT AS band_start, count(*) AS n_rows, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse, avg(error) AS bias, avg((prediction > rul)::INT) AS late_share
FROM predictions WHERE rul IS NOT NULL GROUP BY ALL"""

LAST_CYCLE_ERRORS = f"""
WITH {_PREDICTION_CTES},
latest AS (
    FROM identified WHERE rul IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, subset, unit_number
                               ORDER BY time_in_cycles DESC, scored_at DESC, prediction, rul) = 1)
SELECT run_id, subset, unit_number, time_in_cycles AS last_cycle, rul, prediction, error,
       row_number() OVER (PARTITION BY run_id ORDER BY round(abs(error), 9) DESC, subset, unit_number) AS miss_rank
FROM latest"""

PAIRED_RUN_ERRORS = f"""
WITH {_PREDICTION_CTES},
latest AS (
    FROM identified WHERE rul IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, subset, unit_number, time_in_cycles
                               ORDER BY scored_at DESC, prediction, rul) = 1)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_shared, sqrt(avg(a.error * a.error)) AS rmse_a,
       sqrt(avg(b.error * b.error)) AS rmse_b, count(*) FILTER (abs(b.error) - abs(a.error) > 1e-9) AS n_a_closer,
       count(*) FILTER (abs(a.error) - abs(b.error) > 1e-9) AS n_b_closer
FROM latest a JOIN latest b USING (subset, unit_number, time_in_cycles) WHERE a.run_id < b.run_id GROUP BY ALL"""

MOST_URGENT_UNITS = f"""
WITH {_PREDICTION_CTES},
latest AS (
    FROM identified
    QUALIFY row_number() OVER (PARTITION BY subset, unit_number
                               ORDER BY time_in_cycles DESC, scored_at DESC, run_id DESC, prediction) = 1)
SELECT subset, (row_number() OVER (PARTITION BY subset ORDER BY prediction, unit_number))::INT AS urgency, unit_number,
       time_in_cycles, prediction, run_id, scored_at
FROM latest QUALIFY urgency <= 20"""
