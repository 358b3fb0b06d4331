"""DuckDB reference queries for ``drift``."""

from wearline.queries.inputs_sql import (
    MEASURES,
    RAW_FILE_CTES,
    TELEMETRY_CTES,
    UPLOAD_CTES,
    format_each,
    unpivot_sql,
)


def comparison_ctes(query: str) -> str:
    """Builds the drift CTEs over ``query``, which must select the measures, ``is_train`` and a group key ``part``."""
    deciles = [step / 10 for step in range(11)]
    return f"""
observed AS (
    SELECT part, measure, value, count(value) FILTER (is_train) AS n_old, count(value) FILTER (NOT is_train) AS n_new
    FROM {unpivot_sql(f'({query})', MEASURES)} GROUP BY ALL),
deciles AS (
    SELECT part, measure, sum(n_new)::BIGINT AS n_values,
           list_sort(list_distinct(list_transform(coalesce(quantile_cont(value, {deciles}) FILTER (is_train), [0]),
                                                  lambda cut: round(cut, 9) + 0))) AS cuts
    FROM (SELECT *, (value IS NOT NULL AND NOT is_train)::INT AS n_new FROM {unpivot_sql(f'({query})', MEASURES)})
    GROUP BY ALL),
edged AS (SELECT *, CASE WHEN len(cuts) = 1 THEN [cuts[1] - 1e-9, cuts[1] + 1e-9] ELSE cuts END AS edges FROM deciles),
bins AS (
    SELECT *, edges[bin_no] AS low_edge, edges[bin_no + 1] AS high_edge
    FROM (SELECT *, unnest(range(1, len(edges)))::INT AS bin_no FROM edged)),
filled AS (
    SELECT part, measure, n_values, edges, bin_no, low_edge, high_edge, sum(n_old * is_in)::BIGINT AS n_train,
           sum(n_new * is_in)::BIGINT AS n_test
    FROM (SELECT *, coalesce(value >= low_edge AND (value < high_edge OR value = high_edge AND bin_no = len(edges) - 1),
                             false)::INT AS is_in
          FROM bins JOIN observed USING (part, measure))
    GROUP BY ALL),
shared AS (
    SELECT *, coalesce(n_train / nullif(sum(n_train) OVER one, 0), (bin_no = 1)::INT) AS train_share,
           coalesce(n_test / nullif(sum(n_test) OVER one, 0), (bin_no = 1)::INT) AS test_share,
           (n_values - sum(n_test) OVER one)::BIGINT AS n_test_outside
    FROM filled WINDOW one AS (PARTITION BY part, measure)),
stability AS (
    SELECT part, measure, n_values, edges, sum((c - r) * ln(c / r)) AS psi
    FROM (SELECT *, greatest(train_share, 1e-6) AS r, greatest(test_share, 1e-6) AS c FROM shared) GROUP BY ALL),
cumulative AS (
    SELECT *, sum(n_old) OVER (one ORDER BY value) AS f, sum(n_new) OVER (one ORDER BY value) AS g,
           sum(n_old) OVER one AS n_f, sum(n_new) OVER one AS n_g
    FROM observed WINDOW one AS (PARTITION BY part, measure)),
distances AS (
    SELECT part, measure, n_f::BIGINT AS n_train, n_g::BIGINT AS n_test,
           coalesce(max(abs(f * n_g - g * n_f)) / nullif(n_f * n_g, 0), sign(n_f + n_g)) AS ks,
           greatest(ks, max(abs(f * n_g - (g - n_new) * n_f)) FILTER (n_old > 0) / nullif(n_f * n_g, 0))
               AS ks_baseline_first
    FROM cumulative GROUP BY part, measure, n_f, n_g),
graded AS (
    SELECT *, CASE WHEN psi > 0.25 THEN 'DRIFT' WHEN psi > 0.10 OR ks > 0.20 THEN 'WARN' ELSE 'OK' END AS level
    FROM stability JOIN distances USING (part, measure))"""


_POOLED_CTES = f"""{TELEMETRY_CTES}, {comparison_ctes("SELECT *, 0 AS part, split = 'train' AS is_train FROM both_splits")}"""

DRIFT_SCORES = f"WITH {_POOLED_CTES} SELECT measure, psi, ks, level, edges FROM graded"

DRIFT_BINS = f"WITH {_POOLED_CTES} SELECT * EXCLUDE (part, n_values, edges) FROM shared"

KS_DISTANCES = f"WITH {_POOLED_CTES} SELECT * EXCLUDE (part) FROM distances"

_VERDICT_COLUMNS = """count(*)::INT AS checked_features, (count(*) FILTER (level = 'WARN'))::INT AS n_warn,
    (count(*) FILTER (level = 'DRIFT'))::INT AS n_drift,
    CASE WHEN n_drift > 0 THEN 'FAIL' WHEN n_warn > 0 THEN 'WARN' ELSE 'PASS' END AS status"""

DRIFT_VERDICT = f"WITH {_POOLED_CTES} SELECT {_VERDICT_COLUMNS} FROM graded"

DRIFT_VERDICT_PER_SUBSET = f"""
WITH {TELEMETRY_CTES},
{comparison_ctes("SELECT *, subset AS part, split = 'train' AS is_train FROM both_splits WHERE subset IS NOT NULL")}
SELECT part AS subset, {_VERDICT_COLUMNS} FROM graded GROUP BY part"""

_TRAIN_AND_UPLOADS = f"""
SELECT 0 AS part, true AS is_train, {format_each('{0}', MEASURES)} FROM cleaned WHERE split = 'train'
UNION ALL SELECT 0, false, {format_each('{0}', MEASURES)} FROM uploaded"""

UPLOAD_STABILITY = f"""
WITH {TELEMETRY_CTES}, {UPLOAD_CTES}, {comparison_ctes(_TRAIN_AND_UPLOADS)} SELECT measure, n_values, psi FROM stability"""

_TRAIN_PER_DELIVERY = f"""
SELECT delivery_id AS part, true AS is_train, {format_each('{0}', MEASURES)}
FROM (SELECT DISTINCT delivery_id FROM fleet_lines) LEFT JOIN (FROM cleaned WHERE split = 'train') ON true
UNION ALL SELECT delivery_id, false, {format_each('{0}', MEASURES)} FROM reading_lines WHERE accepted"""

DRIFT_SCORES_PER_DELIVERY = f"""
WITH {TELEMETRY_CTES}, {RAW_FILE_CTES}, {comparison_ctes(_TRAIN_PER_DELIVERY)}
SELECT part AS delivery_id, measure, n_values, psi, ks, level FROM graded"""
