"""DuckDB SQL equivalents of the ``models`` queries that do not train a model."""

from wearline.queries.inputs_sql import TELEMETRY_CTES

_FOLD_ASSIGNMENT_CTES = f"""
{TELEMETRY_CTES},
dealt AS (
    SELECT subset, unit_number, count(*) AS n_rows,
           [1, 2, 3, 4, 5, 5, 4, 3, 2,
           1][(row_number() OVER (ORDER BY count(*) DESC, subset, unit_number) - 1) % 10 + 1] AS fold
    FROM train GROUP BY subset, unit_number)"""

UNIT_FOLDS = f"WITH {_FOLD_ASSIGNMENT_CTES} FROM dealt"

FOLD_LEAKAGE_AUDIT = f"""
WITH {_FOLD_ASSIGNMENT_CTES},
schemes AS (
    SELECT (subset, unit_number) AS unit, unnest(['by_unit', 'by_row']) AS scheme,
           unnest([fold, 1 + (record_id % 5 + 5) % 5]) AS own_fold
    FROM train JOIN dealt USING (subset, unit_number)),
sides AS (
    SELECT scheme, fold, unit, count(*) FILTER (own_fold != fold) AS fitted, count(*) FILTER (own_fold = fold) AS held
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM schemes) GROUP BY ALL)
SELECT scheme, fold, sum(fitted)::BIGINT AS n_train_rows, sum(held)::BIGINT AS n_validation_rows,
       count(*) FILTER (fitted > 0) AS n_train_units, count(*) FILTER (held > 0) AS n_validation_units,
       count(*) FILTER (fitted > 0 AND held > 0) AS n_shared_units
FROM sides GROUP BY ALL"""
