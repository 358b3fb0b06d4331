"""Prediction error metrics. Inputs are cleaned rows with the target and a ``prediction`` column."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.functions.sql import (
    to_column_map,
    finite_or_null,
    ident,
    quote_identifiers,
    to_aliased_columns,
)
from wearline.layout import ENGINES, Layout
from wearline.plans.segments import top_n_per_group, with_row_number
from wearline.plans.staging import materialize

RUN = "run_id"
METRICS = ("mae", "mse", "rmse", "mape")
# Errors that agree to this many decimal places are treated as equal.
ERROR_DECIMALS = 9
# Maximum runs on each side of the join that one task handles in a pairwise comparison.
RUNS_PER_TILE = 128


def has_prediction() -> str:
    return f"{finite_or_null('prediction')} IS NOT NULL"


def with_error(predictions_df: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Filter to labelled rows with a finite prediction and add ``error``, positive when life is overestimated."""
    target_col = ident(layout.target)
    return predictions_df.filter(
        f"{target_col} IS NOT NULL AND {has_prediction()}"
    ).withColumns(to_column_map(error=f"prediction - {target_col}"))


def _metric_expressions(layout: Layout) -> dict[str, str]:
    return {
        "n_rows": "count(*)",
        "mae": "avg(abs(error))",
        "mse": "avg(error * error)",
        "rmse": "sqrt(avg(error * error))",
        "mape": f"avg(abs(error) / greatest(abs(DOUBLE({ident(layout.target)})), {sys.float_info.epsilon}D))",
    }


def regression_metrics(
    predictions_df: DataFrame, group_cols: Sequence[str] = (), layout: Layout = ENGINES
) -> DataFrame:
    """Compute MAE, MSE, RMSE and MAPE per group. MAPE is a fraction and becomes very large if a label is 0."""
    return (
        with_error(predictions_df, layout)
        .groupBy(*group_cols)
        .agg(*to_aliased_columns(_metric_expressions(layout)))
    )


def metrics_by_regime(
    predictions_df: DataFrame, total_label: str = "all", layout: Layout = ENGINES
) -> DataFrame:
    """Compute each run's metrics per regime, plus a ``total_label`` rollup that includes rows with a null regime."""
    regime_col = ident(layout.regime)
    grouped = with_error(predictions_df, layout).groupingSets(
        [[RUN, layout.regime], [RUN]], RUN, layout.regime
    )
    return (
        grouped.agg(
            *to_aliased_columns(
                _metric_expressions(layout), is_total=f"grouping({regime_col}) = 1"
            )
        )
        .filter(f"is_total OR {regime_col} IS NOT NULL")
        .withColumns(
            to_column_map(
                {layout.regime: f"IF(is_total, '{total_label}', {regime_col})"}
            )
        )
        .drop("is_total")
    )


def errors_by_remaining_life(
    predictions_df: DataFrame, band_width: int = 25, layout: Layout = ENGINES
) -> DataFrame:
    """Compute each run's errors by true remaining life, in bands of ``band_width`` cycles starting at ``band_start``.

    Overall error is dominated by early-life engines, while maintenance decisions concern those near failure. ``bias``
    is the mean error and ``late_share`` is the fraction of predictions that overestimate remaining life.
    """
    target_expr = f"CAST({ident(layout.target)} AS DECIMAL(20))"
    grouped = with_error(predictions_df, layout).groupBy(
        RUN,
        *to_aliased_columns(
            band_start=f"try_cast({target_expr} - pmod({target_expr}, {band_width}) AS BIGINT)"
        ),
    )
    metric_exprs = {
        name: _metric_expressions(layout)[name] for name in ("n_rows", "mae", "rmse")
    }
    return grouped.agg(
        *to_aliased_columns(
            metric_exprs, bias="avg(error)", late_share="count_if(error > 0) / count(*)"
        )
    )


def _latest_prediction_order(layout: Layout) -> str:
    return f"scored_at DESC, prediction, {ident(layout.target)}"


def last_cycle_errors(predictions_df: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Return the error per run and unit at the latest reading, where it matters most.

    ``miss_rank`` 1 is the run's largest absolute error.
    """
    unit_key = layout.truth_key
    errors_df = with_error(predictions_df, layout)
    latest_df = top_n_per_group(
        errors_df,
        [RUN, *unit_key],
        f"{ident(layout.cycle)} DESC, {_latest_prediction_order(layout)}",
    ).select(
        RUN,
        *unit_key,
        *to_aliased_columns(last_cycle=ident(layout.cycle)),
        layout.target,
        "prediction",
        "error",
        *to_aliased_columns(closeness=f"-round(abs(error), {ERROR_DECIMALS})"),
    )
    return with_row_number(
        materialize(latest_df), [RUN], ["closeness", *unit_key], "miss_rank"
    ).drop("closeness")


def rank_units_by_urgency(
    predictions_df: DataFrame, units_per_regime: int = 20, layout: Layout = ENGINES
) -> DataFrame:
    """Return the units with the lowest latest prediction in each regime, ranked by ``urgency``."""
    latest_first_order = (
        f"{ident(layout.cycle)} DESC, scored_at DESC, {RUN} DESC, prediction"
    )
    latest_df = top_n_per_group(
        predictions_df.filter(has_prediction()), layout.truth_key, latest_first_order
    )
    return top_n_per_group(
        latest_df,
        [layout.regime],
        f"prediction, {ident(layout.unit)}",
        units_per_regime,
        "urgency",
    ).select(
        layout.regime,
        "urgency",
        layout.unit,
        layout.cycle,
        "prediction",
        RUN,
        "scored_at",
    )


def compare_runs(
    predictions_df: DataFrame,
    layout: Layout = ENGINES,
    runs_per_tile: int = RUNS_PER_TILE,
) -> DataFrame:
    """Return one row per pair of runs with shared readings, comparing their errors on those readings only.

    Predictions are deduplicated by reading and run, so a reading only generates pairs that appear in the result, and
    these are partially aggregated in the join task. To limit skew, each reading's runs are split into tiles and each
    tile pair gets its own join key, so no task generates more than ``runs_per_tile`` squared pairs per reading.
    """
    reading_key = [*layout.truth_key, layout.cycle]
    errors_df = top_n_per_group(
        with_error(predictions_df, layout),
        [*reading_key, RUN],
        _latest_prediction_order(layout),
    )
    window = f"PARTITION BY {quote_identifiers(reading_key)}"
    tiled_df = materialize(
        errors_df.select(
            *reading_key,
            RUN,
            "error",
            *to_aliased_columns(
                n_runs=f"count(*) OVER ({window})",
                tile=f"(row_number() OVER ({window} ORDER BY {RUN}) - 1) DIV {runs_per_tile}",
            ),
        ).filter("n_runs > 1")
    )
    right_tiles_expr = f"explode(sequence(tile, (n_runs - 1) DIV {runs_per_tile}))"
    left_df = tiled_df.select(
        *reading_key,
        *to_aliased_columns(
            run_a=RUN, a="abs(error)", tile_a="tile", tile_b=right_tiles_expr
        ),
    )
    right_df = tiled_df.select(
        *reading_key,
        *to_aliased_columns(
            run_b=RUN,
            b="abs(error)",
            tile_b="tile",
            tile_a="explode(sequence(0L, tile))",
        ),
    )
    tolerance = f"1e-{ERROR_DECIMALS}D"
    pairs_df = left_df.join(right_df, [*reading_key, "tile_a", "tile_b"]).filter(
        "run_a < run_b"
    )
    return pairs_df.groupBy("run_a", "run_b").agg(
        *to_aliased_columns(
            n_shared="count(*)",
            rmse_a="sqrt(avg(a * a))",
            rmse_b="sqrt(avg(b * b))",
            n_a_closer=f"count_if(b - a > {tolerance})",
            n_b_closer=f"count_if(a - b > {tolerance})",
        )
    )
