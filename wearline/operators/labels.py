"""Remaining useful life (RUL) labels for valid readings (see ``readings.get_valid_readings``); truth may be raw.

Each unit's last cycle is aggregated and joined back, because a window would send the unit's whole series to one task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from wearline.functions.sql import to_column_map, ident, to_aliased_columns
from wearline.layout import ENGINES, TRAIN, Layout
from wearline.operators.readings import clean_readings
from wearline.plans.joins import SkewAwareLookup, null_safe_join
from wearline.plans.sizing import TableStats
from wearline.plans.staging import materialize


def min_truth_per_unit(truth: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Return one ``truth`` value per test unit, resolving conflicts conservatively by taking the minimum."""
    return (
        clean_readings(truth, layout)
        .groupBy(*layout.truth_key)
        .agg(*to_aliased_columns(truth=f"min({ident(layout.target)})"))
    )


class UnitLifeStats:
    """Each unit's row count and last cycle from one aggregation, plus its RUL at that cycle if ``truth`` is given."""

    def __init__(
        self, rows: DataFrame, truth: DataFrame | None = None, layout: Layout = ENGINES
    ) -> None:
        join_key = layout.unit_key if truth is None else layout.truth_key
        unit_stats_df = rows.groupBy(*join_key).agg(
            *to_aliased_columns(
                _n_rows="count(*)", last_cycle=f"max({ident(layout.cycle)})"
            )
        )
        self._layout = layout
        self._left = f"try_subtract(last_cycle, {ident(layout.cycle)})"
        if truth is not None:
            unit_stats_df = null_safe_join(
                unit_stats_df, min_truth_per_unit(truth, layout), join_key, "left"
            )
            self._left = f"try_add(truth, {self._left})"
        self._units = SkewAwareLookup(unit_stats_df, join_key)

    def extent(self) -> TableStats:
        return TableStats(
            *self._units.table.selectExpr(
                "coalesce(sum(_n_rows), 0)", "coalesce(max(_n_rows), 0)"
            ).first()
        )

    def label(self, rows: DataFrame) -> DataFrame:
        """Add ``last_cycle``, the target and, if a ground truth table was given, ``truth``."""
        joined_df = self._units.attach(rows, self._layout.record).drop("_n_rows")
        return joined_df.withColumns(to_column_map({self._layout.target: self._left}))


def label_run_to_failure(
    train_df: DataFrame, layout: Layout = ENGINES, whole_series: DataFrame | None = None
) -> DataFrame:
    """Add ``last_cycle`` and the target (cycles remaining until then) to run-to-failure readings.

    If ``train_df`` is only a subset, pass ``whole_series`` to compute the last cycles from the full data.
    """
    return UnitLifeStats(
        train_df if whole_series is None else whole_series, layout=layout
    ).label(train_df)


def label_censored(
    test_df: DataFrame, truth: DataFrame, layout: Layout = ENGINES
) -> DataFrame:
    """Add ``last_cycle``, ``truth`` and the target to in-service readings; the last two are null without truth."""
    return UnitLifeStats(test_df, truth, layout).label(test_df)


def with_labels(
    rows: DataFrame, truth: DataFrame | None = None, layout: Layout = ENGINES
) -> DataFrame:
    """Add only the target, using ``truth`` if given and assuming run to failure otherwise. Keep an existing target."""
    return (
        rows
        if layout.target in rows.columns
        else UnitLifeStats(rows, truth, layout).label(rows).drop("last_cycle", "truth")
    )


def labelled_series(
    rows: DataFrame, truth: DataFrame | None = None, layout: Layout = ENGINES
) -> tuple[DataFrame, TableStats]:
    """Return the ``with_labels`` result and its table stats, so downstream window operations can skip a count."""
    life_stats = UnitLifeStats(rows, truth, layout)
    return (
        rows
        if layout.target in rows.columns
        else life_stats.label(rows).drop("last_cycle", "truth")
    ), life_stats.extent()


def pooled_label_inflation(train_df: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Report per regime how much labels would be inflated if units sharing a number were treated as one machine.

    Such labels count down to the failure of the longest-lived unit with that number. Use this to check whether an
    older label table, or a model trained on one, is still reliable.
    """
    pooled_key = replace(layout, units_span_regimes=True).unit_key
    unit_stats_df = materialize(
        train_df.groupBy(*pooled_key, layout.regime).agg(
            *to_aliased_columns(n="count(*)", own_last=f"max({ident(layout.cycle)})")
        )
    )
    pooled_lookup = SkewAwareLookup(
        unit_stats_df.groupBy(*pooled_key).agg(
            *to_aliased_columns(pooled_last="max(own_last)")
        ),
        pooled_key,
    )
    inflation_df = pooled_lookup.attach(unit_stats_df, layout.regime).withColumns(
        to_column_map(excess="try_subtract(pooled_last, own_last)")
    )
    return inflation_df.groupBy(layout.regime).agg(
        *to_aliased_columns(
            n_units="count(*)",
            n_inflated_units="count_if(excess > 0)",
            n_rows="sum(n)",
            n_inflated_rows="sum(IF(excess > 0, n, 0))",
            mean_excess="sum(n * DOUBLE(excess)) / sum(n)",
            max_excess="max(excess)",
        )
    )


def unit_lifetimes(
    rows: DataFrame, truth: DataFrame, layout: Layout = ENGINES
) -> DataFrame:
    """Return each unit's cycle range and ``total_life``, which includes the ground truth RUL for test units."""
    cycle_col = ident(layout.cycle)
    unit_stats_df = rows.groupBy(layout.split, *layout.truth_key).agg(
        *to_aliased_columns(
            n_rows="count(*)",
            n_cycles=f"count(DISTINCT {cycle_col})",
            first_cycle=f"min({cycle_col})",
            last_cycle=f"max({cycle_col})",
        )
    )
    total_life_expr = (
        f"IF({ident(layout.split)} = '{TRAIN}', last_cycle, try_add(last_cycle, truth))"
    )
    joined_df = null_safe_join(
        unit_stats_df, min_truth_per_unit(truth, layout), layout.truth_key, "left"
    )
    return joined_df.withColumns(to_column_map(total_life=total_life_expr)).drop(
        "truth"
    )
