"""Group k-fold cross-validation by unit. Adjacent readings are so similar that splitting a unit would leak data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wearline.functions.sql import array, to_column_map, to_aliased_columns
from wearline.layout import ENGINES, Layout
from wearline.plans.joins import SkewAwareLookup
from wearline.plans.segments import with_row_number
from wearline.plans.staging import materialize

DEFAULT_FOLDS = 5


def assign_unit_folds(
    df: DataFrame,
    n_folds: int = DEFAULT_FOLDS,
    layout: Layout = ENGINES,
    allow_empty: bool = False,
) -> DataFrame:
    """Return one row per unit with ``n_rows`` and its 1-based ``fold``.

    Units are ranked by size and assigned in serpentine order (1, 2, 3, 3, 2, 1, ...), so fold row counts differ
    by at most the size of the largest unit, and the result is independent of row order.
    """
    unit_sizes_df = materialize(
        df.groupBy(*layout.unit_key).agg(*to_aliased_columns(n_rows="count(*)"))
    )
    if not allow_empty and (n_units := unit_sizes_df.count()) < n_folds:
        raise ValueError(
            f"Cannot make {n_folds} folds of whole units from {n_units} units."
        )
    ranked_df = with_row_number(
        unit_sizes_df.withColumns(to_column_map(shortness="-n_rows")),
        [],
        ["shortness", *layout.unit_key],
        "rank",
    )
    offset_expr = f"(rank - 1) % {2 * n_folds}"
    return ranked_df.select(
        *layout.unit_key,
        "n_rows",
        *to_aliased_columns(
            fold=f"INT(least({offset_expr} + 1, {2 * n_folds} - {offset_expr}))"
        ),
    )


def with_folds(
    df: DataFrame, n_folds: int = DEFAULT_FOLDS, layout: Layout = ENGINES
) -> DataFrame:
    """Add a ``fold`` column with the fold assigned to each row's unit."""
    return SkewAwareLookup(
        assign_unit_folds(df, n_folds, layout).drop("n_rows"), layout.unit_key
    ).attach(df, layout.record)


def audit_folds(
    assigned_df: DataFrame,
    n_folds: int = DEFAULT_FOLDS,
    layout: Layout = ENGINES,
    weight: str = "1",
) -> DataFrame:
    """Return training and validation row and unit counts per ``fold``, plus the number of units in both sets.

    ``weight`` is a SQL expression for the number of readings that a row represents.
    """
    fold_counts_expr = array(
        f"sum(IF(fold = {fold}, {weight}, 0))" for fold in range(1, n_folds + 1)
    )
    unit_counts_df = assigned_df.groupBy(*layout.unit_key).agg(
        *to_aliased_columns(total=f"sum({weight})", held=fold_counts_expr)
    )
    audits_expr = array(
        f"""struct(
            {index + 1} AS fold,
            coalesce(sum(total - held[{index}]), 0) AS n_train_rows,
            coalesce(sum(held[{index}]), 0) AS n_validation_rows,
            count_if(held[{index}] < total) AS n_train_units,
            count_if(held[{index}] > 0) AS n_validation_units,
            count_if(held[{index}] > 0 AND held[{index}] < total) AS n_shared_units)"""
        for index in range(n_folds)
    )
    return unit_counts_df.agg(*to_aliased_columns(audits=audits_expr)).selectExpr(
        "inline(audits)"
    )


def require_no_leakage(
    assigned_df: DataFrame, n_folds: int = DEFAULT_FOLDS, layout: Layout = ENGINES
) -> dict[int, int]:
    """Return each fold's validation row count, raising if a unit is in both its training and validation sets."""
    audit_rows = audit_folds(assigned_df, n_folds, layout).collect()
    if leaking_folds := [row.fold for row in audit_rows if row.n_shared_units]:
        raise ValueError(f"Some units are on both sides of folds {leaking_folds}.")
    return {row.fold: row.n_validation_rows for row in audit_rows}
