"""Sweep-line detection of present, duplicate and missing cycles in a series.

Each reading adds a coverage delta of +1 at its cycle and -1 at the next. When summed by position, the deltas of
consecutive readings cancel, reducing a series of any length to its endpoints, gaps and duplicates. Only those
positions need to be sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.functions.sql import ident, to_aliased_columns
from wearline.plans.segments import with_running_aggregates
from wearline.plans.staging import materialize


def coverage_deltas(
    df: DataFrame, key: Sequence[str], start_col: str, end_col: str, weight: int = 1
) -> DataFrame:
    """Emit two deltas per row for the cycles ``start_col`` to ``end_col`` inclusive; weight -1 subtracts the range."""
    # Use decimals so the position after the maximum 64-bit cycle does not overflow.
    start_expr = f"CAST({ident(start_col)} AS DECIMAL(20))"
    stop_expr = f"CAST({ident(end_col)} AS DECIMAL(19)) + 1"
    return df.selectExpr(
        *map(ident, key),
        f"stack(2, {start_expr}, {weight}, {stop_expr}, {-weight}) AS (position, step)",
    )


def coverage_intervals(deltas_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Split each series into maximal intervals whose cycles have the same number of ``copies``; 0 marks a gap.

    Each interval has ``first_cycle``, ``last_cycle`` and ``n_cycles``.
    """
    changes_df = materialize(
        deltas_df.groupBy(*key, "position")
        .agg(*to_aliased_columns(step="sum(step)"))
        .filter("step != 0")
    )
    cumulative_df = with_running_aggregates(
        changes_df,
        key,
        ["position"],
        {"copies": ("sum", "step"), "start": ("max", "position")},
    )
    return cumulative_df.filter("start IS NOT NULL").select(
        *key,
        *to_aliased_columns(
            first_cycle="BIGINT(start)",
            last_cycle="BIGINT(position - 1)",
            n_cycles="try_cast(position - start AS BIGINT)",
            copies="copies",
        ),
    )


def find_gaps(deltas_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per maximal interval of missing cycles within a series."""
    gaps_df = coverage_intervals(deltas_df, key).filter("copies = 0")
    return gaps_df.select(
        *key,
        *to_aliased_columns(
            gap_start="first_cycle", gap_end="last_cycle", n_lost_cycles="n_cycles"
        ),
    )


def find_irregular_series(
    df: DataFrame, key: Sequence[str], cycle_col: str
) -> DataFrame:
    """Return one row per series with missing or duplicate cycles. The starting cycle and row order do not matter."""
    deltas_df = coverage_deltas(
        df.filter(f"{ident(cycle_col)} IS NOT NULL"), key, cycle_col, cycle_col
    )
    series_stats_df = (
        coverage_intervals(deltas_df, key)
        .groupBy(*key)
        .agg(
            *to_aliased_columns(
                n_rows="sum(copies * n_cycles)",
                n_repeats="sum(greatest(copies - 1, 0) * n_cycles)",
                n_gaps="count_if(copies = 0)",
                n_lost_cycles="try_sum(IF(copies = 0, n_cycles, 0))",
                first_bad_cycle="min(CASE WHEN copies = 0 THEN last_cycle + 1 WHEN copies > 1 THEN first_cycle END)",
            )
        )
    )
    return series_stats_df.filter("first_bad_cycle IS NOT NULL")
