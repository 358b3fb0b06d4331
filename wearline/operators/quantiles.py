"""Exact and approximate quantiles of multiple columns, for groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This module pre-aggregates to
value counts, which reduces the shuffle, then computes cumulative counts in value order across tasks. Any order
statistic is then a plain aggregate of those rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from wearline.functions.sql import (
    array,
    to_column_map,
    ident,
    literal,
    to_aliased_columns,
)
from wearline.operators.columns import unpivot_columns, with_column_names
from wearline.plans.segments import Aggregates, with_running_aggregates
from wearline.plans.staging import materialize

# Partial sketches are first merged into this many buckets, so no single task has to merge them all.
MERGE_BUCKETS = 512


def value_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    variable_col: str,
    conditions: Mapping[str, str],
) -> DataFrame:
    """Return counts per group, column index (in ``variable_col``) and distinct ``value``, including null.

    ``conditions`` maps each count column to the SQL predicate for the rows it counts. The row for null has zero counts;
    it is kept so that an all-null column still appears in the result.
    """
    unpivoted = unpivot_columns(
        df.withColumns(to_column_map(conditions)),
        [*group_cols, *conditions],
        columns,
        variable_col,
    )
    return unpivoted.groupBy(*group_cols, variable_col, "value").agg(
        *to_aliased_columns(
            {count: f"count(IF({count}, value, NULL))" for count in conditions}
        )
    )


def with_cumulative_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    count_cols: Sequence[str],
    group_aggregates: Aggregates | None = None,
) -> DataFrame:
    """Add ``<count>_below`` (the count of smaller values) and ``<count>_total`` to materialized value counts."""
    cumulative_counts = with_running_aggregates(
        counts_df,
        group_cols,
        ["value"],
        before={f"{count}_below": ("sum", count) for count in count_cols},
        overall={
            **{f"{count}_total": ("sum", count) for count in count_cols},
            **(group_aggregates or {}),
        },
    )
    return cumulative_counts.fillna(0, [f"{count}_below" for count in count_cols])


def quantile(share: Fraction, count: str = "n") -> str:
    """Build a SQL aggregate over cumulative counts that linearly interpolates the value at ``share * (n - 1)``."""
    scaled_position = f"({count}_total - 1) * {share.numerator}"
    lower_index = f"{scaled_position} DIV {share.denominator}"
    remainder = f"max({scaled_position} % {share.denominator})"
    low, high = (
        f"max(IF({count} > 0 AND {count}_below <= {lower_index} + {offset}, value, NULL))"
        for offset in (0, 1)
    )
    return f"IF({remainder} = 0, {low}, {low} + ({high} - {low}) * ({remainder} / {share.denominator}D))"


def order_statistic(share: Fraction) -> str:
    """Build a SQL aggregate over cumulative counts for the smallest value whose empirical CDF is at least ``share``."""
    return f"min(IF((n_below + n) * {share.denominator} >= n_total * {share.numerator}, value, NULL))"


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    variable_col: str,
    probabilities: Mapping[str, Fraction],
    quantile_fn: Callable[[Fraction], str] = quantile,
) -> DataFrame:
    """Return one row per group and column, with ``n_values`` and an exact quantile for each of ``probabilities``."""
    counts_df = materialize(
        value_counts(df, group_cols, columns, variable_col, {"n": "true"})
    )
    quantiles = {
        label: quantile_fn(probability) for label, probability in probabilities.items()
    }
    summary = (
        with_cumulative_counts(counts_df, [*group_cols, variable_col], ["n"])
        .groupBy(*group_cols, variable_col)
        .agg(*to_aliased_columns(n_values="sum(n)", **quantiles))
    )
    return with_column_names(summary, columns, variable_col)


def describe(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return count, mean, sample stddev, exact quartiles and bias-corrected skewness per group and ``column_name``."""
    summary_key = [*group_cols, "column_name"]
    doubles = df.withColumns(
        to_column_map({name: f"DOUBLE({ident(name)})" for name in columns})
    )
    counts_df = (
        unpivot_columns(doubles, group_cols, columns, "column_name")
        .groupBy(*summary_key, "value")
        .agg(*to_aliased_columns(n="count(value)", n_missing="count_if(value IS NULL)"))
    )
    cumulative_counts = with_cumulative_counts(
        materialize(counts_df),
        summary_key,
        ["n"],
        {"value_total": ("sum", "n * value")},
    )

    n = "DOUBLE(sum(n))"
    is_constant = "min(value) = max(value)"
    sum_squares, sum_cubes = (
        f"sum(n * pow(value - try_divide(value_total, n_total), {power}))"
        for power in (2, 3)
    )
    skewness = f"{n} * sqrt({n} - 1) / ({n} - 2) * try_divide({sum_cubes}, pow({sum_squares}, 1.5D))"
    summary = cumulative_counts.groupBy(*summary_key).agg(
        *to_aliased_columns(
            n_missing="sum(n_missing)",
            n_values="sum(n)",
            mean=f"IF({is_constant}, min(value), try_divide(max(value_total), {n}))",
            std=f"CASE WHEN {n} < 2 THEN NULL WHEN {is_constant} THEN 0D ELSE sqrt({sum_squares} / ({n} - 1)) END",
            min_value="min(value)",
            q1=quantile(Fraction(1, 4)),
            median=quantile(Fraction(1, 2)),
            q3=quantile(Fraction(3, 4)),
            max_value="max(value)",
            skewness=f"CASE WHEN {n} < 3 THEN NULL WHEN {is_constant} THEN 0D ELSE {skewness} END",
        )
    )
    return with_column_names(summary, columns, "column_name")


def sketched_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    variable_col: str,
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return the exact ``n_values`` and an array of quantile ``estimates`` (null if no values) per group and column.

    The rank error is at most ``rank_error``, regardless of the values and their order. Each bucket merges deterministic
    sketches (Greenwald and Khanna, 2001), using a quarter of the error budget. It is then summarized by its quantiles
    at the midpoints of equal intervals, using half of the budget. Those points are weighted by bucket size and ranked
    exactly; their number does not grow with the data.
    """
    n_points = math.ceil(1 / rank_error)
    # A single string parses much faster than this many literals for every column.
    midpoints = f"CAST(split('{','.join(str((index + 0.5) / n_points) for index in range(n_points))}', ',') AS ARRAY<DOUBLE>)"
    sketches = array(
        f"struct(count({value}) AS n, percentile_approx({value}, {midpoints}, {4 * n_points}) AS points)"
        for value in (f"nanvl(DOUBLE({ident(column)}), NULL)" for column in columns)
    )
    bucket_sketches = df.groupBy(
        *group_cols, *to_aliased_columns(lane=f"spark_partition_id() % {MERGE_BUCKETS}")
    ).agg(*to_aliased_columns(sketches=sketches))
    merged = (
        bucket_sketches.selectExpr(
            *map(ident, group_cols),
            f"posexplode(sketches) AS ({ident(variable_col)}, sketch)",
        )
        .selectExpr(
            *map(ident, [*group_cols, variable_col]),
            "sketch.n",
            "explode_outer(sketch.points) AS point",
        )
        .groupBy(*group_cols, variable_col)
        .agg(
            *to_aliased_columns(
                n_values=f"sum(n) DIV {n_points}",
                estimates=f"percentile(point, {literal(list(probabilities))}, n)",
            )
        )
    )
    return with_column_names(merged, columns, variable_col)
