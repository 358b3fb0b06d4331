"""Pearson correlations across many columns, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.functions import moments
from wearline.functions.sql import (
    array,
    to_column_map,
    ident,
    to_aliased_columns,
    pearson,
)
from wearline.operators.columns import unpivot_columns, union_by_name, with_column_names

HIGH_CORRELATION_THRESHOLD = 0.995


def _correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``r`` for column indices ``a <= b`` with at least one complete observation.

    The input is scanned once and not shuffled. Each task emits one row of moments per pair, which are merged by pair.
    """
    values_df = df.select(
        *to_aliased_columns(values=array(f"DOUBLE({ident(name)})" for name in columns))
    )
    partial_moments_df = values_df.mapInArrow(moments.task_moments, moments.SCHEMA)
    # Centre the partial means on the one with the most rows so that a constant column's sums stay exactly 0.
    mean_delta_exprs = {
        f"gap_{side}": f"mean_{side} - max_by(mean_{side}, n) OVER (PARTITION BY a, b)"
        for side in "ab"
    }

    def build_merge_expr(moment_col: str, x: str, y: str) -> str:
        return f"sum({moment_col}) + (sum(n * {x} * {y}) - sum(n * {x}) * sum(n * {y}) / sum(n))"

    merged_moments_df = (
        partial_moments_df.withColumns(to_column_map(mean_delta_exprs))
        .groupBy("a", "b")
        .agg(
            *to_aliased_columns(
                n_pairs="sum(n)",
                squares_a=build_merge_expr("squares_a", "gap_a", "gap_a"),
                squares_b=build_merge_expr("squares_b", "gap_b", "gap_b"),
                products=build_merge_expr("products", "gap_a", "gap_b"),
            )
        )
    )
    corr_expr = "nanvl(try_divide(products, sqrt(squares_a) * sqrt(squares_b)), NULL)"
    return merged_moments_df.selectExpr(
        "a",
        "b",
        "n_pairs",
        f"IF(abs({corr_expr}) > 1, sign({corr_expr}), {corr_expr}) AS r",
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], diagonal: bool = False
) -> DataFrame:
    """Return one row per column pair, with ``column_a`` preceding ``column_b``.

    ``r`` is null if either column is constant over the rows where both have a value.
    """
    last_index = len(columns) - 1
    all_pairs_df = df.sparkSession.sql(
        f"SELECT explode(sequence(0, {last_index})) AS a"
    ).selectExpr("a", f"explode(sequence(a, {last_index})) AS b", "0L AS n_pairs")
    correlations_df = (
        union_by_name([_correlations(df, columns), all_pairs_df])
        .filter("true" if diagonal else "a < b")
        .groupBy(*to_aliased_columns(column_a="a", column_b="b"))
        .agg(*to_aliased_columns(n_pairs="sum(n_pairs)", r="max(r)"))
    )
    return with_column_names(correlations_df, columns, "column_a", "column_b")


def correlations_with(
    df: DataFrame, columns: Sequence[str], target_col: str
) -> DataFrame:
    """Return one row per ``column`` with ``r``, its correlation with ``target_col``."""
    unpivoted_df = unpivot_columns(df, [target_col], columns, "column")
    return with_column_names(
        unpivoted_df.groupBy("column").agg(
            *to_aliased_columns(r=pearson("value", ident(target_col)))
        ),
        columns,
        "column",
    )


def near_copies(
    df: DataFrame, columns: Sequence[str], threshold: float = HIGH_CORRELATION_THRESHOLD
) -> dict[str, str]:
    """Map each redundant column to the first earlier column with which ``abs(r) >= threshold``.

    The earlier column may itself be redundant. Undefined correlations are ignored.
    """
    if len(columns) < 2:
        return {}
    correlated_df = _correlations(df, columns).filter(
        f"a < b AND abs(r) >= {threshold}D"
    )
    first_match_by_index = dict(
        correlated_df.groupBy("b").agg(*to_aliased_columns(a="min(a)")).collect()
    )
    return {
        columns[index]: columns[first_match_by_index[index]]
        for index in sorted(first_match_by_index)
    }
