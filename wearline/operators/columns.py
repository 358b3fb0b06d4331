"""Operators for selecting, validating and reshaping columns, and for unioning DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from wearline.functions.sql import (
    array,
    to_column_map,
    ident,
    literal,
    to_aliased_columns,
)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    existing_cols = set(df.columns)
    if missing_cols := [name for name in required_cols if name not in existing_cols]:
        raise ValueError(
            f"Columns missing from {table_name}: {', '.join(missing_cols)}"
        )


def require_distinct_names(df: DataFrame, table_name: str) -> None:
    if duplicate_cols := [
        name for name, count in Counter(df.columns).items() if count > 1
    ]:
        raise ValueError(
            f"Column names used more than once in {table_name}: {', '.join(duplicate_cols)}"
        )


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence."""
    names = df.columns
    positional_df = df.toDF(*(f"_{index}" for index in range(len(names))))
    return positional_df.select(
        *to_aliased_columns({name: f"_{names.index(name)}" for name in names})
    )


def drop_null_columns(df: DataFrame, any_null: bool = False) -> DataFrame:
    """Drop all-null columns, or those with any null if ``any_null`` is set. An empty DataFrame keeps all columns."""
    n_rows, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({ident(name)})" for name in df.columns)
    ).first()
    min_non_null = n_rows if any_null else min(n_rows, 1)
    return df.drop(
        *(
            name
            for name, count in zip(df.columns, non_null_counts)
            if count < min_non_null
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str], index_col: str
) -> DataFrame:
    """Unpivot to long format, including nulls: ``keep``, the source column's index as ``index_col``, and ``value``.

    Indices are cheaper to group and sort by than names; ``with_column_names`` maps them back to names afterwards.
    """
    return df.selectExpr(
        *map(ident, keep),
        f"posexplode({array(map(ident, columns))}) AS ({ident(index_col)}, value)",
    )


def with_column_names(
    df: DataFrame, columns: Sequence[str], *index_cols: str
) -> DataFrame:
    return df.withColumns(
        to_column_map(
            {name: f"{literal(list(columns))}[{ident(name)}]" for name in index_cols}
        )
    )


def aggregate_per_column(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    variable_col: str,
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    """Apply the same SQL aggregates of ``value`` to each column, in one pass with one small shuffle."""
    aggregated_df = (
        unpivot_columns(df, group_cols, columns, variable_col)
        .groupBy(*group_cols, variable_col)
        .agg(*to_aliased_columns(agg_exprs))
    )
    return with_column_names(aggregated_df, columns, variable_col)
