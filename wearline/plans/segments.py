"""Skew-safe window functions over ordered groups of any size.

A plain window sends a whole group to one task, and one endurance rig can hold a third of a fleet's readings. Here a
group that exceeds the skew threshold is split into consecutive segments, and the window runs per segment:

* a frame that looks back a fixed number of rows gets copies of the rows just before its segment (the overlap);
* a running aggregate gets the aggregate of all earlier segments.

Segment boundaries come from a sample of the keys. They only affect partitioning, so results are exact wherever they
fall. Groups of ordinary size are not split, and the rows are shuffled once. Choosing the boundaries scans the key
columns twice, so input that is expensive to compute should be materialized first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import ArrayType

from wearline.functions.sql import (
    to_column_map,
    ident,
    quote_identifiers,
    literal,
    to_aliased_columns,
)
from wearline.plans.joins import null_safe_join
from wearline.plans.sizing import MAX_SHARES, TableStats, get_skew_threshold

SEGMENT = "_segment"
OVERLAP = "_lead_in"

SAMPLES_PER_SEGMENT = 50
# A segment is this many times as long as its overlap.
SEGMENT_TO_OVERLAP_RATIO = 20

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
# SQL templates that merge two partial aggregates, either of which may be null.
MERGE_EXPRESSIONS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}
# JSON options that preserve microsecond precision in timestamps.
JSON_TIMESTAMP_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')"

Aggregates = Mapping[str, tuple[str, str]]


@dataclass(frozen=True)
class Segments:
    """Rows with their segment assignments.

    Attributes:
        rows: the input plus ``SEGMENT`` and ``OVERLAP``. Overlap rows are copies, to be dropped after the window.
        window: the SQL window specification of one segment.
        cut_groups: the segment boundary keys, at most ``MAX_SHARES``; None if no group was split.
    """

    rows: DataFrame
    window: str
    cut_groups: DataFrame | None


def split_into_segments(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    lookback: int = 0,
    stats: TableStats | None = None,
) -> Segments:
    """Splits skewed groups into segments, keeping each row's ``lookback`` preceding rows available in its segment.

    ``order_cols`` sort ascending and must have no ties within a group. Passing ``stats`` saves one scan of the keys,
    or both if no group is skewed.
    """
    keys_df = df.select(*group_cols, *order_cols)
    window = f"PARTITION BY {quote_identifiers([*group_cols, SEGMENT])} ORDER BY {quote_identifiers(order_cols)}"
    threshold = get_skew_threshold(keys_df, stats)
    boundaries = (
        _choose_boundaries(keys_df, group_cols, order_cols, lookback, threshold)
        if threshold
        else []
    )
    df = df.withColumn(SEGMENT, lit(0))
    if not boundaries:
        return Segments(df.withColumn(OVERLAP, lit(False)), window, None)

    def to_array_sql(json_keys: Sequence[str]) -> str:
        json_array = "[" + ",".join(json_keys) + "]"
        return f"from_json({literal(json_array)}, {literal(ArrayType(keys_df.schema).json())}, {JSON_TIMESTAMP_OPTIONS})"

    # Count the boundaries at or before each row with a binary search, one projection per step.
    for level in reversed(range(len(boundaries).bit_length())):
        midpoints = to_array_sql(boundaries[2**level - 1 :: 2 ** (level + 1)])
        in_upper_half = f"IF(struct({quote_identifiers(keys_df.columns)}) >= get({midpoints}, {SEGMENT}), 1, 0)"
        df = df.withColumn(SEGMENT, F.expr(f"2 * {SEGMENT} + {in_upper_half}"))

    # Boundaries alternate between overlap start and segment start, so an odd count means the row is in an overlap.
    overlap_expr = (
        f"explode(IF({SEGMENT} % 2 = 1, array(false, true), array(false)))"
        if lookback
        else "false"
    )
    df = df.withColumn(OVERLAP, F.expr(overlap_expr))
    df = df.withColumn(SEGMENT, F.expr(f"shiftright({SEGMENT}, 1) + INT({OVERLAP})"))
    return Segments(
        df,
        window,
        df.sparkSession.range(0, 1, 1, 1).selectExpr(
            f"inline({to_array_sql(boundaries[1::2])})"
        ),
    )


def _choose_boundaries(
    keys_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    lookback: int,
    threshold: int,
) -> list[str]:
    """Returns the boundary keys as JSON in ascending order: an overlap start and a segment start for each split.

    An overlap starts ``lookback`` sampled rows before its segment, so it is guaranteed to hold at least that many rows.
    """
    stride = max(
        min(threshold, max(SAMPLES_PER_SEGMENT, SEGMENT_TO_OVERLAP_RATIO * lookback)),
        lookback + 1,
    )
    key = f"struct({quote_identifiers(keys_df.columns)})"
    window = _window_spec(group_cols, order_cols)
    # Hash-based sampling gives the same boundaries regardless of partitioning and row order.
    boundaries_df = (
        keys_df.filter(
            f"pmod(xxhash64({quote_identifiers(keys_df.columns)}), {threshold}) < {stride}"
        )
        .select(
            *to_aliased_columns(
                cut=key,
                lead_in=f"lag({key}, {lookback}) OVER ({window})",
                n=f"row_number() OVER ({window})",
            )
        )
        .filter(f"n % {stride} = 0")
        .orderBy("cut")
        .limit(MAX_SHARES)
    )
    pairs = boundaries_df.selectExpr(
        f"to_json(lead_in, {JSON_TIMESTAMP_OPTIONS})",
        f"to_json(cut, {JSON_TIMESTAMP_OPTIONS})",
    ).collect()
    return [boundary for pair in pairs for boundary in pair]


def _window_spec(group_cols: Sequence[str], order_cols: Sequence[str]) -> str:
    return (
        f"PARTITION BY {quote_identifiers(group_cols)} " if group_cols else ""
    ) + f"ORDER BY {quote_identifiers(order_cols)}"


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    before: Aggregates,
    overall: Aggregates | None = None,
) -> DataFrame:
    """Adds aggregates over the preceding rows of each row's group (``before``) and over the whole group (``overall``).

    Both map an output column name to a function (``sum``, ``min`` or ``max``) and the SQL expression to aggregate.
    An aggregate over no rows is null. If ``group_cols`` is empty, the whole table is treated as one group.
    """
    aggregates = {**before, **(overall or {})}
    frames = {
        name: PRECEDING_ROWS_FRAME if name in before else ALL_ROWS_FRAME
        for name in aggregates
    }
    agg_exprs = {
        name: f"{function}({argument})"
        for name, (function, argument) in aggregates.items()
    }

    segments = split_into_segments(df, group_cols, order_cols)
    result = segments.rows.withColumns(
        to_column_map(
            {
                name: f"{expr} OVER ({segments.window} {frames[name]})"
                for name, expr in agg_exprs.items()
            }
        )
    )
    if segments.cut_groups is None:
        return result.select(*df.columns, *aggregates)

    skewed_df = segments.rows
    if group_cols:
        skewed_df = null_safe_join(
            skewed_df,
            broadcast(segments.cut_groups.select(*group_cols)),
            group_cols,
            "left_semi",
        )
    carry_exprs, merge_exprs = {}, {}
    for name, (function, _) in aggregates.items():
        carry_col = f"_carried_{name}"
        carry_exprs[carry_col] = (
            f"{function}({ident(name)}) OVER ({_window_spec(group_cols, [SEGMENT])} {frames[name]})"
        )
        # For ``overall`` aggregates, the cross-segment value already includes the row's own segment.
        template = (
            MERGE_EXPRESSIONS[function] if name in before else "coalesce({0}, {1})"
        )
        merge_exprs[name] = template.format(ident(carry_col), ident(name))
    # Small enough to broadcast: one row per segment of a split group, so at most two per split.
    carry_df = (
        skewed_df.groupBy(*group_cols, SEGMENT)
        .agg(*to_aliased_columns(agg_exprs))
        .select(*group_cols, SEGMENT, *to_aliased_columns(carry_exprs))
    )
    result = null_safe_join(
        result, broadcast(carry_df), [*group_cols, SEGMENT], "left"
    ).withColumns(to_column_map(merge_exprs))
    return result.select(*df.columns, *aggregates)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Adds a 1-based row number within each group, as a 64-bit integer."""
    counted_df = with_running_aggregates(
        df, group_cols, order_cols, {output_col: ("sum", "1")}
    )
    return counted_df.withColumn(
        output_col, F.expr(f"coalesce({ident(output_col)}, 0) + 1")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    count: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Returns the first ``count`` rows per group by the SQL ordering ``order_by``, ranked in ``rank_col`` if given.

    No segmentation is needed: Spark applies a row number limit of up to 1,000 in every map task, before the shuffle.
    """
    row_number_col = rank_col or "_rank"
    ranked_df = df.withColumn(
        row_number_col,
        F.expr(
            f"row_number() OVER (PARTITION BY {quote_identifiers(group_cols)} ORDER BY {order_by})"
        ),
    )
    top_df = ranked_df.filter(f"{ident(row_number_col)} <= {count}")
    return top_df if rank_col else top_df.drop(row_number_col)
