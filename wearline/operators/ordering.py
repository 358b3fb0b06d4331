"""Row numbering, slicing and sampling of valid readings (see ``readings.get_valid_readings``)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wearline.functions.sql import (
    array,
    to_column_map,
    ident,
    quote_identifiers,
    literal,
    to_aliased_columns,
)
from wearline.layout import ENGINES, Layout
from wearline.operators.columns import unpivot_columns, with_column_names
from wearline.plans.joins import SkewAwareLookup, null_safe_join
from wearline.plans.segments import with_row_number, with_running_aggregates
from wearline.plans.staging import materialize


def _unit_offsets(df: DataFrame, layout: Layout) -> DataFrame:
    """Return each unit's ``n_rows``, its global row offset (``rows_before``) and the table's ``total_rows``."""
    unit_counts = materialize(
        df.groupBy(*layout.unit_key).agg(*to_aliased_columns(n_rows="count(*)"))
    )
    rows_sum = ("sum", "n_rows")
    return with_running_aggregates(
        unit_counts,
        [],
        layout.unit_key,
        {"rows_before": rows_sum},
        {"total_rows": rows_sum},
    ).fillna(0, ["rows_before"])


def with_positions(df: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Add 1-based row numbers ordered by unit and cycle: ``row_no`` (global) and ``unit_row_no`` (per unit)."""
    numbered = with_row_number(df, layout.unit_key, layout.series_order, "unit_row_no")
    offsets = SkewAwareLookup(
        _unit_offsets(df, layout).select(*layout.unit_key, "rows_before"),
        layout.unit_key,
    )
    joined = offsets.attach(numbered, layout.record)
    return joined.select(
        *df.columns,
        *to_aliased_columns(row_no="rows_before + unit_row_no"),
        "unit_row_no",
    )


def slice_rows(
    df: DataFrame, slices: Mapping[str, slice], layout: Layout = ENGINES
) -> DataFrame:
    """Return the rows in each named slice, with ``slice_name`` and a 0-based ``row_index`` in unit and cycle order.

    Slices follow Python list semantics, without a step: ``slice(4)`` is the head and ``slice(-4, None)`` the tail.
    Per-unit row counts locate each slice, so only the units that overlap it are sorted.
    """

    def bound_sql(index: int | None, default: str) -> str:
        return (
            default
            if index is None
            else f"{index}" if index >= 0 else f"total_rows - {-index}"
        )

    if any(row_slice.step not in (None, 1) for row_slice in slices.values()):
        raise ValueError("Slices with a step are not supported.")
    bounds = {
        name: (bound_sql(row_slice.start, "0"), bound_sql(row_slice.stop, "total_rows"))
        for name, row_slice in slices.items()
    }
    overlaps_slice = " OR ".join(
        f"(rows_before < {stop} AND rows_before + n_rows > {start})"
        for start, stop in bounds.values()
    )
    offsets = SkewAwareLookup(
        _unit_offsets(df, layout).filter(overlaps_slice), layout.unit_key
    )
    candidates = materialize(offsets.attach(df, layout.record, "inner"))

    slice_names = array(
        f"IF(row_index >= {start} AND row_index < {stop}, {literal(name)}, NULL)"
        for name, (start, stop) in bounds.items()
    )
    return (
        with_row_number(candidates, layout.unit_key, layout.series_order, "unit_row_no")
        .withColumns(to_column_map(row_index="rows_before + unit_row_no - 1"))
        .select(
            *to_aliased_columns(slice_name=f"explode(array_compact({slice_names}))"),
            "row_index",
            *df.columns,
        )
    )


def sample_rows(
    df: DataFrame, size: int, seed: int, layout: Layout = ENGINES
) -> DataFrame:
    """Sample the ``size`` rows with the smallest MD5 digest of seed and row id, or all rows if there are fewer.

    The sample does not depend on the order or partitioning of the table.
    """
    digest = f"md5(concat('{seed}:', {ident(layout.record)}))"
    # A top-k sends k rows from every task to a single task. Digests are uniform, so prefiltering to about twice the
    # sample size avoids most of that transfer. The count check guarantees that the k smallest digests remain.
    fraction = (2 * size + 100) / max(df.count(), 1)
    if fraction < 1:
        candidates = materialize(
            df.filter(f"{digest} < '{int(fraction * 16**32):032x}'")
        )
        df = candidates if candidates.count() >= size else df
    return df.orderBy(expr(digest), layout.record).limit(size)


def unit_trajectories(
    df: DataFrame, n_units: int = 5, layout: Layout = ENGINES
) -> DataFrame:
    """Return the series of the units with the lowest row ids in long format: ``unit_rank``, ``sensor``, ``reading``."""
    key = layout.unit_key
    first_units = (
        df.groupBy(*key)
        .agg(*to_aliased_columns(first_row=f"min({ident(layout.record)})"))
        .orderBy("first_row")
        .limit(n_units)
    )
    ranked = (
        first_units.agg(
            *to_aliased_columns(
                listed=f"sort_array(collect_list(struct(first_row, {quote_identifiers(key)})))"
            )
        )
        .selectExpr("posexplode(listed) AS (place, item)")
        .selectExpr(*(f"item.{ident(name)}" for name in key), "place + 1 AS unit_rank")
    )
    trajectories = unpivot_columns(
        null_safe_join(df, broadcast(ranked), key),
        [*layout.ids, "unit_rank"],
        layout.sensors,
        "sensor",
    )
    return with_column_names(trajectories, layout.sensors, "sensor").withColumnRenamed(
        "value", "reading"
    )
