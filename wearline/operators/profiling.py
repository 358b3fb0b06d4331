"""Data profiling: counts and distributions of fleet data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.functions.sql import (
    array,
    to_column_map,
    ident,
    quote_identifiers,
    literal,
    to_aliased_columns,
)
from wearline.layout import ENGINES, Layout
from wearline.operators.columns import union_by_name, with_column_names
from wearline.operators.readings import nan_as_null
from wearline.plans.joins import SkewAwareLookup
from wearline.plans.staging import materialize
from wearline.sources.deliveries import DELIVERY_ID_COLUMN, extract_readings
from wearline.sources.manifests import compact_type

ALL = "all"
# A HyperLogLog sketch with 2^14 registers estimates a distinct count with a standard error below 1%.
SKETCH_PRECISION = 14


def column_profile(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the type, missing count (null or NaN) and exact distinct count per group and ``column_name``."""
    dtypes = [compact_type(df.schema[name].dataType) for name in columns]
    # Use a separate field per type, because distinct large integers could become equal when cast to double.
    sql_type_by_dtype = {"int": "BIGINT", "float": "DOUBLE"}
    column_types = [sql_type_by_dtype.get(dtype, "STRING") for dtype in dtypes]
    distinct_types = sorted(set(column_types))
    value_structs = array(
        f"struct({index} AS column_name, "
        + ", ".join(
            f"CAST({ident(name) if sql_type == column_type else 'NULL'} AS {sql_type}) AS as_{sql_type}"
            for sql_type in distinct_types
        )
        + ")"
        for index, (name, column_type) in enumerate(zip(columns, column_types))
    )
    unpivoted = nan_as_null(df).selectExpr(
        *map(ident, group_cols), f"inline({value_structs})"
    )
    is_missing = " AND ".join(f"as_{sql_type} IS NULL" for sql_type in distinct_types)
    profile = (
        unpivoted.groupBy(*unpivoted.columns)
        .agg(*to_aliased_columns(n="count(*)"))
        .groupBy(*group_cols, "column_name")
        .agg(
            *to_aliased_columns(
                dtype=f"{literal(dtypes)}[column_name]",
                n_rows="sum(n)",
                n_missing=f"sum(IF({is_missing}, n, 0))",
                n_distinct=f"count_if(NOT ({is_missing}))",
            )
        )
    )
    flagged = profile.withColumns(
        to_column_map(all_missing="n_missing = n_rows", any_missing="n_missing > 0")
    )
    return with_column_names(flagged, columns, "column_name")


def count_duplicate_rows(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count duplicate rows per group, comparing ``columns`` and treating all nulls and NaNs as equal."""
    row_counts = (
        nan_as_null(df)
        .groupBy(*group_cols, *columns)
        .agg(*to_aliased_columns(copies="count(*)"))
    )
    return row_counts.groupBy(*group_cols).agg(
        *to_aliased_columns(
            n_rows="sum(copies)",
            n_distinct="count(*)",
            n_duplicates="sum(copies - 1)",
            n_repeated_groups="count_if(copies > 1)",
            max_copies="max(copies)",
        )
    )


def summarize_fleet(df: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Return row count, unit count and max cycle of valid readings per split and regime, with totals under ``all``."""
    split = ident(layout.split)
    regime = ident(layout.regime)
    unit_stats = df.groupBy(layout.split, *layout.truth_key).agg(
        *to_aliased_columns(n="count(*)", last=f"max({ident(layout.cycle)})")
    )
    # Add a placeholder row so the rollup emits a grand total even for empty input.
    totals = (
        union_by_name([unit_stats, df.sparkSession.sql("SELECT 0L AS n")])
        .rollup(layout.split, layout.regime)
        .agg(
            *to_aliased_columns(
                level="grouping_id()",
                n_rows="sum(n)",
                n_units="count(last)",
                n_unit_numbers=f"count(DISTINCT {ident(layout.unit)})",
                max_cycle="max(last)",
            )
        )
        .filter("n_rows > 0 OR level = 3")
    )
    rank = f"row_number() OVER (PARTITION BY level, {split} ORDER BY n_rows DESC, {regime})"
    return totals.withColumns(
        to_column_map(
            {
                layout.split: f"IF(level = 3, '{ALL}', {split})",
                layout.regime: f"IF(level > 0, '{ALL}', {regime})",
            },
            size_rank=f"IF(level = 0, {rank}, NULL)",
        )
    ).drop("level")


def fleet_activity(df: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Estimate distinct units and readings per regime and month, merging the HLL sketches for the ``all`` period."""

    def hll_sketch_sql(key: Sequence[str]) -> str:
        return f"hll_sketch_agg(xxhash64({quote_identifiers(key)}), {SKETCH_PRECISION})"

    monthly = df.groupBy(
        layout.regime,
        *to_aliased_columns(month=f"trunc(DATE({ident(layout.loaded_at)}), 'month')"),
    ).agg(
        *to_aliased_columns(
            n="count(*)",
            units=hll_sketch_sql(layout.unit_key),
            readings=hll_sketch_sql(layout.reading_key),
        )
    )
    periods = monthly.withColumns(
        to_column_map(period=f"explode(array(date_format(month, 'yyyy-MM'), '{ALL}'))")
    )
    return periods.groupBy(layout.regime, "period").agg(
        *to_aliased_columns(
            n_rows="sum(n)",
            units_estimate="hll_sketch_estimate(hll_union_agg(units))",
            readings_estimate="hll_sketch_estimate(hll_union_agg(readings))",
        )
    )


def histograms(df: DataFrame, group_cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Count the integers in ``value`` in equal-width bins between each group's min and max, including empty bins.

    The last bin includes its upper edge. A group with one distinct value uses the range ``value +/- 0.5``. Bins are
    assigned with integer arithmetic, so a value on an edge cannot be rounded into the wrong bin.
    """
    value_counts = materialize(
        df.filter("value IS NOT NULL")
        .groupBy(*group_cols, "value")
        .agg(*to_aliased_columns(n="count(*)"))
    )
    width = "CAST(max(value) AS DECIMAL(20)) - min(value)"
    ranges = SkewAwareLookup(
        value_counts.groupBy(*group_cols).agg(
            *to_aliased_columns(low="min(value)", width=width)
        ),
        group_cols,
    )
    bin_index = f"IF(width = 0, {bins // 2}, least((CAST(value AS DECIMAL(20)) - low) * {bins} DIV width, {bins - 1}))"
    bin_counts = (
        ranges.attach(value_counts, "value")
        .withColumns(to_column_map(place=bin_index))
        .groupBy(*group_cols, "low", "width")
        .agg(
            *to_aliased_columns(
                counts=array(f"sum(IF(place = {index}, n, 0))" for index in range(bins))
            )
        )
    )

    def bin_edge_sql(index: str) -> str:
        return f"IF(width = 0, low - 0.5D + {index} / {bins}D, low + DOUBLE(width) * {index} / {bins}D)"

    return bin_counts.selectExpr("*", "posexplode(counts) AS (place, n_values)").select(
        *group_cols,
        *to_aliased_columns(
            bin_no="place + 1",
            low_edge=bin_edge_sql("place"),
            high_edge=bin_edge_sql("(place + 1)"),
        ),
        "n_values",
    )


def raw_file_profile(lines: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Profile each train or test file in ``lines``: row counts, duplicates, and incomplete and constant columns."""
    columns = [layout.unit, layout.cycle, *layout.measures]
    accepted_values = {
        name: f"IF(rejected_because IS NULL, {ident(name)}, NULL)" for name in columns
    }
    parsed = extract_readings(lines, layout, keep_blank=True)
    row_counts = parsed.groupBy(
        DELIVERY_ID_COLUMN,
        "file_name",
        *to_aliased_columns(accepted_values, is_row="rejected_because IS NULL"),
    ).agg(*to_aliased_columns(copies="count_if(NOT is_blank)"))

    def matching_columns_sql(condition: str) -> str:
        names = array(
            f"IF({condition.format(ident(name))}, {literal(name)}, NULL)"
            for name in columns
        )
        return f"array_compact({names})"

    return row_counts.groupBy(DELIVERY_ID_COLUMN, "file_name").agg(
        *to_aliased_columns(
            n_rows="sum(IF(is_row, copies, 0))",
            n_rejected="sum(IF(is_row, 0, copies))",
            n_units=f"count(DISTINCT {ident(layout.unit)})",
            n_duplicates="sum(IF(is_row, copies - 1, 0))",
            incomplete_columns=matching_columns_sql("count({0}) < count_if(is_row)"),
            constant_columns=matching_columns_sql("min({0}) = max({0})"),
        )
    )
