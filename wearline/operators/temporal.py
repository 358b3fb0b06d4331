"""Trend features over each unit's time series. Inputs are valid readings (see ``readings.get_valid_readings``).

Windows are measured in rows, not cycles; they end at the current row and never span units. The statistics are:

``diff``              change since the previous row; 0 if either value is missing
``rmean<w>``          mean of the non-null values in the last ``w`` rows; null if there are none
``rstd<w>``           their sample standard deviation; 0 with fewer than two values
``rslope<w>``         their least-squares slope against row position; 0 unless all ``w`` values are present
``rslope<w>_valid``   1 if all ``w`` values are present, else 0
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, ByteType, DoubleType, StructField, StructType

from wearline.functions.rolling import POSITION, VALUES, append_statistics
from wearline.functions.sql import (
    array,
    to_column_map,
    ident,
    quote_identifiers,
    to_aliased_columns,
)
from wearline.layout import ENGINES, Layout
from wearline.operators.normalization import SUFFIX
from wearline.plans.segments import OVERLAP, SEGMENT, Segments, split_into_segments
from wearline.plans.sizing import TableStats
from wearline.plans.staging import split_into_waves, materialize_compressed

DEFAULT_WINDOWS = (5, 20)


class OutputPartitioning(NamedTuple):
    """Target partitioning of the statistics, applied to the input readings to avoid shuffling the much wider output.

    Attributes:
        tasks: the number of partitions.
        stored: materialize the sorted readings, so every pass gets the same rows in the same order without a shuffle.
        by_number: range-partition by unit number, matching the partitioning of a stored table.
        waves: the number of batches to shuffle units in. If ``stored``, each shuffle is released before the next.
    """

    tasks: int
    stored: bool = False
    by_number: bool = False
    waves: int = 1

    def deal(self, segments: Segments, layout: Layout) -> list[DataFrame]:
        """Split the rows into waves and repartition each wave."""
        # Spark drops a constant segment from the window's partition key, so including it here would add a shuffle.
        partition_key = [
            *layout.unit_key,
            *([] if segments.cut_groups is None else [SEGMENT]),
        ]
        waves = split_into_waves(segments.rows, layout.unit_key, self.waves)
        if self.by_number:
            return [
                wave.repartitionByRange(
                    self.tasks, *dict.fromkeys([layout.unit, *partition_key])
                )
                for wave in waves
            ]
        return [wave.repartition(self.tasks, *partition_key) for wave in waves]


def moving_moments(windows: Sequence[int] = DEFAULT_WINDOWS) -> list[str]:
    return [f"{prefix}{size}" for size in windows for prefix in ("rmean", "rstd")]


def moving_slopes(windows: Sequence[int] = DEFAULT_WINDOWS) -> list[str]:
    return [f"rslope{size}{suffix}" for size in windows for suffix in ("", "_valid")]


def all_statistics(windows: Sequence[int] = DEFAULT_WINDOWS) -> list[str]:
    return ["diff", *moving_moments(windows), *moving_slopes(windows)]


def window_sizes(statistics: Sequence[str]) -> list[int]:
    """Validate the statistic names and return their distinct window sizes in ascending order."""
    for name in statistics:
        if not re.fullmatch(r"diff|r(mean|std)[1-9]\d*|rslope[1-9]\d*(_valid)?", name):
            raise ValueError(f"Unknown rolling statistic: {name}")
    return sorted(
        {int(size) for name in statistics for size in re.findall(r"\d+", name)}
    )


def lookback(statistics: Sequence[str]) -> int:
    """Return the number of preceding rows needed to compute the statistics."""
    return max([1 + ("diff" in statistics), *window_sizes(statistics)]) - 1


def _as_doubles(columns: Sequence[str]) -> str:
    return array(f"DOUBLE({ident(name)})" for name in columns)


def differences(
    df: DataFrame, columns: Sequence[str], layout: Layout = ENGINES
) -> DataFrame:
    """Return the ids and ``<column>_diff`` for each column, using a single ``lag`` over an array of all columns."""
    packed = df.select(*layout.ids, *to_aliased_columns(now=_as_doubles(columns)))
    segments = split_into_segments(
        packed, layout.unit_key, layout.series_order, lookback=1
    )
    lagged = segments.rows.withColumns(
        to_column_map(before=f"lag(now) OVER ({segments.window})")
    ).filter(f"NOT {OVERLAP}")
    return lagged.select(
        *layout.ids,
        *to_aliased_columns(
            {
                f"{name}_diff": f"coalesce(get(now, {index}) - get(before, {index}), 0D)"
                for index, name in enumerate(columns)
            }
        ),
    )


def rolling_statistics(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Sequence[str],
    keep: Sequence[str],
    layout: Layout = ENGINES,
    table_stats: TableStats | None = None,
    placement: OutputPartitioning | None = None,
) -> DataFrame:
    """Return the ``keep`` columns and one array per statistic, with an element for each of ``columns``.

    All statistics share one shuffle and one sort. ``table_stats`` gives the size of the units' series, if known.
    """
    # Pack the inputs into one array: Arrow conversion costs more per column than the computation itself.
    unpack_exprs = {
        name: f"get({VALUES}, {index})"
        for index, name in enumerate(columns)
        if name in keep
    }
    passthrough_cols = [name for name in keep if name not in unpack_exprs]
    packed = df.selectExpr(
        *map(
            ident,
            dict.fromkeys([*passthrough_cols, *layout.unit_key, *layout.series_order]),
        ),
        f"{_as_doubles(columns)} AS {VALUES}",
    )
    segments = split_into_segments(
        packed, layout.unit_key, layout.series_order, lookback(statistics), table_stats
    )
    waves = [
        wave.withColumns(
            to_column_map({POSITION: f"row_number() OVER ({segments.window})"})
        )
        .sortWithinPartitions(*layout.unit_key, SEGMENT, *layout.series_order)
        .selectExpr(*map(ident, passthrough_cols), OVERLAP, VALUES, POSITION)
        for wave in (placement.deal(segments, layout) if placement else [segments.rows])
    ]

    retained_cols = [*passthrough_cols, OVERLAP, *([VALUES] if unpack_exprs else [])]
    kernel = partial(
        append_statistics,
        keep=retained_cols,
        statistics=list(statistics),
        windows=window_sizes(statistics),
    )
    statistic_fields = [
        StructField(
            name, ArrayType(ByteType() if name.endswith("_valid") else DoubleType())
        )
        for name in statistics
    ]
    schema = StructType(
        [*(waves[0].schema[name] for name in retained_cols), *statistic_fields]
    )
    should_materialize = placement and placement.stored
    result = reduce(
        DataFrame.union,
        [
            (
                materialize_compressed(wave, kernel, schema)
                if should_materialize
                else wave.mapInArrow(kernel, schema)
            )
            for wave in waves
        ],
    )
    if len(waves) > 1:
        result = result.coalesce(placement.tasks)
    output_exprs = {name: unpack_exprs.get(name, ident(name)) for name in keep}
    return result.filter(f"NOT {OVERLAP}").select(
        *to_aliased_columns(output_exprs), *statistics
    )


def trend_arrays(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    windows: Sequence[int] = DEFAULT_WINDOWS,
    layout: Layout = ENGINES,
) -> DataFrame:
    """Compute every statistic as an array. Raise if all input values are null, which indicates an upstream failure."""
    require_non_null_value(df, columns)
    return rolling_statistics(df, columns, all_statistics(windows), keep, layout)


def require_non_null_value(df: DataFrame, columns: Sequence[str]) -> None:
    if not columns or (
        df.filter(f"coalesce({quote_identifiers(columns)}) IS NOT NULL").isEmpty()
        and not df.isEmpty()
    ):
        raise ValueError(
            "Every sensor value is missing, so there are no trends to compute."
        )


def trend_columns(columns: Sequence[str], statistics: Sequence[str]) -> dict[str, str]:
    """Map each trend feature name, ``<sensor>_<statistic>``, to the SQL expression for its array element.

    The order determines which of two correlated features is kept. Features are grouped by statistic, except that each
    slope is immediately followed by its validity flag.
    """
    statistic_groups = defaultdict(list)
    for statistic in statistics:
        statistic_groups[statistic.removesuffix("_valid")].append(statistic)
    return {
        f"{column.removesuffix(SUFFIX)}_{statistic}": f"get({statistic}, {index})"
        for group in statistic_groups.values()
        for index, column in enumerate(columns)
        for statistic in group
    }


def with_trend_columns(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Sequence[str],
    layout: Layout = ENGINES,
    table_stats: TableStats | None = None,
    placement: OutputPartitioning | None = None,
) -> DataFrame:
    """Add one feature column per input column and statistic."""
    with_arrays = rolling_statistics(
        df, columns, statistics, df.columns, layout, table_stats, placement
    )
    return with_arrays.withColumns(
        to_column_map(trend_columns(columns, statistics))
    ).drop(*statistics)
