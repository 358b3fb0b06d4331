"""Trailing-window statistics over a sorted stream of Arrow batches.

Spark's window operator recomputes every sliding frame for each row and function. With 21 sensors and 20-row frames
that dominates a feature build, so the computation is vectorized here over whole batches. Spark still partitions,
sorts and numbers the rows, and a task holds one batch at a time regardless of series length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Input columns: a list with one value per sensor, and the row number within the series.
VALUES = "_values"
POSITION = "_position"

# Rows per block, sized so that the running sums stay in the CPU cache.
BLOCK_ROWS = 1024


def window_statistics(
    values: np.ndarray, row_numbers: np.ndarray, windows: Sequence[int]
) -> dict[str, np.ndarray]:
    """Compute every statistic for the last ``len(row_numbers)`` rows of ``values``.

    ``values`` has one column per sensor, with NaN for missing, and starts with enough lookback rows to fill the longest
    window. ``row_numbers`` is 1-based within each series and keeps windows from crossing into the previous series.

    Sums are taken relative to the latest value in the window. That keeps them accurate when values are large and close
    together, and gives a constant window a standard deviation and slope of exactly 0.
    """
    start = len(values) - len(row_numbers)
    end = len(values)
    is_present = ~np.isnan(values)
    last_valid_index = np.maximum.accumulate(
        np.where(is_present, np.arange(end)[:, None], 0), axis=0
    )
    reference = np.take_along_axis(values, last_valid_index[start:], axis=0)
    row_numbers = np.broadcast_to(row_numbers[:, None], reference.shape).copy()

    diff = values[start:] - values[start - 1 : -1]
    result = {"diff": np.where((row_numbers > 1) & ~np.isnan(diff), diff, 0.0)}
    count = np.zeros(reference.shape, np.int32)
    total, sum_squares, weighted_sum = np.zeros((3, *reference.shape))
    for lag in range(max(windows, default=0)):
        is_valid = is_present[start - lag : end - lag] & (row_numbers > lag)
        shifted = np.where(is_valid, values[start - lag : end - lag] - reference, 0.0)
        count += is_valid
        total += shifted
        sum_squares += shifted * shifted
        weighted_sum += total
        size = lag + 1
        if size in windows:
            # ``weighted_sum`` is now sum(position * value), with position 1 for the oldest and ``size`` for the newest.
            slope = (weighted_sum - total * (size + 1) / 2) / (
                size * (size * size - 1) / 12
            )
            variance = np.maximum(sum_squares - total * total / count, 0.0) / (
                count - 1
            )
            result[f"rmean{size}"] = reference + total / count
            result[f"rstd{size}"] = np.where(count > 1, np.sqrt(variance), 0.0)
            result[f"rslope{size}"] = np.where((count == size) & (size > 1), slope, 0.0)
            result[f"rslope{size}_valid"] = (count == size).astype(np.int8)
    return result


def append_statistics(
    batches: Iterable[pa.RecordBatch],
    keep: Sequence[str],
    statistics: Sequence[str],
    windows: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the ``keep`` columns and one list column per statistic, shaped like ``VALUES``."""
    lookback, values = max([2, *windows]) - 1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch_values = (
            batch[VALUES]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(batch.num_rows, -1)
        )
        lookback_values = (
            np.full((lookback, batch_values.shape[1]), np.nan)
            if values is None
            else values[-lookback:]
        )
        values, row_numbers = (
            np.vstack([lookback_values, batch_values]),
            batch[POSITION].to_numpy(),
        )
        with np.errstate(all="ignore"):
            block_stats = [
                window_statistics(
                    values[row : row + lookback + BLOCK_ROWS],
                    row_numbers[row : row + BLOCK_ROWS],
                    windows,
                )
                for row in range(0, batch.num_rows, BLOCK_ROWS)
            ]
        stat_arrays = [
            _to_list_array(np.vstack([stats[name] for stats in block_stats]))
            for name in statistics
        ]
        yield pa.RecordBatch.from_arrays(
            [*(batch[name] for name in keep), *stat_arrays], [*keep, *statistics]
        )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
