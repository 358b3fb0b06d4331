"""Pairwise-complete second moments of many columns, aggregated over the Arrow batches of one task.

Two hundred features form twenty thousand pairs: too many for one SQL aggregation, but three matrix products per batch.
In every matrix below, entry ``[a, b]`` describes column ``a`` on the rows where both ``a`` and ``b`` have a value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

SCHEMA = "a int, b int, n bigint, mean_a double, mean_b double, squares_a double, squares_b double, products double"

# A centred sum of squares below this fraction of the uncentred one is unreliable due to catastrophic cancellation.
CANCELLATION_LIMIT = 1e-6

Moments = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def batch_moments(values: np.ndarray) -> Moments:
    """Compute counts, means, centred sums of squares and centred sums of products; NaN marks a missing value.

    Each column is shifted by its first non-missing value, so that a constant column sums to exactly 0. The rare pairs
    whose complete rows lie far from that value are recomputed from those rows alone.
    """
    is_present = ~np.isnan(values)
    shift = np.nan_to_num(values[is_present.argmax(axis=0), np.arange(values.shape[1])])
    shifted = np.where(is_present, values - shift, 0.0)
    mask = is_present.astype(np.float64)
    count = mask.T @ mask
    sums = shifted.T @ mask
    raw_squares = (shifted * shifted).T @ mask
    shifted_mean = sums / np.maximum(count, 1)
    mean = shift[:, None] + shifted_mean
    squares = raw_squares - sums * shifted_mean
    products = shifted.T @ shifted - sums * shifted_mean.T

    for a, b in np.argwhere(squares < CANCELLATION_LIMIT * raw_squares):
        both_present = is_present[:, a] & is_present[:, b]
        x = values[both_present, a]
        y = values[both_present, b]
        mean[a, b] = x[0] + (x - x[0]).mean()
        centred = x - mean[a, b]
        squares[a, b] = centred @ centred
        products[a, b] = products[b, a] = centred @ (y - y.mean())
    return count, mean, squares, products


def merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    (n_left, mean_left, squares_left, products_left), (
        n_right,
        mean_right,
        squares_right,
        products_right,
    ) = (left, right)
    count = n_left + n_right
    weight_right = n_right / np.maximum(count, 1)
    delta = mean_right - mean_left
    return (
        count,
        np.where(n_left > 0, mean_left + delta * weight_right, mean_right),
        squares_left + squares_right + n_left * weight_right * delta * delta,
        products_left + products_right + n_left * weight_right * delta * delta.T,
    )


def task_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate batches of one list column into one row per index pair ``a <= b`` that has any complete rows."""
    merged = None
    for batch in batches:
        if batch.num_rows:
            values = (
                batch.column(0)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(batch.num_rows, -1)
            )
            with np.errstate(all="ignore"):
                moments = batch_moments(values)
                merged = moments if merged is None else merge_moments(merged, moments)
    if merged is not None:
        count, mean, squares, products = merged
        a, b = np.argwhere(np.triu(count) > 0).T.astype(np.int32)
        yield pa.RecordBatch.from_pydict(
            {
                "a": a,
                "b": b,
                "n": count[a, b].astype(np.int64),
                "mean_a": mean[a, b],
                "mean_b": mean[b, a],
                "squares_a": squares[a, b],
                "squares_b": squares[b, a],
                "products": products[a, b],
            }
        )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
