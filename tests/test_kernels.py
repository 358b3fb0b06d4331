"""Tests comparing the numeric kernels with reference implementations on arbitrary values and batch sizes."""

from __future__ import annotations

import statistics

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from wearline.functions import moments, rolling
from wearline.operators.temporal import all_statistics

READING = st.one_of(
    st.none(), st.just(0.1), st.floats(-1e4, 1e4).map(lambda value: round(value, 3))
)
PROPERTY_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def make_record_batches(
    columns: dict[str, list], batch_size: int
) -> list[pa.RecordBatch]:
    types = {rolling.VALUES: pa.list_(pa.float64()), rolling.POSITION: pa.int32()}
    return pa.table(
        {name: pa.array(values, types[name]) for name, values in columns.items()}
    ).to_batches(batch_size)


def reference_window_statistics(history: list[float | None], window_size: int) -> list:
    window = [value for value in history[-window_size:] if value is not None]
    is_full = len(window) == window_size
    return [
        (
            history[-1] - history[-2]
            if len(history) > 1 and None not in history[-2:]
            else 0.0
        ),
        statistics.mean(window) if window else None,
        statistics.stdev(window) if len(window) > 1 else 0.0,
        (
            statistics.linear_regression(range(window_size), window).slope
            if is_full and window_size > 1
            else 0.0
        ),
        int(is_full),
    ]


def run_rolling_kernel(
    series: list[list[float | None]], window_size: int, batch_size: int
) -> list[list]:
    columns = {
        rolling.VALUES: [[value] for values in series for value in values],
        rolling.POSITION: [
            position for values in series for position in range(1, len(values) + 1)
        ],
    }
    batches = rolling.append_statistics(
        make_record_batches(columns, batch_size),
        [],
        all_statistics([window_size]),
        [window_size],
    )
    return [
        [cell[0] for cell in row.values()]
        for batch in batches
        for row in batch.to_pylist()
    ]


@PROPERTY_SETTINGS
@given(
    st.lists(st.lists(READING, min_size=1, max_size=15), min_size=1, max_size=4),
    st.integers(1, 6),
    st.integers(1, 20),
)
def test_rolling_statistics_match_reference(series, window_size, batch_size):
    expected = [
        reference_window_statistics(values[: end + 1], window_size)
        for values in series
        for end in range(len(values))
    ]
    assert_same_rows(
        enumerate(run_rolling_kernel(series, window_size, batch_size)),
        enumerate(expected),
    )


def test_results_are_identical_regardless_of_batch_and_block_boundaries():
    series = [np.random.default_rng(1).normal(size=3 * rolling.BLOCK_ROWS).tolist()]
    assert run_rolling_kernel(series, 20, 10_000) == run_rolling_kernel(series, 20, 7)


def test_large_constant_values_have_zero_stddev_and_slope():
    *_, last_row = run_rolling_kernel([[-1e12, *[1e9 + 0.1] * 5]], 5, 100)
    assert last_row == [0.0, 1e9 + 0.1, 0.0, 0.0, 1]


@PROPERTY_SETTINGS
@given(
    st.lists(st.lists(READING, min_size=3, max_size=3), min_size=1, max_size=25),
    st.integers(1, 30),
)
def test_moments_use_pairwise_complete_rows(rows, batch_size):
    (result,) = moments.task_moments(
        make_record_batches({rolling.VALUES: rows}, batch_size)
    )
    pairs = {(row["a"], row["b"]): row for row in result.to_pylist()}
    for a, b in [(0, 1), (0, 2), (1, 2)]:
        complete_rows = np.array(
            [(row[a], row[b]) for row in rows if None not in (row[a], row[b])]
        )
        if not len(complete_rows):
            assert (a, b) not in pairs
            continue
        pair, (x, y) = pairs[a, b], (complete_rows - complete_rows.mean(axis=0)).T
        assert pair["n"] == len(complete_rows)
        assert [
            pair["squares_a"],
            pair["squares_b"],
            pair["products"],
        ] == pytest.approx([x @ x, y @ y, x @ y], abs=1e-6)
        assert (pair["squares_a"] == 0) == (len(set(complete_rows[:, 0])) == 1)
        assert (pair["squares_b"] == 0) == (len(set(complete_rows[:, 1])) == 1)
