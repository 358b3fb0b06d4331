"""Tests for boosting pass optimizations: paired bin storage and low-latency worker responses. All data is synthetic."""

from __future__ import annotations

import os
import socket

import numpy as np
import pytest

from tests.test_binned_forest import mark_binning_sample
from tests.test_models import make_training_df
from wearline.functions import histograms
from wearline.ml.binned import BinnedRows
from wearline.ml.boosting import run_rounds


@pytest.mark.parametrize(
    ("width", "n_bins", "n_slots"), [(1, 32, 1), (8, 5, 3), (13, 32, 16), (3, 128, 1)]
)
def test_paired_bins_produce_per_feature_histograms(
    width, n_bins, n_slots, monkeypatch
):
    rng = np.random.default_rng(width)
    bins = rng.integers(0, n_bins, (50_000, width), np.uint8)
    row_indices = np.flatnonzero(rng.random(50_000) < 0.7)
    slots = rng.integers(0, n_slots, len(row_indices))
    values = 1 + 1j * rng.integers(-99, 99, len(row_indices))
    expected = np.zeros((n_slots, width, n_bins), complex)
    np.add.at(
        expected, (slots[:, None], np.arange(width), bins[row_indices]), values[:, None]
    )
    monkeypatch.setattr(histograms, "full_histograms", None)
    block = histograms.with_pairs(n_bins, {"bins": bins})
    assert np.array_equal(
        histograms.block_histograms(block, row_indices, slots, values, n_slots, n_bins),
        expected,
    )


@pytest.mark.parametrize("n_rows", [1500, 20_000])
def test_paired_bins_preserve_floating_point_rounding(n_rows):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 32, (n_rows, 11), np.uint8)
    histogram_args = (
        np.arange(n_rows),
        rng.integers(0, 2, n_rows),
        1 + 1j * rng.normal(size=n_rows),
        2,
        32,
    )
    paired_histograms = histograms.block_histograms(
        histograms.with_pairs(32, {"bins": bins}), *histogram_args
    )
    assert np.array_equal(
        paired_histograms, histograms.full_histograms(bins, *histogram_args)
    )


def test_paired_bins_use_only_remaining_disk_budget(spark, monkeypatch):
    features = np.random.default_rng(2).random((600, 4))
    df = mark_binning_sample(
        make_training_df(spark, features, features.sum(axis=1))
        .repartition(2)
        .localCheckpoint()
    )
    binned = BinnedRows.of(df, "label", 32, 0, by_column=True)
    for budget_factor, expected in (
        (1, [False, False]),
        (1.5, [True, False]),
        (2, [True, True]),
    ):
        monkeypatch.setattr(
            "wearline.ml.binned.MAX_MAPPED_BYTES", budget_factor * binned.mappable_bytes
        )
        assert (
            run_rounds(
                binned,
                lambda scored: scored.total(
                    lambda block: ["pairs" in block], list.__add__
                ),
            )
            == expected
        )
