"""Tests for drift scores, quantiles, histograms, sketches, slicing and sampling."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from wearline.jobs.exploration import explore
from wearline.jobs.exports import write_in_series_order
from wearline.layout import ENGINES, UNINFORMATIVE_MEASURES
from wearline.operators import ordering, profiling, quantiles
from wearline.operators.columns import union_by_name
from wearline.plans.staging import create_literal_df
from wearline.queries import drift as drift_queries
from wearline.queries import exploration, inputs
from wearline.queries.drift_sql import comparison_ctes
from wearline.queries.inputs_sql import MEASURES, TELEMETRY_CTES, unpivot_sql
from wearline.sources.stores import VersionedFolder

# Baseline values, current values, two-bin PSI, KS statistic, drift level, and KS with ties ordered baseline first.
DRIFT_CASES = [
    ([1, 2, 3, 4], [1, 2, 3, 4], 0.0, 0.0, "OK", 0.25),
    ([1, 2, 3, 4], [1, 1, 1, 4], 0.274653, 0.5, "DRIFT", 0.5),
    ([1, 2, 3, 4], [1, 4, 100, 100], 0.0, 0.5, "WARN", 0.75),
    ([1, 2, 3, 4], [100, 200], 6.907742, 1.0, "DRIFT", 1.0),
    ([5, 5, 5], [5, 5, 5], 0.0, 0.0, "OK", 1.0),
    ([None], [1], 0.0, 1.0, "WARN", 1.0),
    ([None], [None], 0.0, 0.0, "OK", 0.0),
    ([1, 1, 1, 1, 2], [1, 1, 1, 2, 2], 0.0, 0.2, "OK", 0.8),
]


@pytest.fixture(scope="module")
def many_values(spark):
    """One continuous and one heavily tied column, with enough rows to trigger group splitting and sketch compression."""
    df = spark.range(0, 120_000, 1, 6).selectExpr(
        "id % 3 = 0 AS old",
        "randn(1) + IF(old, 0, 0.3) AS smooth",
        "DOUBLE(floor(pow(rand(2), IF(old, 1, 2)) * 4)) AS tied",
    )
    return df, df.toPandas()


def test_exact_quantiles_match_numpy(many_values):
    df, pdf = many_values
    probabilities = {f"q{step}": Fraction(step, 7) for step in range(8)}
    expected = [
        (name, len(pdf), *np.quantile(pdf[name], np.arange(8) / 7))
        for name in ("smooth", "tied")
    ]
    assert_same_rows(
        collect_sorted_rows(
            quantiles.exact_quantiles(df, [], ["smooth", "tied"], "name", probabilities)
        ),
        expected,
    )


def assert_within_rank_error(values, probability, estimate):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1


def test_sketched_quantiles_are_within_rank_error(many_values):
    df, pdf = many_values
    probabilities = [0.01, 0.25, 0.5, 0.99]
    for row in quantiles.sketched_quantiles(
        df, [], ["smooth", "tied"], "name", probabilities, 0.001
    ).collect():
        assert row.n_values == len(pdf)
        for probability, estimate in zip(probabilities, row.estimates, strict=True):
            assert_within_rank_error(pdf[row.name], probability, estimate)


def test_sketched_quantiles_are_deterministic_and_weighted_by_partition_size(spark):
    sizes = [1, 30, 90_000, 7, 4000]
    probabilities = [0.001, 0.1, 0.5, 0.96, 0.999]
    bounds = np.cumsum([0, *sizes]).tolist()
    partition_dfs = [
        spark.range(start, stop, 1, 1) for start, stop in zip(bounds, bounds[1:])
    ]
    df = union_by_name(partition_dfs).selectExpr(
        "id", "IF(id % 2 = 0, NULL, DOUBLE('nan')) AS absent"
    )
    first, second = (
        sorted(
            quantiles.sketched_quantiles(
                df, [], ["absent", "id"], "name", probabilities, 0.001
            ).collect()
        )
        for _ in range(2)
    )
    assert first == second and (
        first[0].n_values,
        first[0].estimates,
        first[1].n_values,
    ) == (0, None, sum(sizes))
    for probability, estimate in zip(probabilities, first[1].estimates, strict=True):
        assert_within_rank_error(np.arange(sum(sizes)), probability, estimate)


def test_approx_quantiles_are_within_rank_error_on_dirty_data(spark, rough_data):
    _, groups = run_sql(
        f"""WITH {TELEMETRY_CTES} SELECT split, subset, measure, list(value) FROM {unpivot_sql('both_splits', MEASURES)}
            WHERE subset IS NOT NULL AND value IS NOT NULL GROUP BY ALL""",
        rough_data,
    )
    values_by_group = {group[:3]: group[3] for group in groups}
    estimates = exploration.approx_quantiles(spark, rough_data).collect()
    assert len(estimates) == 11 * len(values_by_group)
    for row in estimates:
        assert row.n_values == len(values_by_group[row[:3]])
        assert_within_rank_error(values_by_group[row[:3]], row.pct / 100, row.estimate)


def test_approx_ks_is_close_to_exact_on_dirty_data(spark, rough_data):
    samples_sql = "SELECT *, subset AS part, split = 'train' AS is_train FROM both_splits WHERE subset IS NOT NULL"
    _, exact_rows = run_sql(
        f"WITH {TELEMETRY_CTES}, {comparison_ctes(samples_sql)} FROM distances",
        rough_data,
    )
    approx_rows = collect_sorted_rows(drift_queries.approx_ks_screen(spark, rough_data))
    for actual, expected in zip(approx_rows, sorted(exact_rows), strict=True):
        assert actual[:4] == expected[:4]
        assert actual[4] == (
            pytest.approx(expected[4], abs=0.01) if all(expected[2:4]) else expected[4]
        )


def test_fleet_activity_estimates_are_close_to_exact_distinct_counts(spark):
    readings_df = spark.range(200_000).selectExpr(
        "'train' AS split",
        "IF(id % 1000 = 0, 'FD002', 'FD001') AS subset",
        "id % 30000 AS unit_number",
        "id % 90000 DIV 30000 AS time_in_cycles",
        "make_timestamp_ntz(2025, 1 + INT(id DIV 70000), 1, 0, 0, 0) AS loaded_at",
    )
    periods_df = readings_df.selectExpr(
        "*", "explode(array(date_format(loaded_at, 'yyyy-MM'), 'all')) AS period"
    )
    exact_df = spark.sql(
        """SELECT subset, period, count(*), count(DISTINCT unit_number), count(DISTINCT unit_number, time_in_cycles)
           FROM {periods} GROUP BY ALL""",
        periods=periods_df,
    )
    for actual, expected in zip(
        collect_sorted_rows(profiling.fleet_activity(readings_df)),
        collect_sorted_rows(exact_df),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


def test_histograms_handle_constant_and_extreme_values(spark):
    values = [
        ("lone", 7),
        ("lone", 7),
        ("wide", -(2**63)),
        ("wide", -1),
        ("wide", 0),
        ("wide", 2**63 - 1),
    ]
    bins_df = profiling.histograms(
        create_literal_df(spark, values, "kind string, value bigint"), ["kind"]
    )
    assert bins_df.count() == 20
    assert collect_sorted_rows(
        bins_df.where("n_values > 0"), "kind", "bin_no", "n_values"
    ) == [
        ("lone", 6, 2),
        ("wide", 1, 1),
        ("wide", 5, 1),
        ("wide", 6, 1),
        ("wide", 10, 1),
    ]
    assert_same_rows(
        collect_sorted_rows(
            bins_df.where("kind = 'lone' AND bin_no = 1"), "low_edge", "high_edge"
        ),
        [(6.5, 6.6)],
    )


def test_slice_rows_matches_list_slicing(strained, rough_data):
    train_df = inputs.load_series_readings(strained, rough_data, "train")
    ordered_ids = [
        row[-1]
        for row in sorted(train_df.select(*ENGINES.reading_key, "record_id").collect())
    ]
    slices = {
        "middle": slice(200, 330),
        "late": slice(-9, -2),
        "over_the_end": slice(len(ordered_ids) - 1, 9999),
        "none": slice(5, 2),
    }
    expected = [
        (name, *entry)
        for name, row_slice in slices.items()
        for entry in list(enumerate(ordered_ids))[row_slice]
    ]
    assert_same_rows(
        collect_sorted_rows(
            ordering.slice_rows(train_df, slices),
            "slice_name",
            "row_index",
            "record_id",
        ),
        expected,
    )


def test_sample_rows_selects_smallest_hashes(spark):
    expected = sorted(
        range(5000),
        key=lambda record_id: hashlib.md5(f"3:{record_id}".encode()).hexdigest(),
    )[:40]
    sample_df = ordering.sample_rows(
        spark.range(0, 5000, 1, 7).toDF("record_id"), 40, seed=3
    )
    assert [row.record_id for row in sample_df.collect()] == expected


def test_output_is_globally_sorted_across_files(strained, rough_data, tmp_path):
    readings_df = inputs.load_series_readings(strained, rough_data)
    write_in_series_order(readings_df, str(tmp_path / "ordered"))
    columns = "split, subset, unit_number, time_in_cycles, record_id"
    _, keys = run_sql(
        f"SELECT {columns} FROM '{tmp_path}/ordered/*.parquet'", rough_data
    )
    assert keys == sorted(keys) and len(keys) == readings_df.count()


def test_exploration_report_contains_all_tables(spark, sound_data, tmp_path):
    explore(
        inputs.load_telemetry(spark, sound_data),
        str(tmp_path),
        ENGINES.without(UNINFORMATIVE_MEASURES),
    )
    folder = VersionedFolder(spark, str(tmp_path)).current()
    expected_counts = {
        "summary": 18,
        "fleet": 4,
        "histograms": 20,
        "correlations": 17 * 16 // 2,
    }
    assert {
        name: spark.read.parquet(f"{folder}/{name}").count() for name in expected_counts
    } == expected_counts
