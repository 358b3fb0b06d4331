"""Tests for clustering operational settings into operating conditions."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from wearline.layout import Layout
from wearline.ml.conditions import ConditionFinder, OperatingConditions
from wearline.plans.staging import create_literal_df
from wearline.queries import features, inputs

RIG_LAYOUT = Layout(record="id", settings=("speed", "load"), sensors=("heat",))
RESULT_COLUMNS = ("id", "condition_no", "centre", "sensor_z")


def make_rigs_df(spark, rows):
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return create_literal_df(
        spark, rows_with_ids, "id int, speed double, load double, heat double"
    )


def test_single_reading_condition_gets_own_centroid_and_model_round_trips(
    spark, tmp_path
):
    common_rows = [(9.0, 5.0, 1.0), (9.2, 5.0, 3.0)] * 200
    train_df = make_rigs_df(
        spark, [*common_rows, (0.0, 5.0, 7.0), (90.0, 5.0, None), (None, 1.0, 99.0)]
    )
    ConditionFinder(RIG_LAYOUT, count=3).fit(train_df).save(
        str(tmp_path / "conditions")
    )
    test_df = make_rigs_df(
        spark, [(4.5, 5.0, 8.0), (10.0, -3.0, 4.0), (70.0, 5.0, 4.0), (1.0, None, 4.0)]
    )
    assert_same_rows(
        collect_sorted_rows(
            OperatingConditions.load(str(tmp_path / "conditions")).transform(test_df),
            *RESULT_COLUMNS,
        ),
        [
            (0, 1, [0.0, 5.0], [1.0]),
            (1, 2, [9.1, 5.0], [2 / (400 / 399) ** 0.5]),
            (2, 3, [90.0, 5.0], [None]),
        ],
    )


def test_centroids_are_capped_by_distinct_points_and_no_valid_points_raises(spark):
    two_points_df = make_rigs_df(spark, [(2.0, 0.1, 0.0), (1.0, 0.1, 0.0)] * 3)
    assert ConditionFinder(RIG_LAYOUT).fit(two_points_df).centres == [
        [1.0, 0.1],
        [2.0, 0.1],
    ]
    with pytest.raises(ValueError, match="No train reading has all settings"):
        ConditionFinder(RIG_LAYOUT).fit(make_rigs_df(spark, [(1.0, None, 0.0)]))


def test_each_centroid_is_the_mean_of_its_cluster(spark, small_data):
    readings_df = (
        inputs.load_cleaned_readings(spark, small_data)
        .dropna(subset=["ops_1", "ops_2", "ops_3"])
        .drop("split")
    )
    pdf = (
        features.find_operating_conditions(spark, small_data)
        .join(readings_df, "record_id", "full")
        .toPandas()
    )
    points = pdf[["ops_1", "ops_2", "ops_3"]].to_numpy()
    is_train = (pdf.split == "train").to_numpy()
    centroids = np.unique(np.stack(pdf.centre), axis=0)
    scales = points[is_train].std(axis=0, ddof=1)
    assignments = np.linalg.norm((points[:, None] - centroids) / scales, axis=2).argmin(
        axis=1
    )
    assert len(centroids) == 6 and (pdf.condition_no == assignments + 1).all()
    for cluster_id, centroid in enumerate(centroids):
        train_pdf = pdf[is_train & (assignments == cluster_id)]
        cluster_pdf = pdf[assignments == cluster_id]
        assert (
            np.linalg.norm(
                (train_pdf[["ops_1", "ops_2", "ops_3"]].mean() - centroid) / scales
            )
            < 0.001
        )
        expected = (
            cluster_pdf.sensor_2 - train_pdf.sensor_2.mean()
        ) / train_pdf.sensor_2.std()
        z_scores = np.stack(cluster_pdf.sensor_z)[:, 1].astype(float)
        assert z_scores == pytest.approx(expected.to_numpy(), nan_ok=True, abs=1e-6)
