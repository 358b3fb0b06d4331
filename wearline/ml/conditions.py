"""Cluster the settings into operating conditions and normalize the sensors within each condition.

Sensor values depend far more on load than on wear. Within a single condition, the remaining variation reflects wear.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import (
    array,
    to_column_map,
    finite_or_null,
    ident,
    literal,
    to_aliased_columns,
)
from wearline.layout import ENGINES, Layout
from wearline.ml.persistence import Stage
from wearline.operators.normalization import SUFFIX, RegimeStatistics
from wearline.plans.staging import materialize

CONDITION = "condition_no"
# The condition number as a string, so it can serve as a regime column without being treated as a feature.
CONDITION_NAME = "condition"
# K-means converges once every centre is this close to its cluster mean, in standard deviations of the settings.
TOLERANCE = 5e-4
MAX_STEPS = 1000

Point = Sequence[float]


def _with_nearest_centre(
    df: DataFrame, centres: Sequence[Point], scales: Point, layout: Layout
) -> DataFrame:
    """Add the nearest centre's 1-based number and its ``squared_distance``. Ties go to the lowest number."""

    def squared_distance(centre: Point) -> str:
        dimensions = zip(
            map(ident, layout.settings), map(literal, centre), map(literal, scales)
        )
        return " + ".join(
            f"pow(({value} - {coordinate}) / {scale}, 2)"
            for value, coordinate, scale in dimensions
        )

    distances_expr = array(
        f"struct({squared_distance(centre)} AS squared_distance, {condition_no} AS {CONDITION})"
        for condition_no, centre in enumerate(centres, 1)
    )
    return (
        df.withColumns(to_column_map(_nearest=f"array_min({distances_expr})"))
        .select("*", "_nearest.*")
        .drop("_nearest")
    )


def _stddev_or_one(value: str) -> str:
    return f"coalesce(IF(min({value}) < max({value}), nullif({finite_or_null(f'stddev_samp({value})')}, 0D), NULL), 1D)"


def _condition_layout(layout: Layout) -> Layout:
    """Return the layout for sensor normalization, which treats each condition as a regime."""
    return replace(layout, regime="_condition", settings=())


def _assign_conditions(
    readings: DataFrame, centres: Sequence[Point], scales: Point, layout: Layout
) -> DataFrame:
    assigned_df = _with_nearest_centre(
        readings.dropna(subset=list(layout.settings)), centres, scales, layout
    )
    return assigned_df.withColumns(
        to_column_map(_condition=f"STRING({CONDITION})")
    ).drop("squared_distance")


@dataclass(eq=False)
class ConditionLabeller(Stage, Model):
    """Adds ``CONDITION_NAME`` to cleaned readings: the nearest centre's number, or null if a setting is missing."""

    layout: Layout
    centres: Sequence[Point]
    scales: Point

    def _transform(self, dataset: DataFrame) -> DataFrame:
        assigned_df = _with_nearest_centre(
            dataset, self.centres, self.scales, self.layout
        )
        label_exprs = {
            CONDITION_NAME: f"nvl2(squared_distance, STRING({CONDITION}), NULL)"
        }
        return assigned_df.withColumns(to_column_map(label_exprs)).drop(
            "squared_distance", CONDITION
        )


@dataclass(eq=False)
class OperatingConditions(Stage, Model):
    """Adds ``condition_no``, its ``centre`` and the ``sensor_z`` array to cleaned readings.

    Rows with a missing setting are dropped.
    """

    layout: Layout
    centres: Sequence[Point]
    scales: Point
    statistics: RegimeStatistics

    def _transform(self, dataset: DataFrame) -> DataFrame:
        normalized_df = self.statistics.apply(
            _assign_conditions(dataset, self.centres, self.scales, self.layout),
            self.layout.record,
        )
        return normalized_df.select(
            *map(ident, dataset.columns),
            CONDITION,
            *to_aliased_columns(
                centre=f"{literal(self.centres)}[{CONDITION} - 1]",
                sensor_z=array(ident(name + SUFFIX) for name in self.layout.sensors),
            ),
        )

    def _save_state(self, path: str) -> dict[str, Any]:
        self.statistics.save(f"{path}/statistics")
        return {
            "layout": asdict(self.layout),
            "centres": self.centres,
            "scales": self.scales,
        }

    @classmethod
    def _load_state(
        cls, spark: SparkSession, path: str, state: dict[str, Any]
    ) -> Stage:
        statistics = RegimeStatistics.load(
            spark, f"{path}/statistics", _condition_layout(state["layout"])
        )
        return cls(**state, statistics=statistics)


@dataclass(eq=False)
class ConditionFinder(Stage, Estimator):
    """Clusters cleaned training readings into ``count`` conditions with k-means, at most one per distinct point.

    Uses farthest-first initialization. Unlike the random initialization in Spark ML's ``KMeans``, this guarantees a
    centre for every well-separated condition, however rare. Centres are numbered in ascending order of their
    settings.
    """

    layout: Layout = ENGINES
    count: int = 6

    def _fit(self, dataset: DataFrame) -> OperatingConditions:
        layout = self.layout
        labeller = self.locate(dataset)
        statistics = RegimeStatistics.fit(
            _assign_conditions(dataset, labeller.centres, labeller.scales, layout),
            _condition_layout(layout),
        )
        return OperatingConditions(
            layout, labeller.centres, labeller.scales, statistics
        )

    def locate(self, dataset: DataFrame) -> ConditionLabeller:
        """Fit the cluster centres without computing sensor statistics."""
        setting_cols = list(map(ident, self.layout.settings))
        complete_df = dataset.dropna(subset=list(self.layout.settings))
        n_rows, *scales = complete_df.selectExpr(
            "count(*)", *map(_stddev_or_one, setting_cols)
        ).first()
        if not n_rows:
            raise ValueError(
                "No train reading has all settings, so there are no conditions to find."
            )
        centres = self._settle(
            materialize(
                complete_df.groupBy(*setting_cols).agg(
                    *to_aliased_columns(weight="count(*)")
                )
            ),
            scales,
        )
        return ConditionLabeller(self.layout, centres, scales)

    def _settle(self, points: DataFrame, scales: Point) -> list[Point]:
        """Run Lloyd's algorithm on the weighted distinct points, reinitializing the centre of any empty cluster."""
        setting_cols = list(map(ident, self.layout.settings))
        mean_expr = array(
            f"IF(min({name}) = max({name}), min({name}), sum(weight * {name}) / sum(weight))"
            for name in setting_cols
        )

        def scaled_distance(old: Point, new: Point) -> float:
            return math.hypot(
                *(
                    (before - after) / scale
                    for before, after, scale in zip(old, new, scales)
                )
            )

        centres = [points.selectExpr(f"min({array(setting_cols)})").first()[0]]
        for _ in range(MAX_STEPS):
            centres = sorted(self._filled_up(centres, points, scales))
            assigned_df = _with_nearest_centre(points, centres, scales, self.layout)
            means = [
                point
                for _, point in sorted(
                    assigned_df.groupBy(CONDITION)
                    .agg(*to_aliased_columns(mean=mean_expr))
                    .collect()
                )
            ]
            if (
                len(means) == len(centres)
                and max(map(scaled_distance, centres, means)) <= TOLERANCE
            ):
                return centres
            centres = means
        raise ValueError(
            f"The settings have not settled into {self.count} conditions after {MAX_STEPS} steps."
        )

    def _filled_up(
        self, centres: list[Point], points: DataFrame, scales: Point
    ) -> list[Point]:
        farthest_expr = (
            f"max(struct(squared_distance, {array(map(ident, self.layout.settings))}))"
        )
        while len(centres) < self.count:
            distance, point = (
                _with_nearest_centre(points, centres, scales, self.layout)
                .selectExpr(farthest_expr)
                .first()[0]
            )
            if not distance:
                break
            centres = [*centres, point]
        return centres
