"""Spark ML preprocessing pipeline that turns readings into model-ready features.

Each stage resolves its inputs from the incoming columns, so dropping a measure does not break downstream stages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from wearline.functions.sql import array, ident
from wearline.layout import ENGINES, Layout
from wearline.ml.conditions import CONDITION_NAME, ConditionLabeller, Point
from wearline.ml.persistence import Stage
from wearline.operators.columns import require_columns, require_distinct_names
from wearline.operators.correlation import HIGH_CORRELATION_THRESHOLD, near_copies
from wearline.operators.normalization import (
    SUFFIX,
    RegimeStatistics,
    constant_measures,
    regime_moments,
)
from wearline.operators.readings import clean_readings
from wearline.operators.temporal import (
    DEFAULT_WINDOWS,
    OutputPartitioning,
    all_statistics,
    lookback,
    with_trend_columns,
)
from wearline.plans.sizing import TableStats, is_cheap_to_store
from wearline.plans.staging import materialize

FEATURES = "features"


@dataclass(eq=False)
class ReadingCleaner(Stage, Transformer):
    """Validates that column names are unique and all ID and measure columns exist, then cleans the readings."""

    layout: Layout = ENGINES

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_distinct_names(dataset, "the readings")
        require_columns(
            dataset, [*self.layout.ids, *self.layout.measures], "the readings"
        )
        return clean_readings(dataset, self.layout)


@dataclass(eq=False)
class ColumnDropper(Stage, Model):
    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.columns)


@dataclass(eq=False)
class ConstantDropper(Stage, Estimator):
    """Identifies constant measures for the fitted model to drop."""

    layout: Layout = ENGINES

    def _fit(self, dataset: DataFrame) -> ColumnDropper:
        return self.from_moments(regime_moments(dataset, self.layout))

    def from_moments(self, moments_df: DataFrame) -> ColumnDropper:
        return ColumnDropper(constant_measures(moments_df, self.layout))


@dataclass(eq=False)
class RegimeNormalizerModel(Stage, Model):
    layout: Layout
    statistics: RegimeStatistics

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.statistics.apply(dataset, self.layout.record).drop("used_global")

    def _save_state(self, path: str) -> dict[str, Any]:
        self.statistics.save(f"{path}/statistics")
        return {"layout": asdict(self.layout)}

    @classmethod
    def _load_state(
        cls, spark: SparkSession, path: str, state: dict[str, Any]
    ) -> Stage:
        return cls(
            state["layout"],
            RegimeStatistics.load(spark, f"{path}/statistics", state["layout"]),
        )


@dataclass(eq=False)
class RegimeNormalizer(Stage, Estimator):
    """Fits each measure's mean and standard deviation per regime; the fitted model adds ``<measure>_zn``.

    Rows with a null regime get their own statistics if ``null_is_a_regime`` is set, and the global ones otherwise.
    """

    layout: Layout = ENGINES
    null_is_a_regime: bool = True

    def _fit(self, dataset: DataFrame) -> Model:
        return self.from_moments(regime_moments(dataset, self.layout))

    def from_moments(self, moments_df: DataFrame) -> Model:
        if not self.layout.measures:
            return ColumnDropper([])
        statistics = RegimeStatistics.from_moments(moments_df, self.layout)
        if not self.null_is_a_regime:
            statistics.table = statistics.table.filter(
                f"{ident(self.layout.regime)} IS NOT NULL"
            )
        return RegimeNormalizerModel(self.layout, statistics)


@dataclass(eq=False)
class TrendFeatures(Stage, Transformer):
    """Adds all trend features for each sensor, using its z-score if available and its raw value otherwise."""

    layout: Layout = ENGINES
    windows: Sequence[int] = DEFAULT_WINDOWS

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.transform_series(dataset, None)

    def transform_series(
        self,
        dataset: DataFrame,
        table_stats: TableStats | None,
        partitioning: OutputPartitioning | None = None,
    ) -> DataFrame:
        existing_cols = set(dataset.columns)
        preferred_cols = (
            name + SUFFIX if name + SUFFIX in existing_cols else name
            for name in self.layout.sensors
        )
        input_cols = [name for name in preferred_cols if name in existing_cols]
        statistics = all_statistics(self.windows)
        return (
            with_trend_columns(
                dataset, input_cols, statistics, self.layout, table_stats, partitioning
            )
            if input_cols
            else dataset
        )


@dataclass(eq=False)
class RawColumnDropper(Stage, Transformer):
    """Drops each raw column that has a corresponding z-score column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        existing_cols = set(dataset.columns)
        return dataset.drop(
            *(name for name in existing_cols if name + SUFFIX in existing_cols)
        )


@dataclass(eq=False)
class FeatureSelector(Stage, Model):
    """Drops the highly correlated candidates in ``near_copies`` and orders the columns as IDs, features, target."""

    layout: Layout
    candidates: Sequence[str]
    near_copies: dict[str, str]

    @property
    def features(self) -> list[str]:
        return [name for name in self.candidates if name not in self.near_copies]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        target_cols = [name for name in dataset.columns if name == self.layout.target]
        model_cols = {*self.candidates, *target_cols}
        passthrough_cols = [name for name in dataset.columns if name not in model_cols]
        return dataset.selectExpr(
            *map(ident, [*passthrough_cols, *self.features, *target_cols])
        )


@dataclass(eq=False)
class CorrelationPruner(Stage, Estimator):
    """Identifies numeric columns, excluding IDs and the target, that are highly correlated with an earlier one."""

    layout: Layout = ENGINES
    threshold: float = HIGH_CORRELATION_THRESHOLD

    def _fit(self, dataset: DataFrame) -> FeatureSelector:
        excluded_cols = {*self.layout.ids, self.layout.target}
        numeric_cols = (
            field.name
            for field in dataset.schema
            if isinstance(field.dataType, NumericType)
        )
        candidates = [name for name in numeric_cols if name not in excluded_cols]
        return FeatureSelector(
            self.layout, candidates, near_copies(dataset, candidates, self.threshold)
        )


def dense_array(features: Sequence[str]) -> str:
    """Build a SQL array expression of the features. Nulls are imputed with 0, the mean of a z-score."""
    return array(f"coalesce({ident(name)}, 0D)" for name in features)


@dataclass(eq=False)
class FeatureVector(Stage, Transformer):
    """Replaces the feature columns with the dense vector that the estimators expect."""

    features: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            FEATURES, array_to_vector(expr(dense_array(self.features)))
        ).drop(*self.features)


@dataclass(eq=False)
class Preprocessor(Stage, Estimator):
    """Fits all stages on valid training readings. Features are derived only from the measure columns.

    A ``Pipeline`` of these stages would produce the same model but recompute each estimator's input. Here, one
    aggregation yields both the constant measures and the scaling statistics, and the trend features used for pruning
    are reused in the output.

    Measures are scaled per regime or, given the ``centres`` and ``scales`` of a ``ConditionLabeller``, per condition.
    """

    layout: Layout = ENGINES
    windows: Sequence[int] = DEFAULT_WINDOWS
    threshold: float = HIGH_CORRELATION_THRESHOLD
    centres: Sequence[Point] = ()
    scales: Point = ()

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return self.fit_series(dataset, None)

    def fit_series(
        self, train_df: DataFrame, table_stats: TableStats | None
    ) -> PipelineModel:
        """Fit and return the pipeline without materializing any features."""
        return self._pruned(*self._fit_unpruned(train_df, table_stats))[0]

    def can_store_features(
        self, train_df: DataFrame, table_stats: TableStats | None
    ) -> bool:
        """Return whether the table of all candidate features is small enough to materialize."""
        n_features = len(self.layout.measures) + len(self.layout.sensors) * len(
            all_statistics(self.windows)
        )
        return is_cheap_to_store(
            train_df.sparkSession,
            n_features * (table_stats.total if table_stats else train_df.count()),
        )

    def fit_transform(
        self, train_df: DataFrame, table_stats: TableStats | None = None
    ) -> tuple[PipelineModel, DataFrame]:
        """Return the fitted pipeline and the features of the training readings.

        A large feature table is recomputed on read instead of being materialized for the pruner.
        """
        stages, unpruned_df = self._fit_unpruned(train_df, table_stats)
        return self._pruned(
            stages,
            (
                materialize(unpruned_df)
                if self.can_store_features(train_df, table_stats)
                else unpruned_df
            ),
        )

    def fit_placed(
        self,
        train_df: DataFrame,
        table_stats: TableStats,
        partitioning: OutputPartitioning,
        passthrough_cols: Sequence[str] = (),
        unlabelled_df: DataFrame | None = None,
    ) -> tuple[PipelineModel, DataFrame]:
        """Fit and transform, using one partitioning for the pruner and the output, which keeps ``passthrough_cols``.

        Scaling statistics do not need labels. Pass the same readings as ``unlabelled_df`` to fit them without a join.
        """
        stages, unpruned_df = self._fit_unpruned(
            train_df, table_stats, partitioning, passthrough_cols, unlabelled_df
        )
        model = self._pruned(stages, unpruned_df.drop(*passthrough_cols))[0]
        return model, get_feature_selector(model).transform(unpruned_df)

    def _fit_unpruned(
        self,
        train_df: DataFrame,
        table_stats: TableStats | None,
        partitioning: OutputPartitioning | None = None,
        passthrough_cols: Sequence[str] = (),
        unlabelled_df: DataFrame | None = None,
    ) -> tuple[list[Transformer], DataFrame]:
        layout = self.layout
        input_df = select_model_columns(train_df, self.layout, passthrough_cols)
        stages = [ReadingCleaner(layout)]
        scaling_layout = layout
        if self.centres:
            stages.append(ConditionLabeller(layout, self.centres, self.scales))
            scaling_layout = replace(layout, regime=CONDITION_NAME)
        scaling_input_df = (
            input_df
            if unlabelled_df is None
            else select_model_columns(unlabelled_df, layout)
        )
        moments_df = regime_moments(
            PipelineModel(stages).transform(scaling_input_df), scaling_layout
        )
        dropper = ConstantDropper(layout).from_moments(moments_df)
        normalizer = RegimeNormalizer(
            scaling_layout.without(dropper.columns), not self.centres
        ).from_moments(moments_df)
        stages += [
            dropper,
            normalizer,
            RawColumnDropper(),
            TrendFeatures(layout, self.windows),
        ]
        return stages, transform_series(
            PipelineModel(stages), input_df, table_stats, partitioning
        )

    def _pruned(
        self, stages: list[Transformer], unpruned_df: DataFrame
    ) -> tuple[PipelineModel, DataFrame]:
        selector = CorrelationPruner(self.layout, self.threshold).fit(unpruned_df)
        return PipelineModel([*stages, selector]), selector.transform(unpruned_df)


def transform_series(
    model: PipelineModel,
    df: DataFrame,
    table_stats: TableStats | None,
    partitioning: OutputPartitioning | None = None,
) -> DataFrame:
    """Apply the pipeline, passing any known ``table_stats`` to the trend stage so it does not recompute them."""
    for stage in model.stages:
        is_trend_stage = isinstance(stage, TrendFeatures)
        df = (
            stage.transform_series(df, table_stats, partitioning)
            if is_trend_stage
            else stage.transform(df)
        )
    return df


def required_history_rows(model: PipelineModel) -> int:
    """Return the number of readings, including the current one, needed to compute a reading's features."""
    (trend_stage,) = (
        stage for stage in model.stages if isinstance(stage, TrendFeatures)
    )
    return 1 + lookback(all_statistics(trend_stage.windows))


def select_model_columns(
    df: DataFrame, layout: Layout = ENGINES, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the ID, measure, target and passthrough columns, skipping any that are missing."""
    existing_cols = set(df.columns)
    requested_cols = [*layout.ids, *layout.measures, layout.target, *passthrough_cols]
    return df.selectExpr(
        *(ident(name) for name in requested_cols if name in existing_cols)
    )


def get_feature_selector(model: PipelineModel) -> FeatureSelector:
    """Return the stage that holds a fitted pipeline's layout and feature names."""
    return next(stage for stage in model.stages if isinstance(stage, FeatureSelector))


def within(model: PipelineModel, scope: str, record: str) -> PipelineModel:
    """Adapt the fitted pipeline to a table of multiple independent fleets; see ``Layout.within``."""
    return PipelineModel(
        [
            (
                replace(stage, layout=stage.layout.within(scope, record))
                if hasattr(stage, "layout")
                else stage
            )
            for stage in model.stages
        ]
    )
