"""Prepare training data and fit an end-to-end prediction pipeline on readings."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame

from wearline.functions.sql import ident
from wearline.layout import ENGINES, Layout
from wearline.ml.binned import BLOCK_ROWS, mark_for_binning
from wearline.ml.families import SEED, Candidate
from wearline.ml.preprocessing import (
    FeatureVector,
    Preprocessor,
    select_model_columns,
    get_feature_selector,
)
from wearline.operators.folds import assign_unit_folds
from wearline.operators.labels import labelled_series
from wearline.operators.temporal import OutputPartitioning
from wearline.plans.joins import SkewAwareLookup
from wearline.plans.sizing import (
    is_cheap_to_store,
    is_worth_binning,
    estimate_num_tasks,
    estimate_num_waves,
)
from wearline.plans.staging import materialize, temporary_copies

# Each tree-training task returns statistics for all frontier nodes. Below this many values per task, that overhead
# dominates and adding tasks slows down training.
VALUES_PER_TASK = 2_000_000


def repartition_by_id(
    vectors: DataFrame, n_partitions: int, layout: Layout = ENGINES
) -> DataFrame:
    """Repartition and sort by id so seeded fits are reproducible, since estimators sample by partition and position."""
    return vectors.repartition(n_partitions, layout.record).sortWithinPartitions(
        layout.record
    )


def feature_vectors(preprocessor: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Convert the preprocessor's output to ids, the target and a single feature vector column."""
    return FeatureVector(get_feature_selector(preprocessor).features).transform(
        features_df
    )


def _filter_labelled(preprocessor: PipelineModel, features_df: DataFrame) -> DataFrame:
    if not get_feature_selector(preprocessor).features:
        raise ValueError(
            "No measure varies in the train readings, so there is nothing to learn from."
        )
    return features_df.filter(
        f"{ident(get_feature_selector(preprocessor).layout.target)} IS NOT NULL"
    )


def training_vectors(
    preprocessor: PipelineModel, features_df: DataFrame, fits: int = 1
) -> DataFrame:
    """Vectorize the labelled rows of a materialized feature table, then repartition and materialize them for training.

    The vectors are tagged with ``mark_for_binning`` if their size and the number of ``fits`` per candidate justify it.
    An estimator then reads them only twice, so for a large fleet they are neither shuffled nor materialized.
    """
    layout = get_feature_selector(preprocessor).layout
    n_features = len(get_feature_selector(preprocessor).features)
    spark = features_df.sparkSession
    labelled_df = _filter_labelled(preprocessor, features_df)
    vectors = feature_vectors(preprocessor, labelled_df)
    n_rows = labelled_df.count()
    if not is_worth_binning(spark, fits * n_rows * n_features):
        max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_partitions = min(
            math.ceil(n_rows * n_features / VALUES_PER_TASK) or 1, max_partitions
        )
        return materialize(repartition_by_id(vectors, n_partitions, layout))
    vectors = mark_for_binning(vectors, n_rows, layout.ids)
    n_partitions = estimate_num_tasks(spark, n_rows) if n_rows > BLOCK_ROWS else 1
    if is_cheap_to_store(spark, n_rows * n_features):
        return materialize(repartition_by_id(vectors, n_partitions, layout))
    return vectors.coalesce(n_partitions)


def prepare_training_data(
    train_df: DataFrame,
    layout: Layout = ENGINES,
    n_folds: int | None = None,
    fits: int = 1,
) -> tuple[PipelineModel, DataFrame]:
    """Fit the preprocessor on usable training readings and return it with their ``training_vectors``.

    For a large fleet, the vectors are neither shuffled nor materialized. Instead, the readings are partitioned by unit
    and materialized, and features are recomputed on each of the few passes an estimator needs to bin them. If
    ``n_folds`` is set, those readings also get their cross-validation ``fold`` while the table is still narrow.
    """
    labelled_df, extent = labelled_series(
        select_model_columns(train_df, layout), layout=layout
    )
    estimator = Preprocessor(layout)
    if estimator.can_store_features(labelled_df, extent):
        preprocessor, features_df = estimator.fit_transform(labelled_df, extent)
        return preprocessor, training_vectors(preprocessor, features_df, fits)
    spark = train_df.sparkSession
    partitioning = OutputPartitioning(
        estimate_num_tasks(spark, extent.total),
        stored=True,
        waves=estimate_num_waves(spark, extent.total),
    )
    if n_folds:
        unit_folds = assign_unit_folds(
            labelled_df.filter(f"{ident(layout.target)} IS NOT NULL"), n_folds, layout
        ).drop("n_rows")
        labelled_df = SkewAwareLookup(unit_folds, layout.unit_key).attach(
            labelled_df, layout.record
        )
    preprocessor, features_df = estimator.fit_placed(
        labelled_df, extent, partitioning, ["fold"] if n_folds else [], train_df
    )
    vectors = feature_vectors(preprocessor, _filter_labelled(preprocessor, features_df))
    if is_worth_binning(
        spark, fits * extent.total * len(get_feature_selector(preprocessor).features)
    ):
        vectors = mark_for_binning(vectors, extent.total, layout.ids)
    return preprocessor, vectors


def build_pipeline_model(
    preprocessor: PipelineModel, regressor: Transformer
) -> PipelineModel:
    """Build a single pipeline that adds a ``prediction`` to readings and can be saved and loaded as a whole."""
    return PipelineModel(
        [
            *preprocessor.stages,
            FeatureVector(get_feature_selector(preprocessor).features),
            regressor,
        ]
    )


def fit_model(
    train_df: DataFrame,
    candidate: Candidate,
    layout: Layout = ENGINES,
    seed: int = SEED,
) -> PipelineModel:
    """Fit the preprocessor and the candidate on usable training readings."""
    with temporary_copies(train_df.sparkSession):
        preprocessor, vectors = prepare_training_data(train_df, layout)
        return build_pipeline_model(
            preprocessor, candidate.learner(layout.target, seed).fit(vectors)
        )
