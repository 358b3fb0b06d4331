"""Large tables of vectors as blocks with one byte per value, for learners that pass over them hundreds of times.

Spark ML bins values too, but keeps an object per row with four bytes for each value and each tree. For a large fleet
that overflows from memory onto disk, and every pass is slow. The learners in ``forest``, ``boosting`` and ``adaboost``
grow their trees from blocks instead, with the same settings and on all rows, if a table is ``marked_for_binning``.
"""

from __future__ import annotations

import itertools
import json
import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, unwrap_udt, xxhash64

from wearline.functions.histograms import LEAF, Block, assign_bins, means, with_pairs
from wearline.functions.mapping import stored
from wearline.functions.sql import ident
from wearline.ml.persistence import METADATA_FILE
from wearline.ml.preprocessing import FEATURES
from wearline.plans.staging import create_literal_df, work_folder
from wearline.sources.files import Files
from wearline.sources.mounts import mounted_folder

# Blocks are arrays of bytes already, and Spark would compress them again in a serialized cache.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# As in Spark ML, the thresholds between bins come from about this many rows.
SAMPLED_ROWS = 10_000
# A table of up to this many rows is one block, since tasks would take longer to start than to sum their shares of it.
BLOCK_ROWS = 50_000
# Others have blocks of about this size. Each block costs a set of histograms in every pass, however few its rows.
BLOCK_BYTES = 2**25
# A task holds the histograms of a whole level, so trees that can have more leaves are left to Spark ML.
MAX_LEAVES = 4096
# The disk that blocks may take as files. Further ones are cached on the executors.
MAX_MAPPED_BYTES = 10**9

_BINNING_METADATA_KEY = "wearline_binning"
# For each table that is ``binned_once``, where its blocks come from.
_binned_rows_cache: dict[DataFrame, Callable[..., BinnedRows]] = {}
_SAVED_NODE_SQL = """struct(
    id, prediction, DOUBLE('NaN') AS impurity, array(weight, weight * prediction, DOUBLE('NaN')) AS impurityStats,
    BIGINT(weight) AS rawCount, IF(low < 0, -1D, gain / weight) AS gain, low AS leftChild,
    IF(low < 0, low, high) AS rightChild,
    struct(IF(low < 0, -1, feature) AS featureIndex,
           IF(low < 0, array(), array(threshold)) AS leftCategoriesOrThreshold, -1 AS numCategories) AS split)"""


def mark_for_binning(vectors: DataFrame, n_rows: int, ids: Sequence[str]) -> DataFrame:
    """Notes on the vectors how many they are at most, and by which columns rows are drawn into samples.

    The samples of a seeded fit then do not depend on where the rows lie.
    """
    return vectors.withMetadata(
        FEATURES, {_BINNING_METADATA_KEY: {"rows": n_rows, "ids": list(ids)}}
    )


def should_use_binning(vectors: DataFrame, depth: int = 0, min_leaf: int = 1) -> bool:
    """Whether trees within these limits are grown from blocks."""
    mark = vectors.schema[FEATURES].metadata.get(_BINNING_METADATA_KEY)
    return bool(mark) and min(2**depth, mark["rows"] // min_leaf) <= MAX_LEAVES


def compute_bin_thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Midpoints between distinct values: all of them if they fit the bins, else those nearest to even ranks."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = distinct[:-1] / 2 + distinct[1:] / 2
    ranks = counts.cumsum()[:-1]
    if len(distinct) <= n_bins:
        return middles
    wanted = np.arange(1, n_bins) * len(values) / n_bins
    return middles[np.unique(np.searchsorted((ranks[:-1] + ranks[1:]) / 2, wanted))]


def features_per_split(strategy: str, width: int) -> int:
    """What a ``featureSubsetStrategy`` of Spark ML comes to."""
    by_name = {
        "all": width,
        "auto": width / 3,
        "onethird": width / 3,
        "sqrt": width**0.5,
        "log2": math.log2(width),
    }
    if strategy.lower() in by_name:
        return max(1, math.ceil(by_name[strategy.lower()]))
    return min(
        width,
        int(strategy) if strategy.isdigit() else math.ceil(float(strategy) * width),
    )


@dataclass(frozen=True)
class BinnedRows:
    """The ``blocks`` of a table, not yet persisted. A value's bin is the number of ``thresholds`` below it."""

    spark: SparkSession
    blocks: RDD[Block]
    thresholds: np.ndarray
    is_one_block: bool
    mappable_bytes: int

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        label: str,
        n_bins: int,
        seed: int,
        by_column: bool = False,
    ) -> BinnedRows:
        """Bins vectors that are ``marked_for_binning``. A block lies in memory row by row or ``by_column``."""
        return _binned_rows_cache.get(vectors, partial(cls._binned, vectors))(
            label, n_bins, seed, by_column
        )

    @classmethod
    def _binned(
        cls, vectors: DataFrame, label: str, n_bins: int, seed: int, by_column: bool
    ) -> BinnedRows:
        if not 2 <= n_bins <= 256:
            raise ValueError("A byte holds from 2 to 256 bins.")
        mark = vectors.schema[FEATURES].metadata[_BINNING_METADATA_KEY]
        rows = vectors.select(
            unwrap_udt(FEATURES)["values"].alias("values"),
            col(ident(label)).cast("double").alias("label"),
            xxhash64(lit(seed), *map(ident, mark["ids"])).alias("key"),
        )
        sample = (
            rows.filter(f"pmod(key, {mark['rows']}) < {SAMPLED_ROWS}")
            .select("values")
            .toArrow()
        )
        if not sample.num_rows:
            sample = rows.orderBy("key").limit(SAMPLED_ROWS).select("values").toArrow()
        if not sample.num_rows:
            raise ValueError("There are no rows to fit on.")
        columns = (
            sample["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(sample.num_rows, -1)
            .T
        )
        thresholds = np.full((len(columns), n_bins), np.inf)
        for padded, column in zip(thresholds, columns):
            found = compute_bin_thresholds(column, n_bins)
            padded[: len(found)] = found

        def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
                if not np.isfinite(values).all():
                    raise ValueError("Features must be finite.")
                parts = (
                    assign_bins(values, thresholds),
                    batch["label"].to_numpy(),
                    batch["key"].to_numpy(),
                )
                yield pa.record_batch(
                    [[part.tobytes()] for part in parts], ["bins", "label", "key"]
                )

        def joined(batches: Iterator[Row]) -> Iterator[Block]:
            batches = iter(batches)
            for first in batches:
                more = itertools.islice(batches, (BLOCK_BYTES - 1) // len(first.bins))
                bins, labels, keys = map(b"".join, zip(first, *more))
                matrix = np.frombuffer(bins, np.uint8).reshape(-1, len(thresholds))
                yield {
                    "bins": np.asfortranarray(matrix) if by_column else matrix,
                    "label": np.frombuffer(labels),
                    "key": np.frombuffer(keys, np.uint64),
                }

        blocks = rows.mapInArrow(
            binned, "bins binary, label binary, key binary"
        ).rdd.mapPartitions(joined)
        is_one_block = mark["rows"] <= BLOCK_ROWS and blocks.getNumPartitions() == 1
        n_bytes = mark["rows"] * (len(thresholds) + 16)
        return cls(
            vectors.sparkSession,
            blocks,
            thresholds,
            is_one_block,
            0 if is_one_block else n_bytes,
        )

    @property
    def width(self) -> int:
        return len(self.thresholds)

    @property
    def n_bins(self) -> int:
        return self.thresholds.shape[1]

    @contextmanager
    def in_files(self, side_by_side: int = 1) -> Iterator[RDD[Block]]:
        """The blocks, to be ``mapped``. On a shared mount they are files, up to their share of ``MAX_MAPPED_BYTES``.

        What they leave of that share goes to a second copy of their bins, ``with_pairs``.
        """
        with (
            mounted_folder(self.spark, "blocks")
            if self.mappable_bytes
            else nullcontext()
        ) as folder:
            share = (
                MAX_MAPPED_BYTES / side_by_side / self.mappable_bytes if folder else 0
            )
            tasks = self.blocks.getNumPartitions()
            pair = partial(with_pairs, self.n_bins)
            store = partial(stored, folder)

            def placed(task: int, blocks: Iterator[Block]) -> Iterator[Block]:
                blocks = (
                    map(pair, blocks) if tasks + task < int(share * tasks) else blocks
                )
                return map(store, blocks) if task < int(share * tasks) else blocks

            yield self.blocks.mapPartitionsWithIndex(placed)


@contextmanager
def binned_once(vectors: DataFrame, side_by_side: int = 1) -> Iterator[DataFrame]:
    """Inside the block, all fits of this very table that bin it alike share the blocks that the first of them made.

    If so many tables are fitted ``side_by_side``, each takes its share of the tasks: starting one costs as much as a
    short pass.
    """

    @cache
    def keep(*settings: object) -> BinnedRows:
        rows = BinnedRows._binned(vectors, *settings)
        tasks = max(2, math.ceil(rows.blocks.getNumPartitions() / side_by_side))
        blocks = (
            holding.enter_context(rows.in_files(side_by_side))
            .coalesce(tasks)
            .persist(BLOCK_STORAGE_LEVEL)
        )
        holding.callback(blocks.unpersist)
        blocks.count()
        return replace(rows, blocks=blocks, mappable_bytes=0)

    def lend(*settings: object) -> BinnedRows:
        with lock:
            rows = keep(*settings)
        # A learner persists and releases the RDD that it gets, so that must be its own.
        return replace(rows, blocks=rows.blocks.map(dict))

    lock, _binned_rows_cache[vectors] = threading.Lock(), lend
    with ExitStack() as holding:
        holding.callback(_binned_rows_cache.pop, vectors)
        yield vectors


def as_spark_model[M: Model](
    spark: SparkSession,
    kind: type[M],
    learner: Estimator,
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    thresholds: np.ndarray,
) -> M:
    """One of Spark ML's ensembles with these trees, by way of its saved form. Impurities are not known, gains are."""

    def about(name: str, uid: str, params: dict[str, object]) -> dict[str, object]:
        origin = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return {**origin, "uid": uid, "paramMap": params, "defaultParamMap": {}}

    folder = work_folder(spark, "trees")
    nodes = np.concatenate(trees)
    ids = list(map(_depth_first_ids, trees))
    columns = {
        "treeID": np.repeat(
            np.arange(len(trees), dtype=np.int32), list(map(len, trees))
        ),
        "id": np.concatenate(ids),
        "low": np.where(nodes["low"] == LEAF, LEAF, np.concatenate(ids) + 1),
        "high": np.concatenate(
            [numbers[tree["low"] + 1] for tree, numbers in zip(trees, ids)]
        ),
        "feature": nodes["feature"].copy(),
        "threshold": thresholds[nodes["feature"], nodes["bin"]],
        "gain": nodes["gain"].copy(),
        "weight": nodes["total"].real.copy(),
        "prediction": means(nodes),
    }
    # Without ``coalesce``, Spark would build all nested rows in the submitting process while it plans.
    flat = spark.createDataFrame(pa.table(columns)).coalesce(len(trees))
    flat.selectExpr("treeID", f"{_SAVED_NODE_SQL} AS nodeData").write.parquet(
        f"{folder}/data"
    )
    listed = [
        (
            number,
            json.dumps(about("DecisionTreeRegressionModel", f"dtr_{number}", {})),
            weight,
        )
        for number, weight in enumerate(weights)
    ]
    create_literal_df(
        spark, listed, "treeID int, metadata string, weights double"
    ).write.parquet(f"{folder}/treesMetadata")
    params = {param.name: value for param, value in learner.extractParamMap().items()}
    sizes = {"numFeatures": len(thresholds), "numTrees": len(trees)}
    Files(spark).write_json(
        f"{folder}/{METADATA_FILE}", about(kind.__name__, learner.uid, params) | sizes
    )
    return kind.load(folder)


def _depth_first_ids(tree: np.ndarray) -> np.ndarray:
    lows = tree["low"].tolist()
    order = []
    waiting = [0]
    while waiting:
        order.append(waiting.pop())
        if (low := lows[order[-1]]) != LEAF:
            waiting += [low + 1, low]
    return np.argsort(order).astype(np.int32)
