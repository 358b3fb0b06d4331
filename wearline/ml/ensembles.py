"""Direct scoring of trees trained on binned blocks. Converting to a Spark ML model can take longer than training."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unwrap_udt

from wearline.functions.histograms import assign_bins, route_to_leaves, means
from wearline.functions.sql import ident
from wearline.ml.preprocessing import FEATURES


class Ensemble(NamedTuple):
    """Predicts the weighted sum of its ``trees``, which split on the bins defined by ``thresholds``."""

    trees: Sequence[np.ndarray]
    weights: Sequence[float]
    thresholds: np.ndarray

    def errors_after(
        self, tree_counts: Sequence[int], vectors: DataFrame, label_col: str
    ) -> list[float]:
        """Return the RMSE of the first n trees for each n in ``tree_counts``, in one pass over labelled vectors."""
        broadcast_ensemble = vectors.sparkSession.sparkContext.broadcast(tuple(self))

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trees, weights, thresholds = broadcast_ensemble.value
            for batch in filter(len, batches):
                bins = assign_bins(
                    batch["values"].flatten().to_numpy().reshape(len(batch), -1),
                    thresholds,
                )
                residuals = batch["label"].to_numpy()
                sums = {"n": [len(batch)]}
                for n_trees, (tree, weight) in enumerate(zip(trees, weights), 1):
                    residuals = residuals - (weight * means(tree)).take(
                        route_to_leaves(tree, bins)
                    )
                    if n_trees in tree_counts:
                        sums[f"after_{n_trees}"] = [np.square(residuals).sum()]
                yield pa.record_batch(sums)

        input_df = vectors.select(
            unwrap_udt(FEATURES)["values"].alias("values"),
            col(ident(label_col)).cast("double").alias("label"),
        )
        schema = ", ".join(
            [
                "n bigint",
                *(f"after_{n_trees} double" for n_trees in sorted(set(tree_counts))),
            ]
        )
        try:
            rmse_exprs = (
                f"sqrt(sum(after_{n_trees}) / sum(n))" for n_trees in tree_counts
            )
            return list(
                input_df.mapInArrow(sum_squared_errors, schema)
                .selectExpr(*rmse_exprs)
                .first()
            )
        finally:
            broadcast_ensemble.destroy()
